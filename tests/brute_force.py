"""Brute-force, all-pairs reference implementations of logic that SQL cannot express."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations


def ratio(left, right):
    return SequenceMatcher(None, left, right, autojunk=False).ratio()


@cache
def _character_multiset(text):
    return frozenset((char, n) for char in set(text) for n in range(text.count(char)))


def is_similar(left, right, threshold):
    num_shared_chars = len(_character_multiset(left) & _character_multiset(right))
    is_candidate = 2 * num_shared_chars + 1 >= threshold * (len(left) + len(right))
    return is_candidate and (left == right or ratio(left, right) >= threshold)


def name_pairs(names, threshold):
    return [
        (a, b, ratio(a, b), ratio(b, a))
        for a, b in combinations(sorted(set(filter(None, names))), 2)
        if is_similar(a, b, threshold) or is_similar(b, a, threshold)
    ]


def fuzzy_survivors(records, threshold):
    """Return indices of the (name, completeness) records kept by sequential fuzzy deduplication."""
    return [
        idx
        for idx, survivor_idx in enumerate(resolve_fuzzy_survivors(records, threshold))
        if idx == survivor_idx
    ]


def resolve_fuzzy_survivors(records, threshold):
    """Return each record's survivor index, transitively following the first to supersede it."""
    superseded_by = {}
    for i, (name, completeness) in enumerate(records):
        candidates = () if i in superseded_by else range(i + 1, len(records))
        for j in candidates:
            candidate_name, candidate_completeness = records[j]
            if j not in superseded_by and is_similar(
                name.lower(), candidate_name.lower(), threshold
            ):
                if completeness < candidate_completeness:
                    superseded_by.setdefault(i, j)
                else:
                    superseded_by[j] = i

    def find_survivor(idx):
        return find_survivor(superseded_by[idx]) if idx in superseded_by else idx

    return [find_survivor(idx) for idx in range(len(records))]


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = build_adjacency(edges)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def assign_greedy_representatives(ordered_nodes, edges):
    """Make each unassigned node, in order, represent itself and its unassigned neighbours."""
    neighbours = build_adjacency(edges)
    representatives = {}
    for node in ordered_nodes:
        if node not in representatives:
            for member in (node, *neighbours[node]):
                representatives.setdefault(member, node)
    return representatives


def fingerprint_pairs(fingerprints, threshold):
    bit_sets = sorted((key, set(bits)) for key, bits in fingerprints.items())
    scored = (
        (
            a,
            b,
            len(bits_a & bits_b),
            len(bits_a & bits_b) / max(len(bits_a | bits_b), 1),
        )
        for (a, bits_a), (b, bits_b) in combinations(bit_sets, 2)
    )
    return [pair for pair in scored if pair[3] >= threshold]


def nearest_neighbours(requests, index):
    """Return the ranked neighbours of each request by scoring and sorting the entire index."""
    results = []
    for request in requests:
        query_bits, scored = set(request["bits"]), []
        for row in index:
            if request["inci_name"] is None or row["inci_name"] != request["inci_name"]:
                bits = set(row["bits"])
                similarity = Decimal(len(query_bits & bits)) / max(
                    len(query_bits | bits), 1
                )
                rounded = float(similarity.quantize(Decimal("0.001"), ROUND_HALF_UP))
                scored.append(
                    (row["ingredient_id"], row["inci_name"], row["smiles"], rounded)
                )
        scored.sort(key=lambda neighbour: (-neighbour[3], neighbour[0]))
        top_matches = scored[
            : 5 if request["top_n"] is None else max(request["top_n"], 0)
        ]
        results += [
            (request["request_id"], rank, *row)
            for rank, row in enumerate(top_matches, 1)
        ]
    return sorted(results)
