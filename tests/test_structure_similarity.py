"""Tests that validate fingerprint searches against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import pyarrow as pa
import pytest

from catalogspark.functions.fingerprints import name_fingerprint
from catalogspark.operators import neighbour_search, partitioning, structure_similarity
from catalogspark.operators.fingerprint_join import FingerprintGroups
from catalogspark.operators.molecules import fingerprint_structures
from catalogspark.operators.neighbour_search import find_nearest_ingredients
from catalogspark.plans import similarity
from catalogspark.plans.similarity_sql import FINGERPRINT_INDEX
from catalogspark.session import materialize
from catalogspark.sources.tables import read_table
from tests import brute_force
from tests.support import (
    configured,
    collect_dicts,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

INDEX_SCHEMA = "ingredient_id bigint, inci_name string, smiles string, bits array<int>"


def generate_index(seed=7):
    """Generate analogue chains of varied sizes, a heavily duplicated fingerprint and empty ones."""
    rng = random.Random(seed)
    fingerprints = [set(), set(), {-5, 5000}, {-5, 5000}]
    for size in [*range(1, 24), 40, 75, 76, 120, 400]:
        bits = {0, *rng.sample(range(2048), size - 1)}
        for _ in range(10):
            num_removals = rng.randint(0, 1 + size // 15)
            bits = bits - set(
                rng.sample(sorted(bits), min(num_removals, len(bits) - 1))
            )
            bits |= set(rng.sample(range(2048), rng.randint(0, 1 + size // 15)))
            fingerprints.append(bits)
    fingerprints += [fingerprints[-25]] * 100
    rng.shuffle(fingerprints)
    names = ["COMMON"] * 6 + [None, "OTHER"]
    return [
        {
            "ingredient_id": n,
            "inci_name": rng.choice(names),
            "smiles": "",
            "bits": sorted(bits),
        }
        for n, bits in enumerate(fingerprints)
    ]


@pytest.fixture
def index(spark):
    return spark.createDataFrame(generate_index(), INDEX_SCHEMA)


def expected_pairs(rows, threshold):
    return brute_force.fingerprint_pairs(
        {r["ingredient_id"]: r["bits"] for r in rows}, threshold
    )


def expected_families(rows):
    labels = brute_force.components(
        [row["ingredient_id"] for row in rows], expected_pairs(rows, 0.85)
    )
    sizes = Counter(labels.values())
    return sorted(
        (member, family_id, sizes[family_id]) for member, family_id in labels.items()
    )


def expected_representatives(rows):
    pairs = expected_pairs(rows, 0.85)
    neighbours = brute_force.build_adjacency(pairs)
    order = sorted(
        (row["ingredient_id"] for row in rows), key=lambda n: (-len(neighbours[n]), n)
    )
    assignments = brute_force.assign_greedy_representatives(order, pairs)
    sizes = Counter(assignments.values())
    return sorted(
        (n, len(neighbours[n]), rep_id, sizes[rep_id])
        for n, rep_id in assignments.items()
    )


def check_approximate_pairs(actual, rows):
    expected = {(a, b, score) for a, b, _, score in expected_pairs(rows, 0.7)}
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def check_neighbours(actual, rows):
    names = {row["ingredient_id"]: row["inci_name"] for row in rows}
    candidates = defaultdict(dict)
    retrieved = defaultdict(list)
    for a, b, _, score in expected_pairs(rows, 0.6):
        if names[a] is None or names[a] != names[b]:
            candidates[a][b] = candidates[b][a] = score
    for ingredient, neighbour, rank, score in actual:
        assert candidates[ingredient][neighbour] == score
        retrieved[ingredient].append((-score, neighbour, rank))
    hits = expected_count = 0
    for ingredient, scores in candidates.items():
        top_scores = sorted(scores.values())[-5:]
        ranks = [rank for *_, rank in sorted(retrieved[ingredient])]
        assert ranks == [1, 2, 3, 4, 5][: len(ranks)]
        hits += sum(
            -neg_score >= top_scores[0] for neg_score, *_ in retrieved[ingredient]
        )
        expected_count += len(top_scores)
    assert hits >= 0.97 * expected_count > 0


@pytest.mark.parametrize(
    ("threshold", "tile"), [(0.85, 1024), (0.7, 4), (0.4, 16), (1.0, 1024)]
)
def test_finds_all_similar_pairs(index, no_broadcast, threshold, tile):
    pairs_df = structure_similarity.find_similar_ingredient_pairs(
        index, threshold, tile=tile
    )
    assert collect_sorted_tuples(pairs_df) == expected_pairs(
        generate_index(), threshold
    )


def test_finds_all_pairs_when_common_bit_buckets_are_split(spark, caplog):
    rng = random.Random(8)
    count = 40_000
    fingerprints = [
        [*range(45), *rng.sample(range(45, 2048), 30)] for _ in range(count)
    ]
    fingerprints += [rng.sample(bits, 64) for bits in fingerprints[:2000]]
    table = pa.table({"ingredient_id": range(len(fingerprints)), "bits": fingerprints})
    index_df = spark.createDataFrame(table).selectExpr(
        "ingredient_id", "sort_array(bits) AS bits"
    )
    with caplog.at_level("INFO", "catalogspark"):
        actual = collect_sorted_tuples(
            structure_similarity.find_similar_ingredient_pairs(index_df, 0.85, tile=256)
        )
    assert "after 1 splits" in caplog.text
    assert actual == [(n, count + n, 64, 64 / 75) for n in range(2000)]


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_pairs_when_rarest_bits_are_not_shared(spark, threshold):
    rng, fingerprints = random.Random(10), []
    unused_bits = iter(range(100, 2048))
    for union_size in (*range(1, 41), 50, 100):
        overlap = math.ceil(union_size * threshold - 1e-9)
        for left_only in (0, (union_size - overlap) // 2):
            shared_bits = rng.sample(range(100), overlap)
            fingerprints += [
                [*shared_bits, *islice(unused_bits, n)]
                for n in (left_only, union_size - overlap - left_only)
            ]
    rows = [
        (ingredient_id, None, None, sorted(bits))
        for ingredient_id, bits in enumerate(fingerprints)
    ]
    index_df = spark.createDataFrame(rows, INDEX_SCHEMA)
    expected = brute_force.fingerprint_pairs(dict(enumerate(fingerprints)), threshold)
    assert len(expected) >= len(fingerprints) / 2
    assert (
        collect_sorted_tuples(
            structure_similarity.find_similar_ingredient_pairs(index_df, threshold)
        )
        == expected
    )


@pytest.mark.parametrize(("band_size", "tile"), [(2, 8), (5, 1024), (9, 1024)])
def test_approximate_pairs_have_high_recall_and_no_false_positives(
    index, band_size, tile
):
    pairs_df = structure_similarity.find_similar_ingredient_pairs(
        index, 0.7, band_size, tile
    )
    check_approximate_pairs(
        collect_sorted_tuples(pairs_df.drop("shared_bits")), generate_index()
    )


@pytest.mark.parametrize("edges_per_task", [10**6, 60])
def test_families_and_representatives(index, edges_per_task):
    families_df = structure_similarity.cluster_single_linkage(
        index, 0.85, edges_per_task
    )
    assert collect_sorted_tuples(families_df) == expected_families(generate_index())
    representatives_df = structure_similarity.cluster_taylor_butina(
        index, 0.85, edges_per_task
    )
    assert collect_sorted_tuples(representatives_df) == expected_representatives(
        generate_index()
    )


def test_dense_cluster_is_compared_in_tiles_and_reduced_per_task(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_COMBINED_AT_ONCE", 5000)
    rng, rows = random.Random(9), generate_index()
    for ingredient_id in range(1000, 1300):
        core_bits = rng.sample(range(100, 175), 75 - ingredient_id % 7)
        bits = sorted(
            [*core_bits, *rng.sample(range(200, 2048), 1 + ingredient_id % 3)]
        )
        rows.append(
            {
                "ingredient_id": ingredient_id,
                "inci_name": str(ingredient_id % 4),
                "bits": bits,
            }
        )
    index_df = materialize(spark.createDataFrame(rows, INDEX_SCHEMA))
    tile = 100

    similar_groups = FingerprintGroups.of(index_df).similar(0.85, tile)
    assert similar_groups.tiles.count() < similar_groups.pairs().count() / 20
    assert collect_sorted_tuples(
        structure_similarity.cluster_single_linkage(index_df, 0.85, tile=tile)
    ) == expected_families(rows)
    representatives_df = structure_similarity.cluster_taylor_butina(
        index_df, 0.85, tile=tile
    )
    assert collect_sorted_tuples(representatives_df) == expected_representatives(rows)
    check_neighbours(
        collect_sorted_tuples(
            structure_similarity.find_all_neighbours(index_df, 0.6, 5, tile=tile)
        ),
        rows,
    )

    offer_exprs = (
        "double(ingredient_id % 50) price",
        "if(ingredient_id % 3 = 0, 'II', NULL) restriction",
    )
    priced_df = index_df.selectExpr(
        "ingredient_id", "bits", "inci_name AS function_list", *offer_exprs
    )
    tiled_substitutes = collect_sorted_tuples(
        structure_similarity.find_substitutes(priced_df, 0.85, tile)
    )
    assert (
        tiled_substitutes
        == collect_sorted_tuples(structure_similarity.find_substitutes(priced_df, 0.85))
        != []
    )


def test_neighbours_exclude_same_name_among_duplicate_fingerprints(index):
    check_neighbours(
        collect_sorted_tuples(structure_similarity.find_all_neighbours(index, 0.6, 5)),
        generate_index(),
    )


def test_paginated_requests_match_single_scan_results(spark, index, monkeypatch):
    monkeypatch.setattr(neighbour_search, "ROWS_PER_SHARD", 50)
    requests_df = index.selectExpr(
        "ingredient_id AS request_id",
        "int(nullif(ingredient_id % 9, 8)) - 1 AS top_n",
        "*",
    )
    single_scan_rows = collect_sorted_tuples(
        find_nearest_ingredients(requests_df, index)
    )
    assert single_scan_rows == brute_force.nearest_neighbours(
        collect_dicts(requests_df), collect_dicts(index)
    )
    assert (
        collect_sorted_tuples(
            find_nearest_ingredients(requests_df, index, requests_per_scan=100)
        )
        == single_scan_rows
    )
    counts_by_request = Counter(row[0] for row in single_scan_rows if row[0] < 9)
    assert counts_by_request == {2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 5}


def test_large_top_n_preserves_window_limit_for_other_requests(spark, index, capsys):
    requests_df = index.filter("ingredient_id < 9").selectExpr(
        "ingredient_id AS request_id", "if(ingredient_id = 0, 5000, 3) AS top_n", "*"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        result_df = find_nearest_ingredients(requests_df, index)
        result_df.explain()
        assert collect_sorted_tuples(result_df) == brute_force.nearest_neighbours(
            collect_dicts(requests_df), collect_dicts(index)
        )
    assert "row_number(), 1000, Partial" in capsys.readouterr().out


def test_searches_reuse_saved_index_until_inputs_change(
    spark, tmp_path, store, settings
):
    def write_inputs(name):
        return write_tables(
            tmp_path / "the data",
            ingredients=[{"inci_name": name, "smiles": "O"}],
            structures=[{"smiles": "O", "bits": [1]}],
            similarity_requests=[{"smiles": "O"}],
        )

    data_dir = write_inputs("SAVED")
    similarity.fingerprint_index(spark, data_dir, settings)
    saved_folders = store.table("fingerprint_index").current_folders()
    assert (
        similarity.structure_search(spark, data_dir, settings).first().inci_name
        == "SAVED"
    )
    assert store.table("fingerprint_index").current_folders() == saved_folders

    assert (
        similarity.structure_search(spark, write_inputs("NEW"), settings)
        .first()
        .inci_name
        == "NEW"
    )
    assert store.table("fingerprint_index").read().first().inci_name == "NEW"


def test_equivalent_ring_smiles_rank_matching_ingredient_first(spark, tmp_path):
    smiles_by_name = {
        "ACETIC ACID": ["CC(O)=O"],
        "BENZOIC ACID": ["OC(=O)C1=CC=CC=C1", "OC(=O)C1C=CC=CC=1", "OC(=O)c1ccccc1"],
        "SALICYLIC ACID": [
            "OC(=O)C1=CC=CC=C1O",
            "OC(=O)C1=C(O)C=CC=C1",
            "OC(=O)c1ccccc1O",
        ],
        "NIACINAMIDE": ["NC(=O)C1=CN=CC=C1", "NC(=O)C1=CC=CN=C1", "NC(=O)c1cccnc1"],
        "NAPHTHALENE": [
            "C1=CC=CC2=CC=CC=C12",
            "C1=CC2=C(C=C1)C=CC=C2",
            "c1ccc2ccccc2c1",
        ],
        "INDOLE": ["C1=CC=C2C(=C1)C=CN2", "N1C=CC2=CC=CC=C12", "c1ccc2[nH]ccc2c1"],
        "CYCLOHEXANECARBOXYLIC ACID": ["OC(=O)C1CCCCC1"],
    }
    queries = [
        (name, smiles)
        for name, variants in smiles_by_name.items()
        for smiles in variants
    ]
    data_dir = write_tables(
        tmp_path,
        ingredients=[
            {"inci_name": name, "smiles": variants[0]}
            for name, variants in smiles_by_name.items()
        ],
        similarity_requests=[{"smiles": smiles, "top_n": 1} for _, smiles in queries],
    )
    actual = (
        similarity.computed_structure_search(spark, data_dir)
        .sort("request_id")
        .collect()
    )
    assert [(row.inci_name, row.similarity) for row in actual] == [
        (name, 1) for name, _ in queries
    ]


def test_search_by_computed_fingerprints(spark, data_dir):
    requests, index = (
        collect_dicts(fingerprint_structures(read_table(spark, data_dir, name)))
        for name in ("similarity_requests", "ingredients")
    )
    expected = brute_force.nearest_neighbours(
        [row | {"inci_name": None} for row in requests], index
    )
    assert (
        collect_sorted_tuples(similarity.computed_structure_search(spark, data_dir))
        == expected
        != []
    )


def test_search_by_name(spark, data_dir):
    def read_named_rows(table_name):
        df = read_table(spark, data_dir, table_name).withColumn(
            "bits", name_fingerprint("inci_name")
        )
        return [row for row in collect_dicts(df) if (row["inci_name"] or "").strip()]

    expected = brute_force.nearest_neighbours(
        read_named_rows("similarity_requests"), read_named_rows("ingredients")
    )
    assert (
        collect_sorted_tuples(similarity.similar_name_search(spark, data_dir))
        == expected
        != []
    )


def test_misspelt_name_matches_intended_ingredient(spark, tmp_path):
    names = [None, " ", "SHEA BUTTER", "ALOE LEAF JUICE", "ALOE ROOT OIL"]
    requests = [
        {"inci_name": name, "top_n": 1} for name in ("aloe  leaf jiuce", "", None)
    ]
    data_dir = write_tables(
        tmp_path,
        ingredients=[{"inci_name": name} for name in names],
        similarity_requests=requests,
    )
    result_df = similarity.similar_name_search(spark, data_dir)
    assert collect_sorted_tuples(result_df.select("request_id", "inci_name")) == [
        (1, "ALOE LEAF JUICE")
    ]


def test_similarity_jobs_match_brute_force_on_input_tables(spark, data_dir):
    rows = run_sql(data_dir, FINGERPRINT_INDEX).to_pylist()
    assert collect_sorted_tuples(
        similarity.structure_families(spark, data_dir)
    ) == expected_families(rows)
    representatives = collect_sorted_tuples(
        similarity.structure_representatives(spark, data_dir)
    )
    assert representatives == expected_representatives(rows)
    check_approximate_pairs(
        collect_sorted_tuples(
            similarity.similar_structure_pairs_approx(spark, data_dir)
        ),
        rows,
    )
    check_neighbours(
        collect_sorted_tuples(similarity.all_neighbours_approx(spark, data_dir)), rows
    )


def test_text_fingerprints_count_shingles_and_distribute_bits_evenly(spark, data_dir):
    names = {
        row["ingredient_id"]: " ".join((row["inci_name"] or "").lower().split())
        for row in read_stored_rows(data_dir, "ingredients")
    }
    actual = collect_dicts(similarity.text_fingerprints(spark, data_dir))
    assert {row["ingredient_id"]: row["shingle_count"] for row in actual} == {
        ingredient_id: len({name[i : i + 3] for i in range(max(len(name) - 2, 1))})
        for ingredient_id, name in names.items()
        if name
    }
    for row in actual:
        assert row["bits"] == sorted(set(row["bits"]))
        assert 0.75 * row["shingle_count"] <= len(row["bits"]) <= row["shingle_count"]
    assert {bit // 32 for row in actual for bit in row["bits"]} == set(range(64))
