"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and queries are batched, so each step is a vectorised array operation. Points are expected
in random order, and each layer contains a prefix of the layer below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from catalogspark.llm.arrays import blocks, concat_ranges

NO_NODE = -1

# Each beam slot is a packed integer that sorts by distance: the distance, the node ID, and a low
# bit that is set once the node has been expanded. An empty slot sorts last and counts as expanded.
EMPTY_SLOT = np.iinfo(np.int64).max
DISTANCE_SCALE = 1 << 29

# Size limits for the working arrays: query vector components and visited-node flags.
COMPONENT_BATCH_SIZE = 1 << 15
MAX_VISITED_FLAGS = 1 << 24


def layer_sizes(num_points: int, degree: int) -> list[int]:
    sizes = [num_points]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    return sizes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph of unit vectors, with one adjacency array per layer, base layer first."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Link each point to up to `degree` earlier points; reverse links can double that limit."""
        sizes = layer_sizes(len(points), degree)
        graph = cls(
            points, [np.full((size, 2 * degree), NO_NODE, np.int32) for size in sizes]
        )
        inserted = 1
        while inserted < len(points):
            # Keep batches small, because points inserted together cannot link to each other.
            batch_size = min(inserted // 8 + 1, graph._block_size(beam))
            end = min(
                inserted + batch_size, *(size for size in sizes if size > inserted)
            )
            graph._insert(np.arange(inserted, end), degree, beam)
            inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int, cosine: float):
        """Yield batches of query indices with their beam nodes of similarity at least `cosine`.

        All other beam slots are set to `NO_NODE`.
        """
        for query_ids in blocks(np.arange(len(queries)), self._block_size(beam)):
            entry_points = np.zeros((len(query_ids), 1), np.int64)
            for links in self.layers[:0:-1]:
                entry_points = _decode_node_ids(
                    self._walk(links, queries[query_ids], entry_points, 1)
                )
            if beam >= len(self.points):
                entry_points = np.tile(np.arange(len(self.points)), (len(query_ids), 1))
            slots = self._walk(self.layers[0], queries[query_ids], entry_points, beam)
            is_match = slots >> 32 <= (1 - cosine) * DISTANCE_SCALE
            yield query_ids, np.where(is_match, _decode_node_ids(slots), NO_NODE)

    def _block_size(self, beam: int) -> int:
        num_points, dimension = self.points.shape
        max_width = (
            num_points * dimension if beam >= num_points else max(num_points, 16 * beam)
        )
        return max(
            min(
                COMPONENT_BATCH_SIZE // max(dimension, 32),
                MAX_VISITED_FLAGS // max_width,
            ),
            1,
        )

    def _places(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        distances = (np.abs(1 - cosines) * DISTANCE_SCALE).astype(np.int64)
        return np.where(nodes == NO_NODE, EMPTY_SLOT, distances << 32 | nodes << 1)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], entry_points] = True
        beams = np.full((len(queries), beam), EMPTY_SLOT)
        beams[:, : entry_points.shape[1]] = np.sort(self._places(queries, entry_points))
        while len(active):
            best = (beams[active] & 1).argmin(axis=1)
            beams[active, best] |= 1
            neighbours = links[_decode_node_ids(beams[active, best])]
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            unvisited = np.where(visited.take(flat_indices), NO_NODE, neighbours)
            visited.put(flat_indices, True)
            merged = np.hstack(
                [beams[active], self._places(queries[active], unvisited)]
            )
            beams[active] = nearest = np.sort(merged)[:, :beam]
            active = active[~(nearest & 1).all(axis=1)]
        return beams

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for links in reversed(self.layers):
            in_layer = nodes[0] < len(links)
            entry_points = _decode_node_ids(
                self._walk(
                    links, self.points[nodes], entry_points, beam if in_layer else 1
                )
            )
            if in_layer:
                neighbours = self._diverse(nodes, entry_points, degree)
                links[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(links, nodes, neighbours)

    def _link_back(
        self, links: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        max_degree = links.shape[1]
        row, col = np.nonzero(neighbours != NO_NODE)
        order = np.lexsort((col, neighbours[row, col]))
        targets, counts = np.unique(neighbours[row, col], return_counts=True)
        target_idx = np.repeat(np.arange(len(targets)), counts)
        rank = concat_ranges(0, counts)
        incoming = np.full((len(targets), max_degree), NO_NODE)
        incoming[target_idx[rank < max_degree], rank[rank < max_degree]] = nodes[
            row[order]
        ][rank < max_degree]
        merged = -np.sort(-np.hstack([links[targets], incoming]))
        links[targets] = merged[:, :max_degree]
        for overflow in blocks(
            np.flatnonzero(merged[:, max_degree] != NO_NODE),
            self._block_size(max_degree),
        ):
            width = (merged[overflow] != NO_NODE).sum(axis=1).max()
            links[targets[overflow]] = self._diverse(
                targets[overflow], merged[overflow, :width], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, pruning those closer to an already selected one.

        This heuristic preserves links that lead out of a dense cluster.
        """
        nearest = _decode_node_ids(
            np.sort(self._places(self.points[nodes], candidates))
        )
        vectors = self.points[nearest]
        dominates = vectors @ vectors.mT > (vectors @ self.points[nodes, :, None]).mT
        selected = nearest != NO_NODE
        for i in range(nearest.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        top_indices = np.argsort(~selected, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(
            np.where(selected, nearest, NO_NODE), top_indices, axis=1
        )


def _decode_node_ids(slots: np.ndarray) -> np.ndarray:
    return np.where(slots == EMPTY_SLOT, NO_NODE, (slots & 0xFFFFFFFF) >> 1)
