"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards so that large clusters do not
cause skew. Every vector queries every shard: each task loads two shards and searches each one with
the other's vectors. Matches form candidate groups, whose cosine similarities are verified in double
precision. Recall is audited against brute force on a sample, and the search is retried with a wider
beam until it meets the target. Tasks emit only link counts and a spanning forest, never all the
pairs in a cluster.

Cost scales with vectors times shards, so make shards as large as task memory allows. Shard pairs
are processed in materialized passes, each of which shuffles a fixed multiple of the index size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.arrays import blocks
from catalogspark.llm.corpus import deduplicate_by_key
from catalogspark.llm.small_world import NO_NODE, HnswGraph, layer_sizes
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.graphs import (
    connected_components,
    connected_component_labels,
)
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize, materialize_measured

# The graphs use single precision, so searches also return candidates this far below the threshold.
SEARCH_TOLERANCE = 1e-4

COSINE_BATCH_SIZE = 1 << 20

# Graph columns stored with each vector in the index.
GRAPH_SCHEMA = "node int, links array<int>, beam int"

# A row with a null vec_id holds the recall audit metrics for its task.
LINKS_SCHEMA = "vec_id long, links long, root_id long, recall double, beam long"


@dataclass(frozen=True)
class SearchSettings:
    """Sharding and HNSW parameters, and the minimum recall required of the search."""

    # Approximate per-shard limits on vectors and total vector components. A task loads two shards.
    shard_size: int = 50_000
    shard_components: int = 4_000_000
    fewest_shards: int = 4
    # Number of shards that each shard is paired with in one pass.
    partners_per_pass: int = 8
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.95


def embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Link and cluster rows (`vec_id`, `embedding`) with cosine similarity of at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (direct links), `component_id` (the lowest
    id in its connected component) and `kept` (whether it has that id), plus the run's minimum
    `audited_recall` and its `widest_beam`. Vectors that are null, empty or zero, or contain null or
    non-finite values, are never linked. Vectors of different dimensions never link to each other.
    Rows with a null id are dropped, and duplicate ids keep only the greatest vector.
    """
    # Floats are upcast to double only inside the tasks. Adding zero normalizes -0.0 to 0.0.
    dtype = (
        "float"
        if embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    zero = F.lit(0).cast(dtype)
    vector = F.transform(
        F.col("embedding").cast(f"array<{dtype}>"), lambda value: value + zero
    )
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    deduped_df = deduplicate_by_key(vectors_df, "vec_id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = deduped_df.where(
        is_finite & F.exists("vector", lambda value: value != 0)
    )
    distinct_df, totals = materialize_measured(
        valid_df.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        ),
        vectors=F.count("*"),
        components=F.coalesce(F.sum(F.size("vector")), F.lit(0)),
    )
    num_shards = max(
        math.ceil(totals["vectors"] / settings.shard_size),
        math.ceil(totals["components"] / settings.shard_components),
        settings.fewest_shards,
    )
    index_df = materialize(_build_index(distinct_df, num_shards, threshold, settings))
    links_df = union_by_name(
        map(materialize, _query_all_shards(index_df, num_shards, threshold, settings))
    )
    min_recall, max_beam_width = links_df.agg(F.min("recall"), F.max("beam")).first()

    labels_df = connected_components(
        links_df.selectExpr("vec_id AS src", "root_id AS dst").distinct()
    )
    clusters_df = (
        distinct_df.join(
            links_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        .join(labels_df.toDF("vec_id", "component"), "vec_id", "left")
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
    )
    joined_df = lookup_join(
        deduped_df, materialize(clusters_df.where("n_links > 0")), "vector", "vec_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(min_recall).cast("double").alias("audited_recall"),
        F.lit(max_beam_width).cast("long").alias("widest_beam"),
    )


def _build_index(
    distinct_df: DataFrame, num_shards: int, threshold: float, settings: SearchSettings
) -> DataFrame:
    shard = F.pmod(F.xxhash64("vec_id"), num_shards).cast("int").alias("shard")
    dimension = F.size("vector").alias("dimension")
    sharded_df = distinct_df.select(dimension, shard, "vec_id", "copies", "vector")
    build_fn = partial(_index_shard, threshold=threshold, settings=settings)
    return _apply_per_partition(
        sharded_df,
        "shard",
        num_shards,
        build_fn,
        f"{sharded_df.schema.toDDL()}, {GRAPH_SCHEMA}",
    )


def _query_all_shards(
    index_df: DataFrame, num_shards: int, threshold: float, settings: SearchSettings
) -> Iterator[DataFrame]:
    """Yield a `LINKS_SCHEMA` DataFrame per pass. A pair's shard id sum determines its pass."""
    link_fn = partial(_link_shards, threshold=threshold, settings=settings)
    pair_cols = {
        "lower": F.least("shard", "other"),
        "upper": F.greatest("shard", "other"),
    }
    num_passes = math.ceil(num_shards / settings.partners_per_pass)
    num_tasks = num_shards * math.ceil(num_shards / num_passes)
    # Searching a shard against itself is half the work of other pairs, so schedule those last.
    task_id = F.expr(
        f"int({num_tasks - 1} - (upper - lower) DIV {num_passes} * {num_shards} - lower)"
    )
    for pass_idx in range(num_passes):
        partners_sql = f"explode(sequence(pmod({pass_idx} - shard, {num_passes}), {num_shards - 1}, {num_passes}))"
        paired_df = (
            index_df.withColumn("other", F.expr(partners_sql))
            .withColumns(pair_cols)
            .drop("other")
        )
        yield _apply_per_partition(
            paired_df.withColumn("task", task_id),
            "task",
            num_tasks,
            link_fn,
            LINKS_SCHEMA,
        )


def _apply_per_partition(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` with one task per partition id. Hashing a few large groups would cause skew."""
    groups = rows.repartitionById(num_partitions, partition_col).groupBy(
        partition_col, "dimension"
    )
    return groups.applyInArrow(lambda group: func(group), schema)


def _to_scaled_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    values = (
        pc.list_flatten(rows["vector"]).to_numpy().astype(float).reshape(len(rows), -1)
    )
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, np.finfo(np.float32).tiny)).astype(np.float32)


def _index_shard(
    rows: pa.Table, threshold: float, settings: SearchSettings
) -> pa.Table:
    rng = np.random.default_rng(len(rows))
    rows = rows.sort_by("vec_id").take(rng.permutation(len(rows)))
    graph = HnswGraph.build(
        _l2_normalize(_to_scaled_matrix(rows)[0]), settings.degree, settings.build_beam
    )

    # Real links may be too rare to measure recall, so generate synthetic queries whose similarity
    # to a sampled point equals the threshold.
    sample_nodes = rng.permutation(len(rows))[: settings.audit_queries]
    points = graph.points[sample_nodes]
    noise = rng.standard_normal(points.shape)
    orthogonal = _l2_normalize(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    queries = _l2_normalize(
        threshold * points + math.sqrt(1 - threshold**2) * orthogonal
    )
    beam_width = settings.first_beam
    while beam_width < len(rows):
        results = graph.search(queries, beam_width, threshold - SEARCH_TOLERANCE)
        num_matched = sum((hits != NO_NODE).any(axis=1).sum() for _, hits in results)
        if num_matched >= settings.min_recall * len(queries):
            break
        beam_width *= 2

    neighbors = [
        np.concatenate([layer[node] for layer in graph.layers if node < len(layer)])
        for node in range(len(rows))
    ]
    rows = rows.append_column("node", pa.array(np.arange(len(rows), dtype=np.int32)))
    rows = rows.append_column("links", pa.array(neighbors, pa.list_(pa.int32())))
    return rows.append_column(
        "beam", pa.array(np.full(len(rows), beam_width, np.int32))
    )


class _Shard:
    """The vectors and HNSW graph of one shard, loaded from its index rows."""

    def __init__(self, rows: pa.Table, degree: int) -> None:
        rows = rows.sort_by("node")
        self.ids = rows["vec_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.size = len(rows)
        self.beam = rows["beam"][0].as_py()
        self.vectors, self.lengths = _to_scaled_matrix(rows)
        layers, max_neighbors = [], 2 * degree
        for level, size in enumerate(layer_sizes(len(rows), degree)):
            neighbors = pc.list_slice(
                rows["links"][:size], max_neighbors * level, max_neighbors * (level + 1)
            )
            layers.append(pc.list_flatten(neighbors).to_numpy().reshape(size, -1))
        self.graph = HnswGraph(_l2_normalize(self.vectors), layers)

    def verify(
        self,
        nodes: np.ndarray,
        other: _Shard,
        other_nodes: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of `nodes`, each with a mask of its verified matches in `other_nodes`."""
        other_vectors = other.vectors[other_nodes].T
        other_norms = other.lengths[other_nodes]
        for block in blocks(nodes, COSINE_BATCH_SIZE // len(other_nodes)):
            cosines = (
                self.vectors[block]
                @ other_vectors
                / np.outer(self.lengths[block], other_norms)
            )
            yield block, (cosines >= threshold) & (
                self.ids[block, None] != other.ids[other_nodes]
            )


def _link_shards(
    rows: pa.Table, threshold: float, settings: SearchSettings
) -> pa.Table:
    """Return `LINKS_SCHEMA` rows for one or two shards, widening the beam to reach `min_recall`."""
    shard_ids = sorted({rows["lower"][0].as_py(), rows["upper"][0].as_py()})
    shard_tables = [
        rows.filter(pc.field("shard") == shard_id) for shard_id in shard_ids
    ]
    ids = link_counts = roots = np.zeros(0, np.int64)
    recall = 1.0
    beam_width = pc.max(rows["beam"]).as_py()
    if all(len(table) for table in shard_tables):
        pair = _ShardPair(
            [_Shard(table, settings.degree) for table in shard_tables], threshold
        )
        sample_nodes, expected_counts = pair.brute_force_sample(settings.audit_queries)
        while True:
            link_counts, roots = pair.verified_links(pair.candidate_groups(beam_width))
            recall = (
                float(np.mean(link_counts[sample_nodes] / expected_counts))
                if len(sample_nodes)
                else 1.0
            )
            if recall >= settings.min_recall or beam_width >= len(rows):
                break
            beam_width *= 2
        ids, link_counts, roots = (
            pair.ids[link_counts > 0],
            link_counts[link_counts > 0],
            pair.ids[roots[link_counts > 0]],
        )
    links_table = pa.table({"vec_id": ids, "links": link_counts, "root_id": roots})
    audit_table = pa.table({"recall": [recall], "beam": [beam_width]})
    return pa.concat_tables([links_table, audit_table], promote_options="default")


class _ShardPair:
    """Two shards, or one paired with itself. Nodes are numbered consecutively across the pair."""

    def __init__(self, shards: list[_Shard], threshold: float) -> None:
        self._one = shards[0]
        self._other = shards[-1]
        self._threshold = threshold
        self.ids = np.concatenate([shard.ids for shard in shards])
        self._offset = len(self.ids) - self._other.size
        left = (self._one, 0)
        right = (self._other, self._offset)
        self._directions = [(*left, *right), (*right, *left)][: len(shards)]

    def brute_force_sample(self, num_queries: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample evenly spaced nodes and return those with links, plus their exact link counts."""
        expected_counts = np.zeros(len(self.ids), np.int64)
        for query_shard, query_offset, target_shard, _ in self._directions:
            sample_nodes = np.arange(
                0, query_shard.size, math.ceil(query_shard.size / num_queries)
            )
            target_nodes = np.arange(target_shard.size)
            for block, is_match in query_shard.verify(
                sample_nodes, target_shard, target_nodes, self._threshold
            ):
                expected_counts[query_offset + block] = is_match @ target_shard.copies
        return np.flatnonzero(expected_counts), expected_counts[expected_counts > 0]

    def candidate_groups(self, beam_width: int) -> np.ndarray:
        """Search both graphs and assign the same group label to nodes connected by hits.

        Results that fill the beam may be truncated, so all such queries are merged into one group.
        """
        overflow_node = len(self.ids)
        labels = np.arange(overflow_node + 1)
        min_similarity = self._threshold - SEARCH_TOLERANCE
        for query_shard, query_offset, target_shard, target_offset in self._directions:
            for query_nodes, hits in target_shard.graph.search(
                query_shard.graph.points, beam_width, min_similarity
            ):
                query_idx, hit_idx = np.nonzero(hits != NO_NODE)
                saturated = query_offset + query_nodes[hits[:, -1] != NO_NODE]
                src = np.append(query_offset + query_nodes[query_idx], saturated)
                dst = np.append(
                    target_offset + hits[query_idx, hit_idx],
                    np.full(len(saturated), overflow_node),
                )
                labels = _union_components(labels, src, dst)
        return labels[:overflow_node]

    def verified_links(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's verified link count within its group and its lowest connected node."""
        link_counts = np.zeros(len(self.ids), np.int64)
        roots = np.arange(len(self.ids))
        candidates = np.flatnonzero(np.bincount(labels)[labels] > 1)
        for indices in (
            pd.Series(candidates).groupby(labels[candidates]).indices.values()
        ):
            members = candidates[indices]
            left_nodes = members[members < self._one.size]
            right_nodes = members[members >= self._offset]
            local_roots = np.arange(len(members))
            right_indices = right_nodes - self._offset
            for block, is_match in self._one.verify(
                left_nodes, self._other, right_indices, self._threshold
            ):
                link_counts[block] = is_match @ self._other.copies[right_indices]
                if self._offset:
                    link_counts[right_nodes] += self._one.copies[block] @ is_match
                row_idx, col_idx = np.nonzero(is_match)
                block_start = np.searchsorted(members, block[0])
                local_roots = _union_components(
                    local_roots,
                    block_start + row_idx,
                    len(members) - len(right_nodes) + col_idx,
                )
            roots[members] = members[local_roots]
        return link_counts, roots


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component after adding the `src`-`dst` edges."""
    needs_merge = roots[src] != roots[dst]
    return connected_component_labels(
        len(roots), roots[src[needs_merge]], roots[dst[needs_merge]]
    )[roots]
