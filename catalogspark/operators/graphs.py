"""Graph algorithms for clustering and deduplication.

The operators shrink the graph with joins and aggregations, materializing each iteration to shared
storage. The remaining edges are processed in a single task only once their count is known to fit
`edges_per_task`, so neither a component nor a node's neighbourhood has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.columns import union_by_name
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import add_row_numbers
from catalogspark.operators.partitioning import (
    combine_within_partitions,
    repartition_for_parallelism,
)
from catalogspark.session import (
    materialize,
    materialize_counted,
    materialize_measured,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

EDGES_PER_TASK = 500_000

# A greedy assignment iteration is slow if it resolves less than this fraction of the edges.
SLOW_CONTRACTION_RATIO = 0.2


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with the lowest node in its connected component, as `component`.

    `edges` has numeric or string `src` and `dst` columns. Nodes with no edge to another node are
    omitted. Each iteration contracts every node into its lowest-hash neighbour, which removes a
    constant fraction of the nodes even on a long path (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges, edge_count = materialize_counted(
        edges.select("src", "dst").where("src <> dst")
    )
    leader_history = []
    while edge_count > edges_per_task:
        leaders = materialize(_elect_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edges, edge_count = materialize_counted(_contract_edges(edges, leaders))

    schema = edges.select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    ).schema
    labels = materialize(
        edges.coalesce(1).mapInPandas(_label_remaining_components, schema)
    )
    if not leader_history:
        return labels
    for leaders in reversed(leader_history):
        joined = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "node"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component")
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    with_min_node = lookup_join(labels, min_nodes, "component", "node")
    return materialize(with_min_node.selectExpr("node", "lowest AS component"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in ("src", "dst")
        )
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    src_mapped = lookup_join(edges, leaders.toDF("src", "one"), "src", "dst").select(
        "one", "dst"
    )
    both_mapped = lookup_join(
        materialize(src_mapped.distinct()), leaders.toDF("dst", "other"), "dst", "one"
    )
    cross_edges = both_mapped.where("one <> other")
    return cross_edges.selectExpr(
        "least(one, other) AS src", "greatest(one, other) AS dst"
    ).distinct()


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition to about one edge per node while preserving connectivity."""
    return combine_within_partitions(edges.select("src", "dst"), _link_to_min_node)


def _label_remaining_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    if edges := list(batches):
        yield _link_to_min_node(pd.concat(edges)).set_axis(
            ["node", "component"], axis="columns"
        )


def _link_to_min_node(edges: pd.DataFrame) -> pd.DataFrame:
    """Return an edge from each node to the lowest node in its component."""
    codes, nodes = pd.factorize(edges.to_numpy().ravel(), sort=True)
    root = connected_component_labels(len(nodes), codes[0::2], codes[1::2])
    return pd.DataFrame({"src": nodes, "dst": nodes[root]})


def connected_component_labels(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `count - 1` with the lowest node in their component, within one task."""
    root = np.arange(count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_cross_edge = root[src] != root[dst]
        src = root[src[is_cross_edge]]
        dst = root[dst[is_cross_edge]]
    return root


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Replace each `node`'s single `target` with its root. The pointers must be acyclic.

    Uses pointer jumping, so the number of iterations is logarithmic in the path length.
    """
    pointers, updated_count = materialize_counted(pointers.select("node", "target"))
    while updated_count:
        with_next_hop = lookup_join(
            pointers, pointers.toDF("target", "further"), "target", "node"
        )
        jumped, metrics = materialize_measured(with_next_hop, moved=F.count("further"))
        pointers = jumped.selectExpr("node", "coalesce(further, target) AS target")
        updated_count = metrics["moved"]
    return pointers


def greedy_assign_nodes(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, size: int | None = None
) -> DataFrame:
    """Assign nodes greedily: in sort order, each unassigned node claims its successors.

    `edges` has `src` and `dst`, whose values sort in visiting order, with `src` before `dst`.
    Pass the edge count as `size` if they are already materialized. Returns each assigned `node`
    with the first node to claim it, `claimed_by`.

    Nodes with no remaining incoming edges are processed in parallel (Blelloch, Fineman and Shun,
    SPAA 2012). If long paths slow convergence, the next iteration processes each connected component
    sequentially within a task. An oversized component has only its earliest edges resolved, and the
    rest are deferred.
    """
    edges = edges.select("src", "dst")
    if size is None:
        edges, size = materialize_counted(edges)
    assignments = []
    is_slow = False
    while size > edges_per_task:
        if is_slow:
            component_edges = (
                edges
                if "part" in edges.columns
                else _partition_by_component(edges, edges_per_task)
            )
            numbered = materialize(
                add_row_numbers(component_edges, "place", ["src", "dst"], ["part"])
            )
            fits_in_task = F.col("place") <= edges_per_task
            assigned = _claim_in_order(
                repartition_for_parallelism(numbered.where(fits_in_task), "part")
            )
            deferred = numbered.where(~fits_in_task).drop("place")
        else:
            dst_nodes = materialize(_destination_nodes(edges))
            assigned = lookup_join(edges, dst_nodes, "src", "dst", "anti").drop("part")
            deferred = lookup_join(edges, dst_nodes, "src", "dst", "semi")
        assignments.append(materialize(assigned))
        unresolved = lookup_join(
            deferred, _destination_nodes(assignments[-1]), "src", "dst", "anti"
        )
        edges, remaining = materialize_counted(unresolved)
        is_slow = size - remaining < max(edges_per_task, SLOW_CONTRACTION_RATIO * size)
        size = remaining

    assigned = _claim_in_order(edges.withColumn("part", F.lit(0)).coalesce(1))
    if assignments:
        assigned = (
            union_by_name([*assignments, assigned])
            .groupBy("dst")
            .agg(F.min("src").alias("src"))
        )
    return materialize(assigned.selectExpr("dst AS node", "src AS claimed_by"))


def _destination_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src").distinct()


def _partition_by_component(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Add each edge's component as `part`. Nodes are hashed; collisions only merge components."""
    hashed = edges.select(
        *(F.xxhash64(endpoint).alias(endpoint) for endpoint in ("src", "dst"))
    )
    labels = connected_components(hashed, edges_per_task).toDF("node", "part")
    return lookup_join(
        edges.withColumn("node", F.xxhash64("src")), labels, "node", "dst"
    ).drop("node")


def _claim_in_order(edges: DataFrame) -> DataFrame:
    """Return the edges that first assign a node. Each `part` must be bounded and in one partition."""
    labelled = edges.selectExpr(
        "*", "string(src) AS src_label", "string(dst) AS dst_label"
    )
    schema = edges.select("src", "dst").schema
    return labelled.sortWithinPartitions("part", "src").mapInArrow(
        _greedy_assign_batches, schema
    )


def _greedy_assign_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_component, assigned = None, set()
    for batch in batches:
        edges = zip(
            *(batch[name].to_pylist() for name in ("part", "src_label", "dst_label"))
        )
        mask = np.zeros(len(batch), dtype=bool)
        for i, (component, src, dst) in enumerate(edges):
            if component != current_component:
                current_component, assigned = component, set()
            if src not in assigned and dst not in assigned:
                assigned.add(dst)
                mask[i] = True
        yield batch.filter(mask).select(["src", "dst"])
