"""Tests for joins, row numbering, medians and graph algorithms, with low thresholds to force the distributed paths."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from catalogspark.operators import graphs, ordering
from catalogspark.operators.graphs import connected_components, greedy_assign_nodes
from catalogspark.operators.joins import lookup_join
from tests import brute_force
from tests.support import configured, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(20_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_tuples(
        lookup_join(skewed, lookup_df, "key", "id", how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, fixed_partitions_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key", "id")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("count"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 20_000 / 8


@pytest.mark.parametrize("by_ranges", [True, False])
def test_rows_are_numbered_across_blocks(skewed, by_ranges):
    df = skewed.fillna(-1)
    block = None if by_ranges else F.shiftright("id", 9)
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    assert collect_sorted_tuples(
        ordering.add_row_numbers(df, "n", ["id"], ["key"], block)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    ("count", "kept"), [(3, 3), (10_001, 10_001), (0, 20_000), (None, 20_000)]
)
def test_take_first_rows(skewed, count, kept):
    result_df = ordering.take_first_rows(skewed.select("id"), "n", "id", count)
    assert collect_sorted_tuples(result_df) == [(n, n + 1) for n in range(kept)]


def test_assigned_ids_are_consecutive_and_deterministic(skewed):
    numbered_rows = collect_sorted_tuples(
        ordering.assign_ids(skewed, "n", ["id"], after=50)
    )
    assert sorted(row[2] for row in numbered_rows) == list(range(51, 20_051))
    assert (
        collect_sorted_tuples(
            ordering.assign_ids(skewed.repartition(3), "n", ["id"], after=50)
        )
        == numbered_rows
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in range(1, 30)
    }
    groups |= {
        100 + n: [rng.choice([1.0, 2.0, 3.5]) for _ in range(n)] for n in range(1, 30)
    }
    groups[1000] = [rng.uniform(9.99, 10.01) for _ in range(5000)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = ordering.median_per_group(
        spark.createDataFrame(rows, "key int, v double"), ["key"], "v", "m", 2
    )
    expected = {
        key: statistics.median(values)
        for key, values in groups.items()
        if len(values) > 1
    }
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
@pytest.mark.parametrize("label", [int, "é{:04d}".format], ids=["numbers", "text"])
def test_connected_components_on_chain_star_and_random_edges(
    spark, edges_per_task, label
):
    rng = random.Random(3)
    edges = [(n + 1, n) for n in range(300)] + [(500, n) for n in range(400, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    edges = [(label(src), label(dst)) for src, dst in edges + edges[:20]]
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    result_df = connected_components(
        spark.createDataFrame(edges, ["src", "dst"]), edges_per_task
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force.components(connected_nodes, edges).items()
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 90])
def test_greedy_assignment_matches_sequential_reference(spark, edges_per_task):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(250)] + [(260, n) for n in range(261, 400)]
    edges += [tuple(sorted(rng.sample(range(200, 600), 2))) for _ in range(500)]
    representatives = brute_force.assign_greedy_representatives(range(600), edges)
    result_df = greedy_assign_nodes(
        spark.createDataFrame(edges, ["src", "dst"]), edges_per_task
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, rep) for node, rep in representatives.items() if node != rep
    )


def test_greedy_assignment_batches_long_chains(spark, monkeypatch):
    calls = []
    original_fn = graphs._claim_in_order
    monkeypatch.setattr(
        graphs, "_claim_in_order", lambda df: calls.append(df) or original_fn(df)
    )
    edges = [(n, n + 1) for n in range(2000) if n % 100 < 99]
    representatives = brute_force.assign_greedy_representatives(range(2000), edges)
    result_df = greedy_assign_nodes(
        spark.createDataFrame(edges, ["src", "dst"]), edges_per_task=400
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, rep) for node, rep in representatives.items() if node != rep
    )
    assert len(calls) == 2
