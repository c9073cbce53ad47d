"""The blocking equi-join used by every similarity search: only items sharing a bucket are compared.

A search assigns each item a few bucket keys such that similar items share one. Common suffixes and
near-universal bits skew some buckets, and an all-pairs comparison in those would take quadratic
time. Skewed buckets are therefore split by applying the same blocking rule to the features their
members don't yet share. Buckets that remain skewed are salted into tiles of bounded size, which go
to different tasks. No bucket is dropped or truncated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.operators.columns import union_by_name
from catalogspark.operators.partitioning import (
    sample_for_sizing,
    repartition_for_parallelism,
)
from catalogspark.session import materialize, materialize_measured

log = logging.getLogger(__name__)

# Items on each side of a tile. A bucket larger than one tile is considered skewed.
TILE_SIZE = 1024

# Bucket sizes are estimated from a sample of SAMPLES_PER_TILE items per tile. Estimation is skipped
# for inputs that fit in SMALL_INPUT_TILES tiles.
SAMPLES_PER_TILE = 64
SMALL_INPUT_TILES = 8

# Approximate cost of shuffling one entry, in comparisons, and fan-out per entry of one split.
COMPARISONS_PER_ENTRY = 40
ENTRIES_PER_SPLIT = 16
MAX_SPLITS = 8

# Broadcast the skewed-bucket table (three numbers per row) if it has at most this many rows.
MAX_BROADCAST_BUCKETS = 500_000

BucketSplitter = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class _SplitLevel:
    """The skewed buckets at one split depth, with estimated comparisons inside and outside them."""

    crowded: DataFrame
    crowded_entries: float
    crowded_work: float
    other_work: float


def find_matching_pairs(
    entries: DataFrame,
    item_count: int,
    predicate: Column,
    splitter: BucketSplitter,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the distinct pairs from `find_bucket_pairs`."""
    return find_bucket_pairs(
        entries, item_count, predicate, splitter, tile_size
    ).distinct()


def find_bucket_pairs(
    entries: DataFrame,
    item_count: int,
    predicate: Column,
    splitter: BucketSplitter,
    tile_size: int = TILE_SIZE,
    rank: Column | None = None,
) -> DataFrame:
    """Return the item pairs (`a`, `b`) that satisfy `predicate`, once per shared bucket.

    Args:
        entries: One row per item and bucket, with `bucket` (a long), `item` (a small struct) and
            the flags `as_a` and `as_b`, which mark the join sides it may appear on in that bucket.
        item_count: The number of distinct items on the larger side.
        predicate: A cheap condition on `a` and `b`. It is evaluated inside the join, so rejected
            pairs are never emitted.
        splitter: Takes entries and the split depth, and reassigns the entries to finer buckets
            such that matching pairs still share one.
        tile_size: The number of items on each side of a tile.
        rank: If every entry is `as_b`, a value that is never higher for `a` than for `b` in an
            accepted pair. Non-skewed buckets then need only one shuffle for both sides.
    """
    levels = (
        _plan_split_levels(entries, splitter, tile_size)
        if item_count > SMALL_INPUT_TILES * tile_size
        else []
    )
    if rank is None:
        return _join_on_bucket(
            _split_skewed_buckets(entries, levels, splitter), predicate, tile_size
        )
    if not levels or not levels[0].crowded_entries:
        return _pair_by_rank(entries, predicate, rank)
    skewed = _split_skewed_buckets(
        entries.join(levels[0].crowded, "bucket", "semi"), levels, splitter
    )
    non_skewed = entries.join(levels[0].crowded, "bucket", "anti")
    return _join_on_bucket(skewed, predicate, tile_size).union(
        _pair_by_rank(non_skewed, predicate, rank)
    )


def _join_on_bucket(entries: DataFrame, predicate: Column, tile_size: int) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore entry fan-out, so it might broadcast.
    side_a = _salt_join_side(entries, "a", "b", tile_size)
    side_b = _salt_join_side(entries, "b", "a", tile_size).hint("merge")
    return side_a.join(side_b, "bucket").filter(predicate).select("a", "b")


def _pair_by_rank(entries: DataFrame, predicate: Column, rank: Column) -> DataFrame:
    """Pair each entry with the side `a` items of equal or lower rank in its bucket.

    The collected lists stay short as long as the bucket is not skewed.
    """
    # Store each item in exactly one of two columns, so that the window's sort holds it only once.
    sides = repartition_for_parallelism(entries, "bucket").withColumns(
        {
            "either": F.expr("if(as_a, item, NULL)"),
            "only_b": F.expr("if(as_a, NULL, item)"),
        }
    )
    running_window = Window.partitionBy("bucket").orderBy(rank)
    return (
        sides.withColumn("side_a", F.collect_list("either").over(running_window))
        .selectExpr("side_a", "coalesce(either, only_b) AS b")
        .selectExpr("explode(side_a) AS a", "b")
        .filter(predicate)
    )


def _split_skewed_buckets(
    entries: DataFrame, levels: list[_SplitLevel], splitter: BucketSplitter
) -> DataFrame:
    """Apply the planned splits, adding `size_a` and `size_b` to buckets that remain skewed."""
    if not levels:
        return entries
    *coarser_levels, final_level = levels
    non_skewed_dfs = []
    for depth, level in enumerate(coarser_levels, 1):
        non_skewed_dfs.append(entries.join(level.crowded, "bucket", "anti"))
        entries = splitter(
            materialize(entries.join(level.crowded, "bucket", "semi")), depth
        )
    if final_level.crowded_entries:
        entries = entries.join(final_level.crowded, "bucket", "left")
    return union_by_name([*non_skewed_dfs, entries])


def _salt_join_side(
    entries: DataFrame, side: str, other_side: str, tile_size: int
) -> DataFrame:
    """Build one side of the join, salting skewed buckets so that each tile has its own join key."""
    side_df = entries.filter(f"as_{side}").withColumnRenamed("item", side)
    if "size_a" in entries.columns:
        salt = F.pmod(F.xxhash64(side), _tile_count(side, tile_size))
        other_salts = F.explode(
            F.sequence(F.lit(0), _tile_count(other_side, tile_size) - 1)
        )
        side_df = side_df.select(
            "bucket",
            side,
            salt.alias(f"tile_{side}"),
            other_salts.alias(f"tile_{other_side}"),
        ).withColumn("bucket", F.xxhash64("bucket", "tile_a", "tile_b"))
    return side_df.select("bucket", side)


def _tile_count(side: str, tile_size: int) -> Column:
    return F.greatest(F.ceil(F.col(f"size_{side}") / tile_size), F.lit(1))


def _plan_split_levels(
    entries: DataFrame, splitter: BucketSplitter, tile_size: int
) -> list[_SplitLevel]:
    """Split skewed buckets while that may lower the cost, and return the levels up to the cheapest."""
    levels: list[_SplitLevel] = []
    total_costs: list[float] = []
    cumulative_cost = 0.0
    while True:
        level = _measure_skew(entries, tile_size)
        levels.append(level)
        cumulative_cost += level.other_work
        total_costs.append(cumulative_cost + level.crowded_work)
        next_split_cost = (
            level.crowded_entries * ENTRIES_PER_SPLIT * COMPARISONS_PER_ENTRY
        )
        if len(levels) > MAX_SPLITS or cumulative_cost + next_split_cost >= min(
            total_costs
        ):
            num_splits = total_costs.index(min(total_costs))
            log.info(
                "The join costs about %d comparisons after %d splits",
                min(total_costs),
                num_splits,
            )
            return levels[: num_splits + 1]
        entries = splitter(entries.join(level.crowded, "bucket", "semi"), len(levels))


def _measure_skew(entries: DataFrame, tile_size: int) -> _SplitLevel:
    sampling_factor = max(tile_size // SAMPLES_PER_TILE, 1)
    bucket_sizes = (
        sample_for_sizing(entries, "item", sampling_factor)
        .groupBy("bucket")
        .agg(
            *(
                F.expr(f"{sampling_factor}D * count_if(as_{side}) AS size_{side}")
                for side in "ab"
            )
        )
    )
    # Non-skewed buckets are aggregated into a single row with a null bucket.
    bucket_stats = bucket_sizes.groupBy(
        F.expr(
            f"if((size_a + 1) * (size_b + 1) > {tile_size**2}, bucket, NULL) AS bucket"
        )
    ).agg(
        F.sum("size_a").alias("size_a"),
        F.sum("size_b").alias("size_b"),
        F.expr("sum(size_a * size_b) AS pairs"),
    )
    materialized, metrics = materialize_measured(
        bucket_stats,
        buckets=F.count("bucket"),
        entries=F.expr("sum(size_a + size_b)"),
        crowded_entries=F.expr("sum(if(bucket IS NULL, 0, size_a + size_b))"),
        crowded_pairs=F.expr("sum(if(bucket IS NULL, 0, pairs))"),
        other_pairs=F.expr("sum(if(bucket IS NULL, pairs, 0))"),
    )
    metrics = {name: value or 0 for name, value in metrics.items()}
    skewed = materialized.filter("bucket IS NOT NULL").drop("pairs")
    return _SplitLevel(
        F.broadcast(skewed) if metrics["buckets"] <= MAX_BROADCAST_BUCKETS else skewed,
        metrics["crowded_entries"],
        metrics["crowded_pairs"],
        metrics["other_pairs"] + metrics["entries"] * COMPARISONS_PER_ENTRY,
    )
