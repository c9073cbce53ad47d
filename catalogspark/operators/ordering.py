"""Row numbers, medians and top-N rows for groups that may be too large for one task.

A window function sorts each group in a single task. Here each group is split into ordered blocks
that are sorted independently, and only the block sizes are gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.session import materialize

# Median blocks are log-scaled: each spans about 1% of the value, regardless of magnitude.
BLOCKS_PER_DOUBLING = 64

# Limits up to this size merge each task's local top rows, avoiding a global sort.
MAX_SMALL_LIMIT = 10_000


def _compute_block_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows in each block (`_inside`), before it (`_before`) and in its group (`_whole`)."""
    sizes = df.groupBy(*group_cols, "_block").agg(F.count("*").alias("_inside"))
    running_window = Window.partitionBy(*group_cols).orderBy("_block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes.select(
        "*",
        (F.sum("_inside").over(running_window) - F.col("_inside")).alias("_before"),
        F.sum("_inside").over(full_window).alias("_whole"),
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number as `output_col`, sorted by `order_by` within each non-null group.

    Rows are ordered by `block` first. If it is omitted, blocks come from range partitioning, which
    costs a sort and a materialized copy.
    """
    if block is None:
        partitioned = df.repartitionByRange(*group_cols, *order_by)
        with_blocks = materialize(
            partitioned.withColumn("_block", F.spark_partition_id())
        )
    else:
        with_blocks = df.withColumn("_block", block)
    block_keys = [*group_cols, "_block"]
    row_number = F.row_number().over(Window.partitionBy(block_keys).orderBy(*order_by))
    with_offsets = with_blocks.join(
        _compute_block_sizes(with_blocks, group_cols), block_keys
    )
    return with_offsets.select(
        *df.columns, (F.col("_before") + row_number).alias(output_col)
    )


def assign_ids(
    df: DataFrame, output_col: str, key_cols: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Assign deterministic, consecutive ids above `after`. Rows must be unique on `key_cols`."""
    block = F.pmod(F.xxhash64(*key_cols), F.lit(1 << 16))
    return add_row_numbers(df, output_col, key_cols, block=block).withColumn(
        output_col, F.col(output_col) + after
    )


def take_first_rows(
    df: DataFrame, output_col: str, order_by: str, limit: int | None
) -> DataFrame:
    """Return the first `limit` rows by the unique column `order_by`, numbered in `output_col`.

    A `limit` of 0 or None returns all rows.
    """
    if limit and limit <= MAX_SMALL_LIMIT:
        row_number = F.row_number().over(Window.orderBy(order_by)).cast("long")
        return df.orderBy(order_by).limit(limit).withColumn(output_col, row_number)
    numbered = add_row_numbers(df, output_col, [order_by])
    return numbered.filter(F.col(output_col) <= limit) if limit else numbered


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `rank`.

    Spark applies a small constant limit within each task before the shuffle, so even the largest
    group shuffles at most `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest `order_by` in each group, using partial aggregation."""
    value_cols = [name for name in df.columns if name not in group_cols]
    first_row = F.min_by(F.struct(*value_cols), order_by).alias("_first")
    return df.groupBy(*group_cols).agg(first_row).select(*group_cols, "_first.*")


def median_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Compute the exact median of a positive column per non-null group of at least `min_rows` rows.

    Only the one or two blocks containing the median are sorted, as distinct values with counts.
    """
    with_blocks = df.withColumn(
        "_block", F.floor(F.log2(value_col) * BLOCKS_PER_DOUBLING)
    )
    block_keys = [*group_cols, "_block"]
    value_counts = with_blocks.groupBy(*block_keys, value_col).agg(
        F.count("*").alias("_copies")
    )
    median_blocks = _compute_block_sizes(with_blocks, group_cols).filter(
        f"_whole >= {min_rows} AND _whole BETWEEN 2 * _before AND 2 * (_before + _inside)"
    )
    running_count = F.col("_before") + F.sum("_copies").over(
        Window.partitionBy(block_keys).orderBy(value_col)
    )
    return (
        value_counts.join(median_blocks, block_keys)
        .withColumn("_reached", running_count)
        .filter("_whole BETWEEN 2 * (_reached - _copies) AND 2 * _reached")
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )
