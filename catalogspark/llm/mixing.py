"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue up to and including it, divided by the source's weight. Sorting by
finish time interleaves the sources so that every prefix has the target proportions, and the mix is
the longest prefix within the token budget. When a queue is exhausted, the rest continue by weight.

Running totals are computed over range partitions, so neither a single source nor the list of
sources has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.words import word_count
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize, materialize_measured

MAX_EPOCHS = 2


def document_sizes(
    docs: DataFrame, size: Column | None = None
) -> tuple[DataFrame, int]:
    """Return the materialized `doc_id`, `source` and `size` of each document, and the total size.

    `size` is an expression for the token count of `text`. It defaults to the word count, which is 0
    for null text. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    token_count = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    doc_sizes = prepare_documents(docs, "source").select(
        "doc_id", "source", token_count.alias("size")
    )
    materialized, metrics = materialize_measured(doc_sizes, total=F.sum("size"))
    return materialized, metrics["total"] or 0


def cyclic_weights(doc_sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = doc_sizes.select("source", F.isnull("source").alias("missing")).distinct()
    numbered = _with_running_totals(sources, ["missing", "source"], number=F.lit(1))
    weight_index = (F.col("number") - 1) % len(weight_cycle)
    weight = F.lit([float(weight) for weight in weight_cycle])[weight_index]
    return materialize(numbered.select("source", weight.alias("weight")))


def fair_queue_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build a mix of at most `budget` tokens from `document_sizes` and one `weight` per `source`.

    Returns one row each time a document is selected: `doc_id`, `source`, `size`, `epoch`,
    `finish_time`, and its zero-based `position` and `token_offset` in the mix. A null source is
    treated like any other. Empty documents and sources without a positive weight are excluded.
    Ties in finish time are broken by the seeded shuffle, so the result is deterministic.
    """
    weighted = join_source_columns(
        doc_sizes.filter("size > 0"), weights.filter("weight > 0")
    )
    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    queued = weighted.select(
        "doc_id", "source", "size", "weight", _source_join_key(), epoch
    )
    shuffled = queued.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    with_totals = _with_running_totals(
        shuffled, ["epoch", "lot", "doc_id"], ["queue"], served=F.col("size")
    )
    with_finish_time = with_totals.withColumn(
        "finish_time", F.col("served") / F.col("weight")
    )
    interleaved = _with_running_totals(
        with_finish_time.drop("queue", "served", "weight"),
        ["finish_time", "lot", "doc_id"],
        number=F.lit(1),
        spent=F.col("size"),
    )
    return interleaved.filter(F.col("spent") <= budget).selectExpr(
        "doc_id",
        "source",
        "size",
        "epoch",
        "finish_time",
        "number - 1 AS position",
        "spent - size AS token_offset",
    )


def source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute the `source_size` and `target` token count of each `source` with a positive weight.

    The budget is allocated in proportion to weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed among the other sources in the same way.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_source_columns(
        source_sizes, weights.select("source", "weight").filter("weight > 0")
    )
    capacity = F.col("source_size") * max_epochs
    with_end_time = sources.withColumn("runs_out", capacity / F.col("weight"))
    with_totals, metrics = materialize_measured(
        _with_running_totals(
            with_end_time,
            ["runs_out", "source"],
            supplied=capacity,
            ended=F.col("weight"),
        ),
        weight=F.sum("weight"),
    )
    # The virtual time at which the budget is spent, if only the preceding sources are exhausted.
    active_weight = F.lit(metrics["weight"]) - F.col("ended") + F.col("weight")
    candidate_time = F.try_divide(
        budget - (F.col("supplied") - capacity), active_weight
    )
    cutoff_time = with_totals.agg(F.max(candidate_time)).first()[0] or 0.0
    target = F.least(capacity.cast("double"), F.col("weight") * cutoff_time)
    return with_totals.select("source", "source_size", target.alias("target"))


def join_source_columns(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of `sources` to `df` using a null-safe inner join on `source`."""
    lookup = sources.select("*", _source_join_key()).drop("source")
    joined = lookup_join(
        df.select("*", _source_join_key()), lookup, "queue", df.columns[0], "inner"
    )
    return joined.drop("queue")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def _with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    **exprs: Column,
) -> DataFrame:
    """Add a running total of each of `exprs` within `group_cols`, ordered by `order_cols`.

    The ordering must be unique within each group, and group keys must be non-null. Rows are
    range-partitioned, so only the per-partition totals are combined in a single task.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    keys = [*group_cols, "block"]
    block_totals = blocks.groupBy(keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("block")
    offsets = block_totals.withColumns(
        {name: F.sum(name).over(group_window) - F.col(name) for name in exprs}
    )
    block_window = (
        Window.partitionBy(keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(expr).over(block_window)
        for name, expr in exprs.items()
    }
    return blocks.join(offsets, keys).withColumns(running_totals).drop("block")
