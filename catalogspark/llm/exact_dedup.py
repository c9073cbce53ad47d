"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted so that identical blocks get the same
integer id (a "name"). Adjacent names are then paired and the pairs named in the same way, until
each document has a single name. Names are assigned by comparing bytes, so unlike hashes they cannot
collide. Row size is bounded by the block size, and each document goes through only as many levels
as its length requires.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column
from catalogspark.llm.corpus import prepare_documents
from catalogspark.llm.words import WHITESPACE
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.joins import lookup_join
from catalogspark.session import materialize, materialize_measured

BLOCK_BYTES = 4096

# A name consists of the range partition id followed by this many bits for the rank within it.
RANK_BITS = 36

RANKED_BLOCKS_SCHEMA = "doc_id long, place int, width int, name long, border binary"


def remove_whitespace(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of a non-null text with ASCII whitespace removed."""

    def delete_whitespace(texts: pa.Array) -> pa.Array:
        whitespace = WHITESPACE.encode()
        return pa.array(
            (text.as_py().translate(None, whitespace) for text in texts), pa.binary()
        )

    return F.arrow_udf(delete_whitespace, "binary")(to_column(text).cast("binary"))


def exact_duplicates(
    docs_df: DataFrame, content: ColumnOrName = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose `content`, an expression over `text`, is byte-for-byte identical.

    Returns one row per document with `doc_id`, `keep_id`, `group_size` and `kept`. Each group keeps
    the document with the longest original text, breaking ties by lowest id. Null and empty texts
    form one group. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts_df = prepare_documents(docs_df)
    lengths_df = texts_df.select("doc_id", F.length("text").alias("length"))
    members_df = materialize(
        assign_content_ids(texts_df, content, block_bytes).join(lengths_df, "doc_id")
    )
    groups_df = members_df.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("length"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    duplicate_groups_df = materialize(groups_df.filter("group_size > 1"))
    return lookup_join(
        members_df, duplicate_groups_df, ["level", "name"], "doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def assign_content_ids(
    texts_df: DataFrame, content: ColumnOrName, block_bytes: int
) -> DataFrame:
    """Assign each `doc_id` a (`level`, `name`) key. Keys match if and only if the content does."""
    blocks_df = (
        texts_df.select("doc_id", to_column(content).cast("binary").alias("bytes"))
        .withColumn(
            "width", F.expr(f"int(greatest(ceil(length(bytes) / {block_bytes}), 1))")
        )
        .withColumn("place", F.expr("explode(sequence(0, width - 1))"))
        .withColumn(
            "value",
            F.expr(f"substring(bytes, place * {block_bytes} + 1, {block_bytes})"),
        )
        .drop("bytes")
    )
    level_dfs = []
    while True:
        ranked_df, max_width = _rank_values(blocks_df)
        level = F.lit(len(level_dfs)).alias("level")
        level_dfs.append(ranked_df.filter("width = 1").select("doc_id", level, "name"))
        if max_width <= 1:
            return union_by_name(level_dfs)
        blocks_df = _merge_adjacent_blocks(ranked_df.filter("width > 1"))


def _merge_adjacent_blocks(ranked_df: DataFrame) -> DataFrame:
    pair_names = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    pairs = ranked_df.groupBy("doc_id", "width", F.shiftright("place", 1).alias("pair"))
    return pairs.agg(
        F.concat_ws(",", *pair_names).cast("binary").alias("value")
    ).selectExpr(
        "doc_id", "shiftright(width + 1, 1) AS width", "pair AS place", "value"
    )


def _route(value_col: str) -> Column:
    """Return a compact hash key for partitioning and sorting. It never determines equality."""
    return F.xxhash64(value_col)


def _rank_values(values: DataFrame) -> tuple[DataFrame, int]:
    """Replace each `value` with its integer `name`, and also return the maximum `width`.

    Range partitioning may split a frequent value across partitions. Each partition therefore emits
    the values at its two boundaries, and a value ranked in several partitions gets its lowest name.
    """
    hashed_df = values.withColumn("route", _route("value"))
    partitioned_df = hashed_df.repartitionByRange("route", "doc_id", "place")
    ranked_df = partitioned_df.sortWithinPartitions("route", "value").mapInArrow(
        _rank_partition, RANKED_BLOCKS_SCHEMA
    )
    materialized_df, metrics = materialize_measured(ranked_df, widest=F.max("width"))
    min_name = F.min("name").over(Window.partitionBy("border")).alias("lowest")
    boundaries_df = materialized_df.filter("border IS NOT NULL").select(
        "name", min_name
    )
    joined_df = materialized_df.filter("doc_id IS NOT NULL").join(
        F.broadcast(boundaries_df), "name", "left"
    )
    reconciled_df = joined_df.selectExpr(
        "doc_id", "place", "width", "coalesce(lowest, name) AS name"
    )
    return reconciled_df, metrics["widest"] or 0


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_name = TaskContext.get().partitionId() << RANK_BITS
    last_value = min_hash = None
    boundaries: list[dict] = []
    for batch in batches:
        values, hashes = batch["value"], batch["route"].to_numpy()
        changed = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new_value = np.append(values[0].as_py() != last_value, changed)
        names = last_name + np.cumsum(is_new_value)
        last_name = names[-1]
        last_value = values[-1].as_py()
        min_hash = hashes[0] if min_hash is None else min_hash
        boundary_hashes = (min_hash, hashes[-1])
        boundaries = [row for row in boundaries if row["route"] in boundary_hashes] + [
            {"route": hashes[idx], "name": names[idx], "border": values[idx].as_py()}
            for idx in np.flatnonzero(is_new_value & np.isin(hashes, boundary_hashes))
        ]
        ranked = batch.select(["doc_id", "place", "width"]).append_column(
            "name", pa.array(names)
        )
        ranked = ranked.append_column("border", pa.nulls(len(batch), pa.binary()))
        yield ranked
    if boundaries:
        yield pa.RecordBatch.from_pylist(boundaries, ranked.schema)
