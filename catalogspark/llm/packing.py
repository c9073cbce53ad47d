"""Batch sequences with minimal padding, using optimal length buckets and a per-batch token budget.

Sequences are padded to their bucket's upper boundary. Boundaries are chosen by dynamic programming
over the length histogram, which has at most `max_length` entries regardless of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.corpus import limit_arrow_batches
from catalogspark.llm.words import word_count
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.ordering import add_row_numbers
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import materialize

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536

# Duplicates of a row are numbered in runs of this size, which are distributed across tasks.
COPIES_PER_RUN = 1024


def pack_documents(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of `docs` to a batch of at most `batch_tokens`, including padding.

    `size` is an expression for a row's token count and defaults to the word count of `text`. Long
    documents are split into sequences of up to `max_length`. Returns one row per sequence:
    `doc_id`, `copy`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and its `slot`
    in the batch. All indices are zero-based. Only the last batch of a bucket can have free slots,
    and the result is deterministic.

    Rows are not deduplicated, since a mix repeats documents on purpose: `copy` distinguishes
    duplicates, and null IDs are preserved. A null or blank text produces one row with no tokens,
    bucket or batch.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence"
        )
    limit_arrow_batches(docs.sparkSession)
    token_count = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    sequences = materialize(
        _split_into_sequences(
            docs.select("doc_id", token_count.alias("size")), max_length
        )
    )
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]

    bucket_counts = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, length)] += count
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // batch_size)
            for count, batch_size in zip(bucket_counts, batch_sizes)
        ),
    ]

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    key_cols = sequences.columns
    shuffled = non_empty.withColumns(
        {"bucket": bucket, "lot": F.xxhash64(F.lit(seed), *key_cols)}
    )
    numbered = add_row_numbers(shuffled, "number", ["lot", *key_cols], ["bucket"])
    padded_length, batch_size, batch_offset = (
        F.lit(values).cast("array<long>")[F.col("bucket")]
        for values in (boundaries, batch_sizes, batch_offsets)
    )
    batched = numbered.select(
        *key_cols,
        "bucket",
        padded_length.alias("padded_length"),
        (batch_offset + F.call_function("div", F.col("number") - 1, batch_size)).alias(
            "batch_id"
        ),
        ((F.col("number") - 1) % batch_size).alias("slot"),
    )
    return union_by_name([batched, sequences.filter("n_tokens = 0")])


def _split_into_sequences(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    grouped = doc_sizes.groupBy("doc_id", "size").agg((F.count("*") - 1).alias("last"))
    runs = grouped.selectExpr(
        "*", f"explode(sequence(0, last, {COPIES_PER_RUN})) AS run"
    )
    copy_expr = (
        f"explode(sequence(run, least(run + {COPIES_PER_RUN - 1}, last))) AS copy"
    )
    start_expr = (
        f"explode(sequence(0, greatest(size - 1, 0), {max_length})) AS token_start"
    )
    length_expr = f"least(size - token_start, {max_length}) AS n_tokens"
    exploded = (
        repartition_for_parallelism(runs, "doc_id", "size", "run")
        .selectExpr("*", copy_expr)
        .selectExpr("*", start_expr)
    )
    return exploded.selectExpr("doc_id", "copy", "token_start", length_expr)


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending bucket boundaries that minimize total padding."""
    lengths = [0, *sorted(histogram)]
    cum_counts = np.cumsum(
        [histogram.get(length, 0) for length in lengths], dtype=float
    )
    costs = np.append(0, np.full(len(histogram), np.inf))
    backpointers = []
    for _ in range(min(buckets, len(histogram))):
        costs, splits = _add_optimal_bucket(costs, lengths, cum_counts)
        backpointers.append(splits)
    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(lengths[end])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_optimal_bucket(
    costs: np.ndarray, lengths: list[int], cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a bucket and return the minimum cost and last split point for each prefix of `lengths`.

    Uses divide and conquer: the optimal split point never decreases as the prefix grows, so each
    solved prefix bounds the search range for the others.
    """
    new_costs = np.zeros(len(costs))
    splits = np.zeros(len(costs), int)
    stack = [(1, len(costs) - 1, 0, len(costs) - 1)]
    while stack:
        first, last, min_split, max_split = stack.pop()
        if first <= last:
            end = (first + last) // 2
            candidates = slice(min_split, min(max_split + 1, end))
            totals = costs[candidates] + lengths[end] * (
                cum_counts[end] - cum_counts[candidates]
            )
            new_costs[end], splits[end] = totals.min(), min_split + totals.argmin()
            stack += [
                (first, end - 1, min_split, splits[end]),
                (end + 1, last, splits[end], max_split),
            ]
    return new_costs, splits
