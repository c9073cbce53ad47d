"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import map_lookup
from catalogspark.operators.partitioning import sample_for_sizing
from catalogspark.session import get_shuffle_parallelism

# Key frequencies are estimated from a sample. This affects only partitioning, never the result.
ROWS_PER_SAMPLE = 50
MIN_SAMPLE_COUNT = 10

# Any key beyond this limit holds under 0.4% of the rows and is left to AQE skew handling.
MAX_SALTED_KEYS = 256

# Salt buckets are hash-partitioned, so several small ones balance better than one large one.
SALT_BUCKETS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "left",
    hot_keys_apart: bool = False,
) -> DataFrame:
    """Join `df` to a `lookup` table that has one row, or a few, per key.

    A lookup table within the session's broadcast threshold is left to Spark to broadcast. Otherwise
    hot keys, including null, are salted using `salt_by`, a column that varies within each key, and
    only their lookup rows are replicated. `how` is "left", "inner", "semi" or "anti".

    Salting reshuffles the whole lookup table, even if it was just grouped by the join key.
    `hot_keys_apart` avoids this by broadcasting the lookup rows for the hot keys (at most
    `MAX_SALTED_KEYS` keys). It reads both inputs twice, so use it when they are cheap to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt_buckets = (
        {}
        if within_broadcast_limit(lookup)
        else _estimate_salt_buckets(df, keys, salt_by)
    )
    if not salt_buckets:
        return df.join(lookup, keys, how)
    if hot_keys_apart:
        is_hot = F.xxhash64(*keys).isin(*salt_buckets)
        hot_joined = df.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), keys, how
        )
        return df.filter(~is_hot).join(lookup, keys, how).union(hot_joined)
    bucket_count = map_lookup(F.xxhash64(*keys), salt_buckets, 1)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), bucket_count))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_salt_buckets(
    df: DataFrame, keys: Sequence[str], salt_by: str
) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys that exceed half an average task's rows."""
    sample = sample_for_sizing(df, salt_by, ROWS_PER_SAMPLE)
    key_hashes = sample.select(F.xxhash64(*keys).alias("key_hash"))
    ranked_keys = (
        key_hashes.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    )
    key_counts = dict(ranked_keys.take(MAX_SALTED_KEYS + 1))
    total = key_counts.pop(None, 0)
    rows_per_task = total / get_shuffle_parallelism(df.sparkSession)
    return {
        key: math.ceil(SALT_BUCKETS_PER_TASK * count / rows_per_task)
        for key, count in key_counts.items()
        if count > max(rows_per_task / 2, MIN_SAMPLE_COUNT)
    }


def within_broadcast_limit(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= limit
