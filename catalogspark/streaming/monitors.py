"""Streaming jobs that monitor the health of the data sources and the compound service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.text import empty_if_null
from catalogspark.operators.quality import compute_error_rates
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.streaming.runner import read_table_stream, upsert_streaming_aggregate

# Maximum number of consecutive attempts per service lookup.
MAX_ATTEMPTS = 3


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )


def stream_source_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the daily error rate per source and flag days that exceed the threshold.

    Returns one row per source and UTC day. Late rows count towards their event date, and rows
    without a timestamp are grouped under 'unknown'.
    """
    store = Store(spark, settings.out_dir)
    listings_df = read_table_stream(store, data_dir, "listings", settings)
    day = F.coalesce(utc_day("listed_at").cast("string"), F.lit("unknown"))
    group_cols = [empty_if_null("source").alias("source"), day.alias("listed_day")]
    error_rates_df = compute_error_rates(
        listings_df, group_cols, settings.max_error_rate
    )
    return upsert_streaming_aggregate(
        error_rates_df, store, "daily_error_rates", ["source", "listed_day"]
    )


def stream_lookup_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily counts of compound service responses, throttling, failures and retries.

    Returns one row per endpoint and UTC day. Duplicate responses count once, however late they are.
    """
    store = Store(spark, settings.out_dir)
    responses_df = read_table_stream(store, data_dir, "lookup_responses", settings)
    metric_conditions = {
        "calls": "true",
        "ok": "status = 200",
        "not_found": "status = 404",
        "throttled": "status = 429",
        "failed": "status NOT IN (200, 404, 429)",
        "retries": "attempt > 1",
        "gave_up": f"status NOT IN (200, 404) AND attempt >= {MAX_ATTEMPTS}",
    }
    health_df = (
        responses_df.drop("lookup_key", "payload")
        .dropDuplicates(["response_id"])
        .withColumn("status", F.expr("coalesce(http_status, 0)"))
        .groupBy("endpoint", utc_day("fetched_at").alias("fetched_day"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )
    return upsert_streaming_aggregate(
        health_df, store, "lookup_health", ["endpoint", "fetched_day"]
    )
