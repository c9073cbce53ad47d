"""Jobs that export tables to CSV and profile them."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from catalogspark.operators import profiling
from catalogspark.session import observe, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table


class Profile(NamedTuple):
    """A table's per-source counts and the metrics for its JSON summary."""

    by_source: DataFrame
    summary: dict[str, Any]


def profile_table(
    df: DataFrame, store: Store, name: str, find_duplicates: bool
) -> Profile:
    """Profile a table. Per-source counts are saved as JSON records since there may be many sources."""
    source_counts = profiling.count_by_source(df, find_duplicates)
    observed_counts, observation = observe(
        source_counts, profiling.total_aggregates(df.columns)
    )
    by_source = store.publish(f"{name}_sources", observed_counts, "json")
    summary = {**observation.get, "column_names": df.columns}
    summary["missing_pct"] = dict(zip(df.columns, summary["missing_pct"]))
    return Profile(by_source, summary)


def export_csv(
    df: DataFrame, store: Store, name: str, has_unique_id: bool = False
) -> DataFrame:
    """Export a table to CSV with a JSON summary, verify the row count, and return the saved data.

    A unique ID rules out duplicate rows, so `has_unique_id` skips the shuffle needed to detect them.
    """
    table = store.table(name, "csv")
    actual_count, profile = run_concurrently(
        store.spark,
        lambda: table.replace(df).count(),
        lambda: profile_table(df, store, name, find_duplicates=not has_unique_id),
    )
    store.report(name, {"path": table.current_folders()[0], **profile.summary})
    if actual_count != (expected_count := profile.summary["row_count"]):
        raise OSError(
            f"Exported {expected_count} rows to {table.path} but read {actual_count}"
        )
    return table.read()


def catalogue_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the catalogue to CSV with a JSON summary and return the data read back from it.

    The round trip is lossless, except that CSV cannot distinguish empty strings from nulls.
    """
    ingredients = read_table(spark, data_dir, "ingredients")
    store = Store(spark, settings.out_dir)
    return export_csv(ingredients, store, "catalogue_export", has_unique_id=True)


def export_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the listings: shape, duplicate rows, rows per source and missing values.

    `listing_id` is excluded so that a row redelivered with a new ID counts as a duplicate.
    """
    store = Store(spark, settings.out_dir)
    listings = read_table(spark, data_dir, "listings").drop("listing_id")
    profile = profile_table(listings, store, "listings_summary", find_duplicates=True)
    store.report("listings_summary", profile.summary)
    table_metrics = {
        "n_rows": "row_count",
        "n_cols": "column_count",
        "duplicated_rows": "duplicated_rows",
    }
    return profiling.unpivot_metrics(profile.by_source, table_metrics, "missing_pct")
