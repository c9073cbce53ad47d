"""Jobs that ingest a release of the official inventory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import inventory
from catalogspark.plans.stored import load_exported_catalogue
from catalogspark.session import materialize, materialize_measured, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.inventory import (
    INVENTORY_COLUMNS,
    parse_inventory,
    read_inventory_folder,
)
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table

CLEAN_INVENTORY = "clean_inventory"


def load_parsed_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Parse the raw files at `inventory_path` if set, otherwise the `inventory_lines` table."""
    if settings.inventory_path:
        return parse_inventory(read_inventory_folder(spark, settings.inventory_path))
    return parse_inventory(read_table(spark, data_dir, "inventory_lines", spread=True))


def _quarantine_invalid_lines(lines: DataFrame, store: Store) -> None:
    headerless_files = lines.filter("kind = 'headerless'").groupBy("file_name").count()
    malformed_records = lines.filter("kind = 'long'").select(
        "line_id", "file_name", "line_text"
    )
    run_concurrently(
        store.spark,
        lambda: store.quarantine(
            "inventory_files_without_header", headerless_files, logging.ERROR
        ),
        lambda: store.quarantine("long_inventory_records", malformed_records),
    )


def save_clean_inventory(parsed_lines: DataFrame, store: Store) -> DataFrame:
    """Clean a parsed release and save it as CSV. Fails if there are files but none has a header."""
    lines, counts = materialize_measured(
        parsed_lines,
        lines=F.count("*"),
        headers=F.expr("count_if(kind = 'header')"),
        long_records=F.expr("count_if(kind = 'long')"),
        records=F.expr("count_if(kind = 'record')"),
        named_records=F.count_if(inventory.has_name()),
    )
    if counts["lines"] and not counts["headers"]:
        _quarantine_invalid_lines(lines, store)
        raise ValueError("No inventory file has a header with an 'INCI name' column")
    metrics = {
        "long_records": F.lit(counts["long_records"]),
        "nameless_records": F.lit(counts["records"] - counts["named_records"]),
        "repeated_records": counts["named_records"] - F.count("*"),
        "kept_records": F.count("*"),
    }
    saved_inventory, _ = run_concurrently(
        store.spark,
        lambda: store.publish(
            CLEAN_INVENTORY, inventory.clean_inventory(lines), "csv", **metrics
        ),
        lambda: _quarantine_invalid_lines(lines, store),
    )
    return saved_inventory


def inventory_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the raw inventory files into records without cleaning their values.

    Files without a header and records with too many fields are quarantined.
    """
    lines = materialize(load_parsed_lines(spark, data_dir, settings))
    _quarantine_invalid_lines(lines, Store(spark, settings.out_dir))
    return lines.filter("kind = 'record'").select("line_id", *INVENTORY_COLUMNS)


def inventory_etl(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the inventory, deduplicate it by INCI name, and save it as CSV.

    Values are trimmed, placeholders become null, and the entire first record for each name is kept.
    """
    parsed_lines = load_parsed_lines(spark, data_dir, settings)
    return save_clean_inventory(parsed_lines, Store(spark, settings.out_dir))


def inventory_load_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each inventory file's lines by load outcome so that none are dropped silently.

    Returns one row per file. Each non-header line is counted under exactly one outcome.
    """
    return inventory.count_line_outcomes(load_parsed_lines(spark, data_dir, settings))


def inventory_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert a new release into the saved catalogue, preserving enrichment that is still valid.

    Returns one row per name. `action` is 'inserted', 'updated', 'unchanged' or, for names missing
    from the release, 'retained'. Old and new values are saved to `catalogue_changes`.
    """
    store = Store(spark, settings.out_dir)
    catalogue_table = store.table("merged_catalogue")
    if catalogue_table.exists() and not settings.fresh:
        existing = catalogue_table.read()
    else:
        existing = inventory.deduplicate_saved_by_name(
            load_exported_catalogue(spark, data_dir, settings)
        )
    release = inventory.clean_inventory(load_parsed_lines(spark, data_dir, settings))
    merged = catalogue_table.replace(inventory.merge_release(existing, release))
    new_values = F.struct(*inventory.RELEASE_COLUMN_MAP).alias("new_values")
    changed_rows = merged.filter("action IN ('inserted', 'updated')")
    change_log = changed_rows.select("inci_name", "action", "old_values", new_values)
    store.publish("catalogue_changes", change_log)
    return merged.drop("old_values")
