"""Jobs that build a priced catalogue from the inventory, compound lookups and supplier files."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators.consolidation import (
    consolidate,
    sort_catalogue,
    trace_lineage,
    unify,
)
from catalogspark.operators.deduplication import prepare_for_merging
from catalogspark.operators.inventory import clean_inventory
from catalogspark.operators.pricing import PRICE_COLUMN, normalize_prices
from catalogspark.operators.profiling import unpivot_metrics
from catalogspark.plans.enrichment import (
    enrich_incrementally,
    clean_and_enrich,
    load_known_compounds,
)
from catalogspark.plans.exports import Profile, profile_table
from catalogspark.plans.inventory import load_parsed_lines, save_clean_inventory
from catalogspark.plans.suppliers import (
    has_supplier_folder,
    ingest_folder,
    load_supplier_rows,
)
from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store

log = logging.getLogger(__name__)


def source_consolidate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the enriched inventory with all supplier rows, keeping the columns of both.

    Rows are not deduplicated. `origin_id` and `row_no` identify each row's source line or file.
    """
    inventory, compounds, offers = run_concurrently(
        spark,
        lambda: materialize(
            clean_inventory(load_parsed_lines(spark, data_dir, settings))
        ),
        lambda: materialize(load_known_compounds(spark, data_dir)),
        lambda: load_supplier_rows(spark, data_dir, settings),
    )
    enriched = enrich_incrementally(
        Store(spark, settings.out_dir), inventory, compounds, settings
    )
    return consolidate(enriched, offers)


def catalogue_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the harmonised, deduplicated and priced catalogue, and export it with its summary.

    Rows that share a CAS number are merged; rows without one are deduplicated by fuzzy name match.
    The clean inventory, enriched inventory and supplier rows are saved as intermediate outputs.
    """
    return _build_catalogue(Store(spark, settings.out_dir), data_dir, settings)[0]


def catalogue_build_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the catalogue and return its size, structure coverage, sources and missing values.

    Returns one row per `metric` and `subject`, so that runs with different sources are comparable.
    """
    _, profile = _build_catalogue(Store(spark, settings.out_dir), data_dir, settings)
    overall_metrics = {
        "rows": "row_count",
        "columns": "column_count",
        "smiles_count": "smiles_count",
        "smiles_pct": "smiles_pct",
    }
    return unpivot_metrics(profile.by_source, overall_metrics, "null_pct")


def catalogue_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the lineage from every inventory and supplier row to its final catalogue row.

    With a CAS number, a row's `fate` is 'base' if it is the most complete of its group, else
    'merged'. Without one it is 'kept', or 'dropped' in favour of a similarly named row.
    """
    store = Store(spark, settings.out_dir)
    prepared, _ = _load_source_rows(store, data_dir, settings)
    outcomes = ("base", "merged", "kept", "dropped")
    counts = {outcome: F.count_if(F.col("fate") == outcome) for outcome in outcomes}
    return store.publish(
        "catalogue_lineage", trace_lineage(prepared, settings.fuzzy_threshold), **counts
    )


def _load_inventory_rows(
    store: Store, data_dir: str, settings: Settings
) -> DataFrame | None:
    if not settings.use_inventory:
        return None
    if not settings.use_lookups:
        return save_clean_inventory(
            load_parsed_lines(store.spark, data_dir, settings), store
        )
    return clean_and_enrich(store, data_dir, settings)


def _load_offer_rows(
    store: Store, data_dir: str, settings: Settings
) -> DataFrame | None:
    if settings.use_suppliers and has_supplier_folder(store.spark, data_dir, settings):
        return ingest_folder(store, data_dir, settings)
    log.info("No supplier folder in use, so there are no supplier rows and no prices")
    return None


def _load_source_rows(
    store: Store, data_dir: str, settings: Settings
) -> tuple[DataFrame, bool]:
    """Return the source rows prepared for merging, and whether a supplier folder was loaded."""
    inventory, offers = run_concurrently(
        store.spark,
        lambda: _load_inventory_rows(store, data_dir, settings),
        lambda: _load_offer_rows(store, data_dir, settings),
    )
    consolidated = consolidate(inventory, offers)
    prepared = prepare_for_merging(
        consolidated, settings.split_numbers, settings.empty_is_missing
    )
    return prepared, offers is not None


def _build_catalogue(
    store: Store, data_dir: str, settings: Settings
) -> tuple[DataFrame, Profile]:
    start_time = time.monotonic()
    prepared, has_offers = _load_source_rows(store, data_dir, settings)
    unified = unify(prepared, settings.fuzzy_threshold)
    if not has_offers:
        priced = unified.withColumn(PRICE_COLUMN, F.lit(None).cast("double"))
    else:
        priced = normalize_prices(unified, settings.rates).select(
            *unified.columns, PRICE_COLUMN
        )
    if settings.ordered_export:
        priced = materialize(priced)

    # CSV cannot distinguish nulls from empty strings, so downstream jobs read the Parquet table.
    catalogue = store.publish("catalogue", priced.drop("row_order"))
    exported = sort_catalogue(priced) if settings.ordered_export else catalogue
    _, profile = run_concurrently(
        store.spark,
        lambda: store.publish("catalogue_csv", exported.drop("row_order"), "csv"),
        lambda: profile_table(catalogue, store, "catalogue", find_duplicates=False),
    )
    elapsed_seconds = round(time.monotonic() - start_time, 2)
    store.report("catalogue", {"run_seconds": elapsed_seconds, **profile.summary})
    return catalogue, profile
