"""Streaming jobs that ingest new files and records into the catalogue.

Each run processes the available data and stops. A rerun with the same `out_dir` resumes from the
checkpoint, and an interrupted batch is neither lost nor duplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalogspark.functions.cas import canonical_cas, has_cas
from catalogspark.functions.text import clean_name
from catalogspark.operators.deduplication import merge_by_cas, score_listings
from catalogspark.operators.enrichment import IS_RESOLVED, enrich_listings
from catalogspark.operators.pricing import (
    PRICE_COLUMN,
    get_latest_listings,
    get_market_quotes,
    normalize_prices,
)
from catalogspark.plans.enrichment import load_known_compounds
from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources import suppliers
from catalogspark.sources.store import Store
from catalogspark.streaming.runner import (
    read_table_stream,
    process_available_batches,
    create_file_stream_reader,
    upsert_streaming_aggregate,
    store_batch,
)

ENRICHED_SCHEMA = """
    listing_id bigint, canonical_cas string, outcome string, cid string, smiles string,
    formula string"""


def stream_drop_folder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse incoming supplier CSV files into normalised, priced rows and record skipped files.

    Each file is appended exactly once, regardless of its age or whether its name was seen before.
    Files in a raw folder are tracked by path, so a reused file name needs its own subfolder.
    """
    store = Store(spark, settings.out_dir)
    offers_table = store.table("arrived_offers")
    skipped_table = store.table("quarantine/skipped_arrivals")
    if settings.supplier_path:
        reader = create_file_stream_reader(
            spark, maxBytesPerTrigger=settings.batch_bytes
        )
        stream_df = suppliers.read_supplier_folder(
            spark, settings.supplier_path, reader
        )
        skipped_files_df = suppliers.list_skipped_files(spark, settings.supplier_path)
        store.quarantine("unseen_arrivals", skipped_files_df)
    else:
        stream_df = read_table_stream(store, data_dir, "catalogue_files", settings)
    if settings.detect_encodings:
        stream_df = suppliers.recode_to_utf8(stream_df)

    def parse_offers(files_df: DataFrame) -> DataFrame:
        records_df = suppliers.parse_csv_files(files_df).filter("row_no IS NOT NULL")
        return normalize_prices(records_df, settings.rates).select(
            "file_id",
            "row_no",
            "supplier",
            clean_name("ingredient_name").alias("clean_name"),
            canonical_cas("cas").alias("canonical_cas"),
            PRICE_COLUMN,
        )

    def append_batch(files_df: DataFrame, batch_id: int) -> None:
        added_df = store_batch(offers_table, parse_offers(files_df), batch_id)
        row_counts_df = suppliers.count_rows_per_file(
            files_df, added_df, readable=["csv"]
        )
        store_batch(skipped_table, row_counts_df.dropna(subset="problem"), batch_id)

    process_available_batches(stream_df, store, "arrived_offers", append_batch)
    return (
        offers_table.read()
        if offers_table.exists()
        else offers_table.read(parse_offers(stream_df).schema)
    )


def stream_enrich(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich incoming listings with known compound data and queue unresolved CAS numbers.

    Returns one row per listing. CAS numbers with no lookup or no response stay in `numbers_to_ask`
    until a run finds that the service has resolved them.
    """
    store = Store(spark, settings.out_dir)
    enriched_table = store.table("enriched_listings")
    lookup_queue = store.table("numbers_to_ask", key=["canonical_cas"])
    listings_df, compounds_df = run_concurrently(
        spark,
        lambda: read_table_stream(store, data_dir, "listings", settings),
        lambda: materialize(load_known_compounds(spark, data_dir)),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df = store_batch(
            enriched_table, enrich_listings(batch_df, compounds_df), batch_id
        )
        pending_df = added_df.filter("outcome IN ('not_asked', 'unanswered')")
        # Queueing a CAS number is idempotent, so the queue does not need to track batch IDs.
        store_batch(
            lookup_queue, pending_df.select("canonical_cas", "outcome").distinct(), None
        )

    keyed_df = listings_df.select(
        "listing_id", "smiles", canonical_cas("cas").alias("canonical_cas")
    )
    if lookup_queue.exists():
        resolved_df = compounds_df.filter(IS_RESOLVED).selectExpr(
            "cas AS canonical_cas"
        )
        lookup_queue.replace(
            lookup_queue.read().join(resolved_df, "canonical_cas", "anti")
        )
    process_available_batches(keyed_df, store, "enriched_listings", append_batch)
    return enriched_table.read(or_empty=ENRICHED_SCHEMA)


def stream_current_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each supplier's latest price per substance, handling out-of-order quotes.

    Returns one row per supplier and CAS number. The latest quote is determined by event time.
    """
    store = Store(spark, settings.out_dir)
    listings_df = read_table_stream(store, data_dir, "listings", settings)
    key_cols = ["supplier", "canonical_cas"]
    latest_df = get_latest_listings(
        get_market_quotes(listings_df, settings.rates),
        key_cols,
        [PRICE_COLUMN, "in_stock"],
    )
    offers_df = latest_df.selectExpr(
        *key_cols,
        "listing_id",
        "listed_at",
        PRICE_COLUMN,
        "in_stock",
        "count AS quote_count",
    )
    return upsert_streaming_aggregate(offers_df, store, "current_offers", key_cols)


def stream_catalogue_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the merged, harmonised record for each CAS number.

    Listings without a CAS number are written to `unnumbered_listings` for fuzzy deduplication.
    """
    store = Store(spark, settings.out_dir)
    listings_df = read_table_stream(store, data_dir, "listings", settings)
    detail_cols = ["source", "ec", "function_list", "restriction", "smiles"]
    merged_df = merge_by_cas(
        score_listings(listings_df), ["listing_id", *detail_cols]
    ).select(
        "canonical_cas", "canonical_name", "listing_id", "merged_rows", *detail_cols
    )
    no_cas_table_name = "unnumbered_listings"
    write_no_cas_batch = partial(store_batch, store.table(no_cas_table_name))
    catalogue_df, _ = run_concurrently(
        spark,
        lambda: upsert_streaming_aggregate(
            merged_df, store, "merged_listings", ["canonical_cas"]
        ),
        lambda: process_available_batches(
            listings_df.filter(~has_cas("cas")),
            store,
            no_cas_table_name,
            write_no_cas_batch,
        ),
    )
    return catalogue_df
