"""Deduplication, entity resolution and record linkage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.cas import has_cas
from catalogspark.operators import linking
from catalogspark.operators.deduplication import (
    deduplicate,
    merge_by_cas,
    prepare_for_merging,
    score_listings,
    deduplicate_by_name,
)
from catalogspark.operators.name_matching import find_similar_names
from catalogspark.operators.pricing import PRICE_COLUMN, normalize_prices
from catalogspark.plans.stored import current_catalogue
from catalogspark.session import run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread=True)


def dedup_exact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listings that share a CAS number into the most complete one.

    Nulls are filled with the group's first non-null value; empty strings are preserved. Listings
    without a CAS number are handled by `dedup_fuzzy`.
    """
    listings = _read_listings(spark, data_dir)
    merged = merge_by_cas(score_listings(listings), listings.columns)
    return merged.select(
        "canonical_cas", "listing_id", "merged_rows", *listings.columns[1:]
    )


def dedup_fuzzy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate listings without a CAS number by fuzzy name matching.

    If two names reach `fuzzy_threshold`, the more complete listing is kept, or the earlier on a
    tie. Values are not merged, because a similar name is weaker evidence than a CAS number.
    """
    scored = score_listings(_read_listings(spark, data_dir))
    deduplicated, input_count = run_concurrently(
        spark,
        lambda: deduplicate_by_name(
            scored, ["listing_id", "completeness"], settings.fuzzy_threshold
        ),
        read_table(spark, data_dir, "listings").filter(~has_cas("cas")).count,
    )
    return Store(spark, settings.out_dir).publish(
        "fuzzy_survivors",
        deduplicated.select("listing_id", "canonical_name", "completeness"),
        rows_before=F.lit(input_count),
        rows_after=F.count("*"),
    )


def dedup_hybrid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Harmonise listings, deduplicate by CAS number and name, normalize prices, and publish.

    Returns one row per CAS number and per retained listing without one. Prices are converted last,
    from the merged values.
    """
    listings = prepare_for_merging(
        _read_listings(spark, data_dir),
        settings.split_numbers,
        settings.empty_is_missing,
    )
    deduplicated = deduplicate(
        score_listings(listings), listings.columns, settings.fuzzy_threshold
    )
    identity_columns = ["listing_id", "canonical_cas", "canonical_name", "merged_rows"]
    detail_columns = [
        "source",
        "supplier",
        "ec",
        "function_list",
        "smiles",
        "price_raw",
        PRICE_COLUMN,
    ]
    input_count = F.lit(read_table(spark, data_dir, "listings").count())
    return Store(spark, settings.out_dir).publish(
        "deduplicated_listings",
        normalize_prices(deduplicated, settings.rates).select(
            *identity_columns, *detail_columns
        ),
        rows_before=input_count,
        rows_after_exact_pass=input_count - F.expr("coalesce(sum(merged_rows - 1), 0)"),
        rows_after_fuzzy_pass=F.count("*"),
    )


def similar_name_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all pairs of near-duplicate names among listings without a CAS number.

    Names are cleaned and lower-cased. The similarity ratio is asymmetric, so both directions are
    returned, and a pair matches if either reaches `fuzzy_threshold`.
    """
    names = linking.get_names_without_cas(read_table(spark, data_dir, "listings"))
    return find_similar_names(names, settings.fuzzy_threshold)


def name_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster names without a CAS number by transitive fuzzy matches, for review.

    Returns one row per name, with its cluster's first name and its name and listing counts.
    """
    names = linking.get_names_without_cas(read_table(spark, data_dir, "listings"))
    return linking.cluster_names(names, settings.fuzzy_threshold)


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings into substance entities through shared CAS numbers and names.

    Returns one row per listing. `entity_id` is the lowest listing id in the connected component.
    An `entity_numbers` value above one indicates an incorrect CAS number or an ambiguous name.
    """
    return linking.cluster_entities(_read_listings(spark, data_dir))


def listing_link(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link each listing to a catalogue ingredient by CAS number, falling back to name.

    Returns one row per listing; `matched_by` is 'cas', 'name' or 'none'. If several ingredients
    match, the lowest id is used.
    """
    ingredients = current_catalogue(spark, data_dir, settings)
    linked = linking.link_listings(_read_listings(spark, data_dir), ingredients)
    return linked.select("listing_id", "ingredient_id", "matched_by")


def listing_fuzzy_link(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest an ingredient by fuzzy name matching for each listing without an exact match.

    Only listings whose name similarity to an ingredient reaches `fuzzy_threshold` are returned.
    `candidates` counts those ingredients, so that ambiguous suggestions can be reviewed.
    """
    ingredients = current_catalogue(spark, data_dir, settings)
    return linking.suggest_links(
        _read_listings(spark, data_dir), ingredients, settings.fuzzy_threshold
    )
