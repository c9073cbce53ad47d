"""Jobs that standardize names and CAS numbers across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions.cas import canonical_cas, is_valid_cas, split_cas
from catalogspark.functions.text import clean_name, is_not_blank
from catalogspark.operators import harmonization
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's name to the catalogue's naming convention.

    Equivalent names then match regardless of case, whitespace, dashes and stray symbols.
    """
    listings = read_table(spark, data_dir, "listings", spread=True)
    return listings.select(
        "listing_id", clean_name("ingredient_name").alias("clean_name")
    )


def cas_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's CAS number to hyphenated form and flag whether it was repaired.

    `status` is 'as_given', 'repaired', 'invalid' or 'missing'. Only digits are used: the check digit
    is not validated, and multiple numbers in a field are concatenated. `cas_split_validate` handles
    both cases.
    """
    normalized = read_table(spark, data_dir, "listings").withColumns(
        {"canonical_cas": canonical_cas("cas"), "is_given": is_not_blank("cas")}
    )
    status_expr = """CASE WHEN NOT is_given THEN 'missing' WHEN canonical_cas = '' THEN 'invalid'
                     WHEN canonical_cas = cas THEN 'as_given' ELSE 'repaired' END AS status"""
    return normalized.selectExpr("listing_id", "canonical_cas", status_expr)


def cas_split_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each CAS field, validate the check digits, and flag the first valid number.

    Returns one row per listing and `position`. Fields are split on slashes, commas and semicolons.
    """
    listings = read_table(spark, data_dir, "listings", spread=True)
    return (
        with_pushdown_barrier(listings, numbers=split_cas("cas"))
        .withColumn("verdicts", F.transform("numbers", is_valid_cas))
        .selectExpr("listing_id", "verdicts", "posexplode(numbers) AS (at, cas_number)")
        .selectExpr(
            "listing_id",
            "at + 1 AS position",
            "cas_number",
            "verdicts[at] AS valid",
            "array_position(verdicts, true) = at + 1 AS chosen",
        )
    )


def harmonize_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign listings that share a CAS number the name from their highest-priority source.

    Returns one row per listing, where `named_by` identifies the listing that supplied the name.
    Listings without a CAS number keep their own name.
    """
    listings = read_table(spark, data_dir, "listings", spread=True)
    harmonized = harmonization.harmonize(listings, "ingredient_name", "listing_id")
    return Store(spark, settings.out_dir).publish(
        "harmonized_names",
        harmonized.select("listing_id", "canonical_cas", "canonical_name", "named_by"),
        rows=F.count("*"),
        distinct_numbers=F.expr(
            "count_if(canonical_cas <> '' AND named_by = listing_id)"
        ),
    )


def cas_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing CAS numbers from listings with the same name and flag ambiguous matches.

    Returns one row per listing without a CAS number. The suggestion is the most frequent number for
    that name, and `support` counts the listings that use it.
    """
    return harmonization.suggest_cas_numbers(
        read_table(spark, data_dir, "listings", spread=True)
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values that would be lost by merging listings with the same CAS number.

    Returns one row per CAS number and conflicting field, with the most frequent value and its count.
    """
    listings = read_table(spark, data_dir, "listings")
    return harmonization.find_conflicts(
        listings, ["ec", "function_list", "restriction", "smiles"]
    )
