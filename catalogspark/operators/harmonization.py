"""Harmonize records across sources to one CAS number and one name per substance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, map_lookup
from catalogspark.functions.cas import canonical_cas, has_cas
from catalogspark.functions.text import clean_name, name_key, trim_to_null
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.joins import lookup_join

# Sources from most to least trusted. Unlisted sources rank last.
SOURCE_PRIORITY = ("COSING", "PubChem", "ECHA", "supplier")


def source_priority_order(tiebreaker: ColumnOrName) -> Column:
    """Return a sort key that orders records by `source` priority, then by `tiebreaker`."""
    ranks = {source: rank for rank, source in enumerate(SOURCE_PRIORITY)}
    return F.struct(map_lookup("source", ranks, len(ranks)), tiebreaker)


def filter_with_canonical_cas(records: DataFrame) -> DataFrame:
    """Keep the records that have a CAS number and add `canonical_cas`."""
    return records.filter(has_cas("cas")).withColumn(
        "canonical_cas", canonical_cas("cas")
    )


def harmonize(records: DataFrame, name_column: str, id_column: str) -> DataFrame:
    """Add `canonical_cas`, and `canonical_name` from that CAS number's highest-priority record.

    `named_by` is that record's id. A record without a CAS number uses its own name and id.
    """
    preferred_record = F.min_by(
        F.struct(id_column, name_column), source_priority_order(id_column)
    ).alias("namer")
    canonical_names = (
        filter_with_canonical_cas(records)
        .groupBy("canonical_cas")
        .agg(preferred_record)
        .select(
            "canonical_cas", clean_name(f"namer.{name_column}"), f"namer.{id_column}"
        )
        .toDF("canonical_cas", "canonical_name", "named_by")
    )
    with_cas = records.withColumn("canonical_cas", canonical_cas("cas"))
    return lookup_join(
        with_cas, canonical_names, "canonical_cas", id_column
    ).withColumns(
        {
            "canonical_name": F.coalesce("canonical_name", clean_name(name_column)),
            "named_by": F.coalesce("named_by", id_column),
        }
    )


def compute_group_mode(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's most frequent non-null value as `top_value`. Ties go to the lowest.

    `top_rows` counts rows with that value, `filled_rows` non-null rows, `all_rows` all rows, and
    `value_count` distinct values.
    """
    counts = df.groupBy(*group_columns, value_column).agg(
        F.count("*").alias("rows"), F.count(value_column).alias("n")
    )
    return counts.groupBy(*group_columns).agg(
        F.count(value_column).alias("value_count"),
        F.sum("n").alias("filled_rows"),
        F.min_by(value_column, F.struct(F.negative("n"), value_column)).alias(
            "top_value"
        ),
        F.max("n").alias("top_rows"),
        F.sum("rows").alias("all_rows"),
    )


def suggest_cas_numbers(listings: DataFrame) -> DataFrame:
    """For each listing without a CAS number, suggest the most frequent one for the same name."""
    join_key = name_key("ingredient_name")
    with_cas = with_pushdown_barrier(
        filter_with_canonical_cas(listings), name=join_key
    ).dropna(subset="name")
    missing_cas = listings.filter(~has_cas("cas")).select(
        "listing_id", join_key.alias("name")
    )
    modes = compute_group_mode(with_cas, ["name"], "canonical_cas")
    status = "CASE candidate_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'unique' ELSE 'ambiguous' END"
    return lookup_join(missing_cas, modes, "name", "listing_id").selectExpr(
        "listing_id",
        "top_value AS suggested_cas",
        "coalesce(top_rows, 0) AS support",
        "coalesce(value_count, 0) AS candidate_count",
        f"{status} AS status",
    )


def find_conflicts(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find the fields whose values differ between records with the same CAS number."""
    values = (
        filter_with_canonical_cas(records)
        .unpivot("canonical_cas", list(fields), "field_name", "value")
        .dropna(subset="value")
        .withColumn("value", trim_to_null("value"))
    )
    modes = compute_group_mode(values, ["canonical_cas", "field_name"], "value")
    return modes.filter("value_count > 1").drop("all_rows")
