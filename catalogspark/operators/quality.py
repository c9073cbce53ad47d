"""Data quality checks and summaries for validating tables before publication."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import case_when, percent
from catalogspark.functions.cas import has_cas
from catalogspark.functions.text import is_not_blank
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.star import STAR_SCHEMA

# Catalogue acceptance checks: name -> (metric SQL, pass condition, whether a failure is blocking).
ACCEPTANCE_CHECKS = {
    "row_count": ("count(*)", ">= 50", True),
    "duplicate_names": ("count(inci_name) - count(DISTINCT inci_name)", "= 0", True),
    "null_names": ("count(*) - count(inci_name)", "= 0", True),
    "cas_pct": ("100D * count(cas_no) / greatest(count(*), 1)", "> 70", False),
    "function_pct": (
        "100D * count(function_list) / greatest(count(*), 1)",
        "> 80",
        False,
    ),
}
ACCEPTANCE_COLUMNS = ("inci_name", "cas_no", "function_list")


def _format_violations(
    df: DataFrame, table_name: str, id_col: str, rule: str, columns: Sequence[str]
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).alias("row_id"),
        F.lit(rule).alias("rule"),
        F.lit(",".join(columns)).alias("column_names"),
    )


def _check_foreign_keys(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for name, df in tables.items():
        id_col = df.columns[0]
        for foreign_key, parent in STAR_SCHEMA[name].parents.items():
            child_rows = df.dropna(subset=foreign_key)
            parent_keys = tables[parent].select(foreign_key)
            orphans = lookup_join(child_rows, parent_keys, foreign_key, id_col, "anti")
            yield _format_violations(
                orphans, name, id_col, "foreign_key", [foreign_key]
            )


def _check_not_null_and_unique(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for name, df in tables.items():
        id_col = df.columns[0]
        for column in STAR_SCHEMA[name].not_null:
            yield _format_violations(
                df.filter(F.isnull(column)), name, id_col, "not_null", [column]
            )
        if key_cols := list(STAR_SCHEMA[name].unique):
            non_null_keys = df.select(id_col, *key_cols).dropna(subset=key_cols)
            id_ranges = non_null_keys.groupBy(key_cols).agg(
                F.min(id_col).alias("first"), F.max(id_col).alias("last")
            )
            duplicates = lookup_join(
                non_null_keys,
                id_ranges.filter("first < last"),
                key_cols,
                id_col,
                "inner",
            )
            yield _format_violations(
                duplicates.filter(f"{id_col} > first"), name, id_col, "unique", key_cols
            )


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find star schema rows whose foreign key references a missing parent row."""
    return union_by_name(_check_foreign_keys(tables))


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per not-null, unique or foreign key violation in the star schema tables."""
    return union_by_name(
        [*_check_not_null_and_unique(tables), *_check_foreign_keys(tables)]
    )


def summarize_tables(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return each table's `row_count` and `violation_count`, given `find_violations` output."""
    row_counts = union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    violation_counts = violations.groupBy("table_name").agg(
        F.count("*").alias("violation_count")
    )
    return row_counts.join(violation_counts, "table_name", "left").fillna(0)


def summarize_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a one-row summary of foreign key violations, duplicate names and CAS number coverage."""
    name_counts = (
        tables["ingredients"]
        .groupBy("inci_name")
        .agg(F.count("*").alias("rows"), F.expr("count_if(cas_no <> '') AS numbered"))
    )
    total, cas_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("rows", "numbered")
    )
    return union_by_name([name_counts, find_orphan_rows(tables).select("rule")]).agg(
        F.count("rule").alias("fk_violations"),
        F.expr("count_if(inci_name IS NOT NULL AND rows > 1) AS duplicate_inci"),
        (total - cas_count).alias("ingredients_without_cas"),
        total.alias("ingredients_total"),
        percent(cas_count, total, 1).alias("cas_coverage_pct"),
    )


def run_acceptance_checks(ingredients: DataFrame) -> DataFrame:
    """Return each acceptance check's `observed` value and its `passed` and `blocking` flags."""
    if missing := [
        name for name in ACCEPTANCE_COLUMNS if name not in ingredients.columns
    ]:
        raise ValueError(f"The catalogue lacks the columns {', '.join(missing)}")
    metric_exprs, stack_rows = [], []
    for name, (metric_sql, condition, blocking) in ACCEPTANCE_CHECKS.items():
        metric_exprs.append(f"double({metric_sql}) AS {name}")
        stack_rows.append(f"'{name}', {name}, {name} {condition}, {blocking}")
    return ingredients.selectExpr(*metric_exprs).selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_name, observed, passed, blocking)"
    )


def first_listing_error() -> Column:
    """Return a listing's first validation error, or null if it is valid."""
    return case_when(
        [
            (~is_not_blank("ingredient_name"), "no name"),
            (is_not_blank("cas") & ~has_cas("cas"), "unusable registry number"),
            (
                is_not_blank("price_raw") & ~F.col("price_raw").rlike("[0-9]"),
                "price without a number",
            ),
        ]
    )


def compute_error_rates(
    listings: DataFrame, group_cols: Sequence[Column], threshold: float
) -> DataFrame:
    """Compute the listing error rate per group, setting `tripped` where it exceeds `threshold`."""
    return (
        listings.groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count(first_listing_error()).alias("error_count"),
        )
        .selectExpr("*", "error_count / row_count AS error_rate")
        .withColumn("tripped", F.col("error_rate") > threshold)
    )
