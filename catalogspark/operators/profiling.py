"""Single-pass table profiling: size, sources, duplicates and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.columns import replace_nans_with_null

# Equality-preserving string casts for the types included in the row hash. Adding zero normalises
# -0.0 to 0.0, and timestamps use epoch microseconds because local times can be ambiguous.
LOSSLESS_STRING_CASTS = {
    **dict.fromkeys(["string", "boolean", "int", "bigint"], "string(`{}`)"),
    **dict.fromkeys(["float", "double"], "string(`{}` + 0D)"),
    "timestamp": "string(unix_micros(`{}`))",
}


def count_by_source(df: DataFrame, find_duplicates: bool) -> DataFrame:
    """Count `rows`, `duplicated` rows and per-column `missing` values, by `source` if present.

    Duplicate detection shuffles a hash of each distinct row. The input is scanned once either way.
    """
    columns = df.columns
    dedup_keys = _deduplication_keys(df) if find_duplicates else {}
    source_sql = "source" if "source" in columns else "string(NULL)"
    null_checks = ", ".join(f"isnull(`{name}`)" for name in columns)
    projected = replace_nans_with_null(df.withColumns(dedup_keys)).selectExpr(
        f"{source_sql} AS source", f"array({null_checks}) AS gaps", *dedup_keys
    )
    if find_duplicates:
        weighted = projected.groupBy(projected.columns).agg(
            F.count("*").alias("_copies")
        )
    else:
        weighted = projected.withColumn("_copies", F.lit(1))
    null_counts = (
        f"sum(if(gaps[{i}], _copies, 0)) AS `{name}`" for i, name in enumerate(columns)
    )
    return weighted.groupBy("source").agg(
        F.sum("_copies").alias("rows"),
        F.expr("sum(_copies - 1) AS duplicated"),
        F.expr(f"struct({', '.join(null_counts)}) AS missing"),
    )


def _deduplication_keys(df: DataFrame) -> dict[str, Column]:
    """Build deduplication keys: a SHA-256 hash of the supported types, plus all other columns."""
    # Cast to binary to preserve bytes that are not valid UTF-8.
    hash_inputs = [
        F.expr(LOSSLESS_STRING_CASTS[dtype].format(name)).cast("binary")
        for name, dtype in df.dtypes
        if dtype in LOSSLESS_STRING_CASTS
    ]
    unhashed_cols = [
        name for name, dtype in df.dtypes if dtype not in LOSSLESS_STRING_CASTS
    ]
    digest = F.unhex(F.sha2(F.to_json(F.array(hash_inputs)), 256))
    return {
        "_digest": digest,
        **{f"_value_{i}": F.col(name) for i, name in enumerate(unhashed_cols)},
    }


def total_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Build table-level aggregates over `count_by_source` output. `missing_pct` is an array."""

    def percent_of_rows(count_sql: str, decimals: int) -> str:
        return f"coalesce(round(100D * sum({count_sql}) / sum(rows), {decimals}), 0)"

    missing_pct_sql = ", ".join(
        percent_of_rows(f"missing.`{name}`", 2) for name in columns
    )
    aggregates = {
        "row_count": "coalesce(sum(rows), 0)",
        "column_count": str(len(columns)),
        "duplicated_rows": "coalesce(sum(duplicated), 0)",
        "missing_pct": f"array({missing_pct_sql})",
    }
    if "smiles" in columns:
        aggregates["smiles_count"] = "coalesce(sum(rows - missing.smiles), 0)"
        aggregates["smiles_pct"] = percent_of_rows("rows - missing.smiles", 1)
    return {name: F.expr(sql) for name, sql in aggregates.items()}


def unpivot_metrics(
    by_source: DataFrame, table_metrics: Mapping[str, str], missing_metric: str
) -> DataFrame:
    """Unpivot `count_by_source` output into rows of `metric`, `subject` and `metric_value`.

    `table_metrics` maps metric names to keys of `total_aggregates`. The result also includes each
    column's missing percentage, labelled `missing_metric`, and each source's row count.
    """
    columns = by_source.schema["missing"].dataType.names
    totals = by_source.agg(
        *(expr.alias(name) for name, expr in total_aggregates(columns).items())
    )
    stack_rows = [
        f"'{metric}', '', double({total_col})"
        for metric, total_col in table_metrics.items()
    ]
    stack_rows += [
        f"'{missing_metric}', '{name}', missing_pct[{i}]"
        for i, name in enumerate(columns)
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (metric, subject, metric_value)"
    source_metrics = by_source.dropna(subset="source").selectExpr(
        "'source_rows'", "source", "rows"
    )
    return totals.selectExpr(stack_sql).union(source_metrics)
