"""DataFrame column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import nan_to_null


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block pushdown of later filters and joins on them.

    The optimiser inlines an expression into every filter that it pushes down, including the null
    checks it adds for joins, so a chain of regular expressions would run several times per row.
    It does not look through a generator, and this one yields each row exactly once.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )


def replace_nans_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return (
        rows.withColumns({name: nan_to_null(name) for name in float_columns})
        if float_columns
        else rows
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
