"""Common helpers shared by the other column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    expr = F.when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up `key` in a small constant mapping, returning `default` if it is missing."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(map_col, to_column(key)), F.lit(default))


def array_positions(array: str, values: Sequence[str]) -> Column:
    """Return the first 1-based position of each value in an array column, or 0 if absent."""
    return F.array([F.array_position(array, value) for value in values]).cast(
        "array<int>"
    )


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return `part` as a percentage of `total`, rounded half up, or 0 when `total` is 0."""
    percentage = F.try_divide(to_column(part) * 100.0, total)
    return F.coalesce(F.round(percentage, decimals), F.lit(0.0))


def nan_to_null(number: ColumnOrName) -> Column:
    return F.when(~F.isnan(number), to_column(number))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), to_column(number))
