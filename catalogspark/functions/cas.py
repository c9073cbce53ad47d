"""Normalization and validation of CAS registry numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column
from catalogspark.functions.text import empty_if_null

MIN_DIGITS = 5
MAX_DIGITS = 10
HYPHENATED_CAS_PATTERN = r"\A[0-9]{2,}+-[0-9]{2}-[0-9]\z"


def cas_key(raw: ColumnOrName) -> Column:
    """Format a field's digits as a CAS number such as '56-81-5'; null if there are too few."""
    text = to_column(raw)
    digits = F.regexp_replace(text, "[^0-9]+", "")
    hyphenated = F.regexp_replace(digits, "^(.+)(..)(.)$", "$1-$2-$3")
    return F.when(text.rlike(HYPHENATED_CAS_PATTERN), text).when(
        has_cas(text), hyphenated
    )


def canonical_cas(raw: ColumnOrName) -> Column:
    """Return `cas_key` in the catalogue's display format, with an empty string instead of null."""
    return empty_if_null(cas_key(raw))


def has_cas(raw: ColumnOrName) -> Column:
    """Check whether `canonical_cas` would find a number. Cheaper as a filter, and never null."""
    return empty_if_null(raw).rlike(f"^(?:[^0-9]*+[0-9]){{{MIN_DIGITS}}}")


def split_cas(raw: ColumnOrName) -> Column:
    """Split a multi-valued field into canonical CAS numbers, preserving their order."""
    return F.array_remove(F.transform(F.split(raw, "[/,;]"), canonical_cas), "")


def is_valid_cas(number: ColumnOrName) -> Column:
    """Check that a canonical CAS number has at most `MAX_DIGITS` digits and a valid check digit."""
    reversed_digits = F.reverse(F.replace(number, F.lit("-")))
    padded = F.rpad(reversed_digits, MAX_DIGITS, "0")

    def digit_at(index: Column) -> Column:
        return F.substring(padded, index + 1, 1).cast("int")

    indices = F.sequence(F.lit(1), F.lit(MAX_DIGITS - 1))
    weighted_sum = F.aggregate(
        indices, F.lit(0), lambda acc, index: acc + index * digit_at(index)
    )
    return (F.length(reversed_digits) <= MAX_DIGITS) & (
        weighted_sum % 10 == digit_at(F.lit(0))
    )


def first_valid_cas(raw: ColumnOrName) -> Column:
    """Return the first CAS number in a field with a valid check digit, or null if there is none."""
    return F.get(F.filter(split_cas(raw), is_valid_cas), 0)
