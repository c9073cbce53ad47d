"""Parse delimited text with RFC 4180 quoting, where the separator and field count vary by row.

Spark's CSV reader requires one separator and one schema per read, and cannot distinguish a record
with an extra empty field from a valid one. These expressions take the separator from a column, so
all file layouts are parsed in one scan. A quote that doesn't enclose a whole field is literal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column

# Possessive quantifiers avoid recursion in the regex engine, so fields can be of any length.
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
FIELD_AND_SEPARATOR_PATTERN = rf"\G({QUOTED_FIELD_PATTERN}|[^SEP]*+)[SEP]"
FIELD_IN_TEXT_PATTERN = (
    rf"(?>{QUOTED_FIELD_PATTERN}(?=[SEP]|\r?\n|\z)|(?:[^SEP\r\n]++|\r(?!\n))*+)"
)
RECORD_PATTERN = (
    rf"(?!\r?\n|\z){FIELD_IN_TEXT_PATTERN}(?:[SEP]{FIELD_IN_TEXT_PATTERN})*+"
)
FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def _build_pattern(template: str, separator: ColumnOrName) -> Column:
    return F.replace(F.lit(template), F.lit("SEP"), separator)


def first_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return F.regexp_extract(text, FIRST_LINE_PATTERN, 1)


def split_data_records(text: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split text into records, skipping the header and empty lines and preserving quoted newlines."""
    body = F.regexp_replace(text, FIRST_LINE_PATTERN, "")
    return F.regexp_extract_all(body, _build_pattern(RECORD_PATTERN, separator), 0)


def split_raw_fields(record: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a record into fields without unquoting them."""
    terminated = F.concat(record, separator)
    quote_aware_split = F.regexp_extract_all(
        terminated, _build_pattern(FIELD_AND_SEPARATOR_PATTERN, separator), 1
    )
    simple_split = F.split(record, _build_pattern(r"\SEP", separator))
    return F.when(to_column(record).contains('"'), quote_aware_split).otherwise(
        simple_split
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    quote = F.lit('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.like('"%"'), F.replace(inner, F.lit('""'), quote)).otherwise(
        field
    )


def field_value_at(raw_fields: ColumnOrName, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if it is empty or missing."""
    field = F.get(raw_fields, position - 1)
    return F.when(~field.isin("", '""'), unquoted(field))


def parse_fields(record: ColumnOrName, separator: ColumnOrName) -> Column:
    """Parse a record into an array of unquoted field values."""
    return F.transform(split_raw_fields(record, separator), unquoted)
