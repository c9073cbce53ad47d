"""Shared SQL fragments for the DuckDB reference queries that accompany each job module.

The queries define the jobs' expected output. They favour readability over performance and share no
code with the jobs, so tests can compare two independent implementations. Input tables are read
through views of the same names.
"""

from __future__ import annotations

WHITESPACE = r"\t-\r\x{85}\p{Z}"


def trim(text: str, extra_chars: str = "") -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE}{extra_chars}]+|[{WHITESPACE}{extra_chars}]+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"(coalesce({trim(text)}, '') = '')"


def is_true(text: str) -> str:
    return f"coalesce(lower({trim(text)}) = 'true', false)"


def round_half_up(number: str, decimals: int) -> str:
    return f"round(({number})::DECIMAL(38, 9), {decimals})::VARCHAR::DOUBLE"


def percent(numerator: str, denominator: str, decimals: int) -> str:
    return f"coalesce({round_half_up(f'100.0 * ({numerator}) / nullif({denominator}, 0)', decimals)}, 0)"


def clean_name(name: str) -> str:
    text = f"lower({trim(f"coalesce({name}, '')")})"
    text = rf"regexp_replace({text}, '[\x{{ad}}\x{{2011}}-\x{{2014}}]', '-', 'g')"
    text = f"regexp_replace({text}, '[{WHITESPACE}]+', ' ', 'g')"
    text = rf"regexp_replace({text}, '[^\p{{L}}\p{{N}}_ ,.()/-]', '', 'g')"
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+')"
    capitalised = f"list_transform({tokens}, lambda run: upper(run[1]) || run[2:])"
    return f"coalesce(array_to_string({capitalised}, ''), '')"


def canonical_cas(raw_cas: str) -> str:
    digits = f"regexp_replace({raw_cas}, '[^0-9]', '', 'g')"
    hyphenated = f"{digits}[:-4] || '-' || {digits}[-3:-2] || '-' || {digits}[-1]"
    return f"CASE WHEN length({digits}) >= 5 THEN {hyphenated} ELSE '' END"


def split_entries(text: str) -> str:
    trimmed = f"list_transform(string_split(coalesce({text}, ''), ','), lambda it: {trim('it')})"
    return f"list_filter({trimmed}, lambda it: it <> '')"


def parse_roles(text: str) -> str:
    return f"list_distinct({split_entries(f'lower({text})')})"


def csv_fields(record: str, separator: str) -> str:
    pattern = f"""'("(?:[^"]|"")*"|[^' || {separator} || ']*)[' || {separator} || ']'"""
    unquoted = """if(it LIKE '"%"', replace(it[2:-2], '""', '"'), it)"""
    raw_fields = f"regexp_extract_all({record} || {separator}, {pattern}, 1)"
    return f"list_transform({raw_fields}, lambda it: {unquoted})"


SOURCE_RANK = (
    "coalesce(list_position(['COSING', 'PubChem', 'ECHA', 'supplier'], source), 5)"
)
NEWEST_FIRST = "listed_at DESC NULLS LAST, listing_id DESC"
