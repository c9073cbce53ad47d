"""Clean and normalize names, role lists and flags."""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"

# In names, soft hyphens and typographic dashes become "-". Only spaces and allowed characters are kept.
DASHES = "­‑-—"
ALLOWED_NAME_CHARS = r"\p{L}\p{N}_,.()/\-"

# Fast path: most names are ASCII words separated by single spaces and only need case conversion.
# Java matches an enumerated character class faster than one made of ranges.
CLEAN_WORD_PATTERN = f"[{ascii_letters}{digits}_,.()/-]+"
CLEAN_NAME_PATTERN = rf"\A(?>{CLEAN_WORD_PATTERN})(?: {CLEAN_WORD_PATTERN})*+\z"


def trim(text: ColumnOrName, extra_chars: str = "") -> Column:
    """Strip Unicode whitespace and `extra_chars` from both ends."""
    return F.btrim(text, F.lit(WHITESPACE + extra_chars))


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    return null_if_empty(trim(text))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never null."""
    return trim(empty_if_null(text)) != ""


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values unchanged."""
    return F.when(is_not_blank(text), to_column(text))


def remove_whitespace(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def is_true(text: ColumnOrName) -> Column:
    """Parse a boolean flag stored as a string. Never null."""
    return F.lower(trim(empty_if_null(text))) == "true"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, collapsing consecutive whitespace into a single space."""
    return F.regexp_replace(F.lower(trim(text)), WHITESPACE_PATTERN, " ")


def _sanitize_name(name: Column) -> Column:
    hyphenated = F.regexp_replace(normalize_text(name), f"[{DASHES}]", "-")
    return F.regexp_replace(hyphenated, f"[^ {ALLOWED_NAME_CHARS}]", "")


def _to_title_case(sanitized_name: Column) -> Column:
    # initcap only capitalises after a space, so temporarily insert "~ " at the remaining word starts
    # ("~" never occurs in a sanitized name). Unlike iterating over words, this supports codegen.
    spaced = F.regexp_replace(sanitized_name, r"[^\p{L} ](?=\p{L})", "$0~ ")
    return F.replace(F.initcap(spaced), F.lit("~ "))


def clean_name(name: ColumnOrName) -> Column:
    """Normalize a name to the catalogue format: ' PEG–7 (oil)/c12h' becomes 'Peg-7 (Oil)/C12H'.

    Null becomes an empty string. Symbols are removed last, so the result may contain repeated,
    leading or trailing spaces.
    """
    text = empty_if_null(name)
    return _to_title_case(
        F.when(text.rlike(CLEAN_NAME_PATTERN), text).otherwise(_sanitize_name(text))
    )


def lower_name(name: ColumnOrName) -> Column:
    """Normalize a name for comparison. Equivalent to lowercasing `clean_name`, but much cheaper."""
    text = empty_if_null(name)
    return F.lower(
        F.when(text.rlike(CLEAN_NAME_PATTERN), text).otherwise(
            _to_title_case(_sanitize_name(text))
        )
    )


def has_name(name: ColumnOrName) -> Column:
    """Check whether `clean_name` would return a non-blank string. Never null."""
    return empty_if_null(name).rlike(f"[{ALLOWED_NAME_CHARS}{DASHES}]")


def name_key(name: ColumnOrName) -> Column:
    """Return `lower_name` as a join key, or null if it would be blank."""
    return F.when(has_name(name), lower_name(name))


def split_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list into trimmed, non-empty entries, keeping duplicates."""
    return F.array_remove(
        F.transform(F.split(empty_if_null(text), ","), lambda entry: trim(entry)), ""
    )


def parse_roles(function_list: ColumnOrName) -> Column:
    """Parse a comma-separated list into distinct lowercase roles. Null gives an empty array."""
    return F.array_distinct(split_comma_list(F.lower(function_list)))


def shingles(text: ColumnOrName, size: int = 3) -> Column:
    """Return the distinct substrings of `size` code points. Shorter text becomes a single shingle."""
    # The trailing dot consumes a whole code point; a zero-width match would split surrogate pairs.
    shingle_pattern = rf"(?s)(?=(.{{{size}}}|\A.+\z))."
    return F.array_distinct(F.regexp_extract_all(text, F.lit(shingle_pattern), 1))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase sequences of letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
