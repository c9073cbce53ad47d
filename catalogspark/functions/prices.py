"""Parse free-text prices and convert them to euros per kilogram."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import (
    ColumnOrName,
    to_column,
    finite_or_null,
    case_when,
    map_lookup,
)
from catalogspark.settings import Rates

# Number formats in priority order: French and English with thousands separators, then plain
# decimals, then integers. Currency symbols are removed before matching.
AMOUNT_PATTERNS = (
    r"\d{1,3}(?:\.\d{3})+,\d{1,2}",
    r"\d{1,3}(?:,\d{3})+\.\d{1,2}",
    r"\d+[.,]\d+",
    r"\d+",
)
CURRENCY_SYMBOLS = "$€£¥"

# Substrings that identify the currency and unit of a lowercased price, in priority order.
CURRENCY_MARKERS = {"$": "USD", "usd": "USD", "£": "GBP", "gbp": "GBP", "chf": "CHF"}
UNIT_MARKERS = {
    "/l": "l",
    "per l": "l",
    "/g": "g",
    "per g": "g",
    "/ml": "ml",
    "per ml": "ml",
}

CONVERTIBLE_UNITS = ("kg", "g", "l", "ml")

# Relative floating-point error that can push a rounding tie, such as 13.85 * 1.013, below the midpoint.
ROUNDING_ERROR = 2e-15


def parse_amount(price: ColumnOrName) -> Column:
    """Parse the amount from a price such as '1.234,56 €/kg' or '$1,234.56/kg'; null if there is none."""
    stripped = reduce(F.replace, map(F.lit, CURRENCY_SYMBOLS), to_column(price))
    prefix_pattern = "|".join(f".*?(?={pattern})" for pattern in AMOUNT_PATTERNS)
    number = F.regexp_extract(
        stripped, rf"(?s)\A(?:{prefix_pattern})({'|'.join(AMOUNT_PATTERNS)})", 1
    )
    ungrouped = F.regexp_replace(number, r"[.,](?=\d+[.,])", "")
    return F.replace(ungrouped, F.lit(","), F.lit(".")).try_cast("double")


def _match_first_marker(
    price: ColumnOrName, markers: dict[str, str], default: str
) -> Column:
    text = F.lower(price)
    cases = ((text.contains(marker), value) for marker, value in markers.items())
    return case_when(cases, default)


def detect_currency(price: ColumnOrName) -> Column:
    return _match_first_marker(price, CURRENCY_MARKERS, "EUR")


def detect_unit(price: ColumnOrName) -> Column:
    return _match_first_marker(price, UNIT_MARKERS, "kg")


def eur_per_kg(
    amount: ColumnOrName,
    currency: ColumnOrName,
    unit: ColumnOrName,
    density: ColumnOrName,
    includes_vat: ColumnOrName,
    country: ColumnOrName,
    rates: Rates,
) -> Column:
    """Convert a quoted amount to euros per kilogram excluding VAT, rounded half up to 4 decimals.

    Returns null for an unknown unit, or for a volume unit without a positive, finite density.
    """
    vat_rate = F.when(
        to_column(includes_vat), map_lookup(country, rates.vat, rates.other_vat)
    ).otherwise(0.0)
    net_eur = (
        to_column(amount) * map_lookup(currency, rates.exchange, 1.0) / (vat_rate + 1)
    )
    unit = to_column(unit)
    per_kg_or_litre = net_eur * F.when(unit.isin("g", "ml"), 1000).otherwise(1)
    kg_per_base_unit = F.when(unit.isin("kg", "g"), 1.0).when(
        unit.isin("l", "ml") & (to_column(density) > 0), finite_or_null(density)
    )
    return (
        F.rint(per_kg_or_litre / kg_per_base_unit * (10_000 * (1 + ROUNDING_ERROR)))
        / 10_000
    )
