"""Price normalisation and market price statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions import prices
from catalogspark.functions.text import null_if_empty
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.harmonization import filter_with_canonical_cas
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import median_per_group, top_per_group
from catalogspark.session import materialize
from catalogspark.settings import Rates

PRICE_COLUMN = "price_eur_per_kg"


def normalize_prices(df: DataFrame, rates: Rates) -> DataFrame:
    """Add `amount`, `currency_used`, `unit_used` and the price in euros per kilogram before VAT.

    The currency and unit columns take precedence over values parsed from `price_raw`. The currency,
    unit, density, VAT flag and country columns are optional. A DataFrame without `price_raw` is
    returned unchanged.
    """
    input_columns = set(df.columns)
    if "price_raw" not in input_columns:
        return df

    def col_or_null(name: str, dtype: str = "string") -> Column:
        return F.col(name) if name in input_columns else F.lit(None).cast(dtype)

    currency = F.coalesce(
        null_if_empty(col_or_null("currency")), prices.detect_currency("price_raw")
    )
    unit = F.coalesce(
        F.lower(null_if_empty(col_or_null("unit"))), prices.detect_unit("price_raw")
    )
    parsed = df.withColumns(
        {
            "amount": prices.parse_amount("price_raw"),
            "currency_used": currency,
            "unit_used": unit,
        }
    )
    price = prices.eur_per_kg(
        "amount",
        "currency_used",
        "unit_used",
        col_or_null("density", "double"),
        col_or_null("price_includes_vat", "boolean"),
        col_or_null("country"),
        rates,
    )
    return with_pushdown_barrier(parsed, **{PRICE_COLUMN: price})


def build_conversion_report(listings: DataFrame, rates: Rates) -> DataFrame:
    """Count each supplier's converted prices and conversion failures by reason."""
    normalized = normalize_prices(listings.dropna(subset="supplier"), rates)
    has_amount = F.isnotnull("amount")
    is_converted = F.isnotnull(PRICE_COLUMN)
    is_known_unit = F.col("unit_used").isin(*prices.CONVERTIBLE_UNITS)
    is_known_currency = F.col("currency_used").isin(*rates.exchange)
    return (
        normalized.groupBy("supplier")
        .agg(
            F.count("*").alias("total"),
            F.count(PRICE_COLUMN).alias("converted"),
            F.count_if(~has_amount).alias("no_amount"),
            F.count_if(has_amount & ~is_known_unit).alias("unknown_unit"),
            F.count_if(has_amount & is_known_unit & ~is_converted).alias("no_density"),
            F.count_if(is_converted & ~is_known_currency).alias("unknown_currency"),
        )
        .selectExpr("*", "100D * converted / total AS converted_pct")
    )


def get_market_quotes(listings: DataFrame, rates: Rates) -> DataFrame:
    """Return listings that have a supplier, a CAS number and a positive normalised price."""
    offers = filter_with_canonical_cas(
        listings.filter("supplier IS NOT NULL AND price_raw IS NOT NULL")
    )
    return normalize_prices(offers, rates).filter(f"{PRICE_COLUMN} > 0")


def get_latest_listings(
    listings: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest listing in each group, with the group's row `count`.

    Undated listings sort as oldest and ties are broken by highest id, so the result does not
    depend on input order.
    """
    latest = F.max(F.struct("listed_at", "listing_id", *value_cols)).alias("newest")
    grouped = listings.groupBy(*group_cols).agg(latest, F.count("*").alias("count"))
    return grouped.select(*group_cols, "newest.*", "count")


def get_cheapest_offers(quotes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cheapest current quotes per substance, excluding out-of-stock suppliers."""
    value_cols = ["min_order", PRICE_COLUMN]
    latest = get_latest_listings(
        quotes, ["canonical_cas", "supplier"], [*value_cols, "in_stock"]
    )
    available = latest.filter("NOT in_stock <=> 0")
    ranked = top_per_group(
        available, ["canonical_cas"], [PRICE_COLUMN, "listing_id"], top_n
    )
    return ranked.select("canonical_cas", "rank", "supplier", "listing_id", *value_cols)


def compute_price_ranges(quotes: DataFrame) -> DataFrame:
    """Compute the minimum, median, mean and maximum price of each substance."""
    quotes = materialize(quotes.select("canonical_cas", "supplier", PRICE_COLUMN))
    ranges = quotes.groupBy("canonical_cas").agg(
        F.count("*").alias("quote_count"),
        F.count_distinct("supplier").alias("supplier_count"),
        F.min(PRICE_COLUMN).alias("min_price"),
        F.avg(PRICE_COLUMN).alias("mean_price"),
        F.max(PRICE_COLUMN).alias("max_price"),
    )
    medians = median_per_group(quotes, ["canonical_cas"], PRICE_COLUMN, "median_price")
    # Clamp the mean: floating-point error can push the mean of equal prices outside [min, max].
    return ranges.join(medians, "canonical_cas").selectExpr(
        "canonical_cas",
        "quote_count",
        "supplier_count",
        "min_price",
        "median_price",
        "least(greatest(mean_price, min_price), max_price) AS mean_price",
        "max_price",
    )


def _with_median_price(quotes: DataFrame, fewest: int) -> DataFrame:
    """Add each substance's `median_price`, keeping only substances with at least `fewest` quotes."""
    quotes = materialize(
        quotes.select("listing_id", "canonical_cas", "supplier", PRICE_COLUMN)
    )
    medians = median_per_group(
        quotes, ["canonical_cas"], PRICE_COLUMN, "median_price", fewest
    )
    return lookup_join(quotes, medians, "canonical_cas", "listing_id", "inner")


def find_outlier_quotes(
    quotes: DataFrame, factor: float = 10, fewest: int = 5
) -> DataFrame:
    """Return quotes more than `factor` times above or below their substance's median price."""
    # Prices have four decimals, so a difference below the tolerance is floating-point error.
    direction_sql = f"""CASE WHEN {PRICE_COLUMN} - median_price * {factor}D > 1e-6 THEN 'high'
                         WHEN median_price - {PRICE_COLUMN} * {factor}D > 1e-6 THEN 'low' END"""
    return (
        _with_median_price(quotes, fewest)
        .select("listing_id", "canonical_cas", "supplier", PRICE_COLUMN, "median_price")
        .withColumn("direction", F.expr(direction_sql))
        .dropna(subset="direction")
    )


def compute_price_indices(quotes: DataFrame) -> DataFrame:
    """Compute each supplier's geometric mean ratio of current to median price; 1 is market level."""
    latest = get_latest_listings(quotes, ["canonical_cas", "supplier"], [PRICE_COLUMN])
    return (
        _with_median_price(latest, fewest=2)
        .groupBy("supplier")
        .agg(
            F.count("*").alias("substance_count"),
            F.expr(f"exp(avg(ln({PRICE_COLUMN} / median_price))) AS price_index"),
        )
    )


def summarize_supply_by_group(
    ingredients: DataFrame, offers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Summarise ingredient availability, supplier count and median best price per group."""
    group_cols = list(group_cols)
    best_prices = offers.groupBy("ingredient_id", "supplier").agg(
        F.min(PRICE_COLUMN).alias("best")
    )
    ingredients = materialize(ingredients.select("ingredient_id", *group_cols))
    supplier_offers = lookup_join(
        materialize(best_prices), ingredients, "ingredient_id", "supplier", "inner"
    )
    ingredient_stats = materialize(
        supplier_offers.groupBy(*group_cols, "ingredient_id").agg(
            F.count("*").alias("sources"), F.min("best").alias("best")
        )
    )
    offered_counts = ingredient_stats.groupBy(group_cols).agg(
        F.count("*").alias("offered_count"),
        F.expr("count_if(sources = 1) AS single_source_count"),
    )
    supplier_counts = supplier_offers.groupBy(group_cols).agg(
        F.count_distinct("supplier").alias("supplier_count")
    )
    return (
        ingredients.groupBy(group_cols)
        .agg(F.count("*").alias("ingredient_count"))
        .join(offered_counts, group_cols, "left")
        .join(supplier_counts, group_cols, "left")
        .fillna(0)
        .join(
            median_per_group(ingredient_stats, group_cols, "best", "median_best_price"),
            group_cols,
            "left",
        )
    )
