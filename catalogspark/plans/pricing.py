"""Jobs that normalize and compare supplier prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions import prices
from catalogspark.operators import pricing
from catalogspark.operators.classification import with_classes
from catalogspark.operators.linking import get_linked_listings
from catalogspark.operators.pricing import PRICE_COLUMN
from catalogspark.plans.stored import current_catalogue
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread=True)


def _load_quotes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return pricing.get_market_quotes(_read_listings(spark, data_dir), settings.rates)


def load_priced_listings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the listings whose price could be normalized."""
    listings_with_price = _read_listings(spark, data_dir).filter(
        "price_raw IS NOT NULL"
    )
    return pricing.normalize_prices(listings_with_price, settings.rates).dropna(
        subset=PRICE_COLUMN
    )


def load_ingredient_offers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the listings that have a positive price and are linked to an ingredient."""
    offers = load_priced_listings(spark, data_dir, settings).filter(
        f"{PRICE_COLUMN} > 0"
    )
    return get_linked_listings(offers, current_catalogue(spark, data_dir, settings))


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amount, currency and unit from free-text prices in French or English notation.

    Returns one row per listing with a price. The currency defaults to euros and the unit to kilograms.
    """
    return (
        _read_listings(spark, data_dir)
        .filter("price_raw IS NOT NULL")
        .select(
            "listing_id",
            prices.parse_amount("price_raw").alias("amount"),
            prices.detect_currency("price_raw").alias("detected_currency"),
            prices.detect_unit("price_raw").alias("detected_unit"),
        )
    )


def price_normalize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each listing's price to euros per kilogram, excluding VAT.

    This makes quotes comparable. The price is null if the amount is missing, the unit is unknown,
    or a volume has no density. Exchange and VAT rates come from the settings.
    """
    normalized = pricing.normalize_prices(
        _read_listings(spark, data_dir), settings.rates
    )
    return Store(spark, settings.out_dir).publish(
        "normalized_prices",
        normalized.select("listing_id", "currency_used", "unit_used", PRICE_COLUMN),
        total=F.count("*"),
        converted=F.count(PRICE_COLUMN),
    )


def price_conversion_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report successful price conversions and failure reasons per supplier.

    `unknown_currency` counts converted prices that had no exchange rate and were treated as euros.
    """
    return pricing.build_conversion_report(
        _read_listings(spark, data_dir), settings.rates
    )


def best_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three cheapest current suppliers of each substance.

    Only a supplier's latest quote is considered. If it is out of stock, the supplier is excluded.
    """
    return pricing.get_cheapest_offers(_load_quotes(spark, data_dir, settings))


def price_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the market price range of each substance across all its quotes.

    Returns one row per CAS number, with the minimum, exact median, mean and maximum price.
    """
    return pricing.compute_price_ranges(_load_quotes(spark, data_dir, settings))


def price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outlier quotes whose unit, currency or number format was probably parsed incorrectly.

    An outlier is more than 10x above or below the median of a substance with at least five quotes.
    """
    return pricing.find_outlier_quotes(_load_quotes(spark, data_dir, settings))


def supplier_price_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each supplier's price index relative to competitors offering the same substances.

    The index is the geometric mean of the ratios of its current prices to the median current prices,
    so 1 means market price. Substances with only one supplier are excluded.
    """
    return pricing.compute_price_indices(_load_quotes(spark, data_dir, settings))


def price_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate price quantiles per source currency and unit to reveal conversion errors.

    The 5th, 50th and 95th percentiles are actual prices, with a relative rank error of at most 0.1%.
    """
    quantiles = F.percentile_approx(PRICE_COLUMN, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        load_priced_listings(spark, data_dir, settings)
        .groupBy("currency_used", "unit_used")
        .agg(F.count("*").alias("price_count"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def category_supply_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize availability, supplier counts and prices by category and matter type.

    `single_source_count` counts ingredients with only one supplier, and `median_best_price` is the
    median of the per-ingredient minimum prices.
    """
    return pricing.summarize_supply_by_group(
        with_classes(current_catalogue(spark, data_dir, settings)),
        load_ingredient_offers(spark, data_dir, settings).filter(
            "supplier IS NOT NULL"
        ),
        ["main_category", "matter_type"],
    )
