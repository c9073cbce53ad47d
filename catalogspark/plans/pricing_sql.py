"""DuckDB reference queries for the pricing jobs."""

from catalogspark.plans.deduplication_sql import LISTING_LINKS
from catalogspark.plans.shared_sql import NEWEST_FIRST, canonical_cas, round_half_up
from catalogspark.plans.taxonomy_sql import CLASSIFIED_INGREDIENTS

_PRICE_PER_KG = """CASE unit_used WHEN 'kg' THEN net WHEN 'g' THEN net * 1000
    WHEN 'l' THEN net / litre WHEN 'ml' THEN net * 1000 / litre END"""


def with_prices(table: str) -> str:
    return rf"""
SELECT *, regexp_replace(price_raw, '[$€£¥]', '', 'g') AS bare,
       coalesce(
           translate(nullif(regexp_extract(bare, '\d{{1,3}}(\.\d{{3}})+,\d{{1,2}}'), ''),
                     ',.', '.'),
           replace(nullif(regexp_extract(bare, '\d{{1,3}}(,\d{{3}})+\.\d{{1,2}}'), ''), ',', ''),
           replace(nullif(regexp_extract(bare, '\d+[.,]\d+'), ''), ',', '.'),
           nullif(regexp_extract(bare, '\d+'), ''))::DOUBLE AS amount,
       CASE WHEN regexp_matches(price_raw, '(?i)\$|usd') THEN 'USD'
            WHEN regexp_matches(price_raw, '(?i)£|gbp') THEN 'GBP'
            WHEN price_raw ILIKE '%chf%' THEN 'CHF' ELSE 'EUR' END AS detected_currency,
       CASE WHEN regexp_matches(price_raw, '(?i)(/|per )l') THEN 'l'
            WHEN regexp_matches(price_raw, '(?i)(/|per )g') THEN 'g'
            WHEN regexp_matches(price_raw, '(?i)(/|per )ml') THEN 'ml' ELSE 'kg' END
           AS detected_unit,
       coalesce(nullif(currency, ''), detected_currency) AS currency_used,
       coalesce(nullif(lower(unit), ''), detected_unit) AS unit_used,
       amount * CASE currency_used WHEN 'USD' THEN 0.922 WHEN 'GBP' THEN 1.168
                                   WHEN 'CHF' THEN 1.013 ELSE 1 END
              / CASE WHEN price_includes_vat IS NOT TRUE OR country = 'US' THEN 1
                     WHEN country = 'DE' THEN 1.19 ELSE 1.2 END AS net,
       if(density > 0 AND isfinite(density), density, NULL) AS litre,
       {round_half_up(_PRICE_PER_KG, 4)} AS price_eur_per_kg
FROM {table}"""


PRICED_LISTINGS = with_prices("listings")

PARSED_PRICES = f"""
SELECT listing_id, amount, detected_currency, detected_unit
FROM ({PRICED_LISTINGS}) WHERE price_raw IS NOT NULL"""

NORMALIZED_PRICES = f"""
SELECT listing_id, currency_used, unit_used, price_eur_per_kg FROM ({PRICED_LISTINGS})"""

CONVERSION_REPORT = f"""
SELECT supplier, count(*) AS total, count(price_eur_per_kg) AS converted,
       total - count(amount) AS no_amount,
       count(amount) FILTER (unit_used NOT IN ('kg', 'g', 'l', 'ml')) AS unknown_unit,
       total - converted - no_amount - unknown_unit AS no_density,
       count(price_eur_per_kg) FILTER (currency_used NOT IN ('EUR', 'USD', 'GBP', 'CHF'))
           AS unknown_currency,
       100 * converted / total AS converted_pct
FROM ({PRICED_LISTINGS}) WHERE supplier IS NOT NULL GROUP BY supplier"""

QUOTES = f"""
SELECT *, {canonical_cas("cas")} AS canonical_cas FROM ({PRICED_LISTINGS})
WHERE supplier IS NOT NULL AND canonical_cas <> '' AND price_eur_per_kg > 0"""

CURRENT_QUOTES = f"""
SELECT *, count(*) OVER (PARTITION BY supplier, canonical_cas) AS quote_count FROM ({QUOTES})
QUALIFY row_number() OVER (PARTITION BY supplier, canonical_cas ORDER BY {NEWEST_FIRST}) = 1"""

CHEAPEST_OFFERS = f"""
SELECT canonical_cas,
       (row_number() OVER (PARTITION BY canonical_cas ORDER BY price_eur_per_kg, listing_id))::INT
           AS rank,
       supplier, listing_id, min_order, price_eur_per_kg
FROM ({CURRENT_QUOTES}) WHERE in_stock IS DISTINCT FROM 0 QUALIFY rank <= 3"""

PRICE_RANGES = f"""
SELECT canonical_cas, count(*) AS quote_count, count(DISTINCT supplier) AS supplier_count,
       min(price_eur_per_kg) AS min_price, median(price_eur_per_kg) AS median_price,
       avg(price_eur_per_kg) AS mean_price, max(price_eur_per_kg) AS max_price
FROM ({QUOTES}) GROUP BY canonical_cas"""

OUTLIER_QUOTES = f"""
SELECT listing_id, canonical_cas, supplier, price_eur_per_kg, median_price,
       if(price_eur_per_kg > median_price, 'high', 'low') AS direction
FROM ({QUOTES}) JOIN ({PRICE_RANGES}) USING (canonical_cas)
WHERE quote_count >= 5 AND greatest(price_eur_per_kg, median_price)::DECIMAL(30, 5)
                           > 10 * least(price_eur_per_kg, median_price)::DECIMAL(30, 5)"""

PRICE_INDICES = f"""
SELECT supplier, count(*) AS substance_count, geomean(price_eur_per_kg / market) AS price_index
FROM (SELECT *, median(price_eur_per_kg) OVER (PARTITION BY canonical_cas) AS market
      FROM ({CURRENT_QUOTES}) QUALIFY count(*) OVER (PARTITION BY canonical_cas) > 1)
GROUP BY supplier"""

LINKED_PRICES = f"""
SELECT listing_id, ingredient_id, supplier, price_eur_per_kg, currency_used AS currency_src
FROM ({PRICED_LISTINGS}) JOIN ({LISTING_LINKS}) USING (listing_id)
WHERE ingredient_id IS NOT NULL AND price_eur_per_kg IS NOT NULL"""

SUPPLY_BY_CATEGORY = f"""
WITH offered AS (
    SELECT ingredient_id, min(price_eur_per_kg) AS best, list(DISTINCT supplier) AS suppliers
    FROM ({LINKED_PRICES}) WHERE supplier IS NOT NULL AND price_eur_per_kg > 0 GROUP BY ALL)
SELECT main_category, matter_type, count(*) AS ingredient_count, count(best) AS offered_count,
       count(*) FILTER (len(suppliers) = 1) AS single_source_count,
       len(list_distinct(flatten(list(suppliers)))) AS supplier_count,
       median(best) AS median_best_price
FROM ({CLASSIFIED_INGREDIENTS}) LEFT JOIN offered USING (ingredient_id) GROUP BY ALL"""
