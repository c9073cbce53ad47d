"""DuckDB SQL for the expected output of the ingestion streams after all input is processed."""

from catalogspark.plans.deduplication_sql import MERGED_LISTINGS
from catalogspark.plans.enrichment_sql import COMPOUNDS
from catalogspark.plans.harmonization_sql import HARMONIZED_NAMES, KEYED_LISTINGS
from catalogspark.plans.pricing_sql import CURRENT_QUOTES, with_prices
from catalogspark.plans.shared_sql import canonical_cas, clean_name
from catalogspark.plans.suppliers_sql import CSV_ROWS

_PRICED_ROWS = with_prices(f"""(
    SELECT *, NULL::DOUBLE AS density, false AS price_includes_vat, '' AS country
    FROM ({CSV_ROWS}))""")

ARRIVED_OFFERS = f"""
SELECT file_id, row_no, supplier, {clean_name("ingredient_name")} AS clean_name,
       {canonical_cas("cas")} AS canonical_cas, price_eur_per_kg
FROM ({_PRICED_ROWS})"""

ENRICHED_LISTINGS = f"""
SELECT listing_id, canonical_cas,
       if(canonical_cas = '', 'no_cas', coalesce(c.outcome, 'not_asked')) AS outcome, cid,
       if(c.outcome = 'found', c.smiles, l.smiles) AS smiles, formula
FROM ({KEYED_LISTINGS}) l LEFT JOIN ({COMPOUNDS}) c ON nullif(canonical_cas, '') = c.cas"""

CURRENT_OFFERS = f"""
SELECT supplier, canonical_cas, listing_id, listed_at, price_eur_per_kg, in_stock, quote_count
FROM ({CURRENT_QUOTES})"""

MERGED_CATALOGUE = f"""
SELECT canonical_cas, canonical_name, listing_id, merged_rows, source, ec, function_list,
       restriction, smiles
FROM ({MERGED_LISTINGS}) JOIN ({HARMONIZED_NAMES}) USING (canonical_cas, listing_id)"""
