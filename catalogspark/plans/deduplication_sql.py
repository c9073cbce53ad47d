"""DuckDB reference queries for the exact merge and listing link jobs."""

from catalogspark.plans.harmonization_sql import KEYED_LISTINGS
from catalogspark.plans.shared_sql import canonical_cas, clean_name

_MERGE_COLUMNS = """source supplier ingredient_name cas ec function_list restriction smiles price_raw
    unit currency min_order density price_includes_vat country in_stock listed_at""".split()

_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _MERGE_COLUMNS)
_COALESCED_COLUMNS = ", ".join(
    f"""coalesce(first({name} ORDER BY gaps, listing_id),
                 any_value({name} ORDER BY listing_id)) AS {name}"""
    for name in _MERGE_COLUMNS
)

MERGED_LISTINGS = f"""
SELECT canonical_cas, first(listing_id ORDER BY gaps, listing_id) AS listing_id,
       count(*) AS merged_rows, {_COALESCED_COLUMNS}
FROM (SELECT *, {_NULL_COUNT} AS gaps
      FROM (SELECT * REPLACE (nullif(density, 'NaN') AS density) FROM ({KEYED_LISTINGS})))
WHERE canonical_cas <> '' GROUP BY canonical_cas"""

LISTING_LINKS = f"""
WITH keyed AS (
    SELECT ingredient_id, {canonical_cas("cas_no")} AS canonical_cas,
           {clean_name("inci_name")} AS clean_name
    FROM ingredients),
numbers AS (
    SELECT canonical_cas, min(ingredient_id) AS by_number FROM keyed
    WHERE canonical_cas <> '' GROUP BY ALL),
names AS (
    SELECT clean_name, min(ingredient_id) AS by_name FROM keyed
    WHERE trim(clean_name) <> '' GROUP BY ALL)
SELECT listing_id, coalesce(by_number, by_name) AS ingredient_id,
       CASE WHEN by_number IS NOT NULL THEN 'cas' WHEN by_name IS NOT NULL THEN 'name'
            ELSE 'none' END AS matched_by
FROM ({KEYED_LISTINGS})
LEFT JOIN numbers USING (canonical_cas) LEFT JOIN names USING (clean_name)"""
