"""DuckDB SQL reference queries for the export jobs."""

from catalogspark.plans.shared_sql import percent

_PROFILED = """source supplier ingredient_name cas ec function_list restriction smiles price_raw
    unit currency min_order density price_includes_vat country in_stock listed_at""".split()

_MISSING = " UNION ALL ".join(
    f"SELECT 'missing_pct', '{name}', {percent(f'count(*) - count({name})', 'count(*)', 2)} FROM t"
    for name in _PROFILED
)

EXPORTED_CATALOGUE = """
SELECT ingredient_id, nullif(COLUMNS(* EXCLUDE (ingredient_id)), '') FROM ingredients"""

LISTINGS_PROFILE = f"""
WITH t AS (
    SELECT * EXCLUDE (listing_id) REPLACE (nullif(density, 'NaN') AS density) FROM listings)
SELECT 'n_rows' AS metric, '' AS subject, count(*)::DOUBLE AS metric_value FROM t
UNION ALL SELECT 'n_cols', '', {len(_PROFILED)}
UNION ALL SELECT 'duplicated_rows', '', (SELECT count(*) FROM t) - count(*)
          FROM (SELECT DISTINCT * EXCLUDE (listing_id) FROM listings)
UNION ALL SELECT 'source_rows', source, count(*) FROM t WHERE source IS NOT NULL GROUP BY source
UNION ALL {_MISSING}"""
