"""DuckDB reference queries for the data quality jobs."""

from catalogspark.plans.shared_sql import is_blank, canonical_cas, percent


def _violations_sql(
    table: str, id_column: str, required_columns: list[str], unique_key: str
) -> str:
    def select_violations(rule: str, columns: str, clause: str) -> str:
        return f"""SELECT '{table}' AS table_name, {id_column} AS row_id, '{rule}' AS rule,
                          '{columns}' AS column_names FROM {table} {clause}"""

    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    duplicate_clause = f"WHERE {all_not_null} QUALIFY {id_column} > min({id_column}) OVER (PARTITION BY {unique_key})"
    orphan_clause = """ANTI JOIN ingredients parent USING (ingredient_id)
                 WHERE ingredient_id IS NOT NULL"""
    return " UNION ALL ".join(
        [
            *(
                select_violations("not_null", name, f"WHERE {name} IS NULL")
                for name in required_columns
            ),
            select_violations("unique", unique_key, duplicate_clause),
            select_violations("foreign_key", "ingredient_id", orphan_clause),
        ]
    )


VIOLATIONS = f"""
{_violations_sql("ingredients", "ingredient_id", ["inci_name"], "inci_name")} UNION ALL
{_violations_sql("functional_roles", "role_id", ["ingredient_id", "role"], "ingredient_id,role")} UNION ALL
{_violations_sql("molecular_descriptors", "descriptor_id", ["ingredient_id"], "ingredient_id")}"""

INTEGRITY = f"""
SELECT (SELECT count(*) FROM ({VIOLATIONS}) WHERE rule = 'foreign_key') AS fk_violations,
       (SELECT count(inci_name)
        FROM (SELECT inci_name FROM ingredients GROUP BY ALL HAVING count(*) > 1))
       AS duplicate_inci,
       count(*) - count(nullif(cas_no, '')) AS ingredients_without_cas,
       count(*) AS ingredients_total,
       {percent("count(nullif(cas_no, ''))", "count(*)", 1)} AS cas_coverage_pct
FROM ingredients"""

ACCEPTANCE_CHECKS = """
WITH m AS (
    SELECT count(*) AS n, count(inci_name) - count(DISTINCT inci_name) AS repeats,
           n - count(inci_name) AS nameless, 100 * count(cas_no) / greatest(n, 1) AS numbered,
           100 * count(function_list) / greatest(n, 1) AS with_roles
    FROM ingredients)
SELECT 'row_count' AS check_name, n::DOUBLE AS observed, n >= 50 AS passed, true AS blocking FROM m
UNION ALL SELECT 'duplicate_names', repeats, repeats = 0, true FROM m
UNION ALL SELECT 'null_names', nameless, nameless = 0, true FROM m
UNION ALL SELECT 'cas_pct', numbered, numbered > 70, false FROM m
UNION ALL SELECT 'function_pct', with_roles, with_roles > 80, false FROM m"""

ERROR_RATE = f"""
count(*) AS row_count,
count(*) FILTER ({is_blank("ingredient_name")}
    OR NOT {is_blank("cas")} AND {canonical_cas("cas")} = ''
    OR NOT {is_blank("price_raw")} AND NOT regexp_matches(price_raw, '[0-9]')) AS error_count,
error_count / row_count AS error_rate, 10 * error_count > row_count AS tripped"""

FEED_ERROR_RATES = f"""
SELECT coalesce(source, '') AS source, coalesce(supplier, '') AS supplier, {ERROR_RATE}
FROM listings GROUP BY 1, 2"""
