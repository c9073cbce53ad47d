"""DuckDB reference queries for the search jobs."""

from catalogspark.plans.shared_sql import parse_roles
from catalogspark.plans.taxonomy_sql import CLASSIFIED_INGREDIENTS

_REQUESTS = """
SELECT *, '(?i)' || if(match_mode = 'literal', regexp_escape(query_text), query_text) AS pattern,
       pattern IS NULL OR try(regexp_matches('', pattern)) IS NOT NULL AS valid
FROM search_requests"""

SEARCH_MATCHES = f"""
WITH asked AS MATERIALIZED (FROM ({_REQUESTS}) WHERE valid),
catalogue AS MATERIALIZED (
    SELECT *, {parse_roles("function_list")} AS roles FROM ({CLASSIFIED_INGREDIENTS}))
SELECT request_id, ingredient_id, inci_name, main_category, matter_type
FROM asked JOIN catalogue
  ON (coalesce(query_text, '') = ''
      OR regexp_matches(inci_name, pattern) OR regexp_matches(iupac_name, pattern))
 AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, main_category))
 AND (coalesce(len(matters), 0) = 0 OR list_contains(matters, matter_type))
 AND (coalesce(len(wanted_roles), 0) = 0
      OR list_has_any(roles, list_transform(wanted_roles, lambda it: lower(it))))"""

HIT_COUNTS = f"""
SELECT request_id, valid, (SELECT count(*) FROM ingredients) AS total,
       count(ingredient_id) AS hit_count
FROM ({_REQUESTS}) LEFT JOIN ({SEARCH_MATCHES}) USING (request_id) GROUP BY request_id, valid"""

FACETS = f"""
WITH catalogue AS ({CLASSIFIED_INGREDIENTS})
SELECT facet, facet_value, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS position,
       count(*) AS ingredient_count
FROM (SELECT 'category' AS facet, main_category AS facet_value FROM catalogue
      UNION ALL SELECT 'matter', matter_type FROM catalogue
      UNION ALL SELECT 'function', unnest({parse_roles("function_list")}) FROM catalogue
      UNION ALL SELECT 'inci_name', inci_name FROM catalogue WHERE inci_name IS NOT NULL)
GROUP BY facet, facet_value"""
