"""DuckDB SQL reference queries for the harmonization jobs."""

from catalogspark.plans.shared_sql import (
    SOURCE_RANK,
    is_blank,
    canonical_cas,
    clean_name,
    trim,
)

KEYED_LISTINGS = f"""
SELECT *, {canonical_cas("cas")} AS canonical_cas, {clean_name("ingredient_name")} AS clean_name
FROM listings"""

CLEAN_NAMES = f"SELECT listing_id, clean_name FROM ({KEYED_LISTINGS})"

CANONICAL_NUMBERS = f"""
SELECT listing_id, canonical_cas,
       CASE WHEN {is_blank("cas")} THEN 'missing' WHEN canonical_cas = '' THEN 'invalid'
            WHEN canonical_cas = cas THEN 'as_given' ELSE 'repaired' END AS status
FROM ({KEYED_LISTINGS})"""

VALIDATED_NUMBERS = f"""
WITH split AS (
    SELECT listing_id, list_filter(
        list_transform(regexp_split_to_array(cas, '[/,;]'), lambda it: {canonical_cas("it")}),
        lambda it: it <> '') AS numbers
    FROM listings),
tested AS (
    SELECT *, reverse(replace(cas_number, '-', '')) AS digits
    FROM (SELECT listing_id, generate_subscripts(numbers, 1)::INT AS position,
                 unnest(numbers) AS cas_number FROM split)),
judged AS (
    SELECT * EXCLUDE (digits), length(digits) <= 10 AND digits[1]::INT = list_sum(list_transform(
               range(1, length(digits)), lambda n: n * digits[n + 1]::INT)) % 10 AS valid
    FROM tested)
SELECT *, valid AND position = min(position) OVER (PARTITION BY listing_id, valid) AS chosen
FROM judged"""

HARMONIZED_NAMES = f"""
SELECT listing_id, canonical_cas, first_value(clean_name) OVER trust AS canonical_name,
       first_value(listing_id) OVER trust AS named_by
FROM ({KEYED_LISTINGS})
WINDOW trust AS (PARTITION BY canonical_cas, if(canonical_cas = '', listing_id, 0)
                 ORDER BY {SOURCE_RANK}, listing_id)"""

SUGGESTED_NUMBERS = f"""
WITH keyed AS ({KEYED_LISTINGS}),
votes AS (
    SELECT clean_name, canonical_cas AS suggested_cas, count(*) AS n,
           count(*) OVER (PARTITION BY clean_name) AS rivals
    FROM keyed WHERE canonical_cas <> '' AND trim(clean_name) <> ''
    GROUP BY clean_name, canonical_cas
    QUALIFY row_number() OVER (PARTITION BY clean_name ORDER BY n DESC, canonical_cas) = 1)
SELECT listing_id, suggested_cas, coalesce(n, 0) AS support, coalesce(rivals, 0) AS candidate_count,
       CASE WHEN rivals = 1 THEN 'unique' WHEN rivals > 1 THEN 'ambiguous' ELSE 'unknown' END
           AS status
FROM keyed LEFT JOIN votes USING (clean_name) WHERE canonical_cas = ''"""

CONFLICTING_FIELDS = f"""
WITH votes AS (
    SELECT canonical_cas, field_name, {trim("written")} AS stated, count(*) AS n
    FROM ({KEYED_LISTINGS})
         UNPIVOT (written FOR field_name IN (ec, function_list, restriction, smiles))
    WHERE canonical_cas <> '' AND NOT {is_blank("written")} GROUP BY ALL)
SELECT canonical_cas, field_name, count(*) AS value_count, sum(n)::BIGINT AS filled_rows,
       first(stated ORDER BY n DESC, stated) AS top_value, max(n) AS top_rows
FROM votes GROUP BY ALL HAVING count(*) > 1"""
