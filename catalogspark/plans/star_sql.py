"""DuckDB reference queries for the expected output of the star schema jobs."""

from catalogspark.plans.chemistry_sql import ATTACHED_DESCRIPTORS
from catalogspark.plans.deduplication_sql import LISTING_LINKS
from catalogspark.plans.harmonization_sql import KEYED_LISTINGS
from catalogspark.plans.shared_sql import (
    NEWEST_FIRST,
    SOURCE_RANK,
    is_blank,
    clean_name,
    parse_roles,
    trim,
)

_LINKED_LISTINGS = f"""
SELECT * FROM ({KEYED_LISTINGS}) JOIN ({LISTING_LINKS}) USING (listing_id)
WHERE ingredient_id IS NOT NULL"""

_LISTED_ROLES = f"""
SELECT ingredient_id, inci_name, unnest({parse_roles("function_list")}) AS role FROM ingredients"""

_ROLE_TEXT = """
string_agg(DISTINCT role, ', ' ORDER BY role) AS roles, count(DISTINCT role) AS role_count"""

IMPORTED_INGREDIENTS = f"""
WITH loaded AS (
    SELECT inci_name, ingredient_id AS star_id,
           nullif(COLUMNS('^(cas_no|ec_no|smiles|inchikey|formula|iupac_name)$'), '')
    FROM ingredients WHERE inci_name <> ''
    QUALIFY row_number() OVER (PARTITION BY inci_name ORDER BY ingredient_id) = 1)
SELECT loaded.*, {_ROLE_TEXT}
FROM loaded LEFT JOIN ({_LISTED_ROLES}) USING (inci_name) GROUP BY ALL"""

INGREDIENTS_WITH_ROLES = f"""
SELECT ingredient_id, inci_name, cas_no, {_ROLE_TEXT}
FROM ingredients LEFT JOIN functional_roles USING (ingredient_id) GROUP BY ALL"""

ROLES_AFTER_INSERT = f"""
SELECT ingredient_id, role, stored_role_id,
       if(stored_role_id IS NULL, 'inserted', 'kept') AS action
FROM (SELECT ingredient_id, role, min(role_id) AS stored_role_id FROM functional_roles
      WHERE ingredient_id IS NOT NULL AND role IS NOT NULL GROUP BY ALL)
FULL JOIN ({_LISTED_ROLES}) USING (ingredient_id, role)"""

DESCRIPTORS_AFTER_UPSERT = f"""
WITH saved AS (
    SELECT * FROM molecular_descriptors WHERE ingredient_id IS NOT NULL
    QUALIFY descriptor_id = max(descriptor_id) OVER (PARTITION BY ingredient_id)),
computed AS (SELECT * FROM ({ATTACHED_DESCRIPTORS}) WHERE mol_weight IS NOT NULL)
SELECT ingredient_id, descriptor_id AS stored_descriptor_id, c.mol_weight, c.logp, c.tpsa,
       if(descriptor_id IS NULL, 'inserted', 'updated') AS action
FROM computed c LEFT JOIN saved USING (ingredient_id)
UNION ALL
SELECT ingredient_id, descriptor_id, mol_weight, logp, tpsa, 'kept'
FROM saved ANTI JOIN computed USING (ingredient_id)"""

SUPPLIERS = f"""
WITH countries AS (
    SELECT supplier, country FROM listings WHERE NOT {is_blank("country")} GROUP BY supplier, country
    QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY count(*) DESC, country) = 1)
SELECT supplier, min(listing_id) AS supplier_id, countries.country, count(*) AS listing_count
FROM listings LEFT JOIN countries USING (supplier) WHERE supplier IS NOT NULL GROUP BY ALL"""

SYNONYMS = f"""
SELECT ingredient_id, clean_name AS synonym,
       first(source ORDER BY {SOURCE_RANK}, listing_id) AS source, count(*) AS listing_count
FROM ({_LINKED_LISTINGS}) JOIN (SELECT ingredient_id, inci_name FROM ingredients) USING (ingredient_id)
WHERE trim(clean_name) <> '' AND clean_name <> {clean_name("inci_name")} GROUP BY ALL"""

RESTRICTIONS = f"""
SELECT ingredient_id, {trim("stated")} AS restriction, bool_or(listing_id IS NULL) AS in_catalogue,
       count(listing_id) AS listing_count
FROM (SELECT ingredient_id, restriction AS stated, listing_id FROM ({_LINKED_LISTINGS})
      UNION ALL SELECT ingredient_id, restriction, NULL FROM ingredients)
WHERE NOT {is_blank("stated")} GROUP BY ALL"""

AVAILABILITY = f"""
SELECT ingredient_id, supplier, in_stock, listing_id, listed_at FROM ({_LINKED_LISTINGS})
WHERE supplier IS NOT NULL AND in_stock IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY ingredient_id, supplier ORDER BY {NEWEST_FIRST}) = 1"""
