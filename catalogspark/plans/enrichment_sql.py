"""DuckDB SQL reference queries for the enrichment jobs."""

from catalogspark.plans.inventory_sql import CLEAN_INVENTORY
from catalogspark.plans.shared_sql import is_blank, is_true, percent, trim

COMPOUNDS = """
WITH answers AS (
    SELECT endpoint, lookup_key,
           if(http_status = 200 AND json_valid(payload), payload, NULL) AS body
    FROM lookup_responses WHERE http_status IN (200, 404)
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, lookup_key ORDER BY fetched_at DESC, response_id DESC) = 1),
ids AS (
    SELECT lookup_key AS cas, true AS has_id_answer, body ->> '$.IdentifierList.CID[0]' AS cid
    FROM answers WHERE endpoint = 'cids'),
properties AS (
    SELECT lookup_key AS cid, true AS has_property_answer,
           json_extract(body, '$.PropertyTable.Properties[0]') AS entry
    FROM answers WHERE endpoint = 'property')
SELECT cas,
       CASE WHEN has_id_answer IS NULL OR cid IS NOT NULL AND has_property_answer IS NULL
            THEN 'unanswered' WHEN (entry ->> 'SMILES') <> '' THEN 'found'
            ELSE 'not_found' END AS outcome,
       cid,
       if(outcome = 'found', entry ->> 'SMILES', NULL) AS smiles,
       if(outcome = 'found', entry ->> 'InChI', NULL) AS inchi,
       if(outcome = 'found', entry ->> 'MolecularFormula', NULL) AS formula,
       if(outcome = 'found', entry ->> 'IUPACName', NULL) AS iupac_name
FROM (SELECT DISTINCT lookup_key AS cas FROM lookup_responses WHERE endpoint = 'cids')
LEFT JOIN ids USING (cas) LEFT JOIN properties USING (cid)"""

ENRICHED_INVENTORY = f"""
SELECT inci_name, cas, cid, smiles, inchi, formula, iupac_name,
       coalesce(outcome <> 'unanswered', false) AS checked
FROM ({CLEAN_INVENTORY}) LEFT JOIN ({COMPOUNDS}) USING (cas)"""

_PENDING = f"NOT {is_true('checked')} AND NOT {is_blank('cas_no')}"

NEXT_BATCH = f"""
SELECT ingredient_id, (row_number() OVER (ORDER BY ingredient_id))::INT AS position,
       {trim("cas_no")} AS lookup_cas, coalesce(nullif(inci_name, ''), lookup_cas) AS display_name,
       count(*) OVER () AS pending_total
FROM ingredients WHERE {_PENDING} ORDER BY ingredient_id LIMIT 200"""

_RESUMED = f"""
SELECT ingredient_id, cas_no,
       if(outcome IN ('found', 'not_found'), coalesce(c.cid, i.cid), i.cid) AS cid,
       if(outcome = 'found', c.smiles, i.smiles) AS smiles,
       if(outcome = 'found', c.formula, i.formula) AS formula,
       if(outcome = 'found', c.iupac_name, i.iupac_name) AS iupac_name,
       coalesce(outcome <> 'unanswered', {is_true("i.checked")}) AS checked, asked, outcome
FROM (SELECT *, if({_PENDING}, {trim("cas_no")}, NULL) AS asked FROM ingredients) i
LEFT JOIN ({COMPOUNDS}) c ON asked = cas"""

RESUMED_INGREDIENTS = f"SELECT * EXCLUDE (asked, outcome) FROM ({_RESUMED})"

RUN_STATISTICS = f"""
SELECT count(asked) AS total, count(*) FILTER (outcome = 'found') AS success,
       total - success AS errors, count(asked) FILTER (NOT checked) AS still_pending,
       {percent("success", "total", 1)} AS coverage_pct,
       count(*) AS ingredients_total, count(smiles) AS smiles_total
FROM ({_RESUMED})"""

INVENTORY_ENRICHED_IN_HALVES = f"""
SELECT i.inci_name, i.line_id, i.cas, nullif(e.cid, '') AS cid, nullif(e.smiles, '') AS smiles,
       nullif(e.inchi, '') AS inchi, nullif(e.formula, '') AS formula,
       nullif(e.iupac_name, '') AS iupac_name, e.checked,
       CASE WHEN i.cas IS NULL THEN NULL
            WHEN count(i.cas) OVER (ORDER BY i.line_id) <= ceil(count(i.cas) OVER () / 2) THEN 1
            ELSE 2 END AS first_run
FROM ({CLEAN_INVENTORY}) i JOIN ({ENRICHED_INVENTORY}) e ON i.inci_name = e.inci_name"""
