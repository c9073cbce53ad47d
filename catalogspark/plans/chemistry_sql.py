"""DuckDB reference queries for the formula and descriptor jobs."""

from catalogspark.functions.elements import ATOMIC_WEIGHTS
from catalogspark.plans.shared_sql import is_blank, round_half_up, percent, trim

_WEIGHTS = ", ".join(
    "'{}': {}".format(*entry.split("=")) for entry in ATOMIC_WEIGHTS.split()
)

FORMULA_WEIGHTS = rf"""
SELECT ingredient_id, formula,
       if(is_sound AND list_count(parts) = len(parts), {round_half_up("list_sum(parts)", 2)}, NULL)
           AS mol_weight
FROM (
    SELECT *, regexp_full_match({trim("formula")}, '([A-Z][a-z]?\d*)+([+-]\d*)?') AS is_sound,
           list_transform(regexp_extract_all(formula, '[A-Z][a-z]?\d*'), lambda it:
               (MAP {{{_WEIGHTS}}})[regexp_extract(it, '\D+')]
               * coalesce(nullif(regexp_extract(it, '\d+'), '')::DOUBLE, 1)) AS parts
    FROM ingredients WHERE formula IS NOT NULL)"""

ATTACHED_DESCRIPTORS = f"""
SELECT ingredient_id, s.smiles IS NOT NULL AS valid, if(valid, w.mol_weight, NULL) AS mol_weight,
       logp, tpsa, hbd, hba
FROM ingredients i LEFT JOIN ({FORMULA_WEIGHTS}) w USING (ingredient_id)
LEFT JOIN (SELECT DISTINCT * FROM structures WHERE bits IS NOT NULL AND smiles <> '') s
    ON i.smiles = s.smiles"""

DESCRIPTOR_COVERAGE = f"""
SELECT count(*) AS ingredients_total, count(*) FILTER (smiles <> '') AS with_smiles,
       count(stored) AS with_descriptors,
       {percent("with_descriptors", "ingredients_total", 1)} AS descriptor_coverage_pct,
       ingredients_total - with_descriptors AS invalid_or_missing_smiles
FROM ingredients
LEFT JOIN (SELECT DISTINCT ingredient_id, true AS stored FROM molecular_descriptors)
    USING (ingredient_id)"""

ROLE_PROFILES = f"""
SELECT role, count(*) AS ingredient_count,
       count(*) FILTER (NOT {is_blank("restriction")}) AS restricted_count,
       count(mol_weight) AS described_count, avg(mol_weight) AS mean_weight,
       avg(logp) FILTER (NOT isnan(logp)) AS mean_logp,
       avg(tpsa) FILTER (NOT isnan(tpsa)) AS mean_tpsa
FROM (SELECT DISTINCT ingredient_id, role FROM functional_roles WHERE role IS NOT NULL)
JOIN ingredients USING (ingredient_id) JOIN ({ATTACHED_DESCRIPTORS}) USING (ingredient_id)
GROUP BY role"""
