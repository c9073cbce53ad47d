"""DuckDB reference queries for the expected output of the taxonomy jobs."""

from catalogspark.plans.shared_sql import is_blank, split_entries, trim

# Each rule is a [label, regex] pair. The first match wins.
_CATEGORY_RULES = """[
    ['Filtre UV', 'UV ABSORBER|UV FILTER'], ['Fragrance / Parfum', 'PERFUMING'],
    ['Colorant', 'COLORANT'], ['Tensioactif', 'SURFACTANT|CLEANSING'],
    ['Conservateur', 'ANTIMICROBIAL'], ['Émulsifiant', 'EMULSIFYING|EMULSION STABILISING'],
    ['Humectant', 'HUMECTANT'], ['Émollient / Conditioning', 'EMOLLIENT'],
    ['Antioxydant', 'ANTIOXIDANT'], ['Agent filmogène', 'FILM FORMING'],
    ['Agent de viscosité', 'VISCOSITY CONTROLLING'],
    ['Soin capillaire', 'HAIR CONDITIONING|HAIR FIXING|ANTISTATIC'],
    ['Soin ongles', 'NAIL CONDITIONING'], ['Autre', '']]"""
_MATTER_TYPE_RULES = r"""[
    ['Cire', 'WAX'], ['Beurre végétal', 'BUTTER'], ['PEG/PPG', 'PEG-|PPG-'],
    ['Silicone', 'DIMETHICONE'], ['Peptide', 'PEPTIDE'], ['Polymère', 'POLYMER'],
    ['Acide', 'ACID'], ['Huile', '(^|[^\p{L}0-9_])OIL([^\p{L}0-9_]|$)'], ['Extrait', 'EXTRACT'],
    ['Eau / Hydrolat', 'WATER'], ['Botanique', 'FLOWER|LEAF|FRUIT|BARK'],
    ['Molécule chimique', '']]"""
_SIZE_RULES = """[
    ['Très courte (≤15)', '(?s)^.{0,15}$'], ['Courte (16-25)', '(?s)^.{16,25}$'],
    ['Moyenne (26-50)', '(?s)^.{26,50}$'], ['Longue (51-100)', '(?s)^.{51,100}$'],
    ['Très longue (>100)', '']]"""


def _first_matching_label(rules: str, text: str) -> str:
    predicate = f"regexp_matches(upper(coalesce({text}, '')), it[2])"
    return f"list_filter({rules}, lambda it: {predicate})[1][1]"


def _shorten_category(category: str) -> str:
    return f"""CASE {category} WHEN 'Agent filmogène' THEN 'Filmogène'
               WHEN 'Émollient / Conditioning' THEN 'Émollient' ELSE {category} END"""


CLASSIFIED_INGREDIENTS = f"""
SELECT *, {_first_matching_label(_CATEGORY_RULES, "function_list")} AS main_category,
       {_first_matching_label(_MATTER_TYPE_RULES, "inci_name")} AS matter_type
FROM ingredients"""

CATEGORIES = f"""
SELECT ingredient_id, main_category, {_shorten_category("main_category")} AS short_category
FROM ({CLASSIFIED_INGREDIENTS})"""

MATTER_TYPES = f"SELECT ingredient_id, matter_type FROM ({CLASSIFIED_INGREDIENTS})"

TAXONOMY = f"""
SELECT ingredient_id, inci_name, main_category, matter_type,
       {_first_matching_label(_SIZE_RULES, "inci_name")} AS size_category, length(inci_name)::INT AS name_length,
       len({split_entries("function_list")})::INT AS num_functions,
       len(string_split(inci_name, '/'))::INT AS num_sources,
       if(num_sources > 1, 'Oui', 'Non') AS is_grouped
FROM ({CLASSIFIED_INGREDIENTS}) WHERE inci_name IS NOT NULL"""

COMPONENTS = f"""
WITH pieces AS (
    SELECT *, string_split(inci_name, '/') AS parts, generate_subscripts(parts, 1) AS n
    FROM ({CLASSIFIED_INGREDIENTS}) WHERE contains(inci_name, '/'))
SELECT ingredient_id, n::INT AS position, len(parts)::INT AS total, inci_name AS parent_inci_name,
       main_category AS parent_main_cat, sub_molecule,
       {_first_matching_label(_MATTER_TYPE_RULES, "sub_molecule")} AS sub_matter_type,
       {_first_matching_label(_SIZE_RULES, "sub_molecule")} AS sub_size_category,
       length(sub_molecule)::INT AS sub_name_length, {_shorten_category("main_category")} AS sub_main_function
FROM (SELECT *, {trim("parts[n]", "()")} AS sub_molecule FROM pieces)"""

COMPONENT_USAGE = f"""
WITH uses AS (
    SELECT upper(sub_molecule) AS component, count(DISTINCT ingredient_id) AS parent_count,
           count(DISTINCT parent_main_cat) AS category_count
    FROM ({COMPONENTS}) WHERE sub_molecule <> '' GROUP BY ALL)
SELECT uses.*, min(ingredient_id) AS own_ingredient_id,
       bool_or(NOT {is_blank("restriction")}) AS restricted
FROM uses LEFT JOIN ingredients ON component = upper({trim("inci_name")}) GROUP BY ALL"""

SLICE_SIZES = f"""
WITH labels AS (
    SELECT dimension, if(dimension = 'sub_func', {_shorten_category("entry[1]")}, entry[1]) AS label
    FROM (SELECT dimension, unnest(rules) AS entry
          FROM (VALUES ('cat', {_CATEGORY_RULES}), ('mat', {_MATTER_TYPE_RULES}), ('sub_mat', {_MATTER_TYPE_RULES}),
                       ('sub_taille', {_SIZE_RULES}), ('sub_func', {_CATEGORY_RULES})) t(dimension, rules))),
sliced AS (
    SELECT ingredient_id, unnest(['cat', 'mat']) AS dimension,
           unnest([main_category, matter_type]) AS label FROM ({TAXONOMY})
    UNION ALL
    SELECT ingredient_id, unnest(['sub_mat', 'sub_taille', 'sub_func']),
           unnest([sub_matter_type, sub_size_category, sub_main_function]) FROM ({COMPONENTS}))
SELECT dimension, label, count(ingredient_id) AS row_count,
       count(DISTINCT ingredient_id) AS ingredient_count
FROM labels LEFT JOIN sliced USING (dimension, label) GROUP BY ALL"""
