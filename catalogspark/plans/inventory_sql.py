"""DuckDB SQL reference queries for the inventory jobs."""

from catalogspark.plans.shared_sql import (
    WHITESPACE,
    is_blank,
    csv_fields,
    is_true,
    trim,
)


def _field(*headers: str) -> str:
    positions = ", ".join(f"list_position(headers, '{header}')" for header in headers)
    return f"nullif(fields[least({positions})], '')"


def _clean_text(column: str) -> str:
    return f"nullif(nullif(nullif({trim(column)}, 'nan'), '-'), '')"


def _clean_registry_number(column: str) -> str:
    without_whitespace = (
        f"regexp_replace({_clean_text(column)}, '[{WHITESPACE}]', '', 'g')"
    )
    return f"nullif(nullif(nullif({without_whitespace}, 'None'), '-'), '')"


_NAME = f"nullif(upper({_clean_text('inci_name')}), 'NAN')"

_LINES = f"""
SELECT *, {csv_fields("line_text", "','")} AS fields, {csv_fields("header", "','")} AS headers
FROM inventory_lines LEFT JOIN (
    SELECT file_name, min(line_id) AS header_id, arg_min(line_text, line_id) AS header
    FROM inventory_lines
    WHERE contains(line_text, 'INCI name') OR contains(line_text, 'INCI Name')
    GROUP BY file_name) USING (file_name)"""

INVENTORY_RECORDS = f"""
SELECT line_id, {_field("COSING Ref No")} AS ref_no,
       {_field("INCI name", "INCI Name")} AS inci_name, {_field("INN name")} AS inn_name,
       {_field("Ph. Eur. Name")} AS ph_eur_name, {_field("CAS No")} AS cas,
       {_field("EINECS/ELINCS No")} AS ec, {_field("Chem/IUPAC Name / Description")} AS description,
       {_field("Restriction")} AS restriction, {_field("Function")} AS function_list,
       {_field("Update Date")} AS update_date
FROM ({_LINES})
WHERE line_id > header_id AND NOT {is_blank("line_text")} AND len(fields) <= len(headers)"""

CLEAN_INVENTORY = f"""
SELECT * FROM (
    SELECT {_NAME} AS inci_name, line_id, {_clean_text("ref_no")} AS ref_no,
           {_clean_text("inn_name")} AS inn_name, {_clean_text("ph_eur_name")} AS ph_eur_name,
           {_clean_registry_number("cas")} AS cas, {_clean_registry_number("ec")} AS ec, {_clean_text("description")} AS description,
           {_clean_text("restriction")} AS restriction, {_clean_text("function_list")} AS function_list,
           {_clean_text("update_date")} AS update_date
    FROM ({INVENTORY_RECORDS}))
WHERE inci_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inci_name ORDER BY line_id) = 1"""

LINE_OUTCOME_COUNTS = f"""
WITH fates AS (
    SELECT file_name, CASE
        WHEN header_id IS NULL OR line_id < header_id THEN 'preamble'
        WHEN line_id = header_id THEN 'header'
        WHEN {is_blank("line_text")} THEN 'blank'
        WHEN len(fields) > len(headers) THEN 'long'
        WHEN {_NAME} IS NULL THEN 'nameless'
        WHEN line_id IN (SELECT line_id FROM ({CLEAN_INVENTORY})) THEN 'kept'
        ELSE 'repeated' END AS fate
    FROM ({_LINES}) LEFT JOIN ({INVENTORY_RECORDS}) USING (line_id))
SELECT file_name, bool_or(fate = 'header') AS header_found, count(*) AS total_lines,
       count(*) FILTER (fate = 'preamble') AS preamble_lines,
       count(*) FILTER (fate = 'blank') AS blank_lines,
       count(*) FILTER (fate = 'long') AS long_lines,
       count(*) FILTER (fate = 'nameless') AS nameless_lines,
       count(*) FILTER (fate = 'repeated') AS repeated_lines,
       count(*) FILTER (fate = 'kept') AS kept_lines
FROM fates GROUP BY file_name"""

MERGED_RELEASE = f"""
WITH saved AS (
    SELECT upper({trim("inci_name")}) AS name, ingredient_id, smiles, {is_true("checked")} AS done,
           list_transform([cas_no, ec_no, restriction, function_list],
                          lambda it: nullif({trim("it")}, '')) AS was
    FROM ingredients WHERE NOT {is_blank("inci_name")}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY ingredient_id) = 1),
released AS (
    SELECT inci_name AS name, [cas, ec, restriction, function_list] AS becomes
    FROM ({CLEAN_INVENTORY})),
merged AS (
    SELECT *, coalesce(becomes, was) AS latest,
           was IS NOT NULL AND was[1] IS NOT DISTINCT FROM latest[1] AS same_number
    FROM saved FULL JOIN released USING (name))
SELECT name AS inci_name, ingredient_id,
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'retained'
            WHEN was IS NOT DISTINCT FROM becomes THEN 'unchanged' ELSE 'updated' END AS action,
       latest[1] AS cas, latest[2] AS ec, latest[3] AS restriction, latest[4] AS function_list,
       if(same_number, smiles, NULL) AS smiles, same_number AND done AS checked
FROM merged"""
