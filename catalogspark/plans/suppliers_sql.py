"""DuckDB reference queries for the expected output of the supplier jobs."""

from catalogspark.plans.shared_sql import csv_fields, trim

_COLUMNS = ("ingredient_name", "cas", "price_raw", "unit", "currency", "min_order")


def _map_headers(headers: str) -> str:
    return f"""list_transform({headers}, lambda it: CASE
        WHEN regexp_matches(lower(it), 'ingr[ée]dient|nom|name|product|produit')
            THEN 'ingredient_name'
        WHEN regexp_matches(lower(it), 'cas') THEN 'cas'
        WHEN regexp_matches(lower(it), 'prix|price|tarif|cost|coût') THEN 'price_raw'
        WHEN regexp_matches(lower(it), 'unit|uom') THEN 'unit'
        WHEN regexp_matches(lower(it), 'devise|curr') THEN 'currency'
        WHEN regexp_matches(lower(it), 'qté.?min|min.?order|commande.?min') THEN 'min_order' END)"""


def _standard_columns_sql(value_template: str, file_columns: str = "supplied") -> str:
    cells = {name: f"cells[list_position(supplied, '{name}')]" for name in _COLUMNS}
    return ", ".join(
        f"if(list_contains({file_columns}, '{name}'), {value_template.format(cell)}, '') AS {name}"
        for name, cell in cells.items()
    )


_FILES = r"""
SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS supplier,
       CASE WHEN file_name ILIKE '%.csv' THEN 'csv'
            WHEN file_name ILIKE '%.xlsx' OR file_name ILIKE '%.xls' THEN 'sheet'
            WHEN file_name ILIKE '%.pdf' THEN 'page' ELSE 'unsupported' END AS file_format
FROM catalogue_files"""

_CSV_FILES = rf"""
WITH decoded AS (
    SELECT file_id, supplier, regexp_replace(hex(file_bytes), '^EFBBBF', '') AS digits,
           try(decode(unhex(digits))) AS as_utf8,
           coalesce(as_utf8, array_to_string(list_transform(
               regexp_extract_all(digits, '..'), lambda it: chr(('0x' || it)::INT)), '')) AS content
    FROM ({_FILES}) WHERE file_format = 'csv'),
headed AS (
    SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda it: it <> '')[1] AS line,
           regexp_replace(line, '"[^"]*"', '', 'g') AS bare,
           CASE WHEN contains(bare, ';') THEN ';' WHEN contains(bare, ',') THEN ','
                WHEN contains(bare, chr(9)) THEN chr(9) ELSE '|' END AS separator
    FROM decoded)
SELECT file_id, supplier, separator, if(as_utf8 IS NULL, 'iso-8859-1', 'utf-8') AS encoding,
       content[instr(content, line) + length(line):] AS body,
       {csv_fields("line", "separator")} AS headers, {_map_headers("headers")} AS supplied
FROM headed WHERE line IS NOT NULL"""

FILE_DIALECTS = f"""
SELECT file_id, file_format, encoding, separator, len(headers)::INT AS column_count
FROM ({_FILES}) LEFT JOIN ({_CSV_FILES}) USING (file_id)"""

HEADER_MAP = f"""
SELECT file_id, n::INT AS position, headers[n] AS header, supplied[n] AS standard_column,
       supplied[n] IS NOT NULL AND list_position(supplied, supplied[n]) = n AS used
FROM (SELECT *, generate_subscripts(headers, 1) AS n FROM ({_CSV_FILES}))"""

CSV_ROWS = rf"""
WITH split AS (
    SELECT * EXCLUDE (body), regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM ({_CSV_FILES})),
records AS (
    SELECT *, {csv_fields("record", "separator")} AS cells
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record,
                 generate_subscripts(records, 1) AS n FROM split))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY n) AS row_no, supplier,
       {_standard_columns_sql("nullif({}, '')")}
FROM records WHERE len(cells) <= len(headers)"""

SHEET_ROWS = f"""
WITH grid AS (
    SELECT file_id, supplier, sheet, row_id, cells,
           row_number() OVER (PARTITION BY file_id, sheet ORDER BY row_id) AS n
    FROM catalogue_cells JOIN ({_FILES}) USING (file_id) WHERE file_format = 'sheet'),
headers AS (
    SELECT file_id, sheet, n AS header_n, {_map_headers("cells")} AS supplied FROM grid
    WHERE n = 1 OR n = 2 AND regexp_matches(array_to_string(cells, ' '), '[Nn]ame|[Ii]ngr|[Cc]AS')
    QUALIFY n = max(n) OVER (PARTITION BY file_id, sheet)),
per_file AS (SELECT file_id, flatten(list(supplied)) AS anywhere FROM headers GROUP BY file_id)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id) AS row_no, supplier,
       {_standard_columns_sql("nullif({}, '')", "anywhere")}
FROM grid JOIN headers USING (file_id, sheet) JOIN per_file USING (file_id)
WHERE n > header_n"""

PAGE_ROWS = f"""
WITH grid AS (
    SELECT file_id, supplier, row_id,
           list_transform(c.cells, lambda it: coalesce({trim("it")}, '')) AS cells,
           row_number() OVER (PARTITION BY file_id ORDER BY row_id) AS n
    FROM catalogue_cells c JOIN ({_FILES}) USING (file_id)
    WHERE file_format = 'page' AND array_to_string(c.cells, '') <> ''),
headers AS (
    SELECT file_id, {_map_headers("cells")} AS supplied FROM grid
    WHERE n = 1
      AND NOT regexp_matches(array_to_string(cells, ' '), '[0-9]{{2,7}}-[0-9]{{2}}-[0-9]'))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id) AS row_no, supplier,
       {_standard_columns_sql("{}")}
FROM grid LEFT JOIN headers USING (file_id)
WHERE n > 1 OR supplied IS NULL"""

SUPPLIER_ROWS = f"""
SELECT *, 'supplier' AS source
FROM (FROM ({CSV_ROWS}) UNION ALL FROM ({SHEET_ROWS}) UNION ALL FROM ({PAGE_ROWS}))"""

ROWS_PER_FILE = f"""
SELECT file_id, file_name, file_format, coalesce(n, 0) AS row_count,
       CASE WHEN file_format = 'csv' AND regexp_matches(hex(file_bytes), '^(FFFE|FEFF|00..|..00)')
            THEN 'misread: looks like UTF-16, which needs detect_encodings'
            WHEN n > 0 THEN NULL
            WHEN file_format = 'unsupported' THEN 'unsupported format'
            WHEN file_format = 'sheet' AND NOT starts_with(hex(file_bytes), '504B')
            THEN 'not read: no .xlsx workbook'
            WHEN file_format <> 'csv' THEN 'no table found'
            WHEN octet_length(file_bytes) > 0 THEN 'no sound record below the header'
            ELSE 'no content' END AS problem
FROM ({_FILES})
LEFT JOIN (SELECT file_id, count(*) AS n FROM ({SUPPLIER_ROWS}) GROUP BY ALL) USING (file_id)"""
