"""Parse supplier catalogues (CSV files, worksheets and PDF tables) into the standard columns."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from catalogspark.functions import delimited
from catalogspark.functions.basic import (
    ColumnOrName,
    case_when,
    map_lookup,
    array_positions,
)
from catalogspark.functions.text import null_if_empty, empty_if_null, trim
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import add_row_numbers, top_per_group
from catalogspark.session import materialize
from catalogspark.sources.files import FileSystem

# Regex for each standard column, matched against lowercased headers. The first match wins.
HEADER_PATTERNS = {
    "ingredient_name": "ingr[ée]dient|nom|name|product|produit",
    "cas": "cas",
    "price_raw": "prix|price|tarif|cost|coût",
    "unit": "unit|uom",
    "currency": "devise|curr",
    "min_order": "qté.?min|min.?order|commande.?min",
}
STANDARD_COLUMNS = list(HEADER_PATTERNS)
ROW_COLUMNS = ["file_id", "row_no", "supplier", *STANDARD_COLUMNS]

# File format by extension, and candidate CSV separators in priority order.
FORMATS = {"csv": "csv", "xlsx": "sheet", "xls": "sheet", "pdf": "page"}
SEPARATORS = (";", ",", "\t", "|")

# Patterns that identify a sheet's second row as its header, and a PDF's first row as data.
SHEET_HEADER_PATTERN = "[Nn]ame|[Ii]ngr|[Cc]AS"
PAGE_DATA_PATTERN = "[0-9]{2,7}-[0-9]{2}-[0-9]"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

# Detect UTF-16 from a byte-order mark or a zero byte in the first character.
LOOKS_LIKE_UTF16 = "hex(substring(file_bytes, 1, 2)) RLIKE '^(FFFE|FEFF|00..|..00)'"


def read_supplier_folder(
    spark: SparkSession, input_dir: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read a directory recursively into the `catalogue_files` schema, one row per file.

    Returns a streaming DataFrame if `stream_reader` is given. `file_id` is a hash of the relative
    path, so it is stable when other files are added or removed, or the directory is moved.
    """
    files_df = _read_binary_files(spark, input_dir, stream_reader)
    return files_df.select(
        *_file_identity_columns(spark, input_dir),
        F.col("modificationTime").alias("sent_at"),
        F.col("content").alias("file_bytes"),
    )


def list_skipped_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the empty and hidden files Spark skips, in the `count_rows_per_file` output schema."""
    files_df = _read_binary_files(spark, input_dir)
    skip_reasons = dict.fromkeys(map(unquote, files_df.inputFiles()), "no content")
    hidden_paths = FileSystem(spark, input_dir).hidden_files(input_dir)
    skip_reasons |= dict.fromkeys(
        hidden_paths, "not read: its name or its folder's starts with _ or a dot"
    )
    columns = [
        pa.array(values, pa.string())
        for values in (skip_reasons, skip_reasons.values())
    ]
    listing_df = spark.createDataFrame(pa.table(columns, ["path", "problem"]))
    id_cols = _file_identity_columns(spark, input_dir)
    skipped_df = listing_df.select(*id_cols, "problem").join(
        files_df.select(id_cols), "file_id", "anti"
    )
    return describe_files(skipped_df).selectExpr(
        "file_id", "file_name", "file_format", "0L AS row_count", "problem"
    )


def _read_binary_files(
    spark: SparkSession, input_dir: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    reader = stream_reader or spark.read
    return reader.load(
        input_dir, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _file_identity_columns(spark: SparkSession, input_dir: str) -> list[Column]:
    """Derive the `file_id` and `file_name` columns from a `path` under `input_dir`."""
    root = re.sub(
        SCHEME_AND_HOST, "", FileSystem(spark, input_dir).qualified(input_dir)
    ).rstrip("/")
    relative_path = F.substr(
        F.regexp_replace("path", SCHEME_AND_HOST, ""), F.lit(len(root) + 1)
    )
    file_name = F.substring_index("path", "/", -1)
    return [F.xxhash64(relative_path).alias("file_id"), file_name.alias("file_name")]


def recode_to_utf8(files_df: DataFrame) -> DataFrame:
    """Transcode UTF-16 and Windows-1252 CSV files to UTF-8 and record their `found_encoding`."""

    def transcode(content: bytes | None) -> tuple[str | None, bytes | None]:
        if content is None:
            return None, None
        if content[:2] == b"\xff\xfe" or content[1:2] == b"\0":
            encoding = "utf-16le"
        elif content[:2] == b"\xfe\xff" or content[:1] == b"\0":
            encoding = "utf-16be"
        else:
            encoding = "windows-1252"
        return encoding, content.decode(encoding, "replace").encode()

    def transcode_batch(contents: pa.Array) -> pa.Array:
        result_type = pa.struct({"encoding": pa.string(), "content": pa.binary()})
        return pa.array(map(transcode, contents.to_pylist()), result_type)

    needs_transcoding = (
        f"file_format = 'csv' AND ({LOOKS_LIKE_UTF16} OR NOT is_valid_utf8(file_bytes))"
    )
    non_utf8_bytes = F.when(F.expr(needs_transcoding), F.col("file_bytes"))
    transcoded = F.arrow_udf(transcode_batch, "encoding string, content binary")(
        non_utf8_bytes
    )
    transcoded_df = describe_files(files_df).withColumn("recoded", transcoded)
    return transcoded_df.selectExpr(
        "* EXCEPT (file_bytes, recoded)",
        "coalesce(recoded.content, file_bytes) AS file_bytes",
        "recoded.encoding AS found_encoding",
    )


def describe_files(files_df: DataFrame) -> DataFrame:
    """Add `supplier` and `file_format` columns derived from the file name."""
    extension = F.lower(F.regexp_extract("file_name", r"\.([^.]*)\z", 1))
    return files_df.withColumns(
        {
            "supplier": F.regexp_replace("file_name", r"\.[^.]*\z", ""),
            "file_format": map_lookup(extension, FORMATS, "unsupported"),
        }
    )


def detect_dialects(files_df: DataFrame) -> DataFrame:
    """Add `encoding`, decoded `text`, `separator` and `headers` to every CSV file with a header."""
    decoded_df = describe_files(files_df).selectExpr(
        "* EXCEPT (file_bytes)",
        """CASE WHEN file_format <> 'csv' THEN NULL
                WHEN startswith(file_bytes, X'EFBBBF') THEN substring(file_bytes, 4)
                ELSE file_bytes END AS content""",
        "is_valid_utf8(string(content)) AS is_utf8",
        "if(is_utf8, string(content), decode(content, 'ISO-8859-1')) AS text",
    )
    encoding_expr = (
        "coalesce(found_encoding, 'utf-8')"
        if "found_encoding" in files_df.columns
        else "'utf-8'"
    )
    header = F.col("header_line")
    outside_quotes = F.regexp_replace(header, '"[^"]*"', "")
    separator = case_when(
        ((outside_quotes.contains(candidate), candidate) for candidate in SEPARATORS),
        F.when(header.isNotNull(), SEPARATORS[-1]),
    )
    return (
        decoded_df.withColumn(
            "header_line", null_if_empty(delimited.first_line("text"))
        )
        .withColumn("separator", separator)
        .select(
            "*",
            F.expr(
                f"nvl2(header_line, if(is_utf8, {encoding_expr}, 'iso-8859-1'), NULL) AS encoding"
            ),
            delimited.parse_fields(header, "separator").alias("headers"),
        )
        .drop("content", "is_utf8", "header_line")
    )


def _match_standard_columns(headers: ColumnOrName) -> Column:
    """Map each header to its standard column name, or null if none matches."""

    def match_header(header: Column) -> Column:
        lowercased = F.lower(header)
        return case_when(
            (lowercased.rlike(regex), name) for name, regex in HEADER_PATTERNS.items()
        )

    return F.transform(headers, match_header)


def _select_standard_columns(
    df: DataFrame, values: Column, *extra_exprs: str
) -> DataFrame:
    value_exprs = (f"values[{i}] AS {name}" for i, name in enumerate(STANDARD_COLUMNS))
    lineage_cols = ("file_id", "row_no", "supplier")
    return df.withColumn("values", values).selectExpr(
        *lineage_cols, *value_exprs, *extra_exprs
    )


def map_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per header field of each CSV file, with the standard column it maps to."""
    headers_df = detect_dialects(files_df).select("file_id", "headers")
    return (
        with_pushdown_barrier(headers_df, supplied=_match_standard_columns("headers"))
        .select("*", F.posexplode("supplied").alias("at", "standard_column"))
        .selectExpr(
            "file_id",
            "at + 1 AS position",
            "headers[at] AS header",
            "standard_column",
            "array_position(supplied, standard_column) <=> at + 1 AS used",
        )
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse all CSV files into the standard columns without a shuffle.

    Records with more fields than the header get a null `row_no` and populate `rejected_fields`.
    """
    records = delimited.split_data_records("text", "separator")
    decoded_df = detect_dialects(files_df).filter("file_format = 'csv'")
    tokenized_df = with_pushdown_barrier(
        decoded_df.withColumn("supplied", _match_standard_columns("headers")),
        width=F.size("supplied"),
        places=array_positions("supplied", STANDARD_COLUMNS),
        records=F.transform(
            records, lambda record: delimited.split_raw_fields(record, "separator")
        ),
    )
    valid_first_expr = """concat(filter(records, fields -> size(fields) <= width),
                            filter(records, fields -> size(fields) > width))"""
    rows_df = tokenized_df.selectExpr(
        "file_id",
        "supplier",
        "width",
        "places",
        f"posexplode({valid_first_expr}) AS (at, fields)",
    ).withColumn("row_no", F.expr("if(size(fields) <= width, at + 1L, NULL)"))

    def get_value(position: Column) -> Column:
        return F.when(
            position > 0, delimited.field_value_at("fields", position)
        ).otherwise("")

    rejected_expr = "if(row_no IS NULL, fields, NULL) AS rejected_fields"
    return _select_standard_columns(
        rows_df, F.transform("places", get_value), rejected_expr
    )


def _any_cell_matches(cells: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.exists(cells, lambda cell: cell.rlike(pattern)), F.lit(False))


def _extract_table_rows(files_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return sheet rows and trimmed, non-empty PDF rows, treating each PDF as a single table."""
    documents_df = describe_files(files_df).filter("file_format IN ('sheet', 'page')")
    documents_df = documents_df.selectExpr(
        "file_id", "supplier", "file_format = 'page' AS is_page"
    )
    trimmed_cells = F.transform("cells", lambda cell: trim(empty_if_null(cell)))
    return (
        lookup_join(cells_df, documents_df, "file_id", "row_id", "inner")
        .filter("NOT is_page OR concat_ws('', cells) <> ''")
        .withColumns(
            {
                "sheet": F.expr("if(is_page, '', sheet)"),
                "cells": F.when(F.col("is_page"), trimmed_cells).otherwise(
                    F.col("cells")
                ),
            }
        )
    )


def _detect_table_layouts(rows_df: DataFrame) -> DataFrame:
    """Detect each table's header row (`header_id`), if any, and column positions (`places`)."""
    table_keys = ["file_id", "sheet", "is_page"]
    row = F.struct("row_id", "cells")
    top_rows_df = (
        top_per_group(rows_df, table_keys, ["row_id"], 2)
        .groupBy(table_keys)
        .agg(
            F.min_by(row, "rank").alias("first"), F.max_by(row, "rank").alias("second")
        )
    )
    pdf_header = F.when(
        ~_any_cell_matches("first.cells", PAGE_DATA_PATTERN), F.col("first")
    )
    header = case_when(
        [
            (F.col("is_page"), pdf_header),
            (_any_cell_matches("second.cells", SHEET_HEADER_PATTERN), F.col("second")),
        ],
        F.col("first"),
    )
    return (
        top_rows_df.withColumn("header", header)
        .withColumn(
            "supplied",
            _match_standard_columns(F.expr("coalesce(header.cells, array())")),
        )
        .select(
            "file_id",
            "sheet",
            F.col("header.row_id").alias("header_id"),
            array_positions("supplied", STANDARD_COLUMNS).alias("places"),
        )
    )


def parse_documents(files_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Parse the data rows of all sheets and PDF tables into the standard columns.

    Columns absent from every header in a file are empty strings; missing cells are null.
    """
    rows_df = _extract_table_rows(files_df, cells_df)
    layouts_df = materialize(_detect_table_layouts(rows_df))
    presence_flags = F.array(
        *(F.expr(f"max(places[{i}]) > 0") for i in range(len(STANDARD_COLUMNS)))
    )
    column_presence_df = layouts_df.groupBy("file_id").agg(
        presence_flags.alias("supplied")
    )
    layouts_df = lookup_join(
        layouts_df, column_presence_df, "file_id", "sheet", "inner"
    )

    def get_value(position: Column, is_present: Column) -> Column:
        cell = F.get("cells", position - 1)
        return (
            F.when(~is_present, "")
            .when(F.col("is_page"), cell)
            .otherwise(null_if_empty(cell))
        )

    records_df = materialize(
        lookup_join(rows_df, layouts_df, ["file_id", "sheet"], "row_id", "inner")
        .filter("header_id IS NULL OR row_id > header_id")
        .select(
            "file_id",
            "row_id",
            "supplier",
            F.zip_with("places", "supplied", get_value).alias("v"),
        )
    )
    numbered_df = add_row_numbers(
        records_df, "row_no", ["row_id"], ["file_id"], F.shiftright("row_id", 16)
    )
    return _select_standard_columns(numbered_df, F.col("v"))


def count_rows_per_file(
    files_df: DataFrame,
    rows_df: DataFrame,
    readable: Collection[str] = frozenset(FORMATS.values()),
) -> DataFrame:
    """Return each file's `row_count`, with a `problem` if it has no rows or a suspect encoding."""
    is_zip = F.expr("startswith(file_bytes, X'504B')")
    no_rows_reason = case_when(
        [
            (~F.col("file_format").isin(*readable), "unsupported format"),
            (
                (F.col("file_format") == "sheet") & ~is_zip,
                "not read: no .xlsx workbook",
            ),
            (F.expr("file_format <> 'csv'"), "no table found"),
            (F.expr("coalesce(length(file_bytes), 0) = 0"), "no content"),
        ],
        "no sound record below the header",
    )
    is_utf16_csv = F.expr(f"file_format = 'csv' AND {LOOKS_LIKE_UTF16}")
    encoding_warning = F.when(
        is_utf16_csv, "misread: looks like UTF-16, which needs detect_encodings"
    )
    file_cols = ["file_id", "file_name", "file_format"]
    return (
        describe_files(files_df)
        .select(
            *file_cols,
            no_rows_reason.alias("why_none"),
            encoding_warning.alias("doubt"),
        )
        .join(rows_df.groupBy("file_id").count(), "file_id", "left")
        .selectExpr(
            *file_cols,
            "coalesce(count, 0) AS row_count",
            "coalesce(doubt, nvl2(count, NULL, why_none)) AS problem",
        )
    )
