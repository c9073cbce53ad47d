"""Jobs that ingest files from the supplier drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources import suppliers
from catalogspark.sources.documents import decode_documents
from catalogspark.sources.files import FileSystem
from catalogspark.sources.store import Store
from catalogspark.sources.tables import (
    SCHEMAS,
    empty_table,
    has_table,
    read_table,
    table_path,
)


def has_supplier_folder(spark: SparkSession, data_dir: str, settings: Settings) -> bool:
    path = settings.supplier_path or table_path(data_dir, "catalogue_files")
    return FileSystem(spark, path).exists(path)


def load_supplier_files(
    spark: SparkSession, data_dir: str, settings: Settings, spread: bool = False
) -> DataFrame:
    """Load the files at `supplier_path`, or the `catalogue_files` table if it is unset.

    Returns an empty DataFrame if the source does not exist.
    """
    if not has_supplier_folder(spark, data_dir, settings):
        return empty_table(spark, SCHEMAS["catalogue_files"])
    if settings.supplier_path:
        files = suppliers.read_supplier_folder(spark, settings.supplier_path)
    else:
        files = read_table(spark, data_dir, "catalogue_files", spread)
    return suppliers.recode_to_utf8(files) if settings.detect_encodings else files


def _count_rows_per_file(
    rows: DataFrame, data_dir: str, settings: Settings
) -> DataFrame:
    """Return every input file with its parsed row count and any ingestion problem."""
    spark = rows.sparkSession
    file_stats = suppliers.count_rows_per_file(
        load_supplier_files(spark, data_dir, settings), rows
    )
    if settings.supplier_path and has_supplier_folder(spark, data_dir, settings):
        return file_stats.union(
            suppliers.list_skipped_files(spark, settings.supplier_path)
        )
    return file_stats


def _load_csv_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return suppliers.parse_csv_files(
        load_supplier_files(spark, data_dir, settings, spread=True)
    )


def _select_valid_records(records: DataFrame) -> DataFrame:
    return records.dropna(subset="row_no").select(suppliers.ROW_COLUMNS)


def _quarantine_long_records(records: DataFrame, store: Store) -> None:
    rejected = records.filter("row_no IS NULL").select(
        "file_id", "supplier", "rejected_fields"
    )
    store.quarantine("long_supplier_records", rejected)


def _parse_document_rows(
    files: DataFrame, data_dir: str, settings: Settings
) -> DataFrame:
    spark = files.sparkSession
    if settings.supplier_path or not has_table(spark, data_dir, "catalogue_cells"):
        cells = materialize(decode_documents(files))
    else:
        cells = read_table(spark, data_dir, "catalogue_cells")
    return suppliers.parse_documents(files, cells)


def _filter_files_by_format(file_format: str, files: DataFrame) -> DataFrame:
    return suppliers.describe_files(files).filter(F.col("file_format") == file_format)


def _quarantine_files_without_rows(file_stats: DataFrame, store: Store) -> None:
    store.quarantine("supplier_files_without_rows", file_stats.dropna(subset="problem"))


def _union_supplier_rows(records: DataFrame, document_rows: DataFrame) -> DataFrame:
    return (
        _select_valid_records(records)
        .union(document_rows)
        .withColumn("source", F.lit("supplier"))
    )


def load_supplier_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the parsed rows of all supplier files without writing any output tables."""
    document_rows = _parse_document_rows(
        load_supplier_files(spark, data_dir, settings), data_dir, settings
    )
    return _union_supplier_rows(
        _load_csv_records(spark, data_dir, settings), document_rows
    )


def ingest_folder(store: Store, data_dir: str, settings: Settings) -> DataFrame:
    """Publish and return all supplier rows, quarantining problem files and rejected records."""
    spark = store.spark
    files = load_supplier_files(spark, data_dir, settings)
    records, document_rows = run_concurrently(
        spark,
        lambda: materialize(_load_csv_records(spark, data_dir, settings)),
        lambda: _parse_document_rows(files, data_dir, settings),
    )
    rows = store.publish("supplier_rows", _union_supplier_rows(records, document_rows))
    file_stats = _count_rows_per_file(rows, data_dir, settings)
    run_concurrently(
        spark,
        lambda: _quarantine_files_without_rows(
            store.publish("supplier_files", file_stats), store
        ),
        lambda: _quarantine_long_records(records, store),
    )
    return rows


def supplier_file_detect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect each file's format and, for CSV, its encoding, separator and column count.

    Returns one row per file. Text that is not valid UTF-8 is decoded as Latin-1, and the separator
    is the first supported one found in the header.
    """
    return suppliers.detect_dialects(
        load_supplier_files(spark, data_dir, settings)
    ).selectExpr(
        "file_id",
        "file_format",
        "encoding",
        "separator",
        "array_size(headers) AS column_count",
    )


def supplier_header_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map French and English CSV headers to standard columns and flag which are used.

    Returns one row per header field. If several map to the same column, only the leftmost is used.
    """
    return suppliers.map_headers(
        load_supplier_files(spark, data_dir, settings, spread=True)
    )


def supplier_csv_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse CSV files with varying encodings, separators and headers into the standard schema.

    `row_no` numbers the records within each file. Empty fields become null, and missing columns
    become empty strings. Records with too many fields and files without rows are quarantined.
    """
    store = Store(spark, settings.out_dir)
    records = materialize(_load_csv_records(spark, data_dir, settings))
    rows = _select_valid_records(records)
    run_concurrently(
        spark,
        lambda: _quarantine_files_without_rows(
            _filter_files_by_format(
                "csv", _count_rows_per_file(rows, data_dir, settings)
            ),
            store,
        ),
        lambda: _quarantine_long_records(records, store),
    )
    return rows


def supplier_sheet_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse all workbook sheets, with or without a title row, into the standard schema.

    Each sheet has its own header, and `row_no` is sequential across all sheets in a file.
    """
    files = _filter_files_by_format(
        "sheet", load_supplier_files(spark, data_dir, settings)
    )
    return _parse_document_rows(files, data_dir, settings)


def supplier_page_parse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse PDF tables into the standard schema and quarantine PDFs that yield no rows.

    All pages of a file are treated as one table. Its first row is the header, unless it contains
    a CAS number.
    """
    files = _filter_files_by_format(
        "page", load_supplier_files(spark, data_dir, settings)
    )
    rows = _parse_document_rows(files, data_dir, settings)
    file_stats = _filter_files_by_format(
        "page", _count_rows_per_file(rows, data_dir, settings)
    )
    _quarantine_files_without_rows(file_stats, Store(spark, settings.out_dir))
    return rows


def supplier_folder_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the supplier folder into one table, recording each file's row count or failure reason.

    The reader is selected by file extension. A bad file never fails the run or affects another
    file's rows, and a missing folder produces an empty table.
    """
    return ingest_folder(Store(spark, settings.out_dir), data_dir, settings)


def supplier_file_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each file's row count or failure reason, to identify suppliers needing follow-up."""
    return _count_rows_per_file(
        load_supplier_rows(spark, data_dir, settings), data_dir, settings
    )
