"""Read and write Parquet, JSON Lines and CSV so that values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"

# Follow RFC 4180. By default, Spark escapes with backslashes and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": False}, "csv": CSV_OPTIONS}
READ_OPTIONS = {"parquet": {}, "json": {}, "csv": {**CSV_OPTIONS, "multiLine": True}}


def write(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory of part files.

    CSV files start with a byte-order mark so spreadsheet programs decode accents correctly.
    """
    if file_format == "csv":
        first_col = next(name for name in df.columns if name not in partition_by)
        df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.save(path, file_format, **WRITE_OPTIONS[file_format])


def read(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Load files. Without a schema, CSV columns are named from the header and read as strings."""
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def csv_header(columns: Sequence[str]) -> str:
    """Return the contents of a header-only CSV file."""
    return BYTE_ORDER_MARK + ",".join(columns) + "\n"
