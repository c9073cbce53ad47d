"""Decode binary workbooks and PDFs into rows of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.columns import union_by_name
from catalogspark.sources.pdf_tables import decode_pdf_tables
from catalogspark.sources.suppliers import describe_files
from catalogspark.sources.workbooks import decode_workbooks


def decode_documents(files_df: DataFrame) -> DataFrame:
    """Decode all readable workbooks and PDFs into the `catalogue_cells` schema.

    `row_id` gives the reading order within a file. Empty cells are null. Unreadable files,
    such as corrupt files or pre-2007 workbooks, produce no rows.
    """
    described_df = describe_files(files_df)
    cells_df = union_by_name(
        [
            decode_workbooks(described_df.filter("file_format = 'sheet'")),
            decode_pdf_tables(described_df.filter("file_format = 'page'")),
        ]
    )
    dense_cells_expr = """transform(array_repeat(0, coalesce(width, 0)), (unused, at) ->
        get(filled.text, int(array_position(filled.place, at)) - 1)) AS cells"""
    return (
        cells_df.groupBy("file_id", "sheet_no", "sheet", "row")
        .agg(
            F.collect_list(F.struct("place", "text")).alias("filled"),
            F.expr("max(greatest(width, place + 1)) AS width"),
        )
        .selectExpr(
            "shiftleft(bigint(sheet_no), 32) + row AS row_id",
            "file_id",
            "sheet",
            dense_cells_expr,
        )
    )
