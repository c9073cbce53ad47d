"""Round-trip tests that write cells to XLSX and PDF files and decode them again."""

from collections import defaultdict
from itertools import groupby

from catalogspark.sources.documents import decode_documents
from tests.office_files import build_pdf, build_workbook
from tests.support import collect_dicts, create_df, read_stored_rows, write_tables


def non_empty_cells(rows, is_pdf):
    """Return (column index, encoded text) for each row's non-empty cells, skipping empty rows."""
    sparse_rows = (
        [(i, text) for i, text in enumerate(row["cells"]) if text] for row in rows
    )
    # The generated PDFs use a standard font that only supports Windows-1252 characters.
    encoding = "cp1252" if is_pdf else "utf-8"
    return [
        [(i, text.encode(encoding, "replace")) for i, text in row]
        for row in sparse_rows
        if row
    ]


def check_round_trip(spark, data_dir):
    files = read_stored_rows(data_dir, "catalogue_files")
    file_names = {row["file_id"]: row["file_name"].lower() for row in files}
    expected = defaultdict(list)
    decoded = defaultdict(list)
    generated_files = []
    for row in sorted(
        read_stored_rows(data_dir, "catalogue_cells"), key=lambda row: row["row_id"]
    ):
        if file_names.get(row["file_id"], "").endswith((".xlsx", ".xls", ".pdf")):
            expected[row["file_id"]].append(row)
    for file_id, rows in expected.items():
        sheet_groups = groupby(rows, lambda row: row["sheet"])
        sheets = [
            (name, [row["cells"] for row in group]) for name, group in sheet_groups
        ]
        content = (
            build_pdf(sheets)
            if file_names[file_id].endswith(".pdf")
            else build_workbook(sheets)
        )
        generated_files.append(
            {
                "file_id": file_id,
                "file_name": file_names[file_id],
                "file_bytes": content,
            }
        )
    for row in collect_dicts(
        decode_documents(create_df(spark, "catalogue_files", generated_files)).orderBy(
            "row_id"
        )
    ):
        decoded[row["file_id"]].append(row)

    assert expected
    for file_id, rows in expected.items():
        is_pdf = file_names[file_id].endswith(".pdf")
        actual = decoded.pop(file_id, [])
        assert non_empty_cells(actual, is_pdf) == non_empty_cells(rows, is_pdf)
        if not is_pdf:
            for column in ("sheet", "cells"):
                assert [row[column] for row in actual] == [row[column] for row in rows]
    assert not decoded


def test_dataset_cells_round_trip(spark, small_dir):
    check_round_trip(spark, small_dir)


def test_edge_case_cells_round_trip(spark, tmp_path):
    # Synthetic cells containing markup, escape characters and line breaks.
    rows = [
        ["<a> & </t>", None, " (x\\) "],
        [],
        [None],
        ["two\nlines", "", "é €"],
        ["é €"] * 30,
    ]
    files = [{"file_name": "a.xlsx"}, {"file_name": "b.PDF"}, {"file_name": "c.txt"}]
    cells = [
        {"file_id": n, "sheet": "R&D", "cells": row}
        for n in (1, 2, 3, 4)
        for row in rows
    ]
    check_round_trip(
        spark, write_tables(tmp_path, catalogue_files=files, catalogue_cells=cells)
    )
