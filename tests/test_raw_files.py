"""Tests for inventory and supplier ingestion, using synthetic files written to disk."""

import base64
import io
import zipfile
import zlib
from collections import defaultdict
from dataclasses import replace

import pytest

from catalogspark.plans import catalogue, inventory, suppliers
from catalogspark.sources.documents import decode_documents
from tests.support import (
    configured,
    create_df,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

WORKBOOK_PARTS = {
    "xl/workbook.xml": """<workbook xmlns:r="urn:links"><sheets>
        <sheet name="R&amp;D" sheetId="2" r:id="rId7"/><sheet r:id="rId1" name="Old"/>
        </sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": """<Relationships>
        <Relationship Id="rId1" Target="worksheets/sheet1.xml"/>
        <Relationship Target="/xl/worksheets/sheet2.xml" Id="rId7"/></Relationships>""",
    "xl/sharedStrings.xml": """<sst><si><t>Name</t></si><si><t/></si>
        <si><r><t xml:space="preserve"> Gly</t></r><r><t>c&#233;rol &lt;</t></r></si></sst>""",
    "xl/worksheets/sheet2.xml": """<worksheet><cols><col min="1"/></cols><sheetData>
        <row r="1"><c r="A1" t="s"><v>0</v></c>
            <c r="C1" t="inlineStr"><is><t>Prix</t></is></c></row>
        <row r="2"/>
        <row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" s="1"/>
            <c r="C3"><f>1+1</f><v>2.5</v></c></row>
        </sheetData></worksheet>""",
    "xl/worksheets/sheet1.xml": """<x:worksheet><x:sheetData>
        <x:row><x:c t="str"><x:v>CAS</x:v></x:c></x:row>
        <x:row><x:c t="str"><x:v>56-81-5</x:v></x:c></x:row></x:sheetData></x:worksheet>""",
}

PDF_PAGE_CONTENT = rb"""BT /F1 12 Tf 100 700 Td (Price list) Tj ET
    q 1 0 0 1 100 500 cm 0 0 200 60 re 100 0 m 100 60 l 0 40 m 200 40 l S
    BT 1 0 0 1 5 45 Tm (Produit) Tj 100 0 Td [(Co) -20 (\373t)] TJ ET
    BT 12 TL 5 25 Td (Oil \(raw\)) Tj T* (grade (A)) Tj ET Q"""


def build_workbook(parts=WORKBOOK_PARTS):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_pdf(page=PDF_PAGE_CONTENT):
    streams = [
        (
            b"/Filter [/ASCII85Decode /FlateDecode]",
            base64.a85encode(zlib.compress(page)) + b"~>",
        ),
        (b"/Subtype /Image /Filter /FlateDecode", b"not a page"),
        (b"", b"10 10 50 20 re 60 10 50 20 re S BT 65 15 Td (9,50 \x80) Tj ET"),
    ]
    template = b"%d 0 obj\n<< %s >>\nstream\n%s\nendstream\nendobj\n"
    return b"%PDF-1.4\n" + b"".join(
        template % (n, *stream) for n, stream in enumerate(streams, 1)
    )


def write_drop_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_decodes_workbooks_and_pdfs_and_skips_corrupt_files(spark):
    files = [
        ("a.xlsx", build_workbook()),
        ("b.PDF", build_pdf()),
        ("cut.xlsx", build_workbook()[:300]),
        ("old.xls", b"\xd0\xcf\x11\xe0"),
        ("bad.pdf", b"1 0 obj << /Filter /FlateDecode >> stream\nxx endstream"),
        ("none.pdf", None),
    ]
    files_df = create_df(
        spark, "catalogue_files", [{"file_name": n, "file_bytes": b} for n, b in files]
    )
    decoded = (
        decode_documents(files_df).sort("file_id", "row_id").drop("row_id").collect()
    )
    assert list(map(tuple, decoded)) == [
        (1, "R&D", ["Name", None, "Prix"]),
        (1, "R&D", []),
        (1, "R&D", [" Glycérol <", None, "2.5"]),
        (1, "Old", ["CAS"]),
        (1, "Old", ["56-81-5"]),
        (2, "page 1", ["Produit", "Coût"]),
        (2, "page 1", ["Oil (raw)\ngrade (A)", None]),
        (2, "page 2", [None, "9,50 €"]),
    ]


def test_supplier_folder_ingest_parses_files_by_format(
    spark, tmp_path, store, settings
):
    french_csv = "ingredient_name;cas;prix;unité;devise;qté_min\nGlycerin;56-81-5;12,50;kg;EUR;25kg\n"
    files = {
        "A & B 100%.csv": (french_csv + "1;2;3;4;5;6;7").encode("latin-1"),
        "Book.xlsx": build_workbook(),
        "Print.pdf": build_pdf(),
        "Broken.xlsx": build_workbook()[:300],
        "Old.xls": b"\xd0\xcf\x11\xe0",
        "Note.txt": b"hello",
        "Empty 1%.csv": b"",
        "_Under.csv": french_csv.encode(),
        "may/.late/Deep.csv": french_csv.encode(),
    }
    file_settings = replace(
        settings, supplier_path=write_drop_folder(tmp_path / "the drop", files)
    )
    result_df = suppliers.supplier_folder_ingest(spark, "", file_settings)
    assert collect_sorted_tuples(result_df.drop("file_id", "source", "min_order")) == [
        (1, "A & B 100%", "Glycerin", "56-81-5", "12,50", "kg", "EUR"),
        (1, "Book", None, None, None, "", ""),
        (1, "Print", "Oil (raw)\ngrade (A)", "", "", "", ""),
        (2, "Book", " Glycérol <", None, "2.5", "", ""),
        (2, "Print", "", "", "9,50 €", "", ""),
        (3, "Book", None, "56-81-5", None, "", ""),
    ]
    quarantined_df = store.table("quarantine/supplier_files_without_rows").read()
    assert collect_sorted_tuples(quarantined_df.select("file_name", "problem")) == [
        ("Broken.xlsx", "no table found"),
        ("Deep.csv", "not read: its name or its folder's starts with _ or a dot"),
        ("Empty 1%.csv", "no content"),
        ("Note.txt", "unsupported format"),
        ("Old.xls", "not read: no .xlsx workbook"),
        ("_Under.csv", "not read: its name or its folder's starts with _ or a dot"),
    ]
    assert store.table("supplier_files").read().count() == len(files)
    assert store.table("quarantine/long_supplier_records").read().count() == 1


def test_xlsx_floats_and_pdf_clip_paths_and_backgrounds_do_not_corrupt_prices(
    spark, tmp_path, settings
):
    def start_row_xml(*texts):
        return "<row>" + "".join(f'<c t="str"><v>{text}</v></c>' for text in texts)

    sheet = f"""{start_row_xml("Name", "Unit", "Price")}</row>
        {start_row_xml("Urea", "g")}<c><v>4.4999999999999998E-2</v></c></row>"""
    sheets = {"xl/worksheets/sheet1.xml": sheet, "xl/worksheets/sheet2.xml": ""}
    unstroked_content = b"0 0 600 800 re W n 5 5 590 790 re f BT 205 525 Td (3) Tj ET "
    files = {
        "Book.xlsx": build_workbook(WORKBOOK_PARTS | sheets),
        "Print.pdf": build_pdf(unstroked_content + PDF_PAGE_CONTENT),
    }
    folder = write_drop_folder(tmp_path / "drop", files)
    supplier_only_settings = replace(
        settings, supplier_path=folder, use_inventory=False
    )
    catalogue_df = catalogue.catalogue_build(spark, "", supplier_only_settings).filter(
        "canonical_name <> ''"
    )
    assert collect_sorted_tuples(
        catalogue_df.select("canonical_name", "price_eur_per_kg")
    ) == [
        ("Oil (Raw) Grade (A)", 3.0),
        ("Urea", 45.0),
    ]


def test_moving_a_folder_preserves_file_ids_and_order(spark, tmp_path, settings):
    files = {f"{name}.csv": b"Name;Price\nUrea;1\n" for name in ("A", "B", "old/A")}
    original_settings, moved_settings = (
        replace(settings, supplier_path=write_drop_folder(tmp_path / subdir, files))
        for subdir in ("here", "over/there")
    )
    rows = collect_sorted_tuples(
        suppliers.supplier_csv_parse(spark, "", original_settings)
    )
    assert len({row[0] for row in rows}) == 3
    assert (
        collect_sorted_tuples(suppliers.supplier_csv_parse(spark, "", moved_settings))
        == rows
    )


def test_encodings_are_detected_when_enabled_and_utf16_is_quarantined_otherwise(
    spark, tmp_path, store, settings
):
    text = "Nom;Prix\nCœur;2 €\n"
    encodings = ["utf-8", "utf-16", "utf-16-be", "utf-16-le", "windows-1252"]
    files = {f"{encoding}.csv": text.encode(encoding) for encoding in encodings}
    file_settings = replace(
        settings, supplier_path=write_drop_folder(tmp_path / "drop", files)
    )
    suppliers.supplier_csv_parse(spark, "", file_settings)
    quarantined_df = store.table("quarantine/supplier_files_without_rows").read()
    assert quarantined_df.filter("contains(problem, 'UTF-16')").count() == 3

    detection_settings = replace(file_settings, detect_encodings=True)
    result_df = suppliers.supplier_csv_parse(spark, "", detection_settings)
    assert (
        collect_sorted_tuples(result_df.select("ingredient_name", "price_raw"))
        == [("Cœur", "2 €")] * 5
    )
    detected_files = suppliers.supplier_file_detect(
        spark, "", detection_settings
    ).collect()
    assert {row.encoding for row in detected_files} == {
        "utf-8",
        "utf-16le",
        "utf-16be",
        "windows-1252",
    }


def test_missing_supplier_folder_returns_empty_dataframe(spark, tmp_path, settings):
    missing_folder_settings = replace(settings, supplier_path=str(tmp_path / "nowhere"))
    result_df = suppliers.supplier_folder_ingest(spark, "", missing_folder_settings)
    assert (len(result_df.columns), result_df.count()) == (10, 0)


def test_inventory_files_split_across_partitions_match_lines_table(
    spark, small_dir, tmp_path, settings
):
    folder = tmp_path / "release"
    text_by_file = defaultdict(str)
    folder.mkdir()
    for line in sorted(
        read_stored_rows(small_dir, "inventory_lines"), key=lambda line: line["line_id"]
    ):
        text_by_file[line["file_name"]] += line["line_text"] + "\r\n"
    for name, text in text_by_file.items():
        (folder / name).write_bytes(text.encode("utf-8-sig"))
    file_settings = replace(settings, inventory_path=str(folder))
    for job in (inventory.inventory_etl, inventory.inventory_load_report):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
            actual = collect_sorted_tuples(
                job(spark, "", file_settings).drop("line_id")
            )
        assert actual == collect_sorted_tuples(job(spark, small_dir).drop("line_id"))


def test_dropped_inventory_records_are_counted_and_quarantined(
    spark, tmp_path, store, settings
):
    texts = ["sep=,", "INCI name,CAS No", "a,1", "b,2,", "c", "nan,3", " A ,4"]
    lines = [{"file_name": "good.csv", "line_text": text} for text in texts]
    headerless_lines = [{"file_name": "bad.csv", "line_text": "d,5"}]
    data_dir = write_tables(tmp_path / "data", inventory_lines=lines + headerless_lines)
    clean_df = inventory.inventory_etl(spark, data_dir, settings)
    assert collect_sorted_tuples(clean_df.select("inci_name", "cas")) == [
        ("A", "1"),
        ("C", None),
    ]
    report = store.read_report("clean_inventory")
    assert [report[f"{kind}_records"] for kind in ("long", "nameless", "repeated")] == [
        1,
        1,
        1,
    ]
    long_records_df = store.table("quarantine/long_inventory_records").read()
    assert collect_sorted_tuples(long_records_df) == [(4, "good.csv", "b,2,")]
    headerless_files_df = store.table(
        "quarantine/inventory_files_without_header"
    ).read()
    assert collect_sorted_tuples(headerless_files_df) == [("bad.csv", 1)]

    with pytest.raises(ValueError, match="header"):
        inventory.inventory_etl(
            spark, write_tables(tmp_path / "bad", inventory_lines=headerless_lines)
        )
