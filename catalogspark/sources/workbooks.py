"""Read cells from Office Open XML workbooks. Python only unzips the files; Spark parses the XML."""

from __future__ import annotations

import io
import re
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName
from catalogspark.functions.text import null_if_empty
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.partitioning import repartition_for_parallelism
from catalogspark.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

REQUIRED_PARTS_PATTERN = re.compile(
    r"xl/(workbook|sharedStrings|worksheets/[^/]+|_rels/workbook)\.xml(\.rels)?"
)

# Stored numbers have floating-point noise and often an exponent. This formats them as displayed.
PLAIN_DECIMAL = "0." + "#" * 15

UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _unzip(content: bytes | None) -> list[tuple[str, str]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = set(filter(REQUIRED_PARTS_PATTERN.fullmatch, archive.namelist()))
            return [(name, archive.read(name).decode()) for name in names]
    except UNZIP_ERRORS:
        return None


def _unzip_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        map(_unzip, contents.to_pylist()), pa.map_(pa.string(), pa.string())
    )


def _extract_elements(xml: ColumnOrName, tag: str, group: int = 0) -> Column:
    """Extract all elements with the given tag, in full (group 0) or content only (group 1)."""
    tag_pattern = rf"(?:\w+:)?{tag}"
    pattern = rf"(?s)<{tag_pattern}(?:\s[^>]*?)?(?:/>|>(.*?)</{tag_pattern}>)"
    return F.regexp_extract_all(xml, F.lit(pattern), group)


def _extract_attribute(element: ColumnOrName, name: str) -> Column:
    return null_if_empty(
        F.regexp_extract(element, rf"""^<[^>]*?\s{name}=(["'])(.*?)\1""", 2)
    )


def _unescape_xml(text: Column) -> Column:
    document = F.concat(F.lit("<r><t>"), text, F.lit("</t></r>"))
    parsed = F.from_xml(document, "t string", {"ignoreSurroundingSpaces": "false"})
    return F.when(text.contains("&"), F.coalesce(parsed["t"], text)).otherwise(text)


def _extract_text(element: ColumnOrName) -> Column:
    return _unescape_xml(F.array_join(_extract_elements(element, "t", 1), ""))


def _extract_sheets(parts_df: DataFrame) -> DataFrame:
    """Return each sheet's `xml`, name (`sheet`) and position in the workbook (`sheet_no`)."""
    sheets_df = parts_df.filter("part = 'xl/workbook.xml'").select(
        "file_id",
        F.posexplode(_extract_elements("xml", "sheet")).alias("sheet_no", "entry"),
    )
    sheets_df = sheets_df.select(
        "file_id",
        "sheet_no",
        _unescape_xml(_extract_attribute("entry", "name")).alias("sheet"),
        _extract_attribute("entry", r"\w+:id").alias("link"),
    )
    rels_df = parts_df.filter("part = 'xl/_rels/workbook.xml.rels'").select(
        "file_id", F.explode(_extract_elements("xml", "Relationship")).alias("entry")
    )
    target = F.regexp_replace(_extract_attribute("entry", "Target"), "^(/xl/)?", "xl/")
    rels_df = rels_df.select(
        "file_id", _extract_attribute("entry", "Id").alias("link"), target.alias("part")
    )
    return sheets_df.join(rels_df, ["file_id", "link"]).join(
        parts_df, ["file_id", "part"]
    )


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the cells of all readable workbooks: `sheet_no`, `sheet`, `row`, `place`, `text`."""
    unzipped = F.arrow_udf(_unzip_batch, "map<string, string>")("file_bytes")
    parts_df = materialize(
        files_df.select("file_id", F.explode(unzipped).alias("part", "xml"))
    )
    shared_strings_df = (
        parts_df.filter("part = 'xl/sharedStrings.xml'")
        .select(
            "file_id",
            F.posexplode(_extract_elements("xml", "si")).alias("shared_no", "entry"),
        )
        .select("file_id", "shared_no", _extract_text("entry").alias("shared_text"))
    )
    sheet_cols = ["file_id", "sheet_no", "sheet"]
    rows_df = _extract_sheets(parts_df).select(
        *sheet_cols, F.posexplode(_extract_elements("xml", "row")).alias("row", "xml")
    )
    cells_df = repartition_for_parallelism(rows_df, "file_id", "row").select(
        *sheet_cols,
        "row",
        F.posexplode_outer(_extract_elements("xml", "c")).alias("at", "cell"),
    )

    column_letters = F.regexp_extract_all(
        _extract_attribute("cell", "r"), F.lit("(?<![A-Z]{3})[A-Z]"), 0
    )
    column_no = F.aggregate(
        column_letters, F.lit(0), lambda acc, letter: acc * 26 + F.ascii(letter) - 64
    )
    cell_type = _extract_attribute("cell", "t")
    value = F.get(_extract_elements("cell", "v", 1), 0)
    numeric_value = F.when(
        cell_type.isNull() | (cell_type == "n"), value.try_cast("double")
    )
    display_value = F.coalesce(
        F.call_function("format_number", numeric_value, F.lit(PLAIN_DECIMAL)), value
    )
    inline_text = F.when(cell_type == "inlineStr", _extract_text("cell")).otherwise(
        _unescape_xml(display_value)
    )
    parsed_df = cells_df.select(
        *sheet_cols,
        "row",
        F.coalesce(column_no - 1, "at").alias("place"),
        F.when(cell_type == "s", value.try_cast("int")).alias("shared_no"),
        inline_text.alias("own_text"),
    )
    return lookup_join(
        parsed_df, shared_strings_df, ["file_id", "shared_no"], "row"
    ).selectExpr(
        *sheet_cols, "row", "place", "nvl2(shared_no, shared_text, own_text) AS text"
    )
