"""Parse official inventory CSV files, handling preambles, varying columns and malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.functions import delimited
from catalogspark.functions.basic import case_when, map_lookup, array_positions
from catalogspark.functions.text import is_not_blank
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import first_per_group, add_row_numbers
from catalogspark.session import materialize

# Mapping from source header to output column name.
HEADERS = {
    "COSING Ref No": "ref_no",
    "INCI name": "inci_name",
    "INCI Name": "inci_name",
    "INN name": "inn_name",
    "Ph. Eur. Name": "ph_eur_name",
    "CAS No": "cas",
    "EINECS/ELINCS No": "ec",
    "Chem/IUPAC Name / Description": "description",
    "Restriction": "restriction",
    "Function": "function_list",
    "Update Date": "update_date",
}
HEADER_PATTERN = "INCI [Nn]ame"
INVENTORY_COLUMNS = list(dict.fromkeys(HEADERS.values()))

# monotonically_increasing_id stores the row index within a partition in its low bits.
ROW_COUNTER_BITS = 33


def read_inventory_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw files into one row per line, with `line_id`, `file_name` and `line_text`.

    Large files are read in parallel splits. `line_id` is ordered by file name, then line position.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << ROW_COUNTER_BITS) - 1)
    lines_df = materialize(
        spark.read.text(input_dir).select(
            F.col("_metadata.file_name"),
            F.col("_metadata.file_block_start").alias("piece_start"),
            row_index.alias("line_in_piece"),
            F.col("value").alias("line_text"),
        )
    )
    split_keys = ["file_name", "piece_start"]
    splits_df = add_row_numbers(
        lines_df.select(split_keys).distinct(), "piece_no", split_keys
    )
    line_id = F.shiftleft("piece_no", ROW_COUNTER_BITS) + F.col("line_in_piece")
    return lines_df.join(splits_df, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def _detect_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the header line ID, field count and column positions of each file with a header."""
    candidates_df = lines_df.filter(F.col("line_text").rlike(HEADER_PATTERN))
    headers = delimited.parse_fields("line_text", F.lit(","))
    return (
        first_per_group(candidates_df, ["file_name"], "line_id")
        .withColumn(
            "supplied", F.transform(headers, lambda header: map_lookup(header, HEADERS))
        )
        .select(
            "file_name",
            F.col("line_id").alias("header_id"),
            F.size("supplied").alias("width"),
            array_positions("supplied", INVENTORY_COLUMNS).alias("places"),
        )
    )


def parse_inventory(lines_df: DataFrame) -> DataFrame:
    """Classify each line by `kind` and parse 'record' lines into the inventory columns.

    The other kinds are 'headerless' (any line of a file without a header), 'preamble', 'header',
    'blank' and 'long' (more fields than the header). Long lines keep their `line_text`.
    """
    joined_df = lookup_join(
        lines_df, _detect_header_layouts(lines_df), "file_name", "line_id"
    )
    fields_df = with_pushdown_barrier(
        joined_df, fields=delimited.split_raw_fields("line_text", F.lit(","))
    )
    kind = case_when(
        [
            (F.isnull("header_id"), "headerless"),
            (F.expr("line_id < header_id"), "preamble"),
            (F.expr("line_id = header_id"), "header"),
            (~is_not_blank("line_text"), "blank"),
            (F.expr("size(fields) > width"), "long"),
        ],
        "record",
    )
    positions = F.expr("if(kind = 'record', places, NULL)")
    values = F.transform(
        positions, lambda position: delimited.field_value_at("fields", position)
    )
    return with_pushdown_barrier(
        fields_df.withColumn("kind", kind), values=values
    ).selectExpr(
        "line_id",
        "file_name",
        "kind",
        "if(kind = 'long', line_text, NULL) AS line_text",
        *(f"values[{i}] AS {name}" for i, name in enumerate(INVENTORY_COLUMNS)),
    )
