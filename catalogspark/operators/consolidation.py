"""Union inventory and supplier rows, then deduplicate them to one row per substance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.operators.columns import union_by_name
from catalogspark.operators.deduplication import (
    deduplicate,
    score_completeness,
    trace_record_lineage,
)
from catalogspark.sources.tables import conform

# The source label of rows from the official inventory.
INVENTORY_SOURCE = "COSING"

CONSOLIDATED_SCHEMA = """
    source string, origin_id bigint, row_no bigint,
    ref_no string, inci_name string, inn_name string, ph_eur_name string, cas string, ec string,
    description string, restriction string, function_list string, update_date string,
    cid string, smiles string, inchi string, formula string, iupac_name string, checked boolean,
    supplier string, ingredient_name string, price_raw string, unit string, currency string,
    min_order string"""


def consolidate(inventory: DataFrame | None, offers: DataFrame | None) -> DataFrame:
    """Union both sources into `CONSOLIDATED_SCHEMA`, filling missing columns with null."""
    sources = []
    if inventory is not None:
        lineage_exprs = (
            f"'{INVENTORY_SOURCE}' AS source",
            "line_id AS origin_id",
            "0L AS row_no",
        )
        sources.append(inventory.selectExpr("*", *lineage_exprs))
    if offers is not None:
        sources.append(offers.withColumnRenamed("file_id", "origin_id"))
    if not sources:
        raise ValueError("Neither the inventory nor a supplier folder is in use")
    return conform(union_by_name(sources), CONSOLIDATED_SCHEMA)


def _data_columns(consolidated: DataFrame) -> list[str]:
    return consolidated.drop("origin_id", "row_no").columns


def _score_consolidated(consolidated: DataFrame) -> DataFrame:
    sort_key = F.expr(
        f"struct(source <> '{INVENTORY_SOURCE}' AS is_offer, origin_id, row_no)"
    )
    name = F.coalesce("inci_name", "ingredient_name")
    return score_completeness(consolidated, name, sort_key, _data_columns(consolidated))


def unify(consolidated: DataFrame, threshold: float) -> DataFrame:
    """Harmonise and deduplicate consolidated rows. Inventory rows sort first in `row_order`."""
    columns = [*_data_columns(consolidated), "row_order"]
    return deduplicate(_score_consolidated(consolidated), columns, threshold).drop(
        "merged_rows"
    )


def trace_lineage(consolidated: DataFrame, threshold: float) -> DataFrame:
    """Return each consolidated row's origin, its `input_name` and its outcome in `unify`."""
    origin_columns = ["source", "origin_id", "row_no", "raw_name"]
    lineage = trace_record_lineage(
        _score_consolidated(consolidated), origin_columns, threshold
    )
    return lineage.withColumnRenamed("raw_name", "input_name")


def sort_catalogue(unified: DataFrame) -> DataFrame:
    """Sort unified rows by CAS number. Rows without one come last, in input order."""
    return unified.orderBy(F.col("canonical_cas") == "", "canonical_cas", "row_order")
