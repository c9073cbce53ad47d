"""Clean an inventory release, count its lines by outcome, and merge it into the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import is_true, trim, trim_to_null, remove_whitespace
from catalogspark.operators.ordering import first_per_group
from catalogspark.session import materialize
from catalogspark.sources.inventory import INVENTORY_COLUMNS

# Placeholders for missing values: in any column, in CAS and EC numbers, and in names.
NULL_PLACEHOLDERS = ("nan", "-", "")
NUMBER_PLACEHOLDERS = ("None", "-", "")
NAME_PLACEHOLDERS = ("NAN",)

# Columns that a release can update, mapped to their names in the saved catalogue.
RELEASE_COLUMN_MAP = {
    "cas": "cas_no",
    "ec": "ec_no",
    "restriction": "restriction",
    "function_list": "function_list",
}


def _nullify_placeholders(value: Column, placeholders: tuple[str, ...]) -> Column:
    return F.when(~value.isin(*placeholders), value)


def _clean_column(name: str) -> Column:
    value = _nullify_placeholders(trim(name), NULL_PLACEHOLDERS)
    if name == "inci_name":
        return _nullify_placeholders(F.upper(value), NAME_PLACEHOLDERS)
    if name in ("cas", "ec"):
        return _nullify_placeholders(remove_whitespace(value), NUMBER_PLACEHOLDERS)
    return value


def clean_values(parsed: DataFrame) -> DataFrame:
    """Trim the inventory columns, replace placeholders with null and upper-case the name."""
    return parsed.withColumns({name: _clean_column(name) for name in INVENTORY_COLUMNS})


def has_name() -> Column:
    """Return whether a parsed line still has a name after cleaning."""
    return F.isnotnull(_clean_column("inci_name"))


def clean_inventory(parsed: DataFrame) -> DataFrame:
    """Clean the records and deduplicate by name, keeping the entire first record for each."""
    cleaned = clean_values(parsed.select("line_id", *INVENTORY_COLUMNS)).dropna(
        subset="inci_name"
    )
    return first_per_group(cleaned, ["inci_name"], "line_id")


def count_line_outcomes(parsed: DataFrame) -> DataFrame:
    """Count the skipped, rejected, duplicate and kept lines in each file."""
    name = _clean_column("inci_name").alias("inci_name")
    lines = materialize(parsed.select("file_name", "line_id", "kind", name))
    deduplicated = first_per_group(
        lines.dropna(subset="inci_name"), ["inci_name"], "line_id"
    )
    combined = lines.unionByName(deduplicated.withColumn("kind", F.lit("kept")))
    agg_exprs = {
        "header_found": "bool_or(kind = 'header')",
        "total_lines": "count_if(kind <> 'kept')",
        "preamble_lines": "count_if(kind IN ('preamble', 'headerless'))",
        "blank_lines": "count_if(kind = 'blank')",
        "long_lines": "count_if(kind = 'long')",
        "nameless_lines": "count_if(kind = 'record' AND inci_name IS NULL)",
        "repeated_lines": "count(if(kind = 'record', inci_name, NULL)) - count_if(kind = 'kept')",
        "kept_lines": "count_if(kind = 'kept')",
    }
    return combined.groupBy("file_name").agg(
        *(F.expr(f"{v} AS {k}") for k, v in agg_exprs.items())
    )


def deduplicate_saved_by_name(ingredients: DataFrame) -> DataFrame:
    """Deduplicate the saved catalogue by name, in the schema `merge_release` takes and returns."""
    normalized = ingredients.select(
        F.upper(trim_to_null("inci_name")).alias("inci_name"),
        "ingredient_id",
        *(
            trim_to_null(saved_name).alias(name)
            for name, saved_name in RELEASE_COLUMN_MAP.items()
        ),
        "smiles",
        is_true("checked").alias("checked"),
    )
    return first_per_group(
        normalized.dropna(subset="inci_name"), ["inci_name"], "ingredient_id"
    )


def merge_release(catalogue: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a cleaned release into the saved catalogue, adding `action` and `old_values`.

    Structures are looked up by CAS number, so `smiles` and `checked` are reset when it changes.
    """
    values = F.struct(*RELEASE_COLUMN_MAP)
    old = catalogue.select(
        "inci_name", "ingredient_id", "smiles", "checked", values.alias("old")
    )
    new = release.select("inci_name", values.alias("new"))
    is_cas_unchanged = "old IS NOT NULL AND (new IS NULL OR old.cas <=> new.cas)"
    return old.join(new, "inci_name", "full").selectExpr(
        "inci_name",
        "ingredient_id",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS action""",
        *(f"coalesce(new, old).{name} AS {name}" for name in RELEASE_COLUMN_MAP),
        f"if({is_cas_unchanged}, smiles, NULL) AS smiles",
        f"{is_cas_unchanged} AND checked AS checked",
        "old AS old_values",
    )
