"""Star schema table definitions, constraints and row builders.

Ingredients, suppliers and rows derived from listings reuse the id of their first source row. These
ids are unique and deterministic across runs, and require neither a sequence nor a sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import (
    clean_name,
    has_name,
    null_if_blank,
    null_if_empty,
    parse_roles,
    trim_to_null,
)
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.harmonization import source_priority_order
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.linking import get_linked_listings
from catalogspark.operators.ordering import assign_ids, first_per_group
from catalogspark.operators.pricing import get_latest_listings
from catalogspark.sources.tables import SCHEMAS, conform


@dataclass(frozen=True)
class StarTable:
    """A table's schema (id column first) and constraints. `parents` maps foreign keys to tables."""

    schema: str
    not_null: Sequence[str]
    unique: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


_INGREDIENT_FOREIGN_KEYS = {"ingredient_id": "ingredients"}
_OFFER_FOREIGN_KEYS = {"ingredient_id": "ingredients", "supplier_id": "suppliers"}

STAR_SCHEMA = {
    "ingredients": StarTable(
        """ingredient_id bigint, inci_name string, cas_no string, ec_no string, smiles string,
           inchikey string, formula string, iupac_name string""",
        not_null=["inci_name"],
        unique=["inci_name"],
    ),
    "synonyms": StarTable(
        "synonym_id bigint, ingredient_id bigint, synonym string, source string",
        not_null=["ingredient_id", "synonym"],
        unique=["ingredient_id", "synonym"],
        parents=_INGREDIENT_FOREIGN_KEYS,
    ),
    "suppliers": StarTable(
        "supplier_id bigint, name string, country string",
        not_null=["name"],
        unique=["name"],
    ),
    "pricing": StarTable(
        """pricing_id bigint, ingredient_id bigint, supplier_id bigint, price_eur_per_kg double,
           currency_src string""",
        not_null=["ingredient_id"],
        parents=_OFFER_FOREIGN_KEYS,
    ),
    "regulatory_status": StarTable(
        "reg_id bigint, ingredient_id bigint, restriction string, regulation_ref string",
        not_null=["ingredient_id"],
        parents=_INGREDIENT_FOREIGN_KEYS,
    ),
    "functional_roles": StarTable(
        "role_id bigint, ingredient_id bigint, role string",
        not_null=["ingredient_id", "role"],
        unique=["ingredient_id", "role"],
        parents=_INGREDIENT_FOREIGN_KEYS,
    ),
    "molecular_descriptors": StarTable(
        "descriptor_id bigint, ingredient_id bigint, mol_weight double, logp double, tpsa double",
        not_null=["ingredient_id"],
        unique=["ingredient_id"],
        parents=_INGREDIENT_FOREIGN_KEYS,
    ),
    "availability": StarTable(
        "availability_id bigint, ingredient_id bigint, supplier_id bigint, in_stock int",
        not_null=["ingredient_id"],
        parents=_OFFER_FOREIGN_KEYS,
    ),
}

# Extra columns stored with `ingredients`, so the star schema can replace the full catalogue.
INGREDIENT_DETAILS = """
    description string, restriction string, update_date string, cid string, checked string"""

HAS_NAME = "coalesce(inci_name, '') <> ''"


def _with_surrogate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add surrogate ids. Only for fully overwritten tables that no other table references."""
    return df.withColumn(id_col, F.monotonically_increasing_id() + 1)


def select_import_columns(catalogue: DataFrame) -> DataFrame:
    """Select the columns to import from an exported catalogue, filling missing ones with null."""
    return conform(catalogue, SCHEMAS["ingredients"])


def build_ingredient_rows(catalogue: DataFrame) -> DataFrame:
    """Deduplicate by INCI name, keeping the first row, and convert empty strings to null."""
    named = select_import_columns(catalogue).filter(HAS_NAME).drop("function_list")
    deduplicated = first_per_group(named, ["inci_name"], "ingredient_id")
    string_cols = (null_if_empty(name).alias(name) for name in named.columns[1:])
    return deduplicated.select("ingredient_id", *string_cols)


def explode_roles(df: DataFrame, key_col: str) -> DataFrame:
    """Explode `function_list` into rows of `key_col` and `role`."""
    return df.select(key_col, F.explode(parse_roles("function_list")).alias("role"))


def link_roles_by_name(catalogue: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Join the distinct roles from all catalogue rows to the loaded ingredients by INCI name."""
    catalogue_roles = explode_roles(
        select_import_columns(catalogue), "inci_name"
    ).distinct()
    return catalogue_roles.join(ingredients, "inci_name").select(
        "ingredient_id", "role"
    )


def build_role_rows(catalogue: DataFrame, ingredients: DataFrame) -> DataFrame:
    return _with_surrogate_ids(link_roles_by_name(catalogue, ingredients), "role_id")


def with_role_text(ingredients: DataFrame, roles: DataFrame) -> DataFrame:
    """Add each ingredient's distinct `roles` as a sorted, comma-separated string, and `role_count`."""
    role_sets = (
        roles.dropna(subset=["ingredient_id", "role"])
        .groupBy("ingredient_id")
        .agg(F.sort_array(F.collect_set("role")).alias("role_set"))
    )
    return ingredients.join(role_sets, "ingredient_id", "left").selectExpr(
        *ingredients.columns,
        "array_join(role_set, ', ') AS roles",
        "coalesce(array_size(role_set), 0L) AS role_count",
    )


def insert_missing_roles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge and deduplicate ingredient-role pairs, adding `action`. Inserted rows have no id yet."""
    valid_existing = existing.dropna(subset=["ingredient_id", "role"])
    return (
        valid_existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("ingredient_id", "role")
        .agg(F.min("role_id").alias("role_id"))
        .selectExpr("*", "nvl2(role_id, 'kept', 'inserted') AS action")
    )


def fill_missing_ids(
    df: DataFrame, existing: DataFrame, id_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Assign ids to rows without one, starting above the maximum id in `existing`."""
    max_id = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    new_rows = assign_ids(
        df.filter(F.isnull(id_col)).drop(id_col), id_col, key_cols, max_id
    )
    return df.dropna(subset=id_col).unionByName(new_rows)


def build_supplier_rows(listings: DataFrame) -> DataFrame:
    """Return each supplier's `name`, id, most frequent country and `listing_count`."""
    by_country = (
        listings.dropna(subset="supplier")
        .groupBy(
            F.col("supplier").alias("name"), null_if_blank("country").alias("country")
        )
        .agg(F.min("listing_id").alias("first_id"), F.count("*").alias("rows"))
    )
    return by_country.groupBy("name").agg(
        F.min("first_id").alias("supplier_id"),
        F.expr("min_by(country, struct(country IS NULL, -rows, country)) AS country"),
        F.sum("rows").alias("listing_count"),
    )


def with_supplier_ids(listings: DataFrame, suppliers: DataFrame) -> DataFrame:
    supplier_lookup = suppliers.selectExpr("name AS supplier", "supplier_id")
    return lookup_join(listings, supplier_lookup, "supplier", "listing_id")


def with_supplier_names(df: DataFrame, suppliers: DataFrame) -> DataFrame:
    supplier_lookup = suppliers.selectExpr("name AS supplier", "supplier_id")
    return lookup_join(df, supplier_lookup, "supplier_id", df.columns[0])


def build_synonym_rows(listings: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Extract ingredient synonyms from listings, each with its highest-priority source."""
    linked = get_linked_listings(
        listings.filter(has_name("ingredient_name")), ingredients
    )
    official_names = ingredients.selectExpr(
        "ingredient_id", "inci_name AS ingredient_name"
    )
    return (
        union_by_name([linked, official_names])
        .groupBy("ingredient_id", clean_name("ingredient_name").alias("synonym"))
        .agg(
            F.min("listing_id").alias("synonym_id"),
            F.min_by("source", source_priority_order("listing_id")).alias("source"),
            F.count("*").alias("listing_count"),
            F.bool_or(F.isnull("listing_id")).alias("is_official"),
        )
        .filter("NOT is_official")
        .drop("is_official")
    )


def build_availability_rows(listings: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return the latest known stock status for each ingredient and supplier."""
    with_stock_status = listings.filter("supplier IS NOT NULL AND in_stock IN (0, 1)")
    linked = get_linked_listings(with_stock_status, ingredients)
    latest = get_latest_listings(linked, ["ingredient_id", "supplier"], ["in_stock"])
    return latest.selectExpr("* EXCEPT (count)", "listing_id AS availability_id")


def build_regulatory_rows(listings: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return each ingredient's distinct restrictions from its catalogue row and its listings."""
    linked = get_linked_listings(
        listings.filter("restriction IS NOT NULL"), ingredients
    )
    restriction_cols = [
        "ingredient_id",
        trim_to_null("restriction").alias("restriction"),
    ]
    restrictions = (
        ingredients.select(*restriction_cols, F.lit(True).alias("own"))
        .union(linked.select(*restriction_cols, F.lit(False)))
        .dropna()
        .groupBy("ingredient_id", "restriction")
        .agg(
            F.bool_or("own").alias("in_catalogue"),
            F.expr("count_if(NOT own) AS listing_count"),
        )
    )
    return _with_surrogate_ids(restrictions, "reg_id")
