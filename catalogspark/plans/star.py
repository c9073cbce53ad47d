"""Jobs that populate the star schema tables under `star/` in the output directory.

Once a catalogue has been imported there, every job links its rows to the imported ingredients.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import descriptors, quality, star
from catalogspark.operators.linking import link_listings
from catalogspark.operators.pricing import PRICE_COLUMN
from catalogspark.operators.star import STAR_SCHEMA
from catalogspark.plans.pricing import load_priced_listings
from catalogspark.plans.stored import (
    current_catalogue,
    load_exported_catalogue,
    has_star,
    load_searchable_catalogue,
    star_table,
    load_stored_table,
    load_or_compute_structures,
)
from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import conform, has_table, read_table


def load(store: Store, name: str, rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Overwrite a star table with `rows`, appending `extra_columns` (DDL) to its schema."""
    return star_table(store, name).replace(
        conform(rows, ", ".join([STAR_SCHEMA[name].schema, *extra_columns]))
    )


def _resolve_star_settings(spark: SparkSession, settings: Settings) -> Settings:
    """Disable `fresh` if a star schema exists, since jobs writing to it must use its tables."""
    star_settings = replace(settings, fresh=False)
    return star_settings if has_star(spark, star_settings) else settings


def _load_linked_catalogue(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return current_catalogue(spark, data_dir, _resolve_star_settings(spark, settings))


def import_catalogue(catalogue: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Truncate all star tables, then load and return `ingredients` and `functional_roles`."""
    truncate_tasks = (
        partial(star_table(store, name).clear, STAR_SCHEMA[name].schema)
        for name in STAR_SCHEMA
    )
    run_concurrently(store.spark, *truncate_tasks)
    ingredient_rows = star.build_ingredient_rows(catalogue)
    unnamed_rows = star.select_import_columns(catalogue).filter(f"NOT {star.HAS_NAME}")
    ingredients, _ = run_concurrently(
        store.spark,
        lambda: load(store, "ingredients", ingredient_rows, star.INGREDIENT_DETAILS),
        lambda: store.quarantine("nameless_ingredients", unnamed_rows),
    )
    roles = load(
        store, "functional_roles", star.build_role_rows(catalogue, ingredients)
    )
    return {"ingredients": ingredients, "functional_roles": roles}


def star_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the star schema from the exported catalogue and write an integrity report.

    Ingredients are deduplicated by name, taking attributes from the first row and roles from all
    rows. Returns the loaded ingredients with their roles.
    """
    store = Store(spark, settings.out_dir)
    tables = import_catalogue(load_exported_catalogue(spark, data_dir, settings), store)
    store.report("star_integrity", quality.summarize_integrity(tables).first().asDict())
    ingredients = conform(tables["ingredients"], STAR_SCHEMA["ingredients"].schema)
    return star.with_role_text(ingredients, tables["functional_roles"]).selectExpr(
        "inci_name", "ingredient_id AS star_id", "* EXCEPT (inci_name, ingredient_id)"
    )


def ingredient_roles_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the searchable catalogue: each stored ingredient with its roles concatenated.

    Falls back to the CSV at `export_path` if no ingredients are stored.
    """
    catalogue = load_searchable_catalogue(spark, data_dir, settings)
    return catalogue.select(
        "ingredient_id", "inci_name", "cas_no", "roles", "role_count"
    )


def _get_catalogue_roles(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return catalogue roles, joined to any imported star schema by name as its IDs may differ."""
    ingredients = current_catalogue(spark, data_dir, settings)
    has_export = settings.export_path or has_table(spark, data_dir, "ingredients")
    if has_export and has_star(spark, settings):
        return star.link_roles_by_name(
            load_exported_catalogue(spark, data_dir, settings), ingredients
        )
    return star.explode_roles(ingredients, "ingredient_id")


def roles_insert_ignore(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Insert missing catalogue roles into the role table, leaving existing pairs unchanged.

    Returns one row per (ingredient, role) pair, with `action` 'kept' or 'inserted'. In the saved
    table, existing IDs are preserved and new rows get unused IDs. Existing rows with a null
    ingredient or role are quarantined.
    """
    store = Store(spark, settings.out_dir)
    settings = _resolve_star_settings(spark, settings)
    existing = load_stored_table(spark, data_dir, settings, "functional_roles")
    incomplete = existing.filter("ingredient_id IS NULL OR role IS NULL")
    catalogue_roles = _get_catalogue_roles(spark, data_dir, settings)
    merged, _ = run_concurrently(
        spark,
        lambda: materialize(star.insert_missing_roles(existing, catalogue_roles)),
        lambda: store.quarantine("incomplete_roles", incomplete),
    )
    merged_with_ids = star.fill_missing_ids(
        merged, existing, "role_id", ["ingredient_id", "role"]
    )
    load(store, "functional_roles", merged_with_ids)
    return merged.withColumnRenamed("role_id", "stored_role_id")


def descriptor_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the descriptors of every ingredient with a valid structure, and report coverage.

    Returns one row per ingredient, with `action` 'inserted', 'updated' or 'kept'. In the saved
    table, existing IDs are preserved and new rows get unused IDs.
    """
    store = Store(spark, settings.out_dir)
    settings = _resolve_star_settings(spark, settings)
    existing = load_stored_table(spark, data_dir, settings, "molecular_descriptors")
    ingredients = load_stored_table(spark, data_dir, settings, "ingredients")
    updates = descriptors.attach_descriptors(
        ingredients, load_or_compute_structures(ingredients, data_dir)
    )
    merged = materialize(descriptors.upsert_descriptors(existing, updates))
    merged_with_ids = star.fill_missing_ids(
        merged, existing, "descriptor_id", ["ingredient_id"]
    )
    _, coverage = run_concurrently(
        spark,
        lambda: load(store, "molecular_descriptors", merged_with_ids),
        descriptors.coverage(ingredients, merged).first,
    )
    store.report("descriptor_coverage", coverage.asDict())
    return merged.selectExpr(
        "ingredient_id",
        "descriptor_id AS stored_descriptor_id",
        *descriptors.STORED_DESCRIPTORS,
        "action",
    )


def _load_suppliers(store: Store, data_dir: str) -> DataFrame:
    suppliers = star.build_supplier_rows(read_table(store.spark, data_dir, "listings"))
    return load(store, "suppliers", suppliers, "listing_count bigint")


def _load_synonyms(store: Store, data_dir: str, ingredients: DataFrame) -> DataFrame:
    listings = read_table(store.spark, data_dir, "listings", spread=True)
    return load(
        store,
        "synonyms",
        star.build_synonym_rows(listings, ingredients),
        "listing_count bigint",
    )


def _load_regulatory(store: Store, data_dir: str, ingredients: DataFrame) -> DataFrame:
    listings = read_table(store.spark, data_dir, "listings")
    restrictions = star.build_regulatory_rows(listings, ingredients)
    return load(
        store,
        "regulatory_status",
        restrictions,
        "in_catalogue boolean",
        "listing_count bigint",
    )


def _load_availability(
    store: Store, data_dir: str, ingredients: DataFrame, suppliers: DataFrame
) -> DataFrame:
    listings = read_table(store.spark, data_dir, "listings", spread=True)
    availability = star.with_supplier_ids(
        star.build_availability_rows(listings, ingredients), suppliers
    )
    return load(store, "availability", availability, "listed_at timestamp")


def _load_pricing(
    store: Store,
    priced_listings: DataFrame,
    ingredients: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    linked_prices = materialize(
        star.with_supplier_ids(
            link_listings(priced_listings, ingredients), suppliers
        ).selectExpr(
            "listing_id AS pricing_id",
            "ingredient_id",
            "supplier_id",
            PRICE_COLUMN,
            "currency_used AS currency_src",
            "nvl2(ingredient_id, NULL, struct(ingredient_name, cas)) AS unmatched",
        )
    )
    pricing, _ = run_concurrently(
        store.spark,
        lambda: load(
            store, "pricing", linked_prices.filter("ingredient_id IS NOT NULL")
        ),
        lambda: store.quarantine(
            "unlinked_prices", linked_prices.filter("ingredient_id IS NULL")
        ),
    )
    return pricing


def star_suppliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Populate the supplier table with one row per supplier.

    Each supplier is assigned the most frequent country in its listings.
    """
    suppliers = _load_suppliers(Store(spark, settings.out_dir), data_dir)
    return suppliers.selectExpr(
        "name AS supplier", "supplier_id", "country", "listing_count"
    )


def star_synonyms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Populate the synonym table with the alternative ingredient names found in listings.

    Returns one row per ingredient and cleaned name, with the most trusted source that uses it.
    """
    ingredients = _load_linked_catalogue(spark, data_dir, settings)
    return _load_synonyms(Store(spark, settings.out_dir), data_dir, ingredients).drop(
        "synonym_id"
    )


def star_regulatory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Populate the regulatory table with all restrictions from the catalogue and listings.

    Returns one row per ingredient and restriction text. `in_catalogue` is false for restrictions
    found only in listings.
    """
    ingredients = _load_linked_catalogue(spark, data_dir, settings)
    restrictions = _load_regulatory(
        Store(spark, settings.out_dir), data_dir, ingredients
    )
    return restrictions.drop("reg_id", "regulation_ref")


def star_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Populate the availability table with the latest stock status per ingredient and supplier.

    Listings are ordered by event time, so a late-arriving row never overwrites a newer one.
    """
    store = Store(spark, settings.out_dir)
    suppliers = _load_suppliers(store, data_dir)
    ingredients = _load_linked_catalogue(spark, data_dir, settings)
    availability = _load_availability(store, data_dir, ingredients, suppliers)
    return star.with_supplier_names(availability, suppliers).selectExpr(
        "ingredient_id",
        "supplier",
        "in_stock",
        "availability_id AS listing_id",
        "listed_at",
    )


def star_pricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Populate the pricing table with normalised prices, linked by ingredient and supplier ID.

    The full price history is retained. Prices that match no ingredient are quarantined, and the
    job fails if a written row references a missing ingredient or supplier.
    """
    store = Store(spark, settings.out_dir)
    suppliers = _load_suppliers(store, data_dir)
    ingredients = _load_linked_catalogue(spark, data_dir, settings)
    priced_listings = load_priced_listings(spark, data_dir, settings)
    pricing = _load_pricing(store, priced_listings, ingredients, suppliers)
    tables = {"ingredients": ingredients, "suppliers": suppliers, "pricing": pricing}
    if orphan_count := quality.find_orphan_rows(tables).count():
        raise ValueError(
            f"{orphan_count} prices point at a missing ingredient or supplier"
        )
    return star.with_supplier_names(pricing, suppliers).selectExpr(
        "pricing_id AS listing_id",
        "ingredient_id",
        "supplier",
        PRICE_COLUMN,
        "currency_src",
    )


def star_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all eight star tables from the same ingredients; return row and violation counts."""
    store = Store(spark, settings.out_dir)
    tables = import_catalogue(load_exported_catalogue(spark, data_dir, settings), store)
    ingredients = tables["ingredients"]
    suppliers = tables["suppliers"] = _load_suppliers(store, data_dir)
    priced_listings = load_priced_listings(spark, data_dir, settings)
    descriptor_rows = (
        descriptors.attach_descriptors(
            ingredients, load_or_compute_structures(ingredients, data_dir)
        )
        .dropna(subset="mol_weight")
        .withColumn("descriptor_id", F.col("ingredient_id"))
    )
    loaders = {
        "synonyms": lambda: _load_synonyms(store, data_dir, ingredients),
        "regulatory_status": lambda: _load_regulatory(store, data_dir, ingredients),
        "availability": lambda: _load_availability(
            store, data_dir, ingredients, suppliers
        ),
        "pricing": lambda: _load_pricing(
            store, priced_listings, ingredients, suppliers
        ),
        "molecular_descriptors": lambda: load(
            store, "molecular_descriptors", descriptor_rows
        ),
    }
    tables.update(zip(loaders, run_concurrently(spark, *loaders.values())))
    violations = store.publish("star_violations", quality.find_violations(tables))
    return quality.summarize_tables(tables, violations)
