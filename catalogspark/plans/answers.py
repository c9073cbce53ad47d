"""End-to-end pipeline: build and store the catalogue from raw files, then answer all requests."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators import star
from catalogspark.operators.classification import with_classes
from catalogspark.operators.columns import union_by_name
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.neighbour_search import (
    find_nearest_ingredients,
    resolve_names,
)
from catalogspark.operators.ordering import add_row_numbers
from catalogspark.operators.search import (
    compute_facets,
    match_searches,
    prepare_requests,
)
from catalogspark.plans.catalogue import catalogue_build
from catalogspark.plans.similarity import (
    build_structure_index,
    with_request_fingerprints,
)
from catalogspark.plans.star import star_import
from catalogspark.plans.stored import load_exported_catalogue, star_table
from catalogspark.session import materialize, run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.files import FileSystem, fingerprint_files
from catalogspark.sources.store import Store
from catalogspark.sources.tables import conform, has_table, read_table

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    "inventory_lines",
    "lookup_responses",
    "catalogue_files",
    "catalogue_cells",
)

ANSWER_SCHEMA = """
    kind string, request_id bigint, inci_name string, cas_no string, smiles string, roles string,
    main_category string, matter_type string, rank int, similarity double"""


def built_catalogue_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the catalogue, load its export into the star schema, and answer all requests from it.

    Returns one row per request and matching ingredient, with `kind` set to 'search' or 'neighbour'.
    Similarity ties are broken by name. Later calls with the same `out_dir` skip the build, unless
    the source files or the settings have changed, or `fresh` is set.
    """
    store = Store(spark, settings.out_dir)
    export = store.table("catalogue_csv")
    settings = replace(settings, out_dir=store.root, export_path=export.path)
    signature = _sources_signature(spark, data_dir, settings)
    if settings.fresh or export.built_from() != signature:
        catalogue_build(spark, data_dir, settings)
        star_import(spark, data_dir, settings)
        export.mark_built_from(signature)
    return answer_requests(_load_catalogue(store, data_dir, settings), store, data_dir)


def answer_requests(catalogue: DataFrame, store: Store, data_dir: str) -> DataFrame:
    """Publish the answers and facet lists as JSON, and quarantine invalid requests."""
    spark = store.spark
    searches = prepare_requests(read_table(spark, data_dir, "search_requests"))
    similarity_requests = read_table(spark, data_dir, "similarity_requests")
    resolved_requests = materialize(resolve_names(similarity_requests, catalogue))
    invalid_searches = searches.filter("NOT valid").select("request_id", "query_text")
    unknown_names = resolved_requests.filter("ingredient_id IS NULL").select(
        "request_id", "inci_name"
    )
    matches, neighbours, *_ = run_concurrently(
        spark,
        lambda: _answer_searches(searches, catalogue),
        lambda: _answer_neighbour_requests(resolved_requests, catalogue, data_dir),
        lambda: store.publish("facet_lists", compute_facets(catalogue), "json"),
        lambda: store.quarantine("invalid_search_patterns", invalid_searches),
        lambda: store.quarantine("unknown_ingredients", unknown_names),
    )
    return store.publish(
        "answers", conform(union_by_name([matches, neighbours]), ANSWER_SCHEMA), "json"
    )


def _answer_searches(searches: DataFrame, catalogue: DataFrame) -> DataFrame:
    requests = searches.selectExpr("search_key", "request_id", "'search' AS kind")
    matches = match_searches(searches, catalogue)
    return lookup_join(matches, requests, "search_key", "ingredient_id", "inner")


def _answer_neighbour_requests(
    resolved_requests: DataFrame, catalogue: DataFrame, data_dir: str
) -> DataFrame:
    requests = with_request_fingerprints(resolved_requests, data_dir)
    nearest = find_nearest_ingredients(
        requests, build_structure_index(catalogue, data_dir)
    )
    enriched = nearest.join(catalogue.drop("inci_name", "smiles"), "ingredient_id")
    return with_classes(enriched).withColumn("kind", F.lit("neighbour"))


def _load_catalogue(store: Store, data_dir: str, settings: Settings) -> DataFrame:
    """Load ingredients and roles from the star schema, or else the export, with ids in name order."""
    tables = [star_table(store, name) for name in ("ingredients", "functional_roles")]
    if all(table.exists() for table in tables) and not tables[0].read().isEmpty():
        ingredients, roles = (table.read() for table in tables)
    else:
        log.warning("The star holds no ingredients, so the export is searched instead")
        exported = load_exported_catalogue(store.spark, data_dir, settings)
        ingredients = star.build_ingredient_rows(exported)
        roles = star.link_roles_by_name(exported, ingredients)
    with_roles = star.with_role_text(ingredients, roles).selectExpr(
        "inci_name", "cas_no", "smiles", "iupac_name", "roles"
    )
    with_ids = materialize(add_row_numbers(with_roles, "ingredient_id", ["inci_name"]))
    return with_ids.withColumn("function_list", F.col("roles"))


def _sources_signature(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    existing_tables = (
        name for name in SOURCE_TABLES if has_table(spark, data_dir, name)
    )
    sources = [read_table(spark, data_dir, name) for name in existing_tables]
    for path in filter(None, (settings.inventory_path, settings.supplier_path)):
        if FileSystem(spark, path).exists(path):
            sources.append(
                spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            )
    files = [file for source in sources for file in source.inputFiles()]
    return f"{fingerprint_files(spark, files)} {replace(settings, fresh=False)}"
