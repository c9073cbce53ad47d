"""Jobs that run saved searches and compute search facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogspark.operators.joins import lookup_join
from catalogspark.operators.search import (
    compute_facets,
    match_searches,
    prepare_requests,
)
from catalogspark.plans.stored import current_catalogue
from catalogspark.session import run_concurrently
from catalogspark.settings import DEFAULTS, Settings
from catalogspark.sources.store import Store
from catalogspark.sources.tables import read_table


def _load_search_ingredients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    ingredients = current_catalogue(spark, data_dir, settings, spread=True)
    return ingredients.select(
        "ingredient_id", "inci_name", "iupac_name", "function_list"
    )


def ingredient_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the saved searches, publish the matches as JSON and quarantine invalid patterns.

    Returns one row per request and matching ingredient. The query text is matched
    case-insensitively against the INCI and IUPAC names, and all of a request's filters must match.
    """
    store = Store(spark, settings.out_dir)
    requests = prepare_requests(read_table(spark, data_dir, "search_requests"))
    hits = match_searches(requests, _load_search_ingredients(spark, data_dir, settings))
    request_keys = requests.select("search_key", "request_id")
    matches = lookup_join(hits, request_keys, "search_key", "ingredient_id", "inner")
    output_columns = [
        "request_id",
        "ingredient_id",
        "inci_name",
        "main_category",
        "matter_type",
    ]
    invalid_requests = requests.filter("NOT valid").select("request_id", "query_text")
    published_matches, _ = run_concurrently(
        spark,
        lambda: store.publish("search_matches", matches.select(output_columns), "json"),
        lambda: store.quarantine("invalid_search_patterns", invalid_requests),
    )
    return published_matches


def search_result_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hit count for each saved search, along with the catalogue's total row count.

    Searches with no hits are included, and `valid` is false for a pattern that doesn't
    compile.
    """
    requests = prepare_requests(read_table(spark, data_dir, "search_requests"))
    ingredients = _load_search_ingredients(spark, data_dir, settings)
    total = ingredients.agg(F.count("*")).scalar()
    hit_counts = match_searches(requests, ingredients).groupBy("search_key").count()
    return requests.join(hit_counts, "search_key", "left").select(
        "request_id",
        "valid",
        total.alias("total"),
        F.expr("coalesce(count, 0) AS hit_count"),
    )


def facet_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted values of each search facet: category, matter type, role and name.

    There is one row per `facet` and value, with its sort `position` and ingredient count.
    """
    return compute_facets(current_catalogue(spark, data_dir, settings))
