"""Record linkage of source listings to catalogue ingredients and to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.cas import cas_key, has_cas
from catalogspark.functions.text import (
    lower_name,
    name_key,
    null_if_empty,
    remove_whitespace,
)
from catalogspark.operators.columns import with_pushdown_barrier
from catalogspark.operators.graphs import EDGES_PER_TASK, connected_components
from catalogspark.operators.joins import lookup_join, within_broadcast_limit
from catalogspark.operators.name_matching import match_names, find_similar_names
from catalogspark.session import materialize, run_concurrently


def link_listings(listings: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Add `ingredient_id` and `matched_by`, matching on CAS number and falling back to name.

    If several ingredients match, the lowest id is used. A listing's name is normalized only if
    its CAS number has no match.
    """
    cas_lookup = (
        with_pushdown_barrier(ingredients, _number=cas_key("cas_no"))
        .groupBy("_number")
        .agg(F.min("ingredient_id").alias("_by_number"))
    )
    name_lookup = (
        with_pushdown_barrier(ingredients, _name=name_key("inci_name"))
        .groupBy("_name")
        .agg(F.min("ingredient_id").alias("_by_name"))
    )
    if not within_broadcast_limit(name_lookup):
        # Sizing the second join runs the first on a sample, which would recompute this aggregate.
        cas_lookup = materialize(cas_lookup)
    with_cas_key = listings.withColumn("_number", cas_key("cas"))
    cas_joined = lookup_join(with_cas_key, cas_lookup, "_number", "listing_id")
    fallback_key = F.when(F.isnull("_by_number"), name_key("ingredient_name"))
    return lookup_join(
        cas_joined.withColumn("_name", fallback_key), name_lookup, "_name", "listing_id"
    ).selectExpr(
        *listings.columns,
        "coalesce(_by_number, _by_name) AS ingredient_id",
        "nvl2(_by_number, 'cas', nvl2(_by_name, 'name', 'none')) AS matched_by",
    )


def get_linked_listings(listings: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return only the listings that match an ingredient."""
    return link_listings(listings, ingredients).dropna(subset="ingredient_id")


def suggest_links(
    listings: DataFrame, ingredients: DataFrame, threshold: float
) -> DataFrame:
    """Suggest the ingredient with the most similar name for listings with no exact match."""
    unmatched = link_listings(listings, ingredients).filter("ingredient_id IS NULL")
    listing_names = unmatched.select(
        "listing_id", name_key("ingredient_name").alias("name")
    )
    ingredient_names = ingredients.groupBy(name_key("inci_name").alias("name")).agg(
        F.min("ingredient_id").alias("ingredient_id"), F.count("*").alias("bearers")
    )
    unmatched_names, known_names = run_concurrently(
        listings.sparkSession,
        lambda: materialize(listing_names),
        lambda: materialize(ingredient_names),
    )
    best_matches = materialize(
        match_names(unmatched_names, known_names, threshold)
        .join(known_names.withColumnRenamed("name", "known_name"), "known_name")
        .groupBy("name")
        .agg(
            F.expr(
                "min_by(ingredient_id, struct(-ratio, ingredient_id)) AS ingredient_id"
            ),
            F.max("ratio").alias("ratio"),
            F.sum("bearers").alias("candidates"),
        )
    )
    return lookup_join(
        unmatched_names, best_matches, "name", "listing_id", "inner"
    ).drop("name")


def get_names_without_cas(listings: DataFrame) -> DataFrame:
    """Return the lower-cased, non-empty `name` of each listing without a CAS number."""
    names = with_pushdown_barrier(
        listings.filter(~has_cas("cas")), name=lower_name("ingredient_name")
    )
    return names.select("name").filter("name <> ''")


def cluster_names(
    names: DataFrame, threshold: float, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster distinct `name` values by the connected components of their similarity graph."""
    name_counts = materialize(names.groupBy("name").count())
    edges = find_similar_names(name_counts, threshold).selectExpr(
        "name_a AS src", "name_b AS dst"
    )
    components = connected_components(edges, edges_per_task).toDF("name", "component")
    members = name_counts.join(components, "name", "left").selectExpr(
        "name AS lower_name", "coalesce(component, name) AS cluster_name", "count"
    )
    cluster_sizes = members.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_names"), F.sum("count").alias("cluster_listings")
    )
    return lookup_join(members, cluster_sizes, "cluster_name", "lower_name").select(
        "lower_name", "cluster_name", "cluster_names", "cluster_listings"
    )


def cluster_entities(
    listings: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster listings that are transitively connected by a shared CAS number, name or EC number.

    Listings that agree on all three match keys collapse into one node. For each of its keys, a
    node is linked to the lowest-id node with that key, so a key shared by n nodes produces n
    edges instead of one per pair.
    """
    key_exprs = {
        "number": cas_key("cas"),
        "name": name_key("ingredient_name"),
        "ec": null_if_empty(remove_whitespace("ec")),
    }
    match_keys = F.array(
        [F.concat(F.lit(f"{key_type} "), key_type) for key_type in key_exprs]
    )
    listing_keys = materialize(
        with_pushdown_barrier(listings, **key_exprs).select(
            "listing_id", F.array_compact(match_keys).alias("marks")
        )
    )
    nodes = listing_keys.groupBy("marks").agg(
        F.min("listing_id").alias("src"), F.count("*").alias("rows")
    )
    node_keys = materialize(
        nodes.selectExpr("src", "rows", "posexplode(marks) AS (at, mark)")
    )
    representatives = materialize(
        node_keys.groupBy("mark").agg(
            F.min("src").alias("dst"), F.expr("sum(if(at = 0, rows, 0)) AS listings")
        )
    )
    components = connected_components(
        lookup_join(node_keys, representatives, "mark", "src"), edges_per_task
    )
    entities = materialize(
        representatives.join(
            components.toDF("dst", "component"), "dst", "left"
        ).selectExpr("mark", "listings", "coalesce(component, dst) AS entity_id")
    )
    entity_sizes = entities.groupBy("entity_id").agg(
        F.sum("listings").alias("entity_listings"),
        F.expr("count_if(startswith(mark, 'number ')) AS entity_numbers"),
    )
    entity_lookup = lookup_join(
        entities.filter("listings > 0"), entity_sizes, "entity_id", "mark"
    )
    first_keys = listing_keys.selectExpr("listing_id", "get(marks, 0) AS mark")
    return lookup_join(first_keys, entity_lookup, "mark", "listing_id").selectExpr(
        "listing_id",
        "coalesce(entity_id, listing_id) AS entity_id",
        "coalesce(entity_listings, 1) AS entity_listings",
        "coalesce(entity_numbers, 0) AS entity_numbers",
    )
