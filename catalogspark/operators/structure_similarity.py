"""Structure similarity operators: pairs, clustering, nearest neighbours and substitutes.

All operators work on groups of identical fingerprints and expand to individual ingredients last.
Only `find_similar_ingredient_pairs` shuffles all pairs; the others reduce them on the map side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.text import is_not_blank, parse_roles
from catalogspark.operators.blocking import TILE_SIZE
from catalogspark.operators.fingerprint_join import FingerprintGroups, SimilarGroups
from catalogspark.operators.graphs import (
    EDGES_PER_TASK,
    connected_components,
    greedy_assign_nodes,
    spanning_edges,
)
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.ordering import top_per_group
from catalogspark.operators.partitioning import (
    combine_within_partitions,
    repartition_for_parallelism,
)
from catalogspark.session import materialize, materialize_measured
from catalogspark.settings import DEFAULTS

# Taylor-Butina clustering materializes its edges once there are at most this many per group.
STORED_PAIRS_PER_GROUP = 16


def find_similar_ingredient_pairs(
    index: DataFrame,
    threshold: float,
    band_size: int | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return similar ingredient pairs (`id_a` < `id_b`) with `shared_bits` and `similarity`.

    If `band_size` is set, the search uses MinHash and may miss a few pairs. Pairs with identical
    fingerprints are included. Fingerprint groups are split into shards of about `tile` members,
    so that generating the pairs of a large group is distributed across tasks.
    """
    groups = FingerprintGroups.of(index)
    if band_size is None:
        similar_groups = groups.similar(threshold, tile)
    else:
        similar_groups = groups.probably_similar(threshold, band_size, tile)
    pairs = similar_groups.pairs().selectExpr(
        "a.group_id AS group_a", "b.group_id AS group_b", "shared_bits", "similarity"
    )
    self_pairs = groups.rows.where("members > 1").selectExpr(
        "group_id", "group_id", "size(bits)", "1D"
    )
    shards = materialize(
        groups.label(index.select("ingredient_id", "bits"))
        .dropna(subset="group_id")
        .groupBy(
            "group_id",
            F.expr(f"pmod(hash(ingredient_id), ceil(members / {tile})) AS shard"),
        )
        .agg(F.collect_list("ingredient_id").alias("ids"))
    )
    shard_keys = shards.select("group_id", "shard")
    tiles = (
        pairs.union(self_pairs)
        .join(shard_keys.toDF("group_a", "shard_a"), "group_a")
        .join(shard_keys.toDF("group_b", "shard_b"), "group_b")
        .join(shards.toDF("group_a", "shard_a", "ids_a"), ["group_a", "shard_a"])
    )
    return (
        repartition_for_parallelism(tiles, "group_b", "shard_b")
        .join(shards.toDF("group_b", "shard_b", "ids_b"), ["group_b", "shard_b"])
        .selectExpr("*", "explode(ids_a) AS one")
        .selectExpr("*", "explode(ids_b) AS other")
        .where("group_a <> group_b OR one < other")
        .selectExpr(
            "least(one, other) AS id_a",
            "greatest(one, other) AS id_b",
            "shared_bits",
            "similarity",
        )
    )


def _with_cluster_sizes(
    index: DataFrame, groups: FingerprintGroups, assignments: DataFrame
) -> DataFrame:
    """Add each ingredient's cluster representative (`lead`, by default itself) and cluster `size`."""
    clustered = groups.rows.join(assignments, "group_id", "left")
    clustered = clustered.withColumn("lead", F.coalesce("lead", "group_id"))
    sizes = materialize(clustered.groupBy("lead").agg(F.sum("members").alias("size")))
    with_sizes = lookup_join(clustered, sizes, "lead", "group_id")
    members = lookup_join(
        index.select("ingredient_id", "bits"), with_sizes, "bits", "ingredient_id"
    )
    return members.withColumn("lead", F.coalesce("lead", "ingredient_id")).fillna(
        {"size": 1}
    )


def cluster_single_linkage(
    index: DataFrame,
    threshold: float,
    edges_per_task: int = EDGES_PER_TASK,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Label each ingredient with the lowest id and the size of its single-linkage cluster."""
    groups = FingerprintGroups.of(index)
    pairs = groups.similar(threshold, tile).pairs()
    edges = pairs.selectExpr("a.group_id AS src", "b.group_id AS dst")
    assignments = connected_components(spanning_edges(edges), edges_per_task).toDF(
        "group_id", "lead"
    )
    return _with_cluster_sizes(index, groups, assignments).selectExpr(
        "ingredient_id", "lead AS family_id", "size AS family_size"
    )


def cluster_taylor_butina(
    index: DataFrame,
    threshold: float,
    edges_per_task: int = EDGES_PER_TASK,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Run Taylor-Butina clustering, greedily choosing representatives by highest neighbour count.

    Identical fingerprints have the same neighbours and so join the same cluster, and their lowest
    id is visited first. Each fingerprint group can therefore be treated as a single node.
    """
    groups = FingerprintGroups.of(index)
    similar_groups = groups.similar(threshold, tile)
    neighbour_counts = (
        similar_groups.reach(groups.rows.select("group_id", "members"))
        .groupBy(F.col("own.group_id").alias("group_id"))
        .agg(
            F.expr("sum(other.members) - 1 AS neighbour_count"),
            F.expr("count(*) - 1 AS links"),
        )
    )
    degrees, totals = materialize_measured(neighbour_counts, links=F.sum("links"))
    max_edges = 2 * STORED_PAIRS_PER_GROUP * groups.count
    assigned = greedy_assign_nodes(
        _build_pruned_edges(similar_groups, degrees, totals["links"] or 0, max_edges),
        edges_per_task,
    )
    member_groups = assigned.selectExpr("node.group_id", "claimed_by.group_id AS lead")
    assignments = degrees.join(member_groups, "group_id", "left")
    return _with_cluster_sizes(index, groups, assignments).selectExpr(
        "ingredient_id",
        "coalesce(neighbour_count, 0) AS neighbour_count",
        "lead AS representative_id",
        "size AS cluster_size",
    )


def _build_pruned_edges(
    similar_groups: SimilarGroups, degrees: DataFrame, edge_count: int, max_edges: int
) -> DataFrame:
    """Build edges from groups to lower-priority neighbours, pruning known non-representatives.

    A group cannot be a representative if its first unassigned predecessor has no unassigned
    predecessor of its own. This check needs only one row per group, and repeats while more than
    `max_edges` edges remain and each pass removes over 10% of them.
    """

    def build_edges(state: DataFrame) -> DataFrame:
        pairs = similar_groups.pairs(state.select("group_id", "turn", "taken"))
        active_pairs = pairs.where("NOT if(a.turn < b.turn, a.taken, b.taken)")
        return active_pairs.selectExpr(
            "least(a.turn, b.turn) src", "greatest(a.turn, b.turn) dst"
        )

    def keep_highest_priority(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["urgency", "first"]).drop_duplicates("group_id")

    priority_expr = "struct(-neighbour_count AS urgency, group_id) AS turn"
    nodes = degrees.selectExpr("group_id", "links", priority_expr)
    state, previous_count = nodes.withColumn("taken", F.lit(False)), 2 * edge_count
    while max_edges < edge_count < 0.9 * previous_count:
        candidates = build_edges(state).selectExpr(
            "dst.group_id", "src.urgency", "src.group_id AS first"
        )
        predecessors = materialize(
            combine_within_partitions(candidates, keep_highest_priority)
            .groupBy("group_id")
            .agg(F.min_by("first", F.struct("urgency", "first")).alias("first"))
        )
        assigned = lookup_join(
            predecessors,
            predecessors.selectExpr("group_id AS first"),
            "first",
            "group_id",
            "anti",
        )
        flagged = nodes.join(assigned, "group_id", "left").withColumn(
            "taken", F.isnotnull("first")
        )
        state, totals = materialize_measured(
            flagged, links=F.expr("sum(if(taken, 0, links))")
        )
        previous_count = edge_count
        edge_count = totals["links"]
    return build_edges(state)


def find_all_neighbours(
    index: DataFrame,
    threshold: float,
    k: int,
    band_size: int = DEFAULTS.band_size,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each ingredient's approximate `k` nearest neighbours, excluding its own name.

    Whichever name is excluded, the top `k` are among the top 2 * `k` that remain after limiting
    each name to its top `k`. All members of a group can therefore share one candidate list.
    """
    sort_columns = ["distance", "neighbour_id"]

    def collect_top_candidates(candidates: DataFrame) -> DataFrame:
        top_per_name = top_per_group(candidates, ["group_id", "name"], sort_columns, k)
        top_overall = top_per_group(top_per_name, ["group_id"], sort_columns, 2 * k)
        sorted_list = F.sort_array(F.collect_list(F.struct(*sort_columns, "name")))
        return materialize(
            top_overall.groupBy("group_id").agg(sorted_list.alias("shortlist"))
        )

    def prune_candidates(pdf: pd.DataFrame) -> pd.DataFrame:
        top_per_name = (
            pdf.sort_values(sort_columns).groupby(["group_id", "name"]).head(k)
        )
        return top_per_name.groupby("group_id").head(2 * k)

    groups = FingerprintGroups.of(index)
    name_hash_expr = (
        "nvl2(inci_name, xxhash64(inci_name), xxhash64(ingredient_id)) AS name"
    )
    members = groups.label(index.selectExpr("ingredient_id", name_hash_expr, "bits"))
    members = materialize(members.dropna(subset="group_id"))
    group_candidates = collect_top_candidates(
        members.selectExpr("*", "ingredient_id neighbour_id", "0D distance")
    )
    neighbours = (
        groups.probably_similar(threshold, band_size, tile)
        .reach(group_candidates)
        .selectExpr("own.group_id", "similarity", "inline(other.shortlist)")
        .selectExpr("group_id", "-similarity AS distance", "neighbour_id", "name")
    )
    nearest = collect_top_candidates(
        combine_within_partitions(neighbours, prune_candidates)
    )
    eligible_expr = "filter(shortlist, it -> it.name <> name)"
    return (
        lookup_join(members, nearest, "group_id", "ingredient_id", "inner")
        .selectExpr(
            "ingredient_id", f"posexplode(slice({eligible_expr}, 1, {k})) AS (at, it)"
        )
        .selectExpr(
            "ingredient_id",
            "it.neighbour_id",
            "at + 1 AS rank",
            "-it.distance similarity",
        )
    )


def find_substitutes(
    priced_index: DataFrame, threshold: float, tile: int = TILE_SIZE
) -> DataFrame:
    """Find each ingredient's cheapest similar, unrestricted substitute that shares a role.

    A substitute must cost less than the ingredient. `priced_index` is a structure index with
    `price`, `restriction` and `function_list`. Only the cheapest unrestricted member per group and
    role can be selected, so it is the only candidate passed to similar groups. Two groups are
    compared only if one's candidate is cheaper than a member of the other.
    """
    sort_columns = ["offer_price", "distance", "substitute_id"]

    def keep_cheapest(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(sort_columns).drop_duplicates(["group_id", "role"])

    groups = FingerprintGroups.of(priced_index)
    offer = F.expr("struct(price AS offer_price, ingredient_id AS substitute_id)")
    roles = materialize(
        groups.label(priced_index)
        .dropna(subset="group_id")
        .select(
            "ingredient_id",
            "price",
            "group_id",
            F.when(~is_not_blank("restriction"), offer).alias("offer"),
            F.explode(parse_roles("function_list")).alias("role"),
        )
    )
    price_bounds = F.struct(
        F.min("offer").alias("offer"), F.max("price").alias("dearest")
    ).alias("terms")
    labels = roles.groupBy("group_id", F.col("role").alias("label")).agg(price_bounds)
    has_cheaper_offer = F.expr(
        "a.terms.offer.offer_price < b.terms.dearest OR b.terms.offer.offer_price < a.terms.dearest"
    )
    candidates = (
        groups.similar(threshold, tile, labels, has_cheaper_offer)
        .reach()
        .selectExpr("own", "similarity", "explode(other.by_label) AS (role, terms)")
        .where("terms.offer.offer_price < own.by_label[role].dearest")
        .selectExpr("own.group_id", "role", "terms.offer.*", "-similarity AS distance")
    )
    best_candidates = materialize(
        combine_within_partitions(candidates, keep_cheapest)
        .groupBy("group_id", "role")
        .agg(F.min(F.struct(*sort_columns)).alias("choice"))
    )
    return (
        lookup_join(
            roles, best_candidates, ["group_id", "role"], "ingredient_id", "inner"
        )
        .where("choice.offer_price < price")
        .groupBy("ingredient_id", "price")
        .agg(F.min("choice").alias("choice"))
        .selectExpr(
            "ingredient_id",
            "price",
            "choice.substitute_id",
            "choice.offer_price AS substitute_price",
            "-choice.distance AS similarity",
        )
    )
