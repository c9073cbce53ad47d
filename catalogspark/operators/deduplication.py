"""Merge records that share a CAS number, and deduplicate those without one by name similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column
from catalogspark.functions.cas import first_valid_cas, has_cas
from catalogspark.functions.text import clean_name, lower_name
from catalogspark.operators.columns import with_pushdown_barrier, replace_nans_with_null
from catalogspark.operators.graphs import (
    EDGES_PER_TASK,
    resolve_roots,
    greedy_assign_nodes,
)
from catalogspark.operators.harmonization import (
    source_priority_order,
    filter_with_canonical_cas,
)
from catalogspark.operators.joins import lookup_join
from catalogspark.operators.name_matching import find_similar_names
from catalogspark.operators.ordering import first_per_group
from catalogspark.session import materialize, materialize_measured, run_concurrently


def prepare_for_merging(
    df: DataFrame, split_cas: bool, empty_is_missing: bool
) -> DataFrame:
    """Apply optional cleaning steps so that more records merge and more nulls are filled.

    With `split_cas`, `cas` is replaced by its first valid CAS number, if it has one. With
    `empty_is_missing`, empty strings become null and no longer count towards completeness.
    """
    if split_cas:
        cleaned_cas = F.coalesce(first_valid_cas("cas"), "cas")
        df = with_pushdown_barrier(df, cas=cleaned_cas).select(df.columns)
    return df.replace("", None) if empty_is_missing else df


def score_completeness(
    df: DataFrame,
    name: ColumnOrName,
    sort_key: ColumnOrName,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns used for deduplication: `raw_name`, a unique `row_order` and `completeness`.

    Completeness is the number of `columns` (all by default) that are not null or NaN.
    """
    non_null_count = " + ".join(
        f"int(`{name}` IS NOT NULL)" for name in columns or df.columns
    )
    return replace_nans_with_null(df).withColumns(
        {
            "raw_name": to_column(name),
            "row_order": to_column(sort_key),
            "completeness": F.expr(non_null_count),
        }
    )


def score_listings(listings: DataFrame) -> DataFrame:
    return score_completeness(listings, "ingredient_name", "listing_id")


def merge_by_cas(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most complete record per CAS number, filling nulls with the earliest known values.

    Adds the harmonised `canonical_name` and `merged_rows`. This is a single aggregation with a
    fixed-size buffer per key, so a huge group is partially aggregated before the shuffle, and a
    streaming query can keep the buffer as state.
    """
    completeness_order = F.expr("struct(-completeness, row_order)")
    quoted_columns = [f"`{name}`" for name in columns]
    first_non_null = (
        f"min_by({name}, nvl2({name}, row_order, NULL)) AS {name}"
        for name in quoted_columns
    )
    merged = (
        filter_with_canonical_cas(scored)
        .groupBy("canonical_cas")
        .agg(
            F.count("*").alias("merged_rows"),
            F.min_by("raw_name", source_priority_order("row_order")).alias(
                "trusted_name"
            ),
            F.min_by(F.struct(*columns), completeness_order).alias("base"),
            *map(F.expr, first_non_null),
        )
    )
    return merged.withColumn("canonical_name", clean_name("trusted_name")).selectExpr(
        "canonical_cas",
        "canonical_name",
        "merged_rows",
        *(f"coalesce(base.{name}, {name}) AS {name}" for name in quoted_columns),
    )


def deduplicate_by_name(
    scored: DataFrame,
    columns: Sequence[str],
    threshold: float,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Deduplicate the records without a CAS number by name similarity.

    The result is equivalent to visiting the records in order and comparing each remaining record
    with every later remaining one. Of two similar records, the less complete is dropped, or the
    later on a tie. A record dropped during its own visit still finishes its comparisons.

    Among records with the same name and completeness, only the first can survive, and the rest
    drop nothing that it doesn't. Each name is therefore reduced to one candidate per completeness.
    """
    candidates = _select_candidates(_select_without_cas(scored, columns))
    dropped = _find_dropped_candidates(
        _find_similar_pairs(candidates, threshold), edges_per_task
    )
    survivors = candidates.join(
        dropped.select("row_order").distinct(), "row_order", "anti"
    )
    return survivors.select(clean_name("raw_name").alias("canonical_name"), *columns)


def _select_without_cas(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    required_columns = dict.fromkeys(
        [*columns, "raw_name", "row_order", "completeness"]
    )
    return scored.filter(~has_cas("cas")).select(
        *required_columns, lower_name("raw_name").alias("name")
    )


def _select_candidates(without_cas: DataFrame) -> DataFrame:
    return materialize(
        first_per_group(without_cas, ["name", "completeness"], "row_order")
    )


def _find_dropped_candidates(pairs: DataFrame, edges_per_task: int) -> DataFrame:
    """Return the `row_order` of each dropped candidate, with every `winner` that supersedes it.

    A candidate is first dropped by the match before its own visit, if there is one, and otherwise
    by the `in_visit` match with the earliest winner.
    """
    pairs, metrics = materialize_measured(pairs, won=F.count_if("src_wins"))
    assignments = greedy_assign_nodes(
        pairs.filter("src_wins"), edges_per_task, metrics["won"]
    )
    dropped_before_visit = assignments.withColumnRenamed("node", "dst")
    dst_wins = lookup_join(
        pairs.filter("NOT src_wins"), dropped_before_visit, "dst", "src"
    )
    dropped_in_visit = dst_wins.filter(
        "claimed_by IS NULL OR claimed_by > src"
    ).selectExpr("src", "dst", "true")
    dropped = assignments.selectExpr("node", "claimed_by", "false").union(
        dropped_in_visit
    )
    return dropped.toDF("row_order", "winner", "in_visit")


def _find_similar_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Pair each candidate (`src`) with the later candidates (`dst`) that its name is similar to."""
    both_directions = """inline(array(
        named_struct('name', name_a, 'other', name_b, 'ratio', ratio_ab),
        named_struct('name', name_b, 'other', name_a, 'ratio', ratio_ba)))"""
    similar_names = find_similar_names(candidates, threshold).selectExpr(
        both_directions
    )
    similar_names = similar_names.filter(F.col("ratio") >= threshold)
    src_df = candidates.selectExpr("name", "row_order AS src", "completeness")
    dst_df = src_df.toDF("other", "dst", "other_completeness")
    probe_df = (
        src_df.join(similar_names, "name")
        .select("other", "src", "completeness")
        .union(src_df)
    )
    return (
        probe_df.join(dst_df, "other")
        .filter("src < dst")
        .selectExpr("src", "dst", "completeness >= other_completeness AS src_wins")
    )


def deduplicate(
    scored: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return one merged record per CAS number, plus the surviving records that have none."""
    merged, survivors = run_concurrently(
        scored.sparkSession,
        lambda: materialize(merge_by_cas(scored, columns)),
        lambda: deduplicate_by_name(scored, columns, threshold),
    )
    return merged.unionByName(
        survivors.selectExpr("*", "'' AS canonical_cas", "1L AS merged_rows")
    )


def trace_record_lineage(
    scored: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return each record's `columns`, its `deduplicate` outcome (`fate`) and its output row.

    The output row is identified by `canonical_cas` and `canonical_name`. A record with a CAS number
    is the 'base' of its group or is 'merged' into it. A record without one is 'kept' or 'dropped'.
    """
    required_columns = dict.fromkeys(
        [*columns, "source", "cas", "raw_name", "row_order", "completeness"]
    )
    records = materialize(scored.select(*required_columns))
    by_cas, by_name = run_concurrently(
        scored.sparkSession,
        lambda: _trace_by_cas(records),
        lambda: _trace_by_name(records, columns, threshold),
    )
    output_columns = [*columns, "fate", "canonical_cas", "canonical_name"]
    return by_cas.select(output_columns).union(by_name.select(output_columns))


def _trace_by_cas(records: DataFrame) -> DataFrame:
    groups = merge_by_cas(records, ["row_order"]).withColumnRenamed("row_order", "base")
    joined = lookup_join(
        filter_with_canonical_cas(records),
        materialize(groups),
        "canonical_cas",
        "row_order",
    )
    return joined.selectExpr("*", "if(row_order = base, 'base', 'merged') AS fate")


def _trace_by_name(
    records: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Map each record without a CAS number to its surviving record.

    A dropped record resolves to the same survivor as the first record that superseded it. A
    duplicate with the same name and completeness is dropped by its candidate, or by whichever
    record dropped that candidate, so both resolve to the same survivor.
    """
    candidates = _select_candidates(_select_without_cas(records, []))
    dropped = _find_dropped_candidates(
        _find_similar_pairs(candidates, threshold), EDGES_PER_TASK
    )
    first_winner = F.min(F.struct("in_visit", "winner"))["winner"]
    roots = resolve_roots(
        dropped.groupBy("row_order").agg(first_winner).toDF("node", "target")
    )
    survivor_mapping = candidates.join(
        roots.toDF("row_order", "target"), "row_order", "left"
    ).selectExpr("name", "completeness", "coalesce(target, row_order) AS survivor")
    survivor = F.col("row_order").alias("survivor")
    canonical_names = candidates.select(
        survivor, clean_name("raw_name").alias("canonical_name")
    )
    outcomes = materialize(
        lookup_join(survivor_mapping, canonical_names, "survivor", "name")
    )
    without_cas = _select_without_cas(records, columns)
    return lookup_join(
        without_cas, outcomes, ["name", "completeness"], "row_order"
    ).selectExpr(
        "*",
        "if(row_order = survivor, 'kept', 'dropped') AS fate",
        "'' AS canonical_cas",
    )
