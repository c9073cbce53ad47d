"""Tests for lineage from source rows to their deduplicated catalogue rows."""

import random
from collections import Counter

from catalogspark.operators.deduplication import score_listings, trace_record_lineage
from catalogspark.operators.graphs import resolve_roots
from catalogspark.plans import catalogue
from catalogspark.plans.catalogue_sql import CONSOLIDATED_SOURCES
from catalogspark.plans.shared_sql import canonical_cas, clean_name
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
)


def completeness(row):
    return sum(value is not None for value in row.values())


def expected_lineage(data_dir):
    sql = f"""SELECT {canonical_cas("cas")} AS number,
                     {clean_name("coalesce(inci_name, ingredient_name)")} AS name, *
              FROM ({CONSOLIDATED_SOURCES}) ORDER BY source = 'supplier', origin_id, row_no"""
    rows_by_cas = {}
    for row in run_sql(data_dir, sql).to_pylist():
        rows_by_cas.setdefault(row["number"], []).append(row)

    def build_lineage_row(row, outcome, target):
        name = row["ingredient_name"] if row["inci_name"] is None else row["inci_name"]
        origin = row["source"], row["origin_id"], row["row_no"]
        return *origin, name, outcome, target["number"], target["name"]

    no_cas_rows = rows_by_cas.pop("")
    survivor_indices = brute_force.resolve_fuzzy_survivors(
        [(row["name"], completeness(row)) for row in no_cas_rows], 0.95
    )
    for idx, survivor_idx in enumerate(survivor_indices):
        yield build_lineage_row(
            no_cas_rows[idx],
            "kept" if idx == survivor_idx else "dropped",
            no_cas_rows[survivor_idx],
        )
    for group in rows_by_cas.values():
        base = max(group, key=completeness)
        yield from (
            build_lineage_row(row, "base" if row is base else "merged", group[0])
            for row in group
        )


def test_lineage_matches_row_by_row_reference(spark, data_dir, store, settings):
    expected = list(expected_lineage(data_dir))
    assert_same_rows(
        collect_dicts(catalogue.catalogue_lineage(spark, data_dir, settings)), expected
    )
    outcome_counts = Counter(row[4] for row in expected)
    assert outcome_counts.items() <= store.read_report("catalogue_lineage").items()


def test_dropped_rows_resolve_transitively_to_final_survivor(spark, no_broadcast):
    rng = random.Random(3)
    listings = [
        {"ingredient_name": "".join(rng.choices("ab", k=7))}
        | dict.fromkeys(rng.sample(["ec", "unit", "currency"], rng.randrange(4)), "x")
        for _ in range(250)
    ]
    records = [(row["ingredient_name"], len(row)) for row in listings]
    expected = [
        (
            idx + 1,
            "kept" if idx == survivor_idx else "dropped",
            records[survivor_idx][0],
        )
        for idx, survivor_idx in enumerate(
            brute_force.resolve_fuzzy_survivors(records, 0.85)
        )
    ]
    lineage_df = trace_record_lineage(
        score_listings(create_df(spark, "listings", listings)), ["listing_id"], 0.85
    )
    assert (
        collect_sorted_tuples(
            lineage_df.selectExpr("listing_id", "fate", "lower(canonical_name)")
        )
        == expected
    )


def test_resolve_roots_handles_long_chains(spark):
    pointers_df = (
        spark.range(40).filter("id <> 30").selectExpr("id AS node", "id + 1 AS target")
    )
    expected = [(node, 30 if node < 30 else 40) for node in range(40) if node != 30]
    assert collect_sorted_tuples(resolve_roots(pointers_df)) == expected
