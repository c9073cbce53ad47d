"""Tests for incremental inventory enrichment across multiple runs."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from catalogspark.plans import enrichment
from catalogspark.plans.enrichment_sql import INVENTORY_ENRICHED_IN_HALVES
from tests.support import assert_same_rows, collect_dicts, run_sql


def read_run_reports(store):
    paths = sorted(Path(store.root, "reports", "enrichment_runs").glob("[0-9]*.json"))
    return [json.loads(path.read_text()) for path in paths]


def test_enrichment_resumes_from_another_job_and_skips_checked_rows(
    spark, small_dir, store, settings
):
    expected = (
        run_sql(small_dir, INVENTORY_ENRICHED_IN_HALVES).drop("first_run").to_pylist()
    )
    targets = [row for row in expected if row["cas"] is not None]
    batch_size = len(targets) // 2
    enrichment.compound_enrich(spark, small_dir, replace(settings, lookup_cap=3))
    batched_settings = replace(settings, targets_per_run=batch_size)
    enriched_df = enrichment.inventory_enrich_resume(spark, small_dir, batched_settings)
    assert_same_rows(collect_dicts(enriched_df.drop("first_run")), expected)
    run_ids = [
        row.first_run
        for row in enriched_df.dropna(subset="cas").orderBy("line_id").collect()
    ]
    assert run_ids == sorted(run_ids)
    assert Counter(run_ids) == {1: 3, 2: batch_size, 3: len(targets) - batch_size - 3}
    second_run, third_run = read_run_reports(store)
    assert second_run["this_run"]["tried"] == batch_size
    for name in ("found", "not_found"):
        assert (
            third_run["totals"][name]
            == second_run["totals"][name] + third_run["this_run"][name]
        )

    compounds_df = enrichment.load_known_compounds(spark, small_dir).filter(
        "outcome <> 'unanswered'"
    )
    sentinel_df = compounds_df.selectExpr("* EXCEPT (cid)", "'0' AS cid")
    unbatched_settings = replace(settings, targets_per_run=None)
    rerun_df = enrichment.enrich_until_complete(store, sentinel_df, unbatched_settings)
    assert_same_rows(
        collect_dicts(rerun_df.filter("checked").select(enriched_df.columns)),
        collect_dicts(enriched_df.filter("checked")),
    )
    assert read_run_reports(store)[-1]["this_run"]["tried"] == sum(
        not row["checked"] for row in targets
    )

    full_refresh_df = enrichment.enrich_until_complete(
        store, sentinel_df, replace(unbatched_settings, fresh=True)
    )
    assert set(
        full_refresh_df.filter("checked").select("cid", "first_run").collect()
    ) == {("0", 1)}


def test_enrichment_requires_saved_inventory(spark, small_dir, store):
    with pytest.raises(FileNotFoundError):
        enrichment.enrich_until_complete(
            store, enrichment.load_known_compounds(spark, small_dir)
        )
