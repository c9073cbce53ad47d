"""Tests for approximate aggregates against exact results, and models against held-out labels."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from catalogspark.operators import category_model, logp_model, name_model
from catalogspark.plans import prediction, pricing, quality
from catalogspark.plans.harmonization_sql import KEYED_LISTINGS
from catalogspark.plans.pricing_sql import NORMALIZED_PRICES
from catalogspark.session import materialize
from catalogspark.sources.tables import read_table
from tests.support import (
    create_df,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT if(grouping(feed) = 1, 'all', 'source'), coalesce(feed, ''), count(*),
                     count(DISTINCT nullif(canonical_cas, '')),
                     count(DISTINCT nullif(clean_name, '')), count(DISTINCT supplier)
              FROM (SELECT *, coalesce(source, '') AS feed FROM ({KEYED_LISTINGS}))
              GROUP BY ROLLUP (feed) ORDER BY 1, 2"""
    exact = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    estimated = collect_sorted_tuples(quality.distinct_counts_approx(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT currency_used, unit_used, list_sort(list(price_eur_per_kg)) AS prices
              FROM ({NORMALIZED_PRICES}) WHERE price_eur_per_kg IS NOT NULL
              GROUP BY ALL ORDER BY ALL"""
    groups = run_sql(data_dir, sql).to_pylist()
    estimated = collect_sorted_tuples(pricing.price_quantiles_approx(spark, data_dir))
    for (*key, count, p05, p50, p95), group in zip(estimated, groups, strict=True):
        prices = group.pop("prices")
        assert (key, count) == (list(group.values()), len(prices))
        for quantile, value in ((0.05, p05), (0.5, p50), (0.95, p95)):
            ranks = (rank for rank, price in enumerate(prices, 1) if price == value)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_category_predictions_beat_baseline_and_are_reproducible(
    spark, data_dir, store, settings
):
    rows = collect_sorted_tuples(prediction.category_predict(spark, data_dir, settings))
    assert len(rows) == len(read_stored_rows(data_dir, "ingredients"))
    assert all(0 < confidence <= 1 for *_, confidence in rows)
    labelled = [(label, predicted) for _, label, predicted, _ in rows if label]
    accuracy = sum(label == predicted for label, predicted in labelled) / len(labelled)
    majority_baseline = max(Counter(label for label, _ in labelled).values()) / len(
        labelled
    )
    assert accuracy > majority_baseline + 0.4
    report = store.read_report("predicted_categories")
    assert report["held_out_accuracy"] == accuracy
    assert report["commonest_category_share"] == majority_baseline

    saved_model = store.table("category_model").read()
    scored = collect_sorted_tuples(
        category_model.predict_new(
            read_table(spark, data_dir, "ingredients"), saved_model
        )
    )
    assert {(row[0], *row[2:]) for row in rows if row[1] is None} <= set(scored)


def test_category_labels_do_not_leak_between_duplicate_names(spark):
    rng = random.Random(10)
    rows = [
        {
            "inci_name": "".join(rng.choices(ascii_lowercase, k=12)),
            "function_list": rng.choice(["PERFUMING", "COLORANT"]),
        }
        for _ in range(300)
    ]
    examples_df = category_model.build_examples(
        create_df(spark, "ingredients", rows * 4)
    )
    predictions_df = category_model.predict(
        examples_df, category_model.train(examples_df)
    )
    assert (
        predictions_df.filter("known_category = predicted_category").count()
        < 0.62 * 1200
    )


def relative_error(rows):
    labels, predictions = np.array([row[1:] for row in rows if row[1] is not None]).T
    return np.sqrt(np.mean((labels - predictions) ** 2)) / labels.std()


def test_logp_predictions_beat_baseline(spark, data_dir, store, settings):
    rows = collect_sorted_tuples(prediction.logp_predict(spark, data_dir, settings))
    structures = read_stored_rows(data_dir, "structures")
    fingerprinted_smiles = {
        row["smiles"] for row in structures if row["bits"] is not None
    }
    assert [row[0] for row in rows] == sorted(fingerprinted_smiles)
    assert np.isfinite([row[2] for row in rows]).all()
    assert relative_error(rows) < 0.45
    report = store.read_report("predicted_logp")
    reported_error = report["held_out_error"] / report["error_of_the_mean"]
    assert reported_error == pytest.approx(relative_error(rows))

    saved_model = store.table("logp_model").read()
    scored = collect_sorted_tuples(
        logp_model.predict_new(read_table(spark, data_dir, "structures"), saved_model)
    )
    assert {(row[0], row[2]) for row in rows if row[1] is None} <= set(scored)


@pytest.mark.parametrize("is_noise", [False, True])
def test_logp_model_learns_signal_without_label_leakage(spark, is_noise):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        bits = rng.sample(range(30), rng.randrange(10))
        logp = rng.gauss(0, 1) if is_noise else 3.0 + sum(bit % 5 - 2 for bit in bits)
        unique_bits = [100 + i, 1100 + i]
        rows.append({"smiles": str(i), "bits": [*bits, *unique_bits], "logp": logp})
    examples_df = logp_model.as_examples(create_df(spark, "structures", rows))
    model = logp_model.train(examples_df)
    error = relative_error(
        collect_sorted_tuples(logp_model.predict(examples_df, model))
    )
    assert error > 0.98 if is_noise else error < 0.3


def test_logp_model_matches_closed_form_ridge_solution_across_partitions(spark):
    rng = np.random.default_rng(1)
    bits = rng.random((200, 20)) < 0.3
    logp = rng.normal(2, 1, 200)
    rows = [
        {"smiles": str(i), "bits": np.flatnonzero(bits[i]).tolist(), "logp": logp[i]}
        for i in range(200)
    ]
    examples_df = logp_model.as_examples(
        create_df(spark, "structures", rows)
    ).repartition(2)
    weights = dict(logp_model.train(examples_df).collect())[
        logp_model.FULL_TRAINING_FOLD
    ]
    centred = bits - bits.mean(axis=0)
    penalty = logp_model.RIDGE_PENALTY * np.eye(20)
    expected = np.linalg.solve(centred.T @ centred + penalty, centred.T @ logp)
    assert weights[:20] == pytest.approx(expected)
    assert weights[-1] == pytest.approx(logp.mean() - bits.mean(axis=0) @ expected)


@pytest.mark.parametrize(("different", "linked"), [(8, [("alike",)]), (0, [])])
def test_name_model_trains_on_imbalanced_classes_but_not_on_single_class(
    spark, different, linked
):
    def make_pair(text, cas, known_cas, feature):
        return (text, cas), ("known", known_cas), [feature] * len(name_model.FEATURES)

    names_df = spark.range(50).selectExpr("named_struct('number', string(id)) AS name")
    cas = names_df.filter(f"NOT {name_model.IS_HOLDOUT}").first().name.number
    rows = [make_pair("same", cas, cas, 1.0)] * 200 + [
        make_pair("other", cas, "x", 0.0)
    ] * different
    rows += [make_pair("alike", None, "x", 1.0), make_pair("unlike", None, "x", 0.0)]
    name_type = "struct<text: string, number: string>"
    pairs_df = spark.createDataFrame(
        rows, f"name {name_type}, known {name_type}, features array<double>"
    )
    matches_df = name_model.select_best_matches(
        pairs_df, name_model.train(materialize(pairs_df))
    )
    assert (
        collect_sorted_tuples(
            matches_df.filter("name.number IS NULL").select("name.text")
        )
        == linked
    )


def test_name_model_links_typos_but_not_changed_digits(
    spark, tmp_path, store, settings
):
    rng = random.Random(12)
    labelled_rows, expected = [], {}
    for family in range(60):
        stem = "".join(rng.choices(ascii_lowercase, k=30))
        for grade in (10, 20):
            name, cas = f"peg-{grade} {stem}", f"{1000 + family}-{grade}-0"
            variants = [name] * 3 + [name[:grade] + name[grade + 1 :]]
            labelled_rows += [
                {"ingredient_name": variant, "cas": cas} for variant in variants
            ]
        expected[name.upper()] = (cas, "same_name")
        expected[name[:25] + "é" + name[25:]] = (cas, "model")
        expected[f"peg-30 {stem}"] = (None, "none")
    rows = [{"ingredient_name": name} for name in expected] + labelled_rows
    data_dir = write_tables(tmp_path / "data", listings=rows)
    linked_df = prediction.name_match_learned(spark, data_dir, settings)
    actual = linked_df.sort("listing_id").select("suggested_cas", "method").collect()
    assert list(map(tuple, actual)) == list(expected.values())
    assert store.read_report("name_model")["precision"] == 1


def test_name_model_precision_and_recall_on_held_out_substances(
    spark, data_dir, store, settings
):
    linked_df = prediction.name_match_learned(spark, data_dir, settings)
    sql = f"SELECT listing_id FROM ({KEYED_LISTINGS}) WHERE canonical_cas = ''"
    missing_cas = run_sql(data_dir, sql)
    assert sorted(row.listing_id for row in linked_df.collect()) == sorted(
        missing_cas[0].to_pylist()
    )
    report = store.read_report("name_model")
    assert min(report["precision"], report["recall_among_candidates"]) > 0.85
