"""Tests for physical plan properties that job performance depends on at scale."""

import re

import pytest

from catalogspark.operators.inventory import clean_inventory
from catalogspark.operators.name_matching import find_similar_names
from catalogspark.plans import chemistry, deduplication, harmonization, pricing
from catalogspark.sources.inventory import parse_inventory
from catalogspark.sources.suppliers import parse_csv_files
from catalogspark.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (harmonization.name_normalize, ["listing_id", "ingredient_name"]),
        (harmonization.cas_split_validate, ["listing_id", "cas"]),
        (pricing.price_parse, ["listing_id", "price_raw"]),
        (chemistry.formula_weight, ["ingredient_id", "formula"]),
    ],
)
def test_row_wise_jobs_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, job, columns
):
    plan = plan_of(job(spark, small_dir))
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == columns
    assert not re.search("Exchange|Python", plan)


def test_supplier_csv_parsing_avoids_shuffles_and_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(parse_csv_files(read_table(spark, small_dir, "catalogue_files")))
    assert not re.search("Exchange|Python", plan)


def test_exact_merge_uses_partial_aggregation_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(deduplication.dedup_exact_merge(spark, small_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_min_by" in plan and not re.search("collect_|Window", plan)


def test_best_offers_applies_top_k_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(pricing.best_offers(spark, small_dir))
    assert re.search(r"row_number\(\), 3, Partial", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(supplier\)", plan)


def test_downstream_filters_do_not_duplicate_parsing_expressions(
    spark, small_dir, plan_of
):
    lines_df = read_table(spark, small_dir, "inventory_lines")
    header_and_record_parse_count = 2
    inventory_plan = plan_of(clean_inventory(parse_inventory(lines_df)))
    assert inventory_plan.count("regexp_extract_all(") == header_and_record_parse_count
    assert plan_of(pricing.best_offers(spark, small_dir)).count("regexp_extract(") == 1


def test_name_matching_uses_equi_join(spark, small_dir, plan_of):
    names_df = read_table(spark, small_dir, "ingredients").selectExpr(
        "inci_name AS name"
    )
    plan = plan_of(find_similar_names(names_df, 0.95))
    assert re.search(r"Left keys \[1\]: \[bucket", plan)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
