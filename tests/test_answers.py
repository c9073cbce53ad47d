"""Tests for search and nearest-neighbour requests against a newly built catalogue."""

import pytest

from catalogspark.operators.star import STAR_SCHEMA
from catalogspark.plans import answers
from catalogspark.plans.search_sql import FACETS, SEARCH_MATCHES
from catalogspark.plans.similarity_sql import NEAREST_TO_NAMES
from catalogspark.plans.star_sql import IMPORTED_INGREDIENTS
from catalogspark.plans.stored import star_table
from catalogspark.plans.taxonomy_sql import CATEGORIES, MATTER_TYPES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_dataset_dir,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

ANSWERS = f"""
SELECT kind, request_id, inci_name, cas_no, smiles, function_list, main_category, matter_type,
       rank, similarity
FROM (SELECT 'search' AS kind, request_id, ingredient_id, NULL AS rank, NULL AS similarity
      FROM ({SEARCH_MATCHES})
      UNION ALL
      SELECT 'neighbour', request_id, ingredient_id, rank, similarity FROM ({NEAREST_TO_NAMES}))
JOIN ingredients USING (ingredient_id)
JOIN (SELECT ingredient_id, main_category FROM ({CATEGORIES})) USING (ingredient_id)
JOIN (SELECT ingredient_id, matter_type FROM ({MATTER_TYPES})) USING (ingredient_id)"""


def with_built_ingredients(data_dir, catalogue_rows, tmp_dir):
    """Write a dataset whose `ingredients` are the imported catalogue, with IDs in name order."""
    exported = [row | {"cas_no": row["cas"], "checked": None} for row in catalogue_rows]
    imported = run_sql(
        write_tables(tmp_dir, ingredients=exported), IMPORTED_INGREDIENTS
    )
    rows = imported.sort_by("inci_name").to_pylist()
    tables_to_copy = ("structures", "search_requests", "similarity_requests")
    return write_tables(
        tmp_dir,
        ingredients=[row | {"function_list": row["roles"]} for row in rows],
        **{name: read_stored_rows(data_dir, name) for name in tables_to_copy},
    )


def test_search_uses_star_schema_or_export_from_latest_build(
    spark, tmp_path, store, settings, monkeypatch
):
    data_dir = get_dataset_dir("sf0.01")
    results = collect_dicts(answers.built_catalogue_search(spark, data_dir, settings))
    reference_dir = with_built_ingredients(
        data_dir, collect_dicts(store.table("catalogue").read()), tmp_path / "a"
    )
    assert_same_rows(results, run_sql(reference_dir, ANSWERS).to_pylist())
    assert {row["kind"] for row in results} == {"search", "neighbour"}
    assert_same_rows(
        collect_dicts(store.table("facet_lists").read()),
        run_sql(reference_dir, FACETS).to_pylist(),
    )
    for name in (
        "nameless_ingredients",
        "invalid_search_patterns",
        "unknown_ingredients",
    ):
        assert not store.table(f"quarantine/{name}").read().isEmpty()
    assert store.read_report("star_integrity")["fk_violations"] == 0

    with monkeypatch.context() as patch:
        patch.setattr(answers, "catalogue_build", lambda *_: pytest.fail("built again"))
        star_table(store, "ingredients").clear(STAR_SCHEMA["ingredients"].schema)
        assert_same_rows(
            collect_dicts(answers.built_catalogue_search(spark, data_dir, settings)),
            results,
        )

    lines = ["INCI name,CAS No,Function", "Glycerin,56-81-5,HUMECTANT"]
    other_dir = write_tables(
        tmp_path / "b",
        inventory_lines=[
            {"file_name": "release.csv", "line_text": line} for line in lines
        ],
        search_requests=[{}],
    )
    rebuilt_df = answers.built_catalogue_search(spark, other_dir, settings)
    assert collect_sorted_tuples(rebuilt_df.select("inci_name", "roles")) == [
        ("GLYCERIN", "humectant")
    ]
