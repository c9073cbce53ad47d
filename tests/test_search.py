"""Tests for filter-based single search and join-based batch search."""

import re

import pytest

from catalogspark.operators.search import match_searches, prepare_requests, search
from tests.support import create_df, collect_sorted_tuples

ROWS = [
    {
        "inci_name": "GLYCERIN",
        "iupac_name": "propane-1,2,3-triol",
        "function_list": "HUMECTANT",
    },
    {"inci_name": "PROPYLENE GLYCOL", "function_list": "humectant, Solvent"},
    {"inci_name": "CITRIC ACID (É330)", "function_list": "solvents"},
    {"inci_name": None},
]


@pytest.mark.parametrize(
    ("conditions", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"query": "gly"}, [1, 2]),
        ({"query": "TRIOL$|é3"}, [1, 3]),
        ({"query": "(é", "literal": True}, [3]),
        ({"roles": ["SOLVENT"]}, [2]),
        (
            {
                "query": "i",
                "categories": ["Humectant"],
                "matters": ["Molécule chimique"],
            },
            [1],
        ),
    ],
)
def test_search_returns_rows_matching_all_conditions(spark, conditions, ids):
    result_df = search(create_df(spark, "ingredients", ROWS), **conditions)
    assert sorted(row.ingredient_id for row in result_df.collect()) == ids


def test_iupac_name_column_is_optional(spark):
    assert (
        search(create_df(spark, "ingredients", ROWS).drop("iupac_name"), "prop").count()
        == 1
    )


def test_batch_search_over_multiple_scans_matches_single_searches(spark, no_broadcast):
    queries = [
        "",
        "i",
        "É",
        "ol",
        "gly",
        "GLYCOL",
        "n\np",
        "^p",
        "d.*0",
        "'|${x}",
        "l$",
        r"\d",
        "^p",
    ]
    requests = [{"query_text": query, "match_mode": "literal"} for query in queries]
    requests += [
        {"query_text": query, "match_mode": "regex"}
        for query in queries
        if "{" not in query
    ]
    ingredients_df = create_df(spark, "ingredients", [*ROWS, {"inci_name": "I"}])
    requests_df = prepare_requests(create_df(spark, "search_requests", requests))
    result_df = match_searches(requests_df, ingredients_df, texts_per_scan=4).join(
        requests_df, "search_key"
    )
    expected = [
        (request_id, row.ingredient_id)
        for request_id, (query, mode) in enumerate(
            (request.values() for request in requests), 1
        )
        for row in search(ingredients_df, query, literal=mode == "literal").collect()
    ]
    assert collect_sorted_tuples(
        result_df.select("request_id", "ingredient_id")
    ) == sorted(expected)


def test_batch_search_uses_equi_join_and_constant_patterns(spark, capsys):
    requests_df = prepare_requests(
        create_df(spark, "search_requests", [{"query_text": "^gly"}, {}])
    )
    match_searches(requests_df, create_df(spark, "ingredients", ROWS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert set(re.findall(r"RLIKE\(\w+#\d+, (\(.*?\).*?)\)", plan)) == {"(?iUd)^gly"}
    assert not re.search(r"RLIKE\(\w+#\d+, \w+#|Cartesian|NestedLoop", plan)
    assert re.search(r"Left keys \[1\]: \[_key", plan)
