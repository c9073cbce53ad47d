"""Tests for duplicate row counts: row equality semantics and which columns are shuffled."""

import re
from itertools import product

import pytest

from catalogspark.operators.profiling import count_by_source
from catalogspark.sources.tables import read_table
from tests.support import configured, collect_sorted_tuples

# Synthetic values: strings that could collide when concatenated, and invalid UTF-8 bytes.
TEXTS = [
    None,
    b"",
    b"-",
    b",",
    b"a",
    b"A",
    b"a ",
    b"a,",
    b",a",
    b"1,a",
    b"-,-",
    b"\xfe",
    b"\xff",
]


def check_counts(df):
    duplicated_df = df.union(df)
    counts_df = count_by_source(duplicated_df, find_duplicates=True)
    baseline_counts_df = count_by_source(duplicated_df, find_duplicates=False)
    assert collect_sorted_tuples(counts_df.drop("duplicated")) == collect_sorted_tuples(
        baseline_counts_df.drop("duplicated")
    )
    distinct_counts_df = count_by_source(df.distinct(), find_duplicates=False).select(
        "source", "rows"
    )
    assert collect_sorted_tuples(
        counts_df.selectExpr("source", "rows - duplicated")
    ) == collect_sorted_tuples(distinct_counts_df)


def test_strings_are_compared_exactly(spark):
    df = spark.createDataFrame(
        list(product([None, "", "x"], TEXTS, TEXTS)), ["source", "a", "b"]
    )
    check_counts(df.selectExpr("source", "string(a) AS a", "string(b) AS b"))


@pytest.mark.parametrize(
    "values",
    [
        "0D, double('-0.0'), double('NaN'), 1D",
        "1, -1, 11",
        "true, false",
        "array('a', 'b'), array('a, b'), array(NULL), array('null')",
        # The first and last timestamps have the same local time in Paris because DST ends.
        "timestamp '2026-10-25 00:30:00Z', timestamp '2026-10-25 00:30:00.000001Z', "
        "timestamp '2026-10-25 01:30:00Z'",
    ],
)
def test_non_string_comparison_matches_distinct(spark, values):
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        check_counts(spark.sql(f"SELECT explode(array({values}, NULL)) AS value"))


def test_empty_input_returns_no_counts(spark):
    assert count_by_source(
        spark.createDataFrame([], "source string, a string"), True
    ).isEmpty()


def test_source_is_the_only_shuffled_string_column(spark, small_dir):
    listings_df = read_table(spark, small_dir, "listings").drop("listing_id")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        node = (
            count_by_source(listings_df, find_duplicates=True)
            ._jdf.queryExecution()
            .executedPlan()
        )
    shuffled_string_columns = set()
    while not node.children().isEmpty():
        if node.nodeName() == "Exchange":
            shuffled_string_columns.update(
                re.findall(r"(\w+):string", node.schema().catalogString())
            )
        node = node.children().head()
    assert shuffled_string_columns == {"source"}
