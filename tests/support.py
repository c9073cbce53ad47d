"""Helpers for building test tables and comparing results."""

import os
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogspark.sources.tables import SCHEMAS, table_path

TEST_DATASETS = ["sf0.01", "odd"]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, config):
    original_config = {key: spark.conf.get(key) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def get_dataset_dir(name):
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def given_tables(spark, name):
    """Yield a dataset directory. For "odd", disable auto-broadcast and use a non-UTC time zone."""
    is_edge_case = name == "odd"
    if is_edge_case and not os.path.isdir(get_dataset_dir(name)):
        pytest.skip("TEST_DATA_DIR holds no odd tables")
    config = (
        {**NO_BROADCAST, "spark.sql.session.timeZone": "Asia/Tokyo"}
        if is_edge_case
        else {}
    )
    with configured(spark, config):
        yield get_dataset_dir(name)


def arrow_table(name, rows):
    """Build an Arrow input table from dicts. Missing values are null; missing IDs count from 1."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows_with_ids = [{schema.names[0]: n, **row} for n, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_ids, schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_stored_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(df.collect())


def _sort_rows(rows):
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    def sort_key(value):
        if value is None or value != value:
            return (1, str(value))
        return (0, round(value, 6) if isinstance(value, float) else value)

    tuples = [
        tuple(map(normalize, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]
    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert rows are equal in any order, tolerating float error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-12, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)
