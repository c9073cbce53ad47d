"""Tests for stored tables, the shared checkpoint directory and CSV exports."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catalogspark.plans.exports import export_csv
from catalogspark.session import (
    materialize,
    shared_dir,
    temporary_steps,
    run_concurrently,
)
from catalogspark.sources.tables import read_table, table_path
from tests.support import collect_sorted_tuples


def test_failed_write_preserves_existing_table(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_tuples(table.replace(table.read().filter("id > 1")))
        == collect_sorted_tuples(table.read())
        == [(2,)]
    )


def test_add_upserts_by_key_and_ignores_duplicate_batch_id(spark, store):
    table = store.table("pairs", key=["k"])
    for batch_id, rows in [
        (0, [(1, "a"), (2, "b")]),
        (1, [(2, None)]),
        (1, [(3, "repeat")]),
    ]:
        table.add(spark.createDataFrame(rows, "k int, v string"), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, None)]
    table.compact()
    table.add(spark.createDataFrame([(1, "c")], "k int, v string"), 2)
    assert len(table.current_folders()) == 2
    assert collect_sorted_tuples(table.read()) == [(1, "c"), (2, None)]


def test_missing_table_raises_and_cleared_table_is_empty(spark, store):
    table = store.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.clear("id bigint, name string")
    assert (table.read().columns, table.read().count()) == (["id", "name"], 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_steps_removes_only_its_own_files(spark):
    def list_stored_files():
        return set(Path(shared_dir(spark)).rglob("*"))

    existing_df = materialize(spark.range(2))
    files_before = list_stored_files()
    with temporary_steps(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(existing_df))
        assert temp_df.count() == 2 and list_stored_files() > files_before
    assert list_stored_files() == files_before


@pytest.mark.parametrize(
    ("row_group_size", "is_dealt_out"), [(40_000, True), (100, False)]
)
def test_read_table_repartitions_only_unsplittable_files(
    spark, tmp_path, capsys, row_group_size, is_dealt_out
):
    cores = spark.sparkContext.defaultParallelism
    arrow_table = pa.table(
        {"role_id": range(40_000), "role": ["x" * 110 * cores] * 40_000}
    )
    write_options = {"compression": "none", "use_dictionary": False}
    pq.write_table(
        arrow_table,
        table_path(tmp_path, "functional_roles"),
        row_group_size,
        **write_options,
    )
    read_table(spark, str(tmp_path), "functional_roles", spread=True).explain()
    assert ("Exchange" in capsys.readouterr().out) == (is_dealt_out and cores > 1)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_export_writes_standard_csv_and_summary(spark, store):
    values = [
        "é α",
        ' "a", b ',
        "back\\",
        "line\r\nbreak",
        "\r",
        "#",
        "null",
        "same",
        "same",
        None,
    ]
    df = spark.createDataFrame(
        [(value, "Ω") for value in values], "name string, source string"
    )
    assert collect_sorted_tuples(
        export_csv(df, store, "names")
    ) == collect_sorted_tuples(df)

    exported_names = []
    for part_file in Path(store.table("names").current_folders()[0]).glob("*.csv"):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbfname,source")
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            exported_names += [record["name"] for record in csv.DictReader(csv_file)]
    assert sorted(exported_names) == sorted(value or "" for value in values)

    summary = store.read_report("names")
    assert (
        summary["row_count"],
        summary["column_count"],
        summary["duplicated_rows"],
    ) == (10, 2, 1)
    assert summary["missing_pct"] == {"name": 10.0, "source": 0.0}
