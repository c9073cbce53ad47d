"""Streams that are stopped, restarted and fed late rows."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catalogspark.session import SHUFFLE_PARTITIONS
from catalogspark.sources.store import Table
from catalogspark.sources.tables import table_path
from catalogspark.streaming import feeds, feeds_sql, monitors, monitors_sql, runner
from tests.support import (
    assert_same_rows,
    configured,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

STREAMS = {
    feeds.stream_drop_folder: feeds_sql.ARRIVED_OFFERS,
    feeds.stream_enrich: feeds_sql.ENRICHED_LISTINGS,
    feeds.stream_current_offers: feeds_sql.CURRENT_OFFERS,
    feeds.stream_catalogue_merge: feeds_sql.MERGED_CATALOGUE,
    monitors.stream_source_errors: monitors_sql.DAILY_ERROR_RATES,
    monitors.stream_lookup_health: monitors_sql.LOOKUP_HEALTH,
}

# What a stream stores beside its result, and the rows that this must hold.
SIDE_TABLES = {
    feeds.stream_drop_folder: (
        "quarantine/skipped_arrivals",
        f"""SELECT file_id
            FROM catalogue_files ANTI JOIN ({feeds_sql.ARRIVED_OFFERS}) USING (file_id)""",
    ),
    feeds.stream_enrich: (
        "numbers_to_ask",
        f"""SELECT DISTINCT canonical_cas FROM ({feeds_sql.ENRICHED_LISTINGS})
            WHERE outcome IN ('not_asked', 'unanswered')""",
    ),
    feeds.stream_catalogue_merge: (
        "unnumbered_listings",
        f"SELECT listing_id FROM ({feeds_sql.ENRICHED_LISTINGS}) WHERE outcome = 'no_cas'",
    ),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_write_lose_and_double_nothing(
    spark, small_dir, store, settings, monkeypatch, job
):
    stops = {("before", 1), ("after", 1)}

    def stop_once(*moment):
        if moment in stops:
            stops.discard(moment)
            raise InterruptedError("stopped by the test")

    def add_with_stops(table, rows, batch, add=Table.add):
        if table.path.endswith("unnumbered_listings"):
            return add(table, rows, batch)
        stop_once("before", batch)
        added = add(table, rows, batch)
        stop_once("after", batch)
        return added

    monkeypatch.setattr(Table, "add", add_with_stops)
    monkeypatch.setattr(runner, "BATCHES_BEFORE_COMPACTION", 1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, small_dir, settings)
    expected = run_sql(small_dir, STREAMS[job]).to_pylist()
    for _ in range(2):
        assert_same_rows(collect_dicts(job(spark, small_dir, settings)), expected)

    if job in SIDE_TABLES:
        name, sql = SIDE_TABLES[job]
        wanted = run_sql(small_dir, sql)
        stored = store.table(name).read().select(wanted.column_names)
        assert_same_rows(collect_dicts(stored), wanted.to_pylist())


@pytest.mark.parametrize(
    "job", [feeds.stream_current_offers, feeds.stream_catalogue_merge]
)
def test_early_rows_that_arrive_in_a_later_run_still_count(
    spark, small_dir, tmp_path, settings, job
):
    listings = pq.read_table(table_path(small_dir, "listings"))
    watched = tmp_path / "listings.parquet"
    watched.mkdir()
    half = len(listings) // 2
    pq.write_table(listings[half:], watched / "new.parquet")
    job(spark, str(tmp_path), settings)
    pq.write_table(listings[:half], watched / "old.parquet")
    os.utime(watched / "old.parquet", (10**9, 10**9))
    caught_up = job(spark, str(tmp_path), settings)
    assert_same_rows(
        collect_dicts(caught_up), run_sql(small_dir, STREAMS[job]).to_pylist()
    )


def test_a_real_folder_is_watched_and_a_second_delivery_is_a_new_file(
    spark, tmp_path, settings
):
    watching = replace(settings, supplier_path=str(tmp_path / "drop"))
    for day, price in (("monday", "12,50"), ("friday", "$10")):
        (tmp_path / "drop" / day).mkdir(parents=True)
        (tmp_path / "drop" / day / "Acme.csv").write_text(
            f"Nom;CAS;Prix\nGLYCERIN;56815;{price}\n"
        )
        offers = feeds.stream_drop_folder(spark, "", watching)
    assert collect_sorted_tuples(offers.drop("file_id")) == [
        (1, "Acme", "Glycerin", "56-81-5", 9.22),
        (1, "Acme", "Glycerin", "56-81-5", 12.5),
    ]


def test_answered_numbers_leave_the_queue(spark, tmp_path, store, settings):
    listings = [{"cas": "56-81-5"}, {"cas": "57-55-6"}]
    answer = {"endpoint": "cids", "lookup_key": "56-81-5", "http_status": 404}
    for answers, waiting in (([], 2), ([answer], 1)):
        data_dir = write_tables(
            tmp_path / "data", listings=listings, lookup_responses=answers
        )
        assert feeds.stream_enrich(spark, data_dir, settings).count() == 2
        assert store.table("numbers_to_ask").read().count() == waiting


def test_batches_are_bounded_by_bytes_and_their_tables_folded(
    spark, small_dir, tmp_path, store, settings, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_BEFORE_COMPACTION", 2)
    files = pq.read_table(table_path(small_dir, "catalogue_files"))
    watched = tmp_path / "catalogue_files.parquet"
    watched.mkdir()
    for part in range(3):
        pq.write_table(files[part::3], watched / f"{part}.parquet")
    bounded = replace(settings, stream_batches=1, batch_bytes=1)
    offers = feeds.stream_drop_folder(spark, str(tmp_path), bounded)
    assert_same_rows(
        collect_dicts(offers), run_sql(small_dir, feeds_sql.ARRIVED_OFFERS).to_pylist()
    )
    (folded,) = store.table("arrived_offers").current_folders()
    assert "2-whole" in folded


@pytest.mark.parametrize("chosen", [None, "3"])
def test_local_state_has_a_partition_per_core_unless_a_number_is_chosen(
    spark, small_dir, store, settings, chosen
):
    with configured(spark, {SHUFFLE_PARTITIONS: "3"}):
        if chosen is None:
            spark.conf.unset(SHUFFLE_PARTITIONS)
        monitors.stream_source_errors(spark, small_dir, settings)
        assert spark.conf.get(SHUFFLE_PARTITIONS, None) == chosen
    partitions = list(
        Path(store.root, "progress/daily_error_rates/state/0").glob("[0-9]*")
    )
    assert len(partitions) == int(chosen or spark.sparkContext.defaultParallelism)
