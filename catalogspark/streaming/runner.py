"""Helpers for reading a table as a stream and processing all available micro-batches."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from catalogspark.session import SHUFFLE_PARTITIONS, get_shuffle_parallelism
from catalogspark.settings import Settings
from catalogspark.sources.files import FileSystem
from catalogspark.sources.store import Store, Table
from catalogspark.sources.tables import (
    COMPUTE_HEAVY_TASK_BYTES,
    SCHEMAS,
    read_table,
    table_path,
)

# Compact a sink table after this many batches to keep reads cheap. The batches must also have
# grown the table by this fraction, so that no row is rewritten more than a few times.
BATCHES_BEFORE_COMPACTION = 32
COMPACTION_GROWTH_THRESHOLD = 0.25

_query_start_lock = threading.Lock()


def create_file_stream_reader(spark: SparkSession, **bound: int) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(maxFileAge="36500d", **bound)


def read_table_stream(
    store: Store, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    """Stream a table in about `stream_batches` micro-batches, or in batches of `batch_bytes`.

    A directory is streamed in place, and later runs pick up newly added files. A single file
    cannot be streamed, so it is first repartitioned into a landing directory.
    """
    spark = store.spark
    num_batches = settings.stream_batches
    path = table_path(data_dir, name)
    file_size = FileSystem(spark, path).file_size(path)
    if file_size is not None:
        landing_table = store.table(f"landing/{name}")
        if not landing_table.exists():
            num_cores = spark.sparkContext.defaultParallelism
            files_per_batch = max(
                min(
                    file_size // (num_batches * 2 * COMPUTE_HEAVY_TASK_BYTES), num_cores
                ),
                1,
            )
            landing_table.replace(
                read_table(spark, data_dir, name).repartition(
                    num_batches * files_per_batch
                )
            )
        (path,) = landing_table.current_folders()
    fs = FileSystem(spark, path)
    if fs.total_size(path) > settings.batch_bytes:
        reader = create_file_stream_reader(
            spark, maxBytesPerTrigger=settings.batch_bytes
        )
    else:
        num_files = fs.count_files(path, "[^_.]*")
        reader = create_file_stream_reader(
            spark, maxFilesPerTrigger=max(math.ceil(num_files / num_batches), 1)
        )
    return reader.schema(SCHEMAS[name]).parquet(path)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with `get_shuffle_parallelism` state partitions, preserving the session config.

    Every batch commits each state partition, and Spark cannot coalesce them as in a small shuffle.
    """
    with _query_start_lock:
        if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
            return writer.start()
        spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_parallelism(spark))
        try:
            return writer.start()
        finally:
            spark.conf.unset(SHUFFLE_PARTITIONS)


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data available since the checkpoint saved under `name`, then stop."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/progress/{name}")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    query = _start(store.spark, writer)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_batch(table: Table, rows: DataFrame, batch: int | None) -> DataFrame:
    """Write a batch to a table, compact the table if needed, and return the stored batch."""
    added_df = table.add(rows, batch)
    base_folder, *delta_folders = table.current_folders()
    if delta_folders and len(delta_folders) % BATCHES_BEFORE_COMPACTION == 0:
        get_size = table.files.total_size
        if sum(map(get_size, delta_folders)) >= COMPACTION_GROWTH_THRESHOLD * get_size(
            base_folder
        ):
            table.compact()
    return added_df


def upsert_streaming_aggregate(
    aggregated_df: DataFrame, store: Store, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a stored table and return the table's contents.

    Spark manages the aggregation state. Each batch writes only the changed keys, so its cost
    doesn't grow with the table. There is no watermark, because late rows must always be counted.
    """
    table = store.table(name, key=key)

    def upsert_batch(updates_df: DataFrame, batch: int) -> None:
        if table.has_batch(batch):
            # The rows are already stored, but the state only advances if the batch is computed.
            updates_df.write.save(format="noop", mode="append")
        store_batch(table, updates_df, batch)

    process_available_batches(aggregated_df, store, name, upsert_batch, "update")
    return table.read(or_empty=aggregated_df.schema)
