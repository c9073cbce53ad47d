"""Shuffle per-word corpus data as compressed packets instead of one row per value."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.arrays import run_starts

PACKETS_SCHEMA = "shard int, packet array<binary>"
PACKET_TYPE = pa.list_(pa.binary())

RequestHandler = Callable[..., pa.RecordBatch]


def pack(*columns: np.ndarray) -> list[bytes]:
    """Compress integer columns into a packet, grouping bytes of equal significance into planes."""
    # Short matches between word IDs are coincidental and cost more to encode than they save.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters)
    packet = []
    for values in columns:
        planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
        stream = compressor.compressobj(planes.size)
        parts = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        packet.append(b"".join(parts) + stream.flush())
    return packet


def unpack(packet: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress a packet into 64-bit integer columns."""
    columns = (np.frombuffer(zstandard.decompress(part), np.uint8) for part in packet)
    return [
        np.stack(planes.reshape(8, -1), axis=1).view("<i8").ravel()
        for planes in columns
    ]


def pack_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one `PACKETS_SCHEMA` record per distinct shard. Input must be non-empty."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    starts = run_starts(shard_ids[order])
    packets = [
        pack(*(values[indices] for values in columns))
        for indices in np.split(order, starts[1:])
    ]
    distinct_ids = pa.array(shard_ids[order[starts]], pa.int32())
    return pa.record_batch(
        {"shard": distinct_ids, "packet": pa.array(packets, PACKET_TYPE)}
    )


def join_shards(
    table: DataFrame,
    requests: DataFrame,
    num_shards: int,
    num_replicas: int,
    load_shard: Callable[..., RequestHandler],
    schema: str,
) -> DataFrame:
    """Route each packet in `requests` to its shard of `table` and return the responses.

    Both inputs use `PACKETS_SCHEMA`. `load_shard` takes a shard's columns, or no arguments for an
    empty shard, and returns a handler that is called with each request's columns. Each shard is
    replicated to `num_replicas` tasks that split its requests, so a hot shard does not become a
    bottleneck. A task holds its shard and one request at a time.
    """
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("lane")
    replicas = table.select("*", replica_id, F.lit(False).alias("asks"))
    salted_requests = requests.withColumns(
        {"lane": F.spark_partition_id() % num_replicas, "asks": F.lit(True)}
    )
    task_id = (F.col("lane") * num_shards + F.col("shard")).alias("task")
    combined = replicas.unionByName(salted_requests).select(task_id, "asks", "packet")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        handler = load_shard()
        for is_request, group in groupby(rows, itemgetter(0)):
            payloads = (unpack(packet) for _, packet in group)
            if is_request:
                yield from (handler(*columns) for columns in payloads)
            else:
                handler = load_shard(*map(np.concatenate, zip(*payloads)))

    partitioned = combined.repartitionById(
        num_shards * num_replicas, "task"
    ).sortWithinPartitions("asks")
    return partitioned.select("asks", "packet").mapInArrow(process_partition, schema)
