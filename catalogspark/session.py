"""Spark session setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalogspark.sources.files import FileSystem

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB: streaming queries keep state for every key, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs have many short stages, so cache their generated code. There are no session artifacts,
    # so disable isolation to stop the compiler from searching them for classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operator makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_intermediate_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)
_app_intermediate_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("catalogspark")
    builder = builder.config(map={**SESSION_CONFIG, **(config or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "On a cluster, set spark.checkpoint.dir to a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="catalogspark-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/catalogspark-{app_id}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames returned by jobs may read those results, so write or collect them inside the block.
    """
    parent = shared_dir(spark)
    with FileSystem(spark, parent).temporary_subfolder(parent) as temp_dir:
        token = _intermediate_dir.set(temp_dir)
        try:
            yield
        finally:
            _intermediate_dir.reset(token)


def _get_app_intermediate_dir(spark: SparkSession) -> str:
    """Return the intermediate directory used outside `temporary_steps`, kept until app exit."""
    parent = shared_dir(spark)
    if parent not in _app_intermediate_dirs:
        _app_intermediate_dirs[parent] = FileSystem(spark, parent).subfolder_until_exit(
            parent
        )
    return _app_intermediate_dirs[parent]


def observe(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to compute while `frame` is written, avoiding an extra pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return frame.observe(observation, *aliased_metrics), observation


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `frame` to the shared directory as Parquet and read it back.

    This truncates lineage, and the result survives executor loss. Parquet also lets downstream
    steps prune columns and plan joins using the actual data size.
    """
    spark = frame.sparkSession
    path = f"{_intermediate_dir.get() or _get_app_intermediate_dir(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and return it with the values of the aggregate `metrics`."""
    observed, observation = observe(frame, metrics)
    return materialize(observed), observation.get


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and return it with its row count."""
    materialized, metrics = materialize_measured(frame, rows=F.count("*"))
    return materialized, metrics["rows"]


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
