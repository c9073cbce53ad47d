"""Versioned tables and reports in a job's output directory.

Each table write goes to a new numbered subdirectory, which becomes visible only once its commit
marker is written. As a result, readers see either the old or the new version, never a mix; a job
can read the table it is replacing; and no data is ever deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogspark.session import new_shared_folder, observe
from catalogspark.sources import formats
from catalogspark.sources.files import FileSystem

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
LAYOUT_FILE = "_layout.json"
BUILT_FROM_FILE = "_built_from"

# A version is a delta or a full snapshot. For equal version numbers, the snapshot sorts last.
ADDED, WHOLE = "added", "whole"


def _upsert(base_df: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest update per key, plus the rows of `base_df` with no matching update."""
    join_condition = [base_df[name].eqNullSafe(updates_df[name]) for name in key]
    latest_row = F.max_by(
        F.struct(*base_df.columns), F.col("_metadata.file_path")
    ).alias("latest")
    latest_df = updates_df.groupBy(*key).agg(latest_row).select("latest.*")
    return base_df.join(updates_df, join_condition, "anti").union(latest_df)


class Table:
    """A versioned, file-backed table.

    If `key` is set, keys must be unique within each write, and added rows are upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.key = list(key)
        self.files = FileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self._versions())

    def current_folders(self) -> list[str]:
        """Return the directories of the latest snapshot and any subsequent deltas."""
        versions = self._versions()
        start = max(
            (i for i, name in enumerate(versions) if f"-{WHOLE}-" in name), default=0
        )
        return [f"{self.path}/{name}" for name in versions[start:]]

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the table. If missing, raise unless `or_empty` gives an empty result's schema."""
        version_dirs = self.current_folders()
        if not version_dirs and or_empty:
            return self.spark.createDataFrame([], or_empty)
        if not version_dirs:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        layout = json.loads(self.files.read_text(f"{version_dirs[-1]}/{LAYOUT_FILE}"))
        schema = StructType.fromJson(layout["schema"])

        def read_versions(paths: list[str]) -> DataFrame:
            return formats.read(self.spark, paths, layout["format"], schema)

        if len(version_dirs) == 1 or not layout["key"]:
            return read_versions(version_dirs)
        return _upsert(
            read_versions(version_dirs[:1]),
            read_versions(version_dirs[1:]),
            layout["key"],
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        with self.new_version() as version_dir:
            self._write(rows, version_dir, partition_by)
        return formats.read(self.spark, version_dir, self.file_format, rows.schema)

    def clear(self, schema: str) -> None:
        """Create or truncate the table by committing an empty snapshot with the given schema."""
        with self.new_version() as version_dir:
            self._describe(StructType.fromDDL(schema), version_dir)

    def mark_built_from(self, fingerprint: str) -> None:
        """Record an input fingerprint for the current version only."""
        self.files.write_text(
            f"{self.current_folders()[-1]}/{BUILT_FROM_FILE}", fingerprint
        )

    def built_from(self) -> str | None:
        """Return the input fingerprint of the current version, if any."""
        paths = (
            f"{version_dir}/{BUILT_FROM_FILE}"
            for version_dir in self.current_folders()[-1:]
        )
        return next(
            (self.files.read_text(path) for path in paths if self.files.exists(path)),
            None,
        )

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._last_number()

    def add(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write `rows` as a delta and return them. Skip the write if `batch_id` is committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return rows
        with self.new_version(ADDED, batch_id) as version_dir:
            self._write(rows, version_dir)
        return formats.read(
            rows.sparkSession, version_dir, self.file_format, rows.schema
        )

    def compact(self) -> None:
        """Compact the table into a single snapshot if it spans multiple versions."""
        if len(self.current_folders()) > 1:
            with self.new_version(WHOLE, self._last_number()) as version_dir:
                self._write(self.read(), version_dir)

    @contextmanager
    def new_version(
        self, kind: str = WHOLE, version: int | None = None
    ) -> Iterator[str]:
        """Yield a new version directory and commit it if the context exits without error."""
        version = self._last_number() + 1 if version is None else version
        version_dir = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        self.files.write_text(f"{version_dir}/{COMPLETE_MARKER}", "")

    def _write(
        self, rows: DataFrame, version_dir: str, partition_by: Sequence[str] = ()
    ) -> None:
        formats.write(rows, version_dir, self.file_format, partition_by)
        self._describe(rows.schema, version_dir)

    def _describe(self, schema: StructType, version_dir: str) -> None:
        """Write the format, key and schema metadata so the table can be read by path alone."""
        layout = {
            "format": self.file_format,
            "key": self.key,
            "schema": schema.jsonValue(),
        }
        self.files.write_text(f"{version_dir}/{LAYOUT_FILE}", json.dumps(layout))

    def _versions(self) -> list[str]:
        return self.files.folders_holding(self.path, COMPLETE_MARKER)

    def _last_number(self) -> int:
        versions = self._versions()
        return int(versions[-1].partition("-")[0]) if versions else -1


class Store:
    """Stores tables and reports under `root`, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_shared_folder(spark, "output")

    def table(
        self, name: str, file_format: str = "parquet", key: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", file_format, key)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        /,
        **metrics: Column,
    ) -> DataFrame:
        """Overwrite a table and read it back. Any aggregate `metrics` are saved to its report."""
        table = self.table(name, file_format)
        if not metrics:
            return table.replace(rows)
        observed_df, observation = observe(rows, metrics)
        stored_df = table.replace(observed_df)
        self.report(name, observation.get)
        return stored_df

    def quarantine(
        self, name: str, rows: DataFrame, log_level: int = logging.WARNING
    ) -> int:
        """Write rows to a quarantine table for manual review and return the row count."""
        observed_df, observation = observe(rows, {"rows": F.count("*")})
        table = self.table(f"quarantine/{name}")
        table.replace(observed_df)
        row_count = observation.get["rows"]
        if row_count:
            log.log(log_level, "Set aside %d rows in %s", row_count, table.path)
        return row_count

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log metrics and save them as a timestamped JSON report."""
        log.info("%s: %s", name, metrics)
        payload = {
            "written_at": datetime.now(UTC).isoformat(timespec="seconds"),
            **metrics,
        }
        text = json.dumps(payload, ensure_ascii=False, indent=2)
        FileSystem(self.spark, self.root).write_text(self._report_path(name), text)

    def read_report(self, name: str) -> dict[str, Any]:
        return json.loads(
            FileSystem(self.spark, self.root).read_text(self._report_path(name))
        )

    def _report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}.json"
