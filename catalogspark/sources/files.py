"""File listing and small text file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def fingerprint_files(spark: SparkSession, uris: list[str]) -> str:
    """Hash file metadata to detect added, removed or modified files without reading them."""
    if not uris:
        return ""
    escaped_paths = [_escape_glob(unquote(uri)) for uri in uris]
    files_df = spark.read.load(escaped_paths, "binaryFile")
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._config = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(path).getFileSystem(self._config)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if `path` is a directory or does not exist."""
        hadoop_path = self._path(path)
        if not self._system.isFile(hadoop_path):
            return None
        return self._system.getFileStatus(hadoop_path).getLen()

    def total_size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def hidden_files(self, directory: str) -> list[str]:
        """The files that Spark skips, as their name or a subfolder's starts with _ or a dot."""
        pending, glob_prefix = [], ""
        while len(self._glob(directory, f"{glob_prefix}*")):
            pending += self._glob(directory, f"{glob_prefix}[_.]*")
            glob_prefix += "*/"
        hidden_paths = set()
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._system.listStatus(status.getPath())
            else:
                hidden_paths.add(status.getPath().toString())
        return sorted(hidden_paths)

    def count_row_groups(self, path: str) -> int:
        """Count the row groups in a Parquet file. Each row group is read by a single task."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_class.open(self._config, self._path(path))) as reader:
            return reader.getRowGroups().size()

    def count_files(self, directory: str, pattern: str) -> int:
        return len(self._glob(directory, pattern))

    def folders_holding(self, directory: str, file_pattern: str) -> list[str]:
        """Return the sorted names of subdirectories containing a file matching `file_pattern`."""
        matches = self._glob(directory, f"*/{file_pattern}")
        return sorted(status.getPath().getParent().getName() for status in matches)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(text.encode())

    @contextmanager
    def temporary_subfolder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it when the context exits."""
        temp_dir = self._new_subfolder(parent_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def subfolder_until_exit(self, parent_dir: str) -> str:
        """Create a uniquely named temporary directory that is deleted on application exit."""
        temp_dir = self._new_subfolder(parent_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _new_subfolder(self, parent_dir: str) -> str:
        temp_dir = f"{parent_dir}/catalogspark-steps-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        return temp_dir

    def _glob(self, directory: str, pattern: str) -> Any:
        return (
            self._system.globStatus(self._path(f"{_escape_glob(directory)}/{pattern}"))
            or []
        )
