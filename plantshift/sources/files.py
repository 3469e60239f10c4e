"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Use ``str(location)`` to pass it to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def fingerprint(self) -> str | None:
        """Return a metadata-only fingerprint for detecting added or rewritten files, or None if the path is missing."""
        if not self.exists():
            return None
        summary = self._file_system.getContentSummary(self._hadoop_path)
        # Object stores have no directory modification time, so use that of the _SUCCESS marker.
        mtime_file = self / "_SUCCESS" if self.is_folder() else self
        mtime = (
            self._file_system.getFileStatus(
                mtime_file._hadoop_path
            ).getModificationTime()
            if mtime_file.exists()
            else 0
        )
        return f"{summary.getFileCount()}-{summary.getLength()}-{mtime}"

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"Nothing lies at {self}")
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Write JSON to a temporary file and rename it into place, so readers never see a partial write."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, self._hadoop_path, rename_options)

    def copy_to(self, target: "Location") -> None:
        """Copy a small file or directory to ``target``, which must not already exist."""
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, False, self._file_system.getConf()
        )

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when Spark exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir._file_system.mkdirs(temp_dir._hadoop_path)
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Like ``new_temporary_folder``, but delete the subdirectory when the context exits."""
        temp_dir = self.new_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._hadoop_path, True)
            temp_dir._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)
