"""The warehouse directory, where jobs store tables and models by name."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantshift.sources.files import Location
from plantshift.sources.scratch import create_scratch_folder

# Overwrite all partitions and write the _SUCCESS marker, regardless of cluster defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Maps each published name to the path of its current version.
_PUBLISH_MANIFEST = "published.json"


@dataclass(frozen=True)
class Warehouse:
    """Named Parquet tables under one root. Writing a table never touches anything else there."""

    root: Location

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> "Warehouse":
        """Open the warehouse at ``path``. If omitted, create a temporary one that is deleted when Spark exits."""
        return cls(Location(spark, str(path)) if path else create_scratch_folder(spark))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def path(self) -> str:
        return str(self.root)

    def __truediv__(self, name: str) -> Location:
        return self.root / self._published().get(name, name)

    @contextmanager
    def publish(self, *names: str) -> Iterator["Warehouse"]:
        """Yield a staging warehouse for writing ``names``, then publish them atomically when the context exits.

        Readers see the previous version until then, or if the block fails. Versions are never modified or deleted.
        Concurrent publishers are not supported.
        """
        version_dir = f"editions/{uuid.uuid4().hex}"
        yield Warehouse(self.root / version_dir)
        (self.root / _PUBLISH_MANIFEST).write_json(
            self._published() | {name: f"{version_dir}/{name}" for name in names}
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists and was fully written."""
        return (self / table).is_complete()

    def write(
        self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        path = str(self / table)
        df.write.options(**_FULL_OVERWRITE_OPTIONS).parquet(
            path, "overwrite", list(partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a fully written table. An empty partitioned table has no data files, so it requires ``schema``."""
        if not self.has(table):
            raise FileNotFoundError(
                f"{self.root} holds no finished table {table}; run the job that writes it first."
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(str(self / table))

    def _published(self) -> dict[str, str]:
        manifest_file = self.root / _PUBLISH_MANIFEST
        return manifest_file.read_json() if manifest_file.exists() else {}
