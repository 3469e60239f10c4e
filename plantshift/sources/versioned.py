"""Versioned Parquet tables with atomic merges.

A job cannot read and overwrite the same plain Parquet table, and an interrupted overwrite loses data. Instead, a
merge writes the affected partitions to a new directory, then commits a small manifest mapping each partition to
its path. Until the commit, readers and reruns see the previous version. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantshift.sources.files import Location

# Partition IDs are taken modulo this value, which bounds the size of manifests and affected-partition lists.
MAX_PARTITIONS = 4096
UNPARTITIONED = "0"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table tracked by versioned manifests.

    ``partition_by`` is an integer SQL expression over the key columns. It is fixed when the table is created.
    """

    location: Location
    partition_by: str = UNPARTITIONED

    def exists(self) -> bool:
        return self._manifest()["version"] > 0

    def last_batch(self) -> int:
        """Return the ID of the last merged micro-batch, or -1 if there is none."""
        return self._manifest()["batch"]

    def sources(self) -> dict[str, str]:
        """Return the metadata that writers recorded about the table's inputs, keyed by name."""
        return self._manifest().get("sources", {})

    def partition(self) -> Column:
        """Return a column expression that computes each row's partition ID."""
        return F.pmod(F.expr(self._manifest()["partition_by"]), F.lit(MAX_PARTITIONS))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        if self._manifest()["partition_by"] == UNPARTITIONED:
            return {0}
        return {row[0] for row in rows.select(self.partition()).distinct().collect()}

    def folders(self) -> dict[int, str]:
        """Map each partition ID to its directory, relative to the table root."""
        return {
            int(partition): path
            for partition, path in self._manifest()["folders"].items()
        }

    def superseded(self) -> list[str]:
        """Return data paths not referenced by the current version, for a retention job to delete."""
        active_paths = set(self.folders().values())
        all_paths = (
            f"data/{version_dir}/{name}"
            for version_dir in (self.location / "data").names()
            for name in (self.location / "data" / version_dir).names()
            if name.startswith("part=")
        )
        return [
            str(self.location / path) for path in all_paths if path not in active_paths
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later merges do not affect the result."""
        manifest = self._manifest()
        if not manifest["version"]:
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        paths = [
            str(self.location / path)
            for partition, path in manifest["folders"].items()
            if partitions is None or int(partition) in partitions
        ]
        return self.location.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        batch: int | None = None,
        sources: dict[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions (default: all) with ``rows``. Partitions left empty are dropped.

        ``rebalance`` can be disabled if each task's rows are already clustered into long runs of a few partitions.
        """
        manifest = self._manifest()
        version = manifest["version"] + 1
        version_dir = f"data/{version}-{uuid.uuid4().hex}"
        partitioned_df = rows.withColumn("part", self.partition())
        # Rebalancing splits large partitions across write tasks and coalesces small ones.
        partitioned_df = (
            partitioned_df.hint("rebalance", "part") if rebalance else partitioned_df
        )
        partitioned_df.write.partitionBy("part").parquet(
            str(self.location / version_dir)
        )

        retained = (
            {}
            if partitions is None
            else {p: path for p, path in self.folders().items() if p not in partitions}
        )
        written = {
            int(name.removeprefix("part=")): f"{version_dir}/{name}"
            for name in (self.location / version_dir).names()
            if name.startswith("part=")
        }
        if conflicting_partitions := written.keys() & retained.keys():
            raise ValueError(
                f"Rows fall in partitions that are not being replaced: {sorted(conflicting_partitions)}"
            )
        manifest |= {
            "version": version,
            "schema": rows.schema.jsonValue(),
            "folders": retained | written,
        }
        if batch is not None:
            manifest["batch"] = batch
        if sources is not None:
            manifest["sources"] = sources
        self._manifest_file(version).write_json(manifest)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        A missing table is created from ``updates_df``. The updates are read more than once, so materialize them first.
        """
        if self.exists():
            affected_partitions = self.partitions_of(updates_df)
            self.replace(
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
                batch,
            )
        else:
            self.replace(updates_df, batch=batch)

    def _manifest(self) -> dict:
        """Load the latest manifest. Versions are sequential from 1, so exponential search avoids listing them all."""
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )
        if latest:
            return self._manifest_file(latest).read_json()
        return {
            "version": 0,
            "batch": -1,
            "partition_by": self.partition_by,
            "folders": {},
        }

    def _manifest_file(self, version: int) -> Location:
        return self.location / f"manifests/{version}.json"
