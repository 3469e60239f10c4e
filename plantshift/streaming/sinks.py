"""Idempotent ``foreachBatch`` sinks: replaying a micro-batch leaves the output unchanged."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plantshift.session import run_concurrently, session_settings
from plantshift.sources.files import Location
from plantshift.sources.scratch import create_scratch_folder
from plantshift.sources.versioned import VersionedTable

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count only feeds a progress metric, and tracking it costs an extra lookup for every new ID.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state store settings for a streaming query.

    Without a ``poll_interval`` (e.g. ``1 minute``), the query processes all available data and stops.
    ``state_partitions`` is fixed on the first run and defaults to the number of cores.
    """

    poll_interval: str | None = None
    state_partitions: int | None = None


def start_aggregate_sink(
    stream: DataFrame,
    table: VersionedTable,
    aggregate_fn: Transform,
    merge_fn: Transform,
    settings: StreamSettings,
) -> StreamingQuery:
    """Aggregate each micro-batch with ``aggregate_fn`` and merge the result into ``table`` with ``merge_fn``.

    The batch ID is committed atomically with the data, so no batch is applied twice.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.merge(
                aggregate_fn(batch_df),
                lambda existing, new: merge_fn(existing.unionByName(new)),
                batch_id,
            )

    return _start(stream, table.location / "_progress", merge_batch, settings)


def start_append_sink(
    stream: DataFrame,
    progress: Location,
    outputs: dict[Location, Transform],
    settings: StreamSettings,
) -> StreamingQuery:
    """Append rows to the output tables. Each micro-batch writes its own partition, which a replay overwrites."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write(table: Location) -> None:
            outputs[table](batch_df).write.parquet(
                str(table / f"batch={batch_id}"), mode="overwrite"
            )

        run_concurrently(
            batch_df.sparkSession, (partial(write, table) for table in outputs)
        )

    return _start(stream, progress, append_batch, settings)


def read_appended_table(table: Location) -> DataFrame:
    """Read all rows written to a table by ``start_append_sink``."""
    return table.spark.read.parquet(str(table)).drop("batch")


def _start(
    stream: DataFrame,
    progress: Location,
    write: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    spark = stream.sparkSession
    staging_path = str(create_scratch_folder(spark) / "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so materialize it once; the writer may read it several times.
        batch_df.write.parquet(staging_path, mode="overwrite")
        write(spark.read.schema(batch_df.schema).parquet(staging_path), batch_id)

    trigger = (
        {"processingTime": settings.poll_interval}
        if settings.poll_interval
        else {"availableNow": True}
    )
    state_store_conf = {} if spark.conf.get(_PROVIDER, None) else _ROCKSDB_STATE
    num_partitions = settings.state_partitions or spark.sparkContext.defaultParallelism
    with session_settings(
        spark, state_store_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=str(progress))
        )
