"""Idempotent, order-independent upserts of order lines, landed records and corrections into an order line table.

Every version of a line has a ``precedence``, and the highest is kept. Corrections override order system lines, which
override landed records, so the final table is the same however the input is batched across runs.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.operators import corrections
from plantshift.operators.sizing import estimate_partition_count
from plantshift.sources.files import Location
from plantshift.sources.scratch import interim_tables
from plantshift.sources.versioned import VersionedTable

_LANDED, _ORDERED, _CORRECTED = range(3)
# Below this many tasks per table partition, IDs are too sparse for their ranges to produce full-sized files.
_SPLITS_PER_PARTITION = 8

# Source name, source location, and a function that reads its line versions.
Feed = tuple[str, Location, Callable[[], DataFrame]]


def ordered_versions(order_lines: DataFrame) -> DataFrame:
    return corrections.to_initial_versions(order_lines).withColumn(
        "precedence", _build_precedence(_ORDERED)
    )


def corrected_versions(changes: DataFrame) -> DataFrame:
    precedence = _build_precedence(_CORRECTED, F.col("changed_at"), F.col("change_id"))
    return corrections.get_latest_versions(changes).withColumn("precedence", precedence)


def get_latest_landed_versions(records_df: DataFrame) -> DataFrame:
    """Return the latest typed file record per line, ordered by ``landed_at``, then ``file_id``, then ``line_no``."""
    precedence = _build_precedence(
        _LANDED, F.col("landed_at"), F.col("file_id"), F.col("line_no")
    )
    formatted_df = records_df.withColumns(
        {
            "order_date": F.date_format("order_date", "dd-MM-yyyy"),
            "precedence": precedence,
        }
    )
    versions_df = corrections.to_initial_versions(
        formatted_df.dropna(subset="line_id"), "precedence"
    )
    return (
        versions_df.groupBy("line_id")
        .agg(F.max_by(F.struct("*"), "precedence").alias("last"))
        .select("last.*")
    )


@dataclass(frozen=True)
class LineStore:
    """A versioned table with one version per line. ``shape`` may drop columns or add the partition column."""

    table: VersionedTable
    shape: Callable[[DataFrame], DataFrame] = lambda df: df

    def take_in(
        self, name: str, source: Location, read_versions: Callable[[], DataFrame]
    ) -> None:
        """Upsert a source's line versions, skipping the source if its files are unchanged since the last load."""
        self.take_in_all([(name, source, read_versions)])

    def take_in_all(self, feeds: Sequence[Feed]) -> None:
        """Upsert several sources as in ``take_in``, in a single write.

        Only versions with higher precedence than the stored ones are applied, and only their old and new partitions
        are rewritten.
        """
        stored_fingerprints = self.table.sources()
        fingerprints = stored_fingerprints | {
            name: f"{source} {source.fingerprint()}" for name, source, _ in feeds
        }
        changed_dfs = [
            self.shape(read_versions())
            for name, _, read_versions in feeds
            if fingerprints[name] != stored_fingerprints.get(name)
        ]
        if not changed_dfs:
            return
        incoming_df = reduce(DataFrame.unionByName, changed_dfs)
        if not self.table.exists():
            initial_df = (
                _filter_highest_precedence(incoming_df)
                if len(changed_dfs) > 1
                else incoming_df
            )
            self.table.replace(
                initial_df,
                sources=fingerprints,
                rebalance=self._is_scattered(incoming_df),
            )
            return
        with interim_tables(incoming_df.sparkSession) as materialise:
            staged_df = materialise(incoming_df)
            partition_expr = self.table.partition()
            matched_df = self.table.read().join(staged_df, "line_id", "left_semi")
            existing_df = matched_df.select(
                "line_id",
                F.col("precedence").alias("held"),
                partition_expr.alias("held_in"),
            )
            should_upsert = F.isnull("held") | (F.col("precedence") > F.col("held"))
            upserts_df = materialise(
                staged_df.join(existing_df, "line_id", "left").where(should_upsert)
            )
            partitions_df = upserts_df.select(
                F.explode(F.array_compact(F.array(partition_expr, "held_in")))
            ).distinct()
            affected_partitions = {
                partition_id for (partition_id,) in partitions_df.collect()
            }
            combined_df = self.table.read(affected_partitions).unionByName(
                upserts_df.drop("held", "held_in")
            )
            self.table.replace(
                _filter_highest_precedence(combined_df),
                affected_partitions,
                sources=fingerprints,
                rebalance=self._is_scattered(combined_df, affected_partitions),
            )

    def _is_scattered(
        self, lines_df: DataFrame, partitions: Collection[int] = ()
    ) -> bool:
        """Return whether lines distributed by ID range need rebalancing by table partition to avoid small files."""
        num_tasks = estimate_partition_count(lines_df)
        if (
            num_tasks == 1
            or self.table.partition_by != corrections.LINE_RANGE_PARTITION_EXPR
        ):
            return True
        return (
            len(partitions or self.table.partitions_of(lines_df))
            * _SPLITS_PER_PARTITION
            > num_tasks
        )


def _filter_highest_precedence(versions_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence versions of each line, including ties."""
    rank = F.rank().over(
        Window.partitionBy("run", "line_id").orderBy(F.desc("precedence"))
    )
    return (
        corrections.repartition_by_id_range(versions_df)
        .withColumn("place", rank)
        .where(F.col("place") == 1)
        .drop("run", "place")
    )


def _build_precedence(source_priority: int, *tiebreakers: Column) -> Column:
    timestamp, sequence_id, line_no = *tiebreakers, *[F.lit(None)] * (
        3 - len(tiebreakers)
    )
    return F.struct(
        F.lit(source_priority).alias("origin"),
        timestamp.cast("timestamp_ntz").alias("time"),
        sequence_id.cast("bigint").alias("number"),
        line_no.cast("int").alias("line_no"),
    )
