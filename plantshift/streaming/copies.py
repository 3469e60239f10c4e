"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row received for each combination of ``keys``, no matter how late duplicates arrive."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without state or a shuffle.

    Unlike a batch ``distinct``, Spark's streaming deduplication has no map-side combine. Without this step, every
    row for a hot key, such as a very large order or a repeatedly resent line, would be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "position", pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("position", "min")]
            )["position_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)
