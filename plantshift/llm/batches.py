"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2 << 20


def append_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    keep_inputs: bool = True,
) -> DataFrame:
    """Append the columns that ``func`` computes from the Arrow arrays of ``input_cols``, without a shuffle.

    ``output_ddl`` declares the new columns, which replace existing columns of the same name. All others pass through,
    except that the inputs are dropped if ``keep_inputs`` is false. Each call receives about ``SLICE_SIZE`` bytes or
    elements of the first input, plus at most one row of any size.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types
    col_names = df.columns
    dropped_cols = {*output_schema.names, *(() if keep_inputs else input_cols)}
    passthrough_indices = [
        i for i, name in enumerate(col_names) if name.lower() not in dropped_cols
    ]
    input_indices = [col_names.index(name) for name in input_cols]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(col_names))))
    result_schema = StructType(
        [positional_df.schema[i] for i in passthrough_indices] + output_schema.fields
    )
    result_names = result_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_batch(batch, input_indices[0], SLICE_SIZE):
                outputs = func(*(chunk.column(i) for i in input_indices))
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(outputs, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [chunk.column(i) for i in passthrough_indices] + columns,
                    result_names,
                )

    return positional_df.mapInArrow(append_columns, result_schema).toDF(
        *(col_names[i] for i in passthrough_indices), *output_schema.names
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose first column has about ``size`` bytes or elements."""
    return (chunk for batch in batches for chunk in _slice_batch(batch, 0, size))


def _slice_batch(
    batch: pa.RecordBatch, col_index: int, size: int
) -> Iterator[pa.RecordBatch]:
    values = batch.column(col_index)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size)
    ):
        yield batch.slice(start, end - start)


def sum_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    sql_type: str = "double",
) -> np.ndarray:
    """Apply ``func`` to each batch slice and return the flattened element-wise sum of the same-shaped results.

    Each task pre-aggregates its own partition. ``sql_type`` is the type of the sums. Empty input gives an empty array.
    """
    schema = StructType.fromDDL(f"values array<{sql_type}>")
    arrow_schema = to_arrow_schema(schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(chunk) for chunk in slice_batches(batches))
        if np.ndim(total):
            yield pa.record_batch([[total.ravel()]], arrow_schema)

    return sum_vectors(df.mapInArrow(sum_partition, schema))


def sum_vectors(vectors_df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the equal-length arrays in the ``values`` column, aggregated in Spark."""
    exploded_df = vectors_df.select(F.posexplode("values").alias("position", "value"))
    totals = (
        exploded_df.groupBy("position").agg(F.sum("value").alias("total")).toArrow()
    )
    return totals.sort_by("position")["total"].to_numpy()


def align_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches that are sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = run_offsets(combined[key].to_numpy())[-2]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        pending = [combined.slice(last_run_start)]
    yield from pending


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths.to_numpy(
        zero_copy_only=False
    )
