"""Utilities for integer vectors and exact arithmetic on them."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import flatten_lists

INT64_INFO = np.iinfo(np.int64)
# Wide enough to sum a long column of any table without overflow.
EXACT_SUM_TYPE = "decimal(38, 0)"


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Compute ``floor(scale * x) + offset`` for each component, clipped to the int64 range.

    The result is null if the vector is null or has a null or non-finite component.
    """
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    low = F.lit(INT64_INFO.min - min(offset, 0))
    high = F.lit(INT64_INFO.max - max(offset, 0))
    return F.when(
        all_finite,
        F.transform(
            values,
            lambda x: F.greatest(F.least(F.floor(x * scale), high), low) + offset,
        ),
    )


def filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id, vector`` for the rows whose vector is non-null and has no null components."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    # A row filter would be pushed down below the expression that produces the vector, evaluating it twice.
    valid_vectors = F.filter(
        F.array("vector"), lambda vector: F.forall(vector, lambda x: x.isNotNull())
    )
    return typed_df.select("vec_id", F.explode(valid_vectors).alias("vector"))


def to_integer_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Build an int64 matrix with one row per vector, zero-padding shorter vectors."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def reach(matrix: np.ndarray) -> int:
    """Return the maximum absolute value in an integer array."""
    return max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))


def select_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that computes integer products and sums within ``bound`` without rounding."""
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast integer values from a ``select_exact_dtype`` dtype to int64, clipping any that are out of range."""
    return (
        np.clip(values, INT64_INFO.min, INT64_INFO.max)
        if values.dtype == object
        else values
    ).astype(np.int64)


def pack(matrix: np.ndarray) -> bytes:
    """Serialize and compress an integer matrix for a binary column, using the narrowest dtype that fits its values."""
    min_dtype = np.min_scalar_type(
        min(int(matrix.min(initial=0)), -1 - int(matrix.max(initial=0)))
    )
    sink = pa.BufferOutputStream()
    pa.ipc.write_tensor(
        pa.Tensor.from_numpy(np.ascontiguousarray(matrix, min_dtype)), sink
    )
    return pa.compress(sink.getvalue(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    decompressed = pa.input_stream(pa.py_buffer(packed), "zstd").read()
    return pa.ipc.read_tensor(pa.BufferReader(decompressed)).to_numpy()
