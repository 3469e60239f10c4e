"""PCA whitening of integer vectors, computed once per distinct vector.

Vectors are deduplicated and weighted by their counts. The covariance is a sum of weighted, centred matrix products,
which each task computes for its own partition. Each distinct vector is then whitened, and the results are joined back
to the input rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import (
    append_arrow_columns,
    build_list_array,
    flatten_lists,
    sum_batches,
)
from plantshift.llm.vectors import (
    EXACT_SUM_TYPE,
    INT64_INFO,
    reach,
    filter_complete_vectors,
)
from plantshift.operators.joins import join_lookup
from plantshift.sources.scratch import Materializer, interim_tables, stage

# A component whose variance is below this fraction of the largest is rounding noise and cannot be whitened.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening fitted on ``n`` vectors with exact ``sums``. The columns of ``axes`` correspond to ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def transform(self, vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the whitened components and the deviation of each vector."""
        centred = _center_and_scale(_to_matrix(vectors), self.n, self.sums)
        whitened = (centred.astype(float) / self.n) @ (
            self.axes / np.sqrt(self.variances)
        )
        centred = _cast_to_safe_dtype(centred, centred.shape[1] * reach(centred) ** 2)
        deviations = (centred * centred).sum(axis=1)
        in_range = deviations <= INT64_INFO.max
        offsets = np.arange(len(vectors) + 1) * len(self.variances)
        return build_list_array(offsets, whitened.ravel()), pa.array(
            (deviations * in_range).astype(np.int64), mask=~in_range
        )


@dataclass(frozen=True)
class WhitenedVectors:
    """Result of ``whiten_vectors``. ``rows`` has the columns ``vec_id, whitened, deviation``.

    ``identity_error`` is the largest absolute entry of the fitted vectors' whitened covariance minus the identity.
    """

    rows: DataFrame
    model: WhiteningModel
    identity_error: float


def whiten_vectors(
    df: DataFrame, components: int = 32, count_duplicates: bool = True
) -> WhitenedVectors:
    """Fit a whitening model to the integer ``vector`` column and apply it. The only other column read is ``vec_id``.

    Each distinct vector is weighted by its count, or by one if ``count_duplicates`` is false. Covariances are divided
    by the total weight. ``whitened`` lists the components by descending variance, each signed so that its largest
    loading is positive; the order of ties is undefined. ``deviation`` is the exact squared norm of
    ``n * vector - sums``, or null if that overflows int64.

    Zero-variance components are dropped, so few or identical vectors yield fewer components or none. Vectors that are
    null, empty, contain a null or differ from the most common length are filtered out; if lengths tie, the longest is
    used. All other rows are returned, including duplicates and rows with a null id. Empty input produces empty output.
    """
    if components < 1:
        raise ValueError("components must be at least 1.")
    with interim_tables(df.sparkSession) as materialize:
        vectors_df, distinct_df = _count_distinct_vectors(df, materialize)
        length_counts = distinct_df.groupBy(F.size("vector").alias("length")).agg(
            F.sum("weight").alias("rows")
        )
        n_dims = (
            length_counts.where(F.col("length") > 0)
            .agg(F.max(F.struct("rows", "length"))["length"])
            .first()[0]
        )
        distinct_df = distinct_df.where(F.size("vector") == n_dims)
        distinct_df = (
            distinct_df
            if count_duplicates
            else distinct_df.withColumn("weight", F.lit(1).cast("long"))
        )

        model = _fit_whitening(distinct_df, components)
        whitened_df = materialize(_whiten_distinct_vectors(distinct_df, model))
        return WhitenedVectors(
            _join_whitened_vectors(vectors_df, whitened_df),
            model,
            _compute_identity_error(whitened_df, model),
        )


def apply_whitening(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Apply a fitted model to new vectors. The output has the same schema as the ``rows`` of ``whiten_vectors``."""
    with interim_tables(df.sparkSession) as materialize:
        vectors_df, distinct_df = _count_distinct_vectors(df, materialize)
        compatible_df = distinct_df.where(
            (F.size("vector") == len(model.sums)) & F.lit(model.n > 0)
        )
        return _join_whitened_vectors(
            vectors_df, materialize(_whiten_distinct_vectors(compatible_df, model))
        )


def _count_distinct_vectors(
    df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and their distinct ``vector, weight``. Counts are combined map-side before the shuffle."""
    vectors_df = materialize(
        filter_complete_vectors(df).withColumn("key", _hash_vector(F.col("vector")))
    )
    return vectors_df, materialize(
        vectors_df.groupBy("vector").agg(F.count("*").alias("weight"))
    )


def _fit_whitening(distinct_df: DataFrame, components: int) -> WhiteningModel:
    def compute_weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        weights = batch["weight"].to_numpy()
        augmented = np.insert(_to_matrix(batch["vector"]), 0, 1, axis=1)
        return (
            weights
            @ _cast_to_safe_dtype(augmented, int(weights.sum()) * reach(augmented))
        ).astype(object)

    totals = np.array(
        [
            int(total)
            for total in sum_batches(distinct_df, compute_weighted_sums, EXACT_SUM_TYPE)
        ],
        object,
    )
    if not len(totals):
        return WhiteningModel(0, totals, np.empty((0, 0)), np.empty(0), 0.0)
    n, sums = totals[0], totals[1:]

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return _weighted_gram_matrix(
            _center_and_scale(_to_matrix(batch["vector"]), n, sums).astype(float) / n,
            batch,
        )

    covariance = (
        sum_batches(distinct_df, compute_scatter_matrix).reshape(len(sums), -1) / n
    )
    variances, axes = np.linalg.eigh(covariance)
    top_idx = np.flatnonzero(variances > MIN_VARIANCE_RATIO * variances[-1])[::-1][
        :components
    ]
    signs = np.sign(axes[abs(axes[:, top_idx]).argmax(axis=0), top_idx])
    return WhiteningModel(
        n, sums, axes[:, top_idx] * signs, variances[top_idx], float(covariance.trace())
    )


def _whiten_distinct_vectors(
    distinct_df: DataFrame, model: WhiteningModel
) -> DataFrame:
    keyed_df = distinct_df.withColumn(
        "key", _hash_vector(F.col("vector"))
    ).withColumnRenamed("vector", "whitened")
    return append_arrow_columns(
        keyed_df,
        ["whitened"],
        model.transform,
        "whitened array<double>, deviation long",
    )


def _join_whitened_vectors(vectors_df: DataFrame, whitened_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        vectors_df.select("vec_id", "key"), whitened_df, ["key"], spread_by=["vec_id"]
    )
    return stage(joined_df.select("vec_id", "whitened", "deviation"))


def _compute_identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    """Compute the identity error from the materialized output, to validate it and not just the eigenvectors."""
    if not len(model.variances):
        return 0.0
    df = whitened_df.select("whitened", "weight")
    n = model.n
    mean = (
        sum_batches(
            df, lambda batch: batch["weight"].to_numpy() @ _to_matrix(batch["whitened"])
        )
        / n
    )
    covariance = (
        sum_batches(
            df,
            lambda batch: _weighted_gram_matrix(
                _to_matrix(batch["whitened"]) - mean, batch
            ),
        )
        / n
    )
    return float(abs(covariance - np.eye(len(mean)).ravel()).max())


def _weighted_gram_matrix(centred: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return (centred.T * batch["weight"].to_numpy()) @ centred


def _center_and_scale(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Return ``n * (vector - mean)`` for each vector. The arithmetic is exact, so a large mean loses no precision."""
    vectors = _cast_to_safe_dtype(vectors, n * reach(vectors) + reach(sums))
    return n * vectors - sums.astype(vectors.dtype)


def _cast_to_safe_dtype(integers: np.ndarray, bound: int) -> np.ndarray:
    return integers.astype(np.int64 if bound <= INT64_INFO.max else object)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def _hash_vector(vector: Column) -> Column:
    return F.unhex(F.sha2(vector.cast("string"), 256))
