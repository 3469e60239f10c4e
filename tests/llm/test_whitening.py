import numpy as np
import pyarrow.parquet as pq
import pytest

from plantshift.llm import queries, queries_sql
from plantshift.llm.whitening import apply_whitening, whiten_vectors
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, make_vectors_df, with_extra_columns


def reference_whitening(
    train_matrix: np.ndarray, input_matrix: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute PCA whitening from an SVD of all training rows, without grouping or a covariance matrix."""
    mean = train_matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(train_matrix - mean, full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), abs(axes).argmax(axis=1)])[:, None]
    whitened = (
        (input_matrix - mean)
        @ axes[:num_components].T
        / singular_values[:num_components]
        * np.sqrt(len(train_matrix))
    )
    return whitened, (singular_values**2 / (singular_values**2).sum())[:num_components]


def test_whitened_embeddings_match_full_table_svd(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    whitened, explained_variance_ratio = reference_whitening(quantized, quantized, 32)
    result_df = queries.whitened_embeddings(spark, sample)
    assert_matches_sql(
        result_df.select(result_df.columns[:4]),
        sample,
        queries_sql.EMBEDDING_DEVIATIONS,
    )
    result_pdf = result_df.orderBy("vec_id", "component").toPandas()
    np.testing.assert_allclose(result_pdf.whitened, whitened.ravel(), atol=1e-8)
    np.testing.assert_allclose(
        result_pdf.explained,
        np.tile(explained_variance_ratio, len(quantized)),
        rtol=1e-9,
    )
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error[0] < 1e-12
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_weighted_and_deduplicated_whitening_match_reference_with_large_mean(
    spark, as_if_large, count_copies
):
    matrix = np.random.default_rng(0).integers(-9, 10, (900, 4)) @ np.triu(
        np.ones((4, 4), int)
    )
    matrix[::3] = matrix[0]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, enumerate((matrix + 2**60).tolist())),
        "weight",
        "key",
        "whitened",
    )
    result = whiten_vectors(vectors_df, 3, count_copies)
    train_matrix = matrix if count_copies else np.unique(matrix, axis=0)
    rows = collect_sorted_by_id(result.rows)
    np.testing.assert_allclose(
        [row.whitened for row in rows],
        reference_whitening(train_matrix, matrix, 3)[0],
        atol=1e-9,
    )
    assert [row.deviation for row in rows] == (
        (len(train_matrix) * matrix - train_matrix.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()
    assert result.model.n == len(train_matrix) and result.identity_error < 1e-12


def test_whitening_drops_invalid_vectors_and_zero_variance_components(spark):
    collinear_rows = [(1, [0, 0, 7]), (1, [0, 0, 7]), (None, [6, 8, 7]), (2, [6, 8, 7])]
    invalid_rows = [(3, None), (4, [1, None, 1]), *((5, []),) * 9, (6, [1, 2])]
    result = whiten_vectors(make_vectors_df(spark, collinear_rows + invalid_rows))
    expected = [(1, -1.0, 400), (1, -1.0, 400), (None, 1.0, 400), (2, 1.0, 400)]
    assert_same_rows(
        result.rows.selectExpr("vec_id", "explode(whitened)", "deviation"), expected
    )
    assert result.model.explained == [pytest.approx(1)]

    transformed_df = apply_whitening(
        make_vectors_df(spark, [(7, [9, 12, 7]), (8, [3, 4, 2**40]), *invalid_rows]),
        result.model,
    )
    assert_same_rows(
        transformed_df.selectExpr("vec_id", "explode(whitened)", "deviation"),
        [(7, 2.0, 1600), (8, 0.0, None)],
    )


def test_identical_vectors_have_no_components_and_empty_input_returns_no_rows(spark):
    assert_same_rows(
        whiten_vectors(make_vectors_df(spark, [(1, [5]), (2, [5])])).rows,
        [(1, [], 0), (2, [], 0)],
    )
    assert whiten_vectors(make_vectors_df(spark, [])).rows.count() == 0
