import hashlib

import numpy as np
import pytest

from plantshift.llm import queries, queries_sql
from plantshift.llm.clustering import KMeansConfig, cluster_vectors
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, make_vectors_df, with_extra_columns


def reference_kmeans(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], list[list[int]]]:
    """Run naive k-means with Python integers, comparing every vector with every centroid in each iteration."""

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    matrix = np.array([vector for _, vector in rows], object)
    centroids = np.array(
        [vector for _, vector in sorted(rows, key=sampling_key)[: config.clusters]],
        object,
    )
    for iteration in range(config.rounds + 1):
        distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < config.rounds else ():
            centroids[cluster] = matrix[nearest == cluster].sum(axis=0) // int(
                (nearest == cluster).sum()
            )
    members = [
        (row[0], int(label), min(min(row_distances), 2**63 - 1))
        for row, label, row_distances in zip(rows, nearest, distances)
    ]
    return members, centroids.tolist()


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], config: KMeansConfig, invalid_rows: tuple = ()
):
    vectors_df = with_extra_columns(
        make_vectors_df(spark, [*rows, *invalid_rows]),
        "cluster",
        "distance",
        "ids",
        "pos",
    )
    result = cluster_vectors(vectors_df, config)
    members, centroids = reference_kmeans(rows, config)
    assert_same_rows(result.members, members)
    assert [row.centroid for row in collect_sorted_by_id(result.centroids)] == centroids
    return result


def test_embedding_clusters_match_reference_sql(spark, sample):
    assert_matches_sql(
        queries.embedding_clusters(spark, sample),
        sample,
        queries_sql.EMBEDDING_CLUSTERS,
    )


def test_small_grid_with_ties_and_duplicates_matches_reference(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (600, 3))
    matrix[::3] = matrix[0]
    result = assert_matches_reference_kmeans(
        spark,
        list(enumerate(matrix.tolist())),
        KMeansConfig(9, 3, rounds=4, block_rows=37),
    )
    sizes = [row.size for row in result.centroids.collect()]
    assert sum(sizes) == 600 and result.inertia == sum(
        row.distance for row in result.members.collect()
    )


def test_rescans_only_vectors_not_pruned_by_distance_bounds(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.integers(-900, 900, (6, 4)), 200, axis=0) + rng.integers(
        -150, 150, (1200, 4)
    )
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(matrix.tolist())), KMeansConfig(6, 4, rounds=6)
    )
    assert result.rescanned[0] == 1200 and result.rescanned[-1] < 1200 / 4


def test_handles_invalid_rows_extreme_values_and_fewer_vectors_than_clusters(spark):
    rows = [
        (1, [2**62, -3]),
        (1, [2**62, -3]),
        (1, [2**62 - 1, 0]),
        (None, [5, 5]),
        (2, [-(2**63), 7]),
        (-3, [0, -1]),
    ]
    invalid_rows = (4, None), (5, [1, None]), (6, [1]), (7, []), (8, [1, 2, 3])
    assert_matches_reference_kmeans(
        spark, rows, KMeansConfig(2, 2, rounds=2), invalid_rows
    )
    assert (
        assert_matches_reference_kmeans(
            spark, rows, KMeansConfig(16, 2, rounds=1), invalid_rows
        ).inertia
        == 0
    )
    assert (
        assert_matches_reference_kmeans(
            spark, rows, KMeansConfig(1, 2, rounds=0)
        ).inertia
        == 2**63 - 1
    )


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(make_vectors_df(spark, []), KMeansConfig(rounds=1))
    assert (result.members.count(), result.centroids.count(), result.inertia) == (
        0,
        0,
        0,
    )
    with pytest.raises(ValueError, match="positive"):
        KMeansConfig(clusters=0)
