"""Exact k-means over integer vectors, with heap-ordered bounds.

A vector's *gap* is the distance to its second-nearest centroid minus the distance to its nearest. In one iteration,
the gap shrinks by at most its cluster's *drift*: the shift of its own centroid plus the largest shift of any other.
Each cluster therefore keeps a heap of its vectors, keyed by the gap plus the cumulative drift when the gap was
measured. Once the cumulative drift reaches a key, that vector is popped and compared with all centroids again. All
other vectors are skipped.
The method is from Hamerly and Drake, "Accelerating Lloyd's algorithm for k-means clustering" (2015).

Vectors are never shuffled. They are stored in blocks that each hold their part of every heap. Each iteration rewrites
the blocks and shuffles only the deltas to the cluster sums, so even a very large cluster is never collected into a
single partition.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plantshift.llm.vectors import (
    EXACT_SUM_TYPE,
    INT64_INFO,
    clip_to_int64,
    select_exact_dtype,
    to_integer_matrix,
    pack,
    reach,
    unpack,
    filter_complete_vectors,
)
from plantshift.sources.scratch import stage, successive_tables
from plantshift.sources.tables import create_small_table

# Relative margin that lowers gaps and raises drifts, so rounding errors can only cause an unnecessary rescan.
_MARGIN = 1e-9
_BLOCK_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "vectors": pa.binary(),
        "heap_keys": pa.list_(pa.list_(pa.float64())),
        "heap_rows": pa.list_(pa.list_(pa.int32())),
        "rescanned": pa.int64(),
        "changes": pa.list_(
            pa.struct({"cluster": pa.int32(), "totals": pa.list_(pa.decimal128(38))})
        ),
    }
)
_BLOCK_SPARK_SCHEMA = from_arrow_schema(_BLOCK_SCHEMA)
_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for fitting ``clusters`` centroids of length ``dimensions`` in up to ``rounds`` iterations.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. ``block_rows`` limits
    memory use per task and does not affect the result.
    """

    clusters: int = 16
    dimensions: int = 64
    rounds: int = 3
    seed: int = 1
    block_rows: int = 2_048

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.block_rows) < 1 or self.rounds < 0:
            raise ValueError(
                "clusters, dimensions and block_rows must be positive, and rounds not negative."
            )


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments, centroids and metrics from a k-means run.

    ``members`` has ``vec_id, cluster, distance``, and ``centroids`` has ``cluster, centroid, size, inertia``.
    ``rescanned`` counts the vectors compared with the centroids in each iteration; the first scans all of them.
    The run stops early once the centroids have converged.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int
    rescanned: list[int]


def cluster_vectors(
    df: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Cluster the integer ``vector`` of each ``vec_id`` by squared Euclidean distance. Other columns are ignored.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster index, and updates
    each centroid to the floor of its vectors' mean. Centroids of empty clusters are unchanged. A final assignment
    step follows the last iteration.

    Vectors that are null, contain a null or have the wrong length are dropped. All other rows are kept, including
    duplicates; rows with a null id are chosen last as initial centroids. With fewer vectors than clusters, each
    vector seeds its own cluster, and empty input produces no clusters. All arithmetic is exact, but results are
    clipped to the range of a long.
    """
    spark = df.sparkSession
    vectors = filter_complete_vectors(df).where(F.size("vector") == config.dimensions)
    centroids, rescan_counts = _init_centroids(vectors, config), []
    totals = np.zeros((len(centroids.points), 1 + config.dimensions), object)
    with successive_tables(spark) as materialize:
        blocks = vectors.mapInArrow(
            partial(_build_blocks, centroids, config.block_rows), _BLOCK_SPARK_SCHEMA
        )
        for _ in range(config.rounds):
            blocks = materialize(blocks)
            rescan_counts.append(blocks.agg(F.sum("rescanned")).first()[0] or 0)
            deltas = blocks.select(F.inline("changes")).select(
                "cluster", F.posexplode("totals")
            )
            for cluster, position, delta in (
                deltas.groupBy("cluster", "pos").sum("col").collect()
            ):
                totals[cluster, position] += int(delta)
            previous_centroids, centroids = centroids, centroids.moved_to_means(totals)
            if np.array_equal(centroids.points, previous_centroids.points):
                break
            blocks = blocks.mapInArrow(
                partial(
                    _map_blocks, partial(VectorBlock.refreshed, centroids=centroids)
                ),
                _BLOCK_SPARK_SCHEMA,
            )
        members = stage(
            blocks.mapInArrow(
                partial(_map_blocks, partial(VectorBlock.members, centroids=centroids)),
                _MEMBERS_SCHEMA,
            )
        )

    stats_rows = (
        members.groupBy("cluster")
        .agg(F.count("*"), F.sum(F.col("distance").cast(EXACT_SUM_TYPE)))
        .collect()
    )
    cluster_stats = {
        cluster: (size, min(int(inertia), INT64_INFO.max))
        for cluster, size, inertia in stats_rows
    }
    summary = [
        (cluster, point, *cluster_stats.get(cluster, (0, 0)))
        for cluster, point in enumerate(centroids.points.tolist())
    ]
    centroids_df = create_small_table(
        spark, summary, "cluster int, centroid array<long>, size long, inertia long"
    )
    return ClusteringResult(
        members,
        centroids_df,
        min(sum(inertia for _, inertia in cluster_stats.values()), INT64_INFO.max),
        rescan_counts,
    )


@dataclass(frozen=True)
class Centroids:
    """Centroid coordinates and each cluster's cumulative drift since initialization."""

    points: np.ndarray
    drifts: np.ndarray

    def moved_to_means(self, totals: np.ndarray) -> "Centroids":
        """Return centroids updated to the floored means. Each ``totals`` row holds a cluster's size, then its sums."""
        sizes, sums = totals[:, :1], totals[:, 1:]
        points = np.where(sizes > 0, sums // np.maximum(sizes, 1), self.points)
        shifts = np.linalg.norm((points - self.points).astype(float), axis=1)
        second_largest, largest = np.sort([0, 0, *shifts])[-2:]
        drifts = (
            self.drifts + shifts + np.where(shifts == largest, second_largest, largest)
        )
        return Centroids(points.astype(np.int64), drifts * (1 + _MARGIN))

    def scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and the cumulative drift at which the vector must be rescanned."""
        vectors, points = self._exact(vectors)
        distances = (
            (vectors * vectors).sum(axis=1)[:, None]
            - 2 * (vectors @ points.T)
            + (points * points).sum(axis=1)
        )
        nearest = distances.argmin(axis=1)
        two_nearest = np.partition(
            np.pad(distances.astype(float), [(0, 0), (0, 1)], constant_values=np.inf), 1
        )[:, :2]
        upper_bound, lower_bound = np.sqrt(two_nearest).T
        return nearest, lower_bound * (1 - _MARGIN) - upper_bound + self.drifts[nearest]

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        vectors, points = self._exact(vectors)
        return clip_to_int64(((vectors - points[clusters]) ** 2).sum(axis=1))

    def _exact(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dtype = select_exact_dtype(
            vectors.shape[1] * (reach(vectors) + reach(self.points)) ** 2
        )
        return vectors.astype(dtype), self.points.astype(dtype)


@dataclass
class VectorBlock:
    """A block of packed vectors and their ids, with one heap of ``(key, row)`` entries per cluster."""

    ids: pa.Array
    packed: bytes
    heaps: list[list[tuple[float, int]]]

    def refreshed(self, centroids: Centroids) -> pa.RecordBatch:
        """Pop and reassign the vectors whose distance bounds have expired."""
        expired = []
        for cluster, (heap, drift) in enumerate(
            zip(self.heaps, centroids.drifts.tolist())
        ):
            while heap and heap[0][0] <= drift:
                expired.append((heapq.heappop(heap)[1], cluster))
        return self.placed(*np.array(expired, np.int64).reshape(-1, 2).T, centroids)

    def placed(
        self, rows: np.ndarray, previous_clusters: np.ndarray, centroids: Centroids
    ) -> pa.RecordBatch:
        """Push rows onto the heaps of their nearest centroids and return the serialized block.

        ``previous_clusters`` is -1 for rows that have not been assigned yet.
        """
        vectors = unpack(self.packed)[rows]
        nearest, keys = centroids.scan(vectors)
        for cluster, key, row in zip(nearest.tolist(), keys.tolist(), rows.tolist()):
            heapq.heappush(self.heaps[cluster], (key, row))

        is_reassigned = nearest != previous_clusters
        contributions = np.insert(vectors[is_reassigned], 0, 1, axis=1)
        contributions = contributions.astype(
            np.int64 if len(rows) * reach(contributions) <= INT64_INFO.max else object
        )
        to_cluster = nearest[is_reassigned]
        from_cluster = previous_clusters[is_reassigned]
        deltas = [
            (
                cluster,
                (
                    contributions[to_cluster == cluster].sum(axis=0)
                    - contributions[from_cluster == cluster].sum(axis=0)
                ).tolist(),
            )
            for cluster in np.union1d(
                to_cluster, from_cluster[from_cluster >= 0]
            ).tolist()
        ]
        heap_keys, heap_rows = (
            [[entry[field] for entry in heap] for heap in self.heaps]
            for field in (0, 1)
        )
        ids = pa.ListArray.from_arrays([0, len(self.ids)], self.ids)
        return pa.record_batch(
            [ids, [self.packed], [heap_keys], [heap_rows], [len(rows)], [deltas]],
            _BLOCK_SCHEMA,
        )

    def members(self, centroids: Centroids) -> pa.RecordBatch:
        clusters = np.empty(len(self.ids), np.int32)
        for cluster, heap in enumerate(self.heaps):
            clusters[[row for _, row in heap]] = cluster
        distances = centroids.distances(unpack(self.packed), clusters)
        return pa.record_batch(
            {"vec_id": self.ids, "cluster": clusters, "distance": distances}
        )


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> Centroids:
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    seed_rows = (
        vectors.orderBy(seeded_hash.asc_nulls_last(), "vector")
        .limit(config.clusters)
        .collect()
    )
    points = np.array([row.vector for row in seed_rows], np.int64).reshape(
        -1, config.dimensions
    )
    return Centroids(points, np.zeros(len(points)))


def _build_blocks(
    centroids: Centroids, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            chunk = batch.slice(start, block_rows)
            block = VectorBlock(
                chunk["vec_id"],
                pack(to_integer_matrix(chunk["vector"])),
                [[] for _ in centroids.points],
            )
            yield block.placed(
                np.arange(len(chunk)), np.full(len(chunk), -1), centroids
            )


def _map_blocks(
    step: Callable[[VectorBlock], pa.RecordBatch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, packed, keys, rows in zip(
            *batch.select(["ids", "vectors", "heap_keys", "heap_rows"]).columns
        ):
            heaps = [
                list(zip(*(field.values.to_numpy().tolist() for field in heap)))
                for heap in zip(keys, rows)
            ]
            yield step(VectorBlock(ids.values, packed.as_py(), heaps))
