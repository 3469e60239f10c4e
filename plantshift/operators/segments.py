"""Route segmentation using k-means on standardized distance and lead time, with a business label for each cluster.

All routes are weighted equally, regardless of volume.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import attrgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.functions.numbers import sum_or_zero, has_multiple_values
from plantshift.operators.lanes import ROUTE_KEY
from plantshift.operators.layout import repartition_deterministically
from plantshift.operators.orders import OrderBook
from plantshift.session import run_concurrently
from plantshift.sources.files import Location
from plantshift.sources.scratch import checkpoint
from plantshift.sources.tables import create_small_table

# Segment labels: the two fastest clusters, then the two slowest, with the higher-volume cluster first in each pair.
HIGH_PERFORMING, FAST, CONGESTED, SLOW = SEGMENT_LABELS = (
    "High-Performing Regions",
    "Fast Routes",
    "Congested Regions",
    "Slow Routes",
)

# Maps each feature to its z-score column.
Z_COLUMNS = {"distance": "distance_z", "lead_time_days": "lead_time_z"}

STARTS = 10
MAX_ITERATIONS = 300
ROUTES_PER_TASK = 100_000


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. A constant feature uses a stddev of 1 and scales to 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, routes: DataFrame) -> "Scaling":
        means = (
            F.when(has_multiple_values(name), F.avg(name))
            .otherwise(F.min(name))
            .alias(name)
            for name in Z_COLUMNS
        )
        stddevs = (
            F.when(has_multiple_values(name), F.stddev_pop(name))
            .otherwise(1.0)
            .alias(name)
            for name in Z_COLUMNS
        )
        return cls(
            *(
                stats.asDict()
                for stats in routes.agg(F.struct(*means), F.struct(*stddevs)).first()
            )
        )

    def apply(self, routes: DataFrame) -> DataFrame:
        return routes.withColumns(
            {
                z_col: (F.col(name) - self.means[name]) / self.deviations[name]
                for name, z_col in Z_COLUMNS.items()
            }
        )


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and the centroid of each labeled segment in standardized feature space."""

    scaling: Scaling
    centers: dict[str, list[float]]

    @classmethod
    def fit(cls, routes: DataFrame, seed: int = DEFAULT_SEED) -> "SegmentModel":
        """Fit on ``get_routes_with_lead_time`` output. Raises ``ValueError`` with fewer than four distinct points."""
        dataset = _Plane.of(routes)
        if dataset.distinct_points < len(SEGMENT_LABELS):
            raise ValueError(
                f"Four segments need four routes that differ in distance or lead time; found {dataset.distinct_points}."
            )
        model = dataset.cluster(len(SEGMENT_LABELS), seed)
        stats = describe_clusters(
            model.transform(dataset.points), "prediction"
        ).collect()
        centers = model.clusterCenters()
        return cls(
            dataset.scaling,
            {
                label: centers[row.prediction].tolist()
                for label, row in label_clusters(stats)
            },
        )

    def label(self, routes: DataFrame) -> DataFrame:
        """Add each route's standardized features and the label and coordinates of its nearest centroid."""
        x, y = (F.col(z_col) for z_col in Z_COLUMNS.values())
        candidates = (
            F.struct(
                F.hypot(x - center_x, y - center_y).alias("gap"),
                F.lit(label).alias("cluster_label"),
                F.lit(center_x).alias("center_distance_z"),
                F.lit(center_y).alias("center_lead_time_z"),
            )
            for label, (center_x, center_y) in self.centers.items()
        )
        labeled = self.scaling.apply(routes).withColumn("nearest", F.least(*candidates))
        return labeled.select("*", "nearest.*").drop("nearest", "gap")

    def save(self, location: Location) -> None:
        location.write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> "SegmentModel":
        params = location.read_json()
        return cls(Scaling(**params["scaling"]), params["centers"])


def get_routes_with_lead_time(route_metrics: DataFrame) -> DataFrame:
    """Return routes with a non-null lead time for segmentation, checkpointed so orders are scanned only once."""
    return checkpoint(route_metrics.dropna(subset="lead_time_days"))


def describe_clusters(
    routes: DataFrame, cluster_col: str = "cluster_label"
) -> DataFrame:
    """Summarize lead time, distance, order volume and route count per cluster. Averages weight all routes equally."""
    return routes.groupBy(cluster_col).agg(
        F.avg("lead_time_days").alias("avg_lead_time"),
        F.avg("distance").alias("avg_distance"),
        F.sum("order_count").alias("total_orders"),
        F.count("*").alias("route_count"),
        F.avg("order_count").alias("avg_order_volume"),
    )


def label_clusters(clusters: Sequence[Row]) -> list[tuple[str, Row]]:
    """Assign ``SEGMENT_LABELS`` to exactly four rows from ``describe_clusters``."""
    by_speed = sorted(clusters, key=attrgetter("avg_lead_time", "avg_distance"))
    tiers = (
        sorted(tier, key=attrgetter("avg_order_volume"), reverse=True)
        for tier in (by_speed[:2], by_speed[2:])
    )
    return list(
        zip(
            SEGMENT_LABELS, (cluster for tier in tiers for cluster in tier), strict=True
        )
    )


def sweep_cluster_counts(
    routes: DataFrame, k_values: Iterable[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate each k on ``get_routes_with_lead_time`` output, skipping any k above the number of distinct points."""
    dataset = _Plane.of(routes)

    def evaluate(k: int) -> tuple:
        summary = dataset.cluster(k, seed).summary
        explained_variance_ratio = 1 - summary.trainingCost / dataset.spread
        return (
            k,
            dataset.route_count,
            summary.trainingCost,
            explained_variance_ratio,
            min(summary.clusterSizes),
        )

    return create_small_table(
        routes.sparkSession,
        run_concurrently(
            routes.sparkSession,
            (partial(evaluate, k) for k in k_values if k <= dataset.distinct_points),
        ),
        "k int, route_count bigint, inertia double, explained_share double, smallest_cluster bigint",
    )


def compute_slow_route_exposure(book: OrderBook, segments: DataFrame) -> DataFrame:
    """Compute the share of each product's order lines shipped on slow or congested routes."""
    keys = ["product_name", "region", "ship_mode"]
    route_totals = (
        book.having(*keys)
        .factory_totals(keys, "line_count")
        .join(segments, list(ROUTE_KEY))
    )

    def count_segment_lines(label: str) -> Column:
        return sum_or_zero(F.when(F.col("cluster_label") == label, F.col("line_count")))

    return route_totals.groupBy("product_name").agg(
        F.sum("line_count").alias("routed_lines"),
        count_segment_lines(CONGESTED).alias("congested_lines"),
        count_segment_lines(SLOW).alias("slow_lines"),
        (
            (count_segment_lines(CONGESTED) + count_segment_lines(SLOW))
            / F.sum("line_count")
        ).alias("exposure"),
    )


@dataclass(frozen=True)
class _Plane:
    """Standardized route features for clustering. ``spread`` is the total sum of squares about the mean."""

    scaling: Scaling
    points: DataFrame
    route_count: int
    distinct_points: int
    spread: float

    @classmethod
    def of(cls, routes: DataFrame) -> "_Plane":
        scaling = Scaling.fit(routes)
        scaled = scaling.apply(routes)
        x, y = (F.col(z_col) for z_col in Z_COLUMNS.values())
        count, distinct_count, total_ss = scaled.agg(
            F.count("*"), F.count_distinct(x, y), F.sum(x * x + y * y)
        ).first()
        assembler = VectorAssembler(
            inputCols=list(Z_COLUMNS.values()), outputCol="features"
        )
        points = (
            repartition_deterministically(scaled, assembler, ROUTES_PER_TASK)
            if count
            else scaled
        )
        return cls(scaling, points, count, distinct_count, total_ss)

    def cluster(self, k: int, seed: int) -> KMeansModel:
        """Run k-means to convergence ``STARTS`` times and return the lowest-cost model with no empty clusters."""
        # With very few distinct points, MLlib's default two initialization steps can miss one, leaving a cluster empty.
        for init_steps in (2, 4 * k):
            estimators = (
                KMeans(
                    k=k,
                    seed=seed + run_index,
                    maxIter=MAX_ITERATIONS,
                    tol=0.0,
                    initSteps=init_steps,
                )
                for run_index in range(STARTS)
            )
            models = run_concurrently(
                self.points.sparkSession,
                (partial(est.fit, self.points) for est in estimators),
            )
            for model in sorted(models, key=attrgetter("summary.trainingCost")):
                if all(model.summary.clusterSizes):
                    return model
        raise ValueError(f"The routes lie too close together to form {k} clusters.")
