"""Optimal factory locations, computed as the demand-weighted geometric median on a sphere."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.functions.geo import haversine_miles
from plantshift.operators.orders import OrderBook
from plantshift.sources.scratch import checkpoint

STEPS_PER_ROUND = 100

_AXES = ("x", "y", "z")
# Clamp angles to this minimum in radians (about six metres), so a point that lands on a destination can still move.
_MIN_ANGLE = 1e-6


def find_optimal_sites(
    book: OrderBook, tolerance_miles: float = 0.001, max_legs: int = 200
) -> DataFrame:
    """Return each active factory's line count, mean shipping distance, and the location that minimizes that mean.

    Order lines are first aggregated to one weight per region centre, so a factory's destinations fit in one array
    regardless of order volume. Mean distance on a sphere can have several local minima, often exactly at a
    destination, so the search starts from every destination and the current site, and picks the best start or end point.

    The search converges when a full round of steps improves no mean distance by more than ``tolerance_miles``. If it
    needs more than ``max_legs`` rounds, it raises ``RuntimeError`` rather than return a point that may be far from optimal.
    """
    lanes_df = book.network.locate(book.factory_totals(["region"], "line_count"))
    destinations_df = lanes_df.groupBy(
        "factory", "latitude", "longitude", "region_lat", "region_lon"
    ).agg(F.sum("line_count").alias("lines"))
    destination = F.struct(
        "lines",
        "region_lat",
        "region_lon",
        _to_vector(_make_lat_lon("region_lat", "region_lon")).alias("at"),
    )
    factories_df = destinations_df.groupBy("factory", "latitude", "longitude").agg(
        F.sum("lines").alias("line_count"),
        F.array_sort(F.collect_list(destination)).alias("stops"),
    )

    current_site = _make_lat_lon("latitude", "longitude")
    start_points = F.array_append(
        F.transform(
            "stops", lambda dest: _make_lat_lon(dest.region_lat, dest.region_lon)
        ),
        current_site,
    )
    starts_df = factories_df.withColumn("start", F.explode(start_points))
    starts_df = starts_df.repartition(
        starts_df.sparkSession.sparkContext.defaultParallelism, "factory", "start"
    )
    candidates_df = _descend(starts_df, tolerance_miles, max_legs).withColumn(
        "place", F.explode(F.array("start", "end"))
    )
    best_candidate = F.min(
        F.struct(_mean_distance_miles(F.col("place")).alias("miles"), "place")
    )
    return (
        candidates_df.groupBy(
            "factory",
            "line_count",
            _mean_distance_miles(current_site).alias("current_miles"),
        )
        .agg(best_candidate.alias("best"))
        .select(
            "factory",
            "line_count",
            "current_miles",
            F.col("best.place.lat").alias("best_latitude"),
            F.col("best.place.lon").alias("best_longitude"),
            F.col("best.miles").alias("best_miles"),
        )
    )


def _descend(df: DataFrame, tolerance_miles: float, max_legs: int) -> DataFrame:
    """Run Weiszfeld's algorithm from each ``start`` and add the converged location as ``end``."""
    steps = F.array_repeat(F.lit(0), STEPS_PER_ROUND)
    next_location = F.aggregate(
        steps,
        _to_vector(F.col("end")),
        lambda point, _: _weiszfeld_step(point),
        _to_lat_lon,
    )
    is_improving = (
        _mean_distance_miles(F.col("before")) - _mean_distance_miles(F.col("end"))
        > tolerance_miles
    )
    df = df.withColumn("end", F.col("start"))
    for _ in range(max_legs):
        df = checkpoint(df.withColumns({"before": F.col("end"), "end": next_location}))
        if df.where(is_improving).isEmpty():
            return df
    raise RuntimeError(
        f"The search for the best sites did not settle within {max_legs * STEPS_PER_ROUND} steps."
    )


def _make_lat_lon(lat: Column | str, lon: Column | str) -> Column:
    return F.named_struct(F.lit("lat"), lat, F.lit("lon"), lon)


def _to_vector(location: Column) -> Column:
    lat = F.radians(location.lat)
    lon = F.radians(location.lon)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def _to_lat_lon(vector: Column) -> Column:
    return _make_lat_lon(
        F.degrees(F.atan2(vector.z, F.hypot(vector.x, vector.y))),
        F.degrees(F.atan2(vector.y, vector.x)),
    )


def _mean_distance_miles(location: Column) -> Column:
    def add_weighted_distance(acc: Column, dest: Column) -> Column:
        return acc + dest.lines * haversine_miles(
            location.lat, location.lon, dest.region_lat, dest.region_lon
        )

    return F.aggregate("stops", F.lit(0.0), add_weighted_distance) / F.col("line_count")


def _weiszfeld_step(point: Column) -> Column:
    """Apply one Weiszfeld iteration on the sphere, weighting each destination by line count over distance."""

    def with_angle(dest: Column) -> Column:
        cosine = sum(point[axis] * dest.at[axis] for axis in _AXES)
        angle = F.greatest(
            F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))),
            F.lit(_MIN_ANGLE),
        )
        return F.struct(
            dest.lines.alias("lines"), dest.at.alias("at"), angle.alias("angle")
        )

    def add_weighted_vector(acc: Column, dest: Column) -> Column:
        # Map the destination onto the tangent plane at the point, weighted by line count over distance.
        dest_weight = dest.lines / F.greatest(F.sin(dest.angle), F.lit(_MIN_ANGLE))
        point_weight = dest.lines / dest.angle - dest_weight * F.cos(dest.angle)
        return F.struct(
            *(
                (
                    acc[axis] + dest_weight * dest.at[axis] + point_weight * point[axis]
                ).alias(axis)
                for axis in _AXES
            )
        )

    def normalize(vector: Column) -> Column:
        norm = F.sqrt(sum(vector[axis] * vector[axis] for axis in _AXES))
        return F.struct(*((vector[axis] / norm).alias(axis) for axis in _AXES))

    zero_vector = F.struct(*(F.lit(0.0).alias(axis) for axis in _AXES))
    return F.aggregate(
        F.transform("stops", with_angle), zero_vector, add_weighted_vector, normalize
    )
