from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from plantshift.operators.segments import (
    SEGMENT_LABELS,
    Scaling,
    SegmentModel,
    label_clusters,
    sweep_cluster_counts,
)
from plantshift.operators.siting import find_optimal_sites
from plantshift.plans.inputs import open_orders


def make_routes_df(spark, points):
    rows = [(float(distance), float(days), 1) for distance, days in points]
    return spark.createDataFrame(
        pd.DataFrame(rows), "distance double, lead_time_days double, order_count bigint"
    )


def great_circle_miles(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = (
        np.radians(np.asarray(degrees, float)) for degrees in (lat1, lon1, lat2, lon2)
    )
    cosine = np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(
        lon1 - lon2
    )
    return 3956 * np.arccos(np.clip(cosine, -1, 1))


def test_clusters_are_labeled_by_lead_time_then_volume():
    expected = {
        "Slow Routes": Row(
            avg_lead_time=7.6, avg_order_volume=214.5, avg_distance=686.0
        ),
        "Fast Routes": Row(
            avg_lead_time=3.4, avg_order_volume=47.9, avg_distance=690.0
        ),
        "Congested Regions": Row(
            avg_lead_time=10.0, avg_order_volume=245.8, avg_distance=1641.0
        ),
        "High-Performing Regions": Row(
            avg_lead_time=5.8, avg_order_volume=84.8, avg_distance=1742.0
        ),
    }
    assert dict(label_clusters(list(expected.values()))) == expected


def test_four_distinct_points_yield_four_segments_despite_skew(spark):
    routes_df = make_routes_df(spark, [(0, 1)] * 50 + [(0.01, 1), (5, 1), (3000, 1)])
    assert {
        row.cluster_label
        for row in SegmentModel.fit(routes_df).label(routes_df).collect()
    } == set(SEGMENT_LABELS)


def test_constant_feature_scales_to_exactly_zero(spark):
    routes_df = make_routes_df(spark, [(0.1, days) for days in range(23)])
    assert {
        row.distance_z for row in Scaling.fit(routes_df).apply(routes_df).collect()
    } == {0}


def test_cluster_count_sweep_reaches_near_optimal_inertia(spark):
    raw_points = np.array(
        [(100, 1), (150, 2), (100, 1), (900, 9), (1000, 7), (2500, 3), (2400, 12)],
        float,
    )
    points = (raw_points - raw_points.mean(axis=0)) / raw_points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    sweep_results = sweep_cluster_counts(
        make_routes_df(spark, raw_points), [2, 3, 7]
    ).collect()
    assert [row.k for row in sweep_results] == [2, 3]
    for row in sweep_results:
        min_inertia = min(
            compute_inertia(np.array(labels))
            for labels in product(range(row.k), repeat=len(points))
        )
        assert min_inertia - 1e-9 <= row.inertia <= 1.1 * min_inertia
        assert row.explained_share == pytest.approx(1 - row.inertia / (points**2).sum())
        assert row.route_count == 7 and 1 <= row.smallest_cluster <= 7 / row.k


def test_site_search_raises_when_not_converged(spark, awkward):
    with pytest.raises(RuntimeError, match="did not settle"):
        find_optimal_sites(open_orders(spark, awkward), max_legs=1)
