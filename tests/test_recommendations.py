import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantshift.operators import balancing, recommend
from plantshift.operators.models import FOREST, LINEAR
from plantshift.plans import moves, moves_sql, recommendations, scenarios
from plantshift.plans.inputs import open_orders
from plantshift.plans.recommendations_sql import WITH_RANKING
from plantshift.plans.scenarios_sql import PRODUCT_REGIONS
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.tables import make_order_line, make_product_factory_rows, write_tables

HIGH_RISK_LABEL = "High Logistics Risk"


@pytest.fixture(scope="module")
def worked_case(spark):
    """Return predicted lead times and risk flags per factory in two regions for one product made at factory A."""
    candidates = {
        "A": [(10.0, "OK"), (8.0, "OK")],
        "B": [(8.0, HIGH_RISK_LABEL), (6.0, "OK")],
        "C": [(9.5, "OK"), (8.0, "OK")],
        "D": [(12.0, HIGH_RISK_LABEL), (10.0, HIGH_RISK_LABEL)],
    }
    rows = [
        (
            "Bar",
            "A",
            region,
            factory,
            factory == "A",
            risk_flag,
            days,
            100 * (days - current_days) / current_days,
        )
        for factory, outcomes in candidates.items()
        for region, (days, risk_flag), (current_days, _) in zip(
            ["East", "West"], outcomes, candidates["A"]
        )
    ]
    columns = "product_name current_factory region factory is_current risk_flag predicted_lead_time pct_change"
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns.split()))


def test_scores_and_ranks_match_worked_example(worked_case):
    expected = {
        "speed": {"B": 96.25, "C": 11.25, "A": 0.0, "D": -111.25},
        "profit": {"C": 1.25, "A": 0.0, "B": -33.75, "D": -101.25},
        "balanced": {"B": 31.25, "C": 6.25, "A": 0.0, "D": -106.25},
    }
    ranking_df = recommend.rank_factories(
        worked_case, ["speed", "profit", "anything else"]
    )
    assert_same_rows(
        ranking_df.select(
            "priority", "factory_rank", "factory", "composite_score", "confidence"
        ),
        [
            (priority, rank, factory, score, 100.0 if factory == "A" else 96.5)
            for priority, scores in expected.items()
            for rank, (factory, score) in enumerate(scores.items(), 1)
        ],
    )


def test_ranking_prefers_current_factory_on_tie_and_sorts_null_scores_last(worked_case):
    west_df = worked_case.where("region = 'West'").replace("A", "Z")
    west_df = west_df.withColumn(
        "pct_change", F.when(F.col("factory") != "B", F.col("pct_change"))
    )
    ranking = recommend.rank_factories(west_df).orderBy("factory_rank").collect()
    assert [(row.factory, row.confidence) for row in ranking] == [
        ("Z", 100),
        ("C", 100),
        ("D", 100),
        ("B", 100),
    ]


def test_report_text_matches_worked_example(worked_case):
    ranking_df = recommend.rank_factories(
        worked_case.where("factory IN ('A', 'B')"), ["balanced", "profit"]
    )
    reports = {
        row.priority: row.report_text
        for row in recommend.write_reports(ranking_df).collect()
    }
    assert reports["profit"].startswith(
        "Current Factory: A\nRecommended Factory: Keep Current Factory (A)\nReason:\n"
    )
    assert reports["balanced"].split("\n") == [
        "Current Factory: A",
        "Recommended Factory: B",
        "Reason:",
        "- Lead time reduced by 22.5%",
        "- Profit impact: 1 of 2 regions flagged high logistics risk",
        "- Confidence Score: 96.5%",
        "",
        "--- All Ranked Alternatives ---",
        "1. B | Score: 31.2",
        "    Reason:",
        "    - Lead time reduced by 22.5%",
        "    - Profit impact: 1 of 2 regions flagged high logistics risk",
        "    - Confidence Score: 96.5%",
        "2. A (Current) | Score: 0.0",
        "    Reason:",
        "    - No change in average lead time",
        "    - Profit impact: Low operational risk (0 regions flagged)",
        "    - Confidence Score: 100.0%",
    ]


def test_recommend_factories_ranks_what_if_rows_and_stores_recommendations(
    spark, sample, trained
):
    ranking_pdf = recommendations.recommend_factories(
        spark, sample, trained, FOREST
    ).toPandas()
    what_if_pdf = scenarios.what_if_lead_times(
        spark, sample, trained, FOREST
    ).toPandas()
    assert what_if_pdf.predicted_lead_time.corr(what_if_pdf.distance) > 0
    region_scores = -2.5 * what_if_pdf["pct_change"] - 50 * (
        what_if_pdf.risk_flag == HIGH_RISK_LABEL
    )
    scores = region_scores.groupby(
        [what_if_pdf.product_name, what_if_pdf.factory]
    ).mean()
    assert_same_rows(
        ranking_pdf[["product_name", "factory", "composite_score"]].values,
        [(*key, score) for key, score in scores.items()],
    )

    stored_rows = (
        Warehouse.open(spark, trained).read(recommendations.RECOMMENDATIONS).collect()
    )
    assert len(stored_rows) == ranking_pdf.product_name.nunique()
    for row in stored_rows:
        assert scores[row.product_name, row.recommended_factory] == pytest.approx(
            scores[row.product_name].max()
        )
        assert row.is_current_best == (row.composite_score == 0)
        assert f"\n1. {row.recommended_factory}" in row.report_text


def test_recommendations_respect_product_region_and_priority_options(
    spark, sample, trained
):
    product_region = min(
        fetch_sql_rows(sample, PRODUCT_REGIONS),
        key=lambda row: (row["product_name"], row["region"]),
    )
    options = {
        "priority": "speed",
        "products": [product_region["product_name"]],
        "target_region": product_region["region"],
    }
    ranking = recommendations.recommend_factories(
        spark, sample, trained, LINEAR, **options
    ).collect()
    assert len(ranking) > 1
    for row in ranking:
        assert (row.product_name, row.total_regions, row.confidence) == (
            product_region["product_name"],
            1,
            100,
        )
        assert row.composite_score == pytest.approx(
            0.9 * row.speed_score + 0.1 * row.risk_score
        )
    stored_df = Warehouse.open(spark, trained).read(recommendations.RECOMMENDATIONS)
    assert_same_rows(
        recommendations.recommend_with_reports(
            spark, sample, trained, LINEAR, **options
        ),
        stored_df,
    )


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"products": ["Nothing"]}, "Product 'Nothing' has no usable order lines"),
        (
            {"products": ["Bar"], "target_region": "Pacific"},
            "Product 'Bar' does not ship to region 'Pacific'",
        ),
        ({"target_region": "Nowhere"}, "No product ships to region 'Nowhere'"),
    ],
)
def test_unmatched_product_or_region_raises(spark, tmp_path, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        recommendations.recommend_factories(
            spark, write_tables(tmp_path, order_lines=[make_order_line(1)]), **options
        )


def test_spot_checks_cover_one_product_per_division_under_every_priority(
    spark, sample, trained
):
    reports_df = recommendations.spot_check_reports(
        spark, sample, trained, LINEAR
    ).select("product_name", "priority")
    products = set(recommend.select_spot_check_products(open_orders(spark, sample)))
    assert 1 <= len(products) <= 3
    assert_same_rows(
        reports_df,
        [
            (name, priority)
            for name in products
            for priority in ("speed", "balanced", "profit")
        ],
    )


def test_spot_checks_skip_unusable_products_and_fall_back_to_sampling(spark, tmp_path):
    lines = [
        make_order_line(1, product_name="Unmapped"),
        make_order_line(2, product_name="Drop"),
        make_order_line(3),
    ]
    orders = open_orders(
        spark,
        write_tables(
            tmp_path,
            order_lines=lines,
            product_factories=make_product_factory_rows(Bar="West", Drop="East"),
        ),
    )
    assert recommend.select_spot_check_products(orders) == ["Drop"]
    assert sorted(
        recommend.select_spot_check_products(
            orders.with_columns(division=F.lit("Seasonal"))
        )
    ) == ["Bar", "Drop"]


def test_balanced_plan_respects_capacity_and_is_locally_optimal(spark, data_dir):
    sql = f"{WITH_RANKING} SELECT * FROM ranking JOIN profiles USING (product_name) WHERE priority = 'balanced'"
    candidates = fetch_sql_rows(data_dir, sql)
    plan = {
        row.product_name: row
        for row in moves.balance_factory_load(spark, data_dir).collect()
    }
    load_before, load_after = Counter(), Counter()
    for row in plan.values():
        load_before[row.current_factory] += row.line_count
        load_after[row.assigned_factory] += row.line_count
        assert row.assigned_factory == row.current_factory or row.composite_score > 0
    factories = {row["factory"] for row in candidates}
    spare_capacity = {
        name: max(load_before[name], math.ceil(load_before.total() / len(factories)))
        - load_after[name]
        for name in factories
    }
    assert min(spare_capacity.values()) >= 0 and load_before != load_after
    assert plan.keys() == {row["product_name"] for row in candidates}
    for candidate in candidates:
        assignment = plan[candidate["product_name"]]
        assert (assignment.current_factory, assignment.line_count) == (
            candidate["current_factory"],
            candidate["line_count"],
        )
        if candidate["factory"] == assignment.assigned_factory:
            assert assignment.composite_score == pytest.approx(
                candidate["composite_score"]
            )
        elif round(candidate["composite_score"], 6) > round(
            assignment.composite_score, 6
        ):
            assert assignment.line_count > spare_capacity[candidate["factory"]]


def test_balancing_reuses_capacity_freed_by_earlier_move(spark, tmp_path, as_if_large):
    # Each factory has a capacity of two lines, so Bar can move to East only after Drop moves from East to south.
    regions = {
        "Bar": "Atlantic",
        "Mint": "Pacific",
        "Drop": "Río Sur",
        "Fudge": "Atlantic",
        "Gum": "Río Sur",
    }
    input_dir = write_tables(
        tmp_path,
        order_lines=[
            make_order_line(line_id, product_name=name, region=regions[name])
            for line_id, name in enumerate(regions)
        ],
        product_factories=make_product_factory_rows(
            Bar="West", Mint="West", Drop="East", Fudge="East", Gum="south"
        ),
        factories=[
            {"factory": "East", "latitude": 39.0, "longitude": -76.0},
            {"factory": "West", "latitude": 45.0, "longitude": -100.0},
            {"factory": "south", "latitude": 22.0, "longitude": -99.8},
        ],
    )
    reassigned_df = moves.balance_factory_load(spark, input_dir).where(
        "assigned_factory != current_factory"
    )
    assert_same_rows(
        reassigned_df.select("product_name", "assigned_factory"),
        [("Drop", "south"), ("Bar", "East")],
    )


def test_balancing_returns_no_rows_for_empty_input(spark, empty):
    assert moves.balance_factory_load(spark, empty).count() == 0


def test_apply_factory_moves_is_idempotent(spark, awkward, warehouse):
    moves.apply_factory_moves(spark, awkward, warehouse)
    assert_matches_sql(
        moves.apply_factory_moves(spark, awkward, warehouse),
        awkward,
        moves_sql.MAPPING_AFTER_MOVES,
    )


def test_balancing_iterations_do_not_inherit_query_plan_constraints(
    spark, awkward, monkeypatch
):
    original_bid_once = balancing._bid_once
    constraint_counts = []

    def spy_bid_once(plan_df, spare_capacity):
        constraint_counts.append(
            plan_df._jdf.queryExecution().analyzed().constraints().size()
        )
        return original_bid_once(plan_df, spare_capacity)

    monkeypatch.setattr(balancing, "_bid_once", spy_bid_once)
    moves.balance_factory_load(spark, awkward)
    assert len(constraint_counts) > 1 and not any(constraint_counts)
