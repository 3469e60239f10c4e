"""Tests for scoring newer orders with saved models. The new products and misspelled regions are synthetic."""

from datetime import datetime

import numpy as np
import pytest

from plantshift.operators import encoders, recommend
from plantshift.operators.features import AMOUNTS, CATEGORIES
from plantshift.operators.models import LINEAR
from plantshift.operators.regressors import ModelSettings
from plantshift.plans import (
    features_sql,
    moves,
    predictions,
    recommendations,
    retraining,
    scenarios,
    training,
)
from plantshift.plans.scenarios_sql import WITH_WHAT_IF
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_order_line, make_product_factory_rows, write_tables

PRODUCT_FACTORY_ROWS = make_product_factory_rows(
    Bar="West", Drop="East", Novelty="south"
)
TRAINING_LINES = [
    make_order_line(
        line_id,
        product_name=("Bar", "Drop")[line_id % 2],
        recorded_lead_days=4 + line_id % 3,
    )
    for line_id in range(20)
]


@pytest.fixture(scope="module")
def aged(spark, tmp_path_factory) -> tuple[str, Warehouse]:
    """Fit a linear model, then add open lines with unseen categories. Return the data directory and warehouse."""
    data_dir = tmp_path_factory.mktemp("aged")
    store = Warehouse.open(spark, str(data_dir / "warehouse"))
    training.saved_model(
        spark,
        write_tables(
            data_dir, order_lines=TRAINING_LINES, product_factories=PRODUCT_FACTORY_ROWS
        ),
        store,
        LINEAR,
    )
    new_lines = [
        make_order_line(20),
        make_order_line(21, region="Atlantik"),
        make_order_line(22, product_name="Novelty"),
    ]
    lines = TRAINING_LINES + [row | {"recorded_lead_days": None} for row in new_lines]
    return (
        write_tables(
            data_dir, order_lines=lines, product_factories=PRODUCT_FACTORY_ROWS
        ),
        store,
    )


def test_scoring_quarantines_only_open_lines_with_unseen_categories(spark, aged):
    data_dir, store = aged
    assert_same_rows(
        predictions.score_open_lines(spark, data_dir, store.path, LINEAR).select(
            "line_id"
        ),
        [(20,)],
    )
    unscored_df = store.read(predictions.UNSCORED_OPEN_LINES).select(
        "line_id", "reason"
    )
    assert_same_rows(unscored_df, [(21, "unseen_region"), (22, "unseen_product_name")])
    assert moves.reassign_order_lines(spark, data_dir, store.path, LINEAR).count() == 21
    assert_same_rows(
        store.read(moves.UNASSIGNED_LINES).select("line_id", "reason"), unscored_df
    )


def test_unseen_demand_is_quarantined_but_requesting_unseen_product_raises(spark, aged):
    data_dir, store = aged
    ranking_df = recommendations.recommend_factories(
        spark, data_dir, store.path, LINEAR
    )
    assert_same_rows(
        ranking_df.select("product_name", "factory", "total_regions"),
        [
            (product, factory, 1)
            for product in ("Bar", "Drop")
            for factory in ("East", "West")
        ],
    )
    assert_same_rows(
        store.read(scenarios.UNSCORED_DEMAND).select(
            "product_name", "factory", "reason"
        ),
        [
            ("Bar", "West", "unseen_region"),
            ("Novelty", "south", "unseen_product_name"),
            (None, "south", "unseen_factory"),
        ],
    )
    with pytest.raises(
        ValueError,
        match="Product 'Novelty' has only values that the model has never seen",
    ):
        recommendations.recommend_factories(
            spark, data_dir, store.path, LINEAR, products=["Novelty"]
        )


def test_failed_run_preserves_previous_ranking_and_recommendations(
    spark, aged, monkeypatch
):
    data_dir, store = aged
    recommendations.recommend_factories(spark, data_dir, store.path, LINEAR, "profit")
    monkeypatch.delattr(recommend, "write_reports")
    with pytest.raises(AttributeError):
        recommendations.recommend_factories(
            spark, data_dir, store.path, LINEAR, "speed"
        )
    for table in (recommendations.FACTORY_RANKING, recommendations.RECOMMENDATIONS):
        assert {row.priority for row in store.read(table).collect()} == {"profit"}


def test_each_line_is_assigned_to_fastest_factory_without_risk_flag(
    spark, awkward, warehouse
):
    assigned_df = moves.reassign_order_lines(spark, awkward, warehouse, LINEAR)
    regressor = training.saved_model(
        spark, awkward, Warehouse.open(spark, warehouse), LINEAR
    ).regressor
    codes = {
        (row["feature"], row["value"]): row["code"]
        for row in fetch_sql_rows(awkward, features_sql.CATEGORY_CODES)
    }
    candidates_sql = f"""{WITH_WHAT_IF}
        SELECT DISTINCT line_id, product_name, region, usable.ship_mode, sales, units, cost, gross_profit,
            grid.factory, grid.distance, is_current
        FROM usable JOIN grid USING (product_name, region) WHERE risk_flag = 'OK'"""
    candidates_by_line = {}
    for row in fetch_sql_rows(awkward, candidates_sql):
        inputs = [
            *(codes[name, row[name]] for name in CATEGORIES),
            *(float(row[n]) for n in (*AMOUNTS, "distance")),
        ]
        days = float(regressor.intercept + np.dot(regressor.coefficients, inputs))
        candidate = (
            round(days, 6),
            not row["is_current"],
            row["factory"],
            row["distance"],
            days,
        )
        candidates_by_line.setdefault(row["line_id"], []).append(candidate)
    expected = []
    for line_id, candidates in candidates_by_line.items():
        current = next(candidate for candidate in candidates if not candidate[1])
        best = min(candidates)
        expected.append(
            (line_id, LINEAR, *current[2:], *best[2:], current[-1] - best[-1])
        )
    assert_same_rows(assigned_df, expected)


@pytest.mark.parametrize("later_days, serving", [(8, "challenger"), (4, "incumbent")])
def test_retraining_serves_model_with_lower_out_of_time_error(
    spark, tmp_path, warehouse, later_days, serving
):
    def make_period_lines(first_id, count, year, month, days, **overrides):
        period_fields = {
            "entered_at": datetime(year, month, 1),
            "recorded_lead_days": days,
        }
        return [
            make_order_line(first_id + offset, **period_fields, **overrides)
            for offset in range(count)
        ]

    lines = [
        *make_period_lines(0, 10, 2024, 12, days=4),
        *make_period_lines(10, 9, 2025, 1, days=8),
        *make_period_lines(19, 1, 2025, 1, days=8, region="Pacific"),
        *make_period_lines(20, 3, 2025, 7, later_days),
        *make_period_lines(30, 2, 2025, 7, later_days, region="Pacific"),
        *make_period_lines(40, 1, 2025, 7, later_days, region="Atlantik"),
    ]
    data_dir = write_tables(tmp_path / "data", order_lines=lines)
    store = Warehouse.open(spark, warehouse)
    report_df = retraining.retrain_and_promote(
        spark, data_dir, warehouse, settings=ModelSettings(2, 1, 2, 1)
    )
    assert_same_rows(
        report_df.select(
            "role", "train_rows", "unseen_rows", "compared_rows", "is_serving"
        ),
        [
            ("incumbent", 8, 3, 3, serving == "incumbent"),
            ("challenger", 16, 1, 3, serving == "challenger"),
        ],
    )
    rows_by_role = {row.role: row for row in report_df.collect()}
    assert rows_by_role["incumbent"].later_rmse == pytest.approx(later_days - 4)
    assert all(
        row.reloaded_rmse == pytest.approx(row.test_rmse)
        for row in rows_by_role.values()
    )
    serving_model = training.saved_model(spark, data_dir, store, training.SERVING)
    assert serving_model.encoders.codes().where("value = 'Pacific'").count() == (
        serving == "challenger"
    )
    assert store.read(retraining.UNCOMPARED_LINES).count() == 3
    # The incumbent was trained only on 4-day lead times, so any other prediction must come from the challenger.
    recommendation = recommendations.recommend_factories(
        spark, data_dir, warehouse
    ).first()
    assert (recommendation.avg_lead_time == pytest.approx(4)) == (
        serving == "incumbent"
    )


def test_out_of_time_lines_are_joined_to_product_codes_once_per_role(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_order_line(
            line_id,
            entered_at=datetime(2024 + line_id // 10, 8, 1),
            recorded_lead_days=4,
        )
        for line_id in range(13)
    ]
    original_join = encoders.join_lookup
    columns_per_call = []
    monkeypatch.setattr(
        encoders,
        "join_lookup",
        lambda df, *args: columns_per_call.append(df.columns)
        or original_join(df, *args),
    )
    data_dir = write_tables(tmp_path, order_lines=lines)
    report_df = retraining.retrain_and_promote(
        spark, data_dir, settings=ModelSettings(1, 1, 1, 1)
    )
    assert [row.compared_rows for row in report_df.collect()] == [3, 3]
    assert sum("split" not in columns for columns in columns_per_call) == len(
        retraining.ROLES
    )
