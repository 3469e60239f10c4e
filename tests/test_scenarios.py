"""Tests for what-if predictions from fitted models, checked against row-by-row reference calculations."""

from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.operators.attributions import compute_shapley_values
from plantshift.operators.features import AMOUNTS, CATEGORIES, FEATURES
from plantshift.operators.models import (
    BOOSTING,
    LINEAR,
    LeadTimeModel,
    PlanningRule,
    get_input_columns,
)
from plantshift.operators.scenarios import Scenarios
from plantshift.plans import features_sql, scenarios, scenarios_sql, training
from plantshift.plans.inputs import open_orders
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_order_line, make_product_factory_rows, write_tables

STANDARD_MODES = ["Same Day", "First Class", "Second Class", "Standard Class"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path_factory.mktemp("scenarios")))


@pytest.fixture(scope="module")
def linear(spark, awkward, store) -> LeadTimeModel:
    return training.saved_model(spark, awkward, store, LINEAR)


@pytest.fixture(scope="module")
def predict(awkward, linear):
    """Return a function that computes the linear model's prediction for one candidate grid row."""
    codes = {
        (row["feature"], row["value"]): row["code"]
        for row in fetch_sql_rows(awkward, features_sql.CATEGORY_CODES)
    }

    def predict_row(row: dict) -> float:
        inputs = [
            *(codes[name, row[name]] for name in CATEGORIES),
            *(row[f"avg_{name}"] for name in AMOUNTS),
            row["distance"],
        ]
        return float(
            linear.regressor.intercept + np.dot(linear.regressor.coefficients, inputs)
        )

    return predict_row


def group_scenarios_by(data_dir: str, *keys: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in fetch_sql_rows(data_dir, scenarios_sql.CANDIDATE_GRID):
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def test_what_if_compares_each_candidate_with_current_factory(
    spark, awkward, store, predict
):
    expected = []
    for rows in group_scenarios_by(awkward, "product_name", "region").values():
        (baseline,) = (predict(row) for row in rows if row["is_current"])
        rows.sort(
            key=lambda row: (
                round(predict(row), 6),
                not row["is_current"],
                row["factory"],
            )
        )
        for rank, row in enumerate(rows, 1):
            grid_values = (row[name] for name in scenarios.WHAT_IF_COLUMNS[:6])
            expected.append(
                (
                    *grid_values,
                    predict(row),
                    100 * (predict(row) - baseline) / baseline,
                    rank,
                )
            )
    assert_same_rows(
        scenarios.what_if_lead_times(spark, awkward, store.path, LINEAR), expected
    )


def test_ship_mode_what_if_covers_every_factory_and_standard_mode(
    spark, awkward, store, predict
):
    groups = group_scenarios_by(awkward, "product_name", "factory")
    baselines = {
        name: mean(map(predict, rows))
        for (name, _), rows in groups.items()
        if rows[0]["is_current"]
    }
    expected = []
    for (name, factory), rows in groups.items():
        risk_count = sum(row["risk_flag"] != "OK" for row in rows)
        for mode in STANDARD_MODES:
            days = mean(predict(row | {"ship_mode": mode}) for row in rows)
            flags = rows[0]["is_current"], rows[0]["ship_mode"] == mode
            expected.append(
                (name, factory, mode, *flags, risk_count, days, baselines[name] - days)
            )
    assert_same_rows(
        scenarios.ship_mode_what_if(spark, awkward, store.path, LINEAR), expected
    )


def test_nonstandard_ship_mode_is_baseline_but_not_candidate(spark, tmp_path):
    order_book = open_orders(
        spark,
        write_tables(tmp_path, order_lines=[make_order_line(1, ship_mode="Barge")]),
    )
    options_df = Scenarios.of(order_book).across_ship_modes(
        PlanningRule(), ["Same Day"]
    )
    assert_same_rows(
        options_df.select("ship_mode", "is_usual_mode", "days_saved"),
        [("Same Day", False, 6.5)],
    )


def test_product_filter_keeps_all_active_factories_as_candidates(spark, tmp_path):
    lines = [
        make_order_line(1),
        make_order_line(2, product_name="Drop"),
        make_order_line(3, product_name="Gum", sales=None),
    ]
    mapping = make_product_factory_rows(
        Bar="West", Drop="East", Gum="south", Mint="Idle"
    )
    data_dir = write_tables(tmp_path, order_lines=lines, product_factories=mapping)
    what_if_df = scenarios.rule_what_if(spark, data_dir, products=["Bar"])
    assert_same_rows(
        what_if_df.select("product_name", "factory", "region_rank"),
        [("Bar", "East", 1), ("Bar", "West", 2)],
    )
    with pytest.raises(ValueError, match="Product 'bar' has no usable order lines"):
        scenarios.what_if_lead_times(spark, data_dir, products=["Bar", "bar"])


def test_pct_change_is_null_for_zero_baseline(spark, tmp_path):
    class ZeroLeadTimeRule(PlanningRule):
        def predict(self, df):
            return df.withColumn("prediction", F.lit(0.0))

    what_if_df = Scenarios.of(
        open_orders(spark, write_tables(tmp_path, order_lines=[make_order_line(1)]))
    ).what_if(ZeroLeadTimeRule())
    assert what_if_df.first().pct_change is None


def test_linear_attributions_equal_slope_times_deviation_from_training_mean(
    spark, awkward, store, linear, predict
):
    attributions_pdf = scenarios.prediction_attributions(
        spark, awkward, store.path, LINEAR
    ).toPandas()
    grid = group_scenarios_by(awkward, *scenarios.SCENARIO_KEY)
    rows = [
        grid.pop(key)[0]
        for key in zip(*(attributions_pdf[name] for name in scenarios.SCENARIO_KEY))
    ]
    assert not grid
    np.testing.assert_allclose(
        attributions_pdf.predicted_lead_time, [predict(row) for row in rows]
    )
    mean_distance = (
        store.read("training/splits")
        .where("split = 'train'")
        .agg(F.avg("distance"))
        .first()[0]
    )
    slope = linear.regressor.coefficients[-1]
    np.testing.assert_allclose(
        attributions_pdf.distance_days,
        [slope * (row["distance"] - mean_distance) for row in rows],
        atol=1e-9,
    )


def test_tree_attributions_sum_to_what_if_prediction(spark, sample, trained):
    attributions_df = scenarios.prediction_attributions(
        spark, sample, trained, BOOSTING
    )
    total = sum(
        (F.col(f"{feature}_days") for feature in FEATURES), F.col("base_lead_time")
    )
    what_if_df = scenarios.what_if_lead_times(spark, sample, trained, BOOSTING)
    assert_same_rows(
        attributions_df.select(*scenarios.SCENARIO_KEY, total),
        what_if_df.select(*scenarios.SCENARIO_KEY, "predicted_lead_time"),
    )


def test_shapley_values_split_two_way_interaction_equally(spark, linear):
    class InteractionRegressor:
        def predict(self, df, input_cols):
            return df.withColumn(
                "prediction", F.col("sales") * F.col("units") + F.col("distance")
            )

    input_cols = get_input_columns(FEATURES)
    input_df = spark.range(1).withColumns({name: F.lit(3.0) for name in input_cols})
    model = replace(linear, name="Product", regressor=InteractionRegressor())
    attributions_df = compute_shapley_values(
        input_df, ["id"], model, dict.fromkeys(input_cols, 0.0)
    )
    assert_same_rows(
        attributions_df, [(0, 0.0, 12.0, 0.0, 0.0, 0.0, 0.0, 4.5, 4.5, 0.0, 0.0, 3.0)]
    )


def test_exact_shapley_values_split_three_way_interaction_equally(spark, linear):
    class InteractionRegressor:
        def predict(self, df, input_cols):
            return df.withColumn(
                "prediction", F.col("sales") * F.col("units") * F.col("cost")
            )

    input_cols = get_input_columns(FEATURES)
    input_df = spark.range(1).withColumns({name: F.lit(3.0) for name in input_cols})
    model = replace(linear, name="Product", regressor=InteractionRegressor())
    attributions_df = compute_shapley_values(
        input_df, ["id"], model, dict.fromkeys(input_cols, 0.0), order_pairs=0
    )
    assert_same_rows(
        attributions_df, [(0, 0.0, 27.0, 0.0, 0.0, 0.0, 0.0, 9.0, 9.0, 9.0, 0.0, 0.0)]
    )


def test_estimated_attributions_approximate_exact_values(spark, sample, trained):
    products = [
        scenarios.product_profiles(spark, sample)
        .orderBy(F.desc("line_count"))
        .first()
        .product_name
    ]
    estimated, exact = (
        scenarios.prediction_attributions(
            spark, sample, trained, BOOSTING, products, order_pairs
        )
        .orderBy(*scenarios.SCENARIO_KEY)
        .toPandas()[[f"{feature}_days" for feature in FEATURES]]
        for order_pairs in (4, 0)
    )
    np.testing.assert_allclose(estimated, exact, atol=0.05)


def test_product_filter_does_not_rescan_order_lines_for_sites(spark, awkward, linear):
    products = [scenarios.product_profiles(spark, awkward).first().product_name]
    scorable, unscored_df = Scenarios.of(
        open_orders(spark, awkward), products
    ).known_to(linear.encoders, products)
    assert not [
        path
        for df in (scorable.sites, unscored_df)
        for path in df.inputFiles()
        if "order_lines" in path
    ]
    assert_same_rows(scorable.sites, Scenarios.of(open_orders(spark, awkward)).sites)
