from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from plantshift.operators.forecasting import forecast_line_counts
from plantshift.plans import outlook, outlook_sql
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_order_line, write_tables

LATE_ENTRY_FIELDS = {"entered_at": datetime(2025, 7, 1)}


@pytest.fixture(scope="module")
def larger(sample) -> str:
    return str(Path(sample).with_name("sf0.01"))


def test_forecasts_have_expected_rows_and_are_non_negative(spark, awkward, as_if_large):
    forecasts_df = outlook.forecast_product_demand(spark, awkward)
    assert_matches_sql(
        forecasts_df.drop("forecast_units"), awkward, outlook_sql.DEMAND_AFTER_ORIGINS
    )
    assert all(0 <= row.forecast_units < np.inf for row in forecasts_df.collect())


def test_holdout_forecasts_approximate_actual_total_and_beat_naive_baseline(
    spark, larger, warehouse
):
    forecasts_df = outlook.forecast_product_demand(spark, larger, warehouse)
    assert_matches_sql(
        forecasts_df.drop("forecast_units"), larger, outlook_sql.DEMAND_AFTER_ORIGINS
    )
    observed_pdf = forecasts_df.dropna().toPandas()
    errors_df = outlook.load_by_origin(
        Warehouse.open(spark, warehouse), outlook.FORECAST_ERRORS
    )
    first_origin, second_origin = errors_df.orderBy("origin").collect()
    assert first_origin.rmse == pytest.approx(
        np.sqrt(((observed_pdf.forecast_units - observed_pdf.actual_units) ** 2).mean())
    )
    assert (
        first_origin.forecast_units
        == pytest.approx(first_origin.actual_units, rel=0.15)
        and first_origin.rmse < 0.9 * first_origin.naive_rmse
    )
    assert (first_origin.known_rows, second_origin.known_rows, second_origin.rmse) == (
        len(observed_pdf),
        0,
        None,
    )


def test_forecast_ignores_future_lines_and_rerun_overwrites_only_its_origin(
    spark, tmp_path, warehouse
):
    history = [make_order_line(n, order_date=f"1-{n % 9 + 1}-2025") for n in range(90)]
    outlook.forecast_product_demand(
        spark, write_tables(tmp_path / "before", order_lines=history), warehouse
    )
    updated_dir = write_tables(
        tmp_path / "after",
        order_lines=[*history, make_order_line(99, order_date="1-10-2025", units=500)],
    )
    outlook.forecast_product_demand(
        spark, updated_dir, warehouse, ["2025-10"], months=2
    )
    stored_df = outlook.load_by_origin(
        Warehouse.open(spark, warehouse), outlook.DEMAND_FORECASTS
    )
    rows_without_actuals = [
        (month, None, 20.0) for month in ("2025-11", "2026-01", "2026-02", "2026-03")
    ]
    assert_same_rows(
        stored_df.select("year_month", "actual_units", "forecast_units"),
        [("2025-10", 500, 20.0), *rows_without_actuals],
    )


def test_forecast_separates_trend_and_seasonality_despite_date_outlier():
    months = np.arange(24_288, 24_312)
    line_counts = 5_000 * 1.02 ** np.arange(24) * np.where(months % 12 >= 9, 1.8, 1)
    forecast = forecast_line_counts(
        np.append(12, months[:21]), np.append(1, line_counts[:21]), months[21:]
    )
    np.testing.assert_allclose(forecast, line_counts[21:], rtol=0.01)


def test_empty_input_yields_no_forecasts_and_invalid_origin_or_missing_history_raises(
    spark, empty
):
    assert outlook.forecast_product_demand(spark, empty).count() == 0
    with pytest.raises(ValueError, match="not a month"):
        outlook.forecast_product_demand(spark, empty, origins=["2025-13"])
    with pytest.raises(ValueError, match="no past orders"):
        outlook.promise_order_lead_times(spark, empty)


def test_every_order_after_cutoff_gets_promised_lead_time(spark, awkward, as_if_large):
    promises_df = outlook.promise_order_lead_times(
        spark, awkward, history_until="2025-01-01"
    )
    orders_sql = outlook_sql.LATER_ORDER_DAYS.replace("2025-07-01", "2025-01-01")
    assert_matches_sql(promises_df.drop("promised_days", "kept"), awkward, orders_sql)
    assert promises_df.count() and all(
        row.promised_days >= 0 for row in promises_df.collect()
    )


def test_promises_have_about_90_percent_coverage_and_beat_constant_baselines(
    spark, larger, warehouse
):
    promises_df = outlook.promise_order_lead_times(spark, larger, warehouse)
    assert_matches_sql(
        promises_df.drop("promised_days", "kept"), larger, outlook_sql.LATER_ORDER_DAYS
    )
    observed_pdf = promises_df.dropna().toPandas()

    def compute_pinball_loss(promised_days) -> int:
        return np.maximum(
            9 * (observed_pdf.actual_days - promised_days),
            promised_days - observed_pdf.actual_days,
        ).sum()

    report = Warehouse.open(spark, warehouse).read(outlook.PROMISE_REPORT).first()
    assert 0.88 < report.kept_share < 0.96 and report.kept_share == pytest.approx(
        observed_pdf.kept.mean()
    )
    assert (
        9 * report.days_late + report.days_early
        == compute_pinball_loss(observed_pdf.promised_days)
        < 0.6 * min(map(compute_pinball_loss, range(40)))
    )


def test_larger_orders_get_longer_lead_times_and_saved_model_needs_no_history(
    spark, tmp_path, warehouse
):
    # 5% of lines take 9 days instead of 5, so 20% of four-line orders take 9 days.
    lead_time_fields = [
        {"recorded_lead_days": 9 if line_id % 20 == 0 else 5} for line_id in range(800)
    ]
    history = [
        make_order_line(
            n, **lead_time_fields[n], order_id=f"past-{n if n < 400 else n // 4 * 4}"
        )
        for n in range(800)
    ]
    new_lines = [
        make_order_line(
            1000 + n, order_id="large", recorded_lead_days=30, **LATE_ENTRY_FIELDS
        )
        for n in range(3)
    ]
    new_lines += [
        make_order_line(1003, order_id="large"),
        make_order_line(
            1004, order_id="small", recorded_lead_days=None, **LATE_ENTRY_FIELDS
        ),
    ]
    new_lines.append(
        make_order_line(
            1005,
            order_id="unseen",
            ship_mode="Pigeon",
            region="Offshore",
            **LATE_ENTRY_FIELDS,
        )
    )
    expected = [
        ("large", 4, 30, 9, False),
        ("small", 1, None, 5, None),
        ("unseen", 1, 5, 5, True),
    ]
    for name, lines in (("all", history + new_lines), ("new", new_lines)):
        input_dir = write_tables(tmp_path / name, order_lines=lines)
        assert_same_rows(
            outlook.promise_order_lead_times(
                spark, input_dir, warehouse, use_saved=name == "new"
            ),
            expected,
        )
