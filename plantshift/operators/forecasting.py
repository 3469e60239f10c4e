"""Monthly demand forecasts, in units, by product and region.

Most product-region series are too sparse to show trend or seasonality, so both are estimated from the total line
count. Each series is forecast top-down: total lines times the product's share, times the region's share of the
product, times units per line. Recent months get more weight, and sparse estimates are shrunk towards the parent level.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.operators.joins import join_dimension
from plantshift.operators.orders import OrderBook
from plantshift.sources.tables import create_small_table

SERIES_KEYS = ["product_name", "region"]
# Maximum months of history used to fit trend and seasonality, and maximum months to extrapolate the trend.
FITTED_MONTHS, TREND_MONTHS = 36, 12


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast parameters.

    Each month has ``decay`` times the weight of the next. The priors are pseudo-counts, in lines, for the parent level.
    """

    months: int = 3
    decay: float = 0.85
    region_prior: float = 10
    size_prior: float = 50


def to_month_index(year_month: str) -> int:
    """Convert a month such as ``2025-10`` to the number of months since the start of year 0."""
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", year_month):
        raise ValueError(f"{year_month!r} is not a month like 2025-10")
    return 12 * int(year_month[:4]) + int(year_month[5:]) - 1


def aggregate_monthly_demand(book: OrderBook) -> DataFrame:
    """Aggregate ``line_count`` and net ``units`` for each product, region and ``month`` index with order lines."""
    month_index = 12 * F.year("order_date") + F.month("order_date") - 1
    return (
        book.having(*SERIES_KEYS, "order_date")
        .with_columns(month=month_index)
        .totals([*SERIES_KEYS, "month"], "line_count", "units")
    )


def forecast_monthly_units(
    demand_df: DataFrame, origin: int, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compute ``forecast_units`` per series and ``month`` starting at ``origin``, using only earlier demand.

    Series without history are omitted. ``last_units``, the demand in the month before the origin, is the naive baseline.
    """
    spark = demand_df.sparkSession
    history_df = demand_df.where(F.col("month") < origin)
    monthly_totals = sorted(
        history_df.groupBy("month").agg(F.sum("line_count"), F.sum("units")).collect()
    )
    months, line_counts, units = np.array(monthly_totals or [(origin - 1, 1, 0)]).T
    weights = settings.decay ** (months[-1] - months)
    # Compute each product's share over the lines since its first month, so new products are not underestimated.
    lines_since = np.cumsum((weights * line_counts)[::-1])[::-1]
    month_weights = zip(months.tolist(), weights.tolist(), lines_since.tolist())
    weighted_df = join_dimension(
        history_df,
        create_small_table(
            spark, month_weights, "month int, weight double, since double"
        ),
        "month",
    )
    series_df = weighted_df.groupBy(*SERIES_KEYS).agg(
        F.sum(F.col("weight") * F.col("line_count")).alias("lines"),
        F.sum(F.col("weight") * F.col("units")).alias("units"),
        F.max("since").alias("since"),
        F.sum(F.when(F.col("month") == origin - 1, F.col("units")).otherwise(0)).alias(
            "last_units"
        ),
    )
    region_totals = (
        weighted_df.groupBy("region")
        .agg(F.sum(F.col("weight") * F.col("line_count")))
        .collect()
    )
    series_df = join_dimension(
        series_df,
        create_small_table(spark, region_totals, "region string, region_lines double"),
        "region",
    )

    def shrink_to_prior(
        total: Column, count: Column, prior_mean: Column | float, prior_weight: float
    ) -> Column:
        return (total + prior_weight * prior_mean) / (count + prior_weight)

    product_window = Window.partitionBy("product_name")
    product_lines = F.sum("lines").over(product_window)
    product_units = F.sum("units").over(product_window)
    prior_share = F.try_divide(
        "region_lines", F.sum("region_lines").over(product_window)
    )
    region_share = shrink_to_prior(
        F.col("lines"), product_lines, prior_share, settings.region_prior
    )
    product_units_per_line = shrink_to_prior(
        product_units,
        product_lines,
        float(weights @ units / lines_since[0]),
        settings.size_prior,
    )
    units_per_line = shrink_to_prior(
        F.col("units"), F.col("lines"), product_units_per_line, settings.size_prior
    )
    rate = F.greatest(
        product_lines
        / F.max("since").over(product_window)
        * region_share
        * units_per_line,
        F.lit(0.0),
    ).alias("rate")

    expected_lines = F.lit(
        forecast_line_counts(
            months, line_counts, origin + np.arange(settings.months)
        ).tolist()
    )
    horizon_df = series_df.select(*SERIES_KEYS, "last_units", rate).select(
        "*", F.posexplode(expected_lines)
    )
    forecast_units = (F.col("rate") * F.col("col")).alias("forecast_units")
    return horizon_df.select(
        *SERIES_KEYS,
        (origin + F.col("pos")).alias("month"),
        forecast_units,
        "last_units",
    )


def forecast_line_counts(
    months: np.ndarray, line_counts: np.ndarray, target_months: np.ndarray
) -> np.ndarray:
    """Forecast total line counts for ``target_months`` using a log-linear trend and monthly seasonality.

    Months are weighted by line count, so a few misdated lines have little effect. Trend can only be separated from
    seasonality using months a year apart; without them, no trend is estimated.
    """

    def build_design_matrix(month_indices: np.ndarray) -> np.ndarray:
        years = np.minimum(month_indices - months[-1], TREND_MONTHS) / 12
        return np.column_stack([years, month_indices[:, None] % 12 == np.arange(12)])

    fit_mask = months > months[-1] - FITTED_MONTHS
    design_matrix = build_design_matrix(months[fit_mask])
    log_counts = np.log(line_counts[fit_mask])
    weights = line_counts[fit_mask]
    level = np.average(log_counts, weights=weights)
    ridge_penalty = np.diag([20.0] + [0.01] * 12)
    coefficients = np.linalg.solve(
        (design_matrix.T * weights) @ design_matrix + ridge_penalty,
        (design_matrix.T * weights) @ (log_counts - level),
    )
    return np.exp(level + build_design_matrix(target_months) @ coefficients)


def add_actuals(forecasts_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Add ``actual_units`` (null after the last month with order lines) and format the month as ``year_month``."""
    has_actuals = F.col("month") <= demand_df.agg(F.max("month")).first()[0]
    return forecasts_df.join(demand_df, [*SERIES_KEYS, "month"], "left").select(
        *SERIES_KEYS,
        F.format_string(
            "%04d-%02d", F.expr("month div 12"), F.col("month") % 12 + 1
        ).alias("year_month"),
        F.when(has_actuals, F.coalesce("units", F.lit(0))).alias("actual_units"),
        "forecast_units",
        "last_units",
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row of error metrics for forecasts with actuals, including the naive last-month baseline's RMSE."""
    actual = F.col("actual_units").cast("double")
    error = F.col("forecast_units") - actual
    naive_error = F.col("last_units") - actual
    return forecasts_df.dropna(subset="actual_units").agg(
        F.count("*").alias("known_rows"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(naive_error * naive_error)).alias("naive_rmse"),
    )
