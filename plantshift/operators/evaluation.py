"""Prediction error metrics. Residuals are always predicted minus actual, so a positive residual is an overestimate."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.lead_time import MILES_PER_DAY
from plantshift.functions.numbers import has_multiple_values
from plantshift.operators.features import LABEL
from plantshift.operators.ranking import global_row_number
from plantshift.operators.statistics import histogram, pearson
from plantshift.sources.scratch import checkpoint


def residual() -> Column:
    return F.col("prediction") - F.col(LABEL)


def compute_error_metrics(
    predictions_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, bias, population stddev, RMSE, MAE and R2 per group. R2 is null if the label is constant."""
    mse = F.avg(residual() * residual())
    return predictions_df.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"),
        F.avg(residual()).alias("mean_residual"),
        F.stddev_pop(residual()).alias("std_residual"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(residual())).alias("mae"),
        F.when(
            has_multiple_values(LABEL), 1 - F.try_divide(mse, F.var_pop(LABEL))
        ).alias("r2"),
    )


def compare_models(metrics_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``compute_error_metrics`` results of several models.

    ``is_best`` flags the lowest RMSE, with ties broken by highest R2, then input order.
    """
    metric_dfs = (
        metrics_df.withColumns({"model": F.lit(name), "position": F.lit(position)})
        for position, (name, metrics_df) in enumerate(metrics_by_model.items())
    )
    rank = global_row_number(
        F.asc_nulls_last("rmse"), F.desc_nulls_last("r2"), "position"
    )
    return reduce(DataFrame.unionByName, metric_dfs).select(
        "model",
        F.col("line_count").alias("test_rows"),
        "rmse",
        "mae",
        "r2",
        (rank == 1).alias("is_best"),
    )


def residual_histogram(predictions_df: DataFrame, bins: int) -> DataFrame:
    counts_df = histogram(
        checkpoint(predictions_df.select(residual().alias("residual"))),
        "residual",
        [bins],
    )
    return counts_df.withColumn(
        "test_rows", F.sum("line_count").over(Window.partitionBy("bins"))
    ).drop("bins")


def actual_vs_predicted(predictions_df: DataFrame) -> DataFrame:
    """Count lines by actual and rounded predicted days, with each count's ``share`` of its actual lead time."""
    day_cols = F.col(LABEL).alias("actual_days"), F.rint("prediction").cast(
        "bigint"
    ).alias("predicted_days")
    counts_df = predictions_df.groupBy(*day_cols).agg(F.count("*").alias("line_count"))
    return counts_df.withColumn(
        "share",
        F.col("line_count")
        / F.sum("line_count").over(Window.partitionBy("actual_days")),
    )


def fit_distance_regression(shipments_df: DataFrame) -> DataFrame:
    """Regress lead time on distance per ship mode. Coefficients are null with fewer than two distinct distances."""
    days, miles = F.col(LABEL), F.col("distance")
    return shipments_df.groupBy("ship_mode").agg(
        F.count("*").alias("line_count"),
        F.when(has_multiple_values(miles), F.regr_intercept(days, miles)).alias(
            "base_days"
        ),
        F.when(
            has_multiple_values(miles), F.regr_slope(days, miles) * MILES_PER_DAY
        ).alias("days_per_500_miles"),
        pearson(miles, days).alias("corr"),
    )


def backtest(shipments_df: DataFrame) -> DataFrame:
    """Compute errors per ``year_month``, fitting each ship mode's distance regression on all prior months.

    No separate fit runs per month: the regression needs only five sums, which are running totals over prior months.
    The window runs over pre-aggregated shipments, so its input scales with lanes and months rather than order lines.
    """
    counts_df = shipments_df.groupBy("ship_mode", "year_month", "distance", LABEL).agg(
        F.count("*").alias("lines")
    )
    mode_window = Window.partitionBy("ship_mode")
    # Offset by a distance from the ship mode's first month to keep the sums small and numerically stable.
    counts_df = counts_df.withColumn(
        "x",
        F.col("distance")
        - F.first("distance").over(mode_window.orderBy("year_month", "distance")),
    )
    prior_window = mode_window.orderBy(
        F.unix_date(F.col("year_month").cast("date"))
    ).rangeBetween(Window.unboundedPreceding, -1)
    line_count = F.col("lines")
    x = F.col("x")
    y = F.col(LABEL)

    def prior_months_mean(value: Column) -> Column:
        return F.sum(line_count * value).over(prior_window) / F.sum(line_count).over(
            prior_window
        )

    mean_x = prior_months_mean(x)
    mean_y = prior_months_mean(y)
    slope = F.try_divide(
        prior_months_mean(x * y) - mean_x * mean_y,
        prior_months_mean(x * x) - mean_x * mean_x,
    )
    can_fit = F.min(x).over(prior_window) < F.max(x).over(prior_window)
    predictions_df = counts_df.withColumn(
        "prediction", F.when(can_fit, mean_y + slope * (x - mean_x))
    ).dropna(subset="prediction")

    def weighted_mean(value: Column) -> Column:
        return F.sum(line_count * value) / F.sum(line_count)

    return predictions_df.groupBy("year_month").agg(
        F.sum(line_count).alias("scored_lines"),
        weighted_mean(residual()).alias("mean_residual"),
        F.sqrt(weighted_mean(residual() * residual())).alias("rmse"),
        weighted_mean(F.abs(residual())).alias("mae"),
    )
