"""Jobs that predict lead times and evaluate the predictions. See ``training.saved_model`` for ``model``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.dates import year_month
from plantshift.operators import evaluation
from plantshift.operators.encoders import unseen_reason
from plantshift.operators.features import (
    CATEGORIES,
    LABEL,
    ROW_KEY,
    build_feature_rows,
    get_labelled_shipments,
)
from plantshift.operators.models import LeadTimeModel, PlanningRule
from plantshift.operators.ranking import get_top_n_rows
from plantshift.plans.inputs import open_orders
from plantshift.plans.training import BEST, saved_model, load_model_split
from plantshift.sources.warehouse import Warehouse

UNSCORED_OPEN_LINES = "unscored_open_lines"


def score_open_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the lead time of every usable order line that has none recorded yet.

    Lines with a category unseen in training are written to ``unscored_open_lines`` with the reason.
    """
    store = Warehouse.open(spark, warehouse)
    fitted_model = saved_model(spark, data_dir, store, model)
    open_lines_df = build_feature_rows(
        open_orders(spark, data_dir).where(F.isnull(LABEL))
    )
    encoded_df = fitted_model.encode(open_lines_df).withColumn(
        "reason", unseen_reason()
    )
    store.write(
        UNSCORED_OPEN_LINES,
        encoded_df.where(F.isnotnull("reason")).select(
            "line_id", *CATEGORIES, "reason"
        ),
    )
    scored_df = fitted_model.predict(encoded_df.where(F.isnull("reason")))
    return scored_df.select(
        *ROW_KEY,
        "ship_mode",
        "distance",
        F.lit(fitted_model.name).alias("model"),
        F.col("prediction").alias("predicted_lead_time"),
    )


def residual_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Return a model's residual mean, residual standard deviation and RMSE on the test set."""
    fitted_model, test_df = _load_model_and_test_set(spark, data_dir, warehouse, model)
    return evaluation.compute_error_metrics(fitted_model.predict(test_df)).select(
        F.lit(fitted_model.name).alias("model"),
        F.col("line_count").alias("test_rows"),
        "mean_residual",
        "std_residual",
        "rmse",
    )


def residual_histogram(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    bins: int = 30,
) -> DataFrame:
    """Return a histogram of a model's residuals on the test set."""
    fitted_model, test_df = _load_model_and_test_set(spark, data_dir, warehouse, model)
    return evaluation.residual_histogram(fitted_model.predict(test_df), bins)


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Count test lines by actual and predicted days, giving scatter plot data that stays small at any input size."""
    fitted_model, test_df = _load_model_and_test_set(spark, data_dir, warehouse, model)
    return evaluation.actual_vs_predicted(fitted_model.predict(test_df))


def prediction_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the first ``count`` test lines with their actual and predicted lead times, rounded to two decimals."""
    fitted_model, test_df = _load_model_and_test_set(spark, data_dir, warehouse, model)
    return fitted_model.predict(get_top_n_rows(test_df, ROW_KEY, count)).select(
        "place",
        *ROW_KEY,
        F.col(LABEL).alias("actual"),
        F.bround("prediction", 2).alias("predicted"),
        F.bround(evaluation.residual(), 2).alias("error"),
    )


def planning_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planning rule's error metrics per factory, as the baseline that models must beat."""
    scored_df = PlanningRule().predict(
        get_labelled_shipments(open_orders(spark, data_dir))
    )
    return evaluation.compute_error_metrics(scored_df, ["factory"]).drop("std_residual")


def ship_mode_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base days and days per 500 miles for each ship mode, to calibrate the planning rule."""
    return evaluation.fit_distance_regression(
        get_labelled_shipments(open_orders(spark, data_dir))
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month, training only on lines entered in earlier months, and track the error to detect drift."""
    book = open_orders(spark, data_dir).with_columns(
        year_month=year_month(F.col("entered_at"))
    )
    return evaluation.backtest(get_labelled_shipments(book, "year_month"))


def _load_model_and_test_set(
    spark: SparkSession, data_dir: str, warehouse: str | None, model: str | None
) -> tuple[LeadTimeModel, DataFrame]:
    store = Warehouse.open(spark, warehouse)
    fitted_model = saved_model(spark, data_dir, store, model or BEST)
    return fitted_model, load_model_split(fitted_model, store, "test")
