"""Streaming job entry points. Each processes all available input, stops, and returns its output table.

When rerun with the same ``warehouse``, a job resumes from its checkpoint and processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from plantshift.operators.lanes import ROUTE_KEY
from plantshift.operators.models import LeadTimeModel
from plantshift.plans.inputs import open_network
from plantshift.plans.training import (
    ALL_LINES_MODEL,
    fit_on_all_lines,
    open_training_store,
)
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse
from plantshift.streaming import orders
from plantshift.streaming.feeds import stream_table
from plantshift.streaming.sinks import read_appended_table


def stream_clean_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Clean incoming order lines, appending each exactly once to the live clean table or the quarantine table."""
    store, lines_df = _open(spark, data_dir, warehouse)
    orders.start_clean_orders_stream(
        lines_df, open_network(spark, data_dir), store
    ).awaitTermination()
    return read_appended_table(store / orders.CLEAN_ORDERS).select(
        "line_id",
        "factory",
        "order_id",
        "order_date",
        "ship_mode",
        "region",
        "product_name",
        "sales",
        "units",
        "distance",
        "lead_time_days",
        "ship_date",
    )


def stream_score_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict lead times for incoming lines using the saved linear model trained on all labelled lines.

    If the warehouse has no such model, it is trained first. The stream itself never updates the model.
    """
    store, lines_df = _open(spark, data_dir, warehouse)
    if not LeadTimeModel.is_saved(store / ALL_LINES_MODEL):
        fit_on_all_lines(open_training_store(spark, data_dir, store.path))
    model = LeadTimeModel.load(store / ALL_LINES_MODEL)
    orders.start_predictions_stream(
        lines_df, open_network(spark, data_dir), model, store
    ).awaitTermination()
    return read_appended_table(store / orders.PREDICTIONS)


def stream_monthly_demand(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update monthly demand by region, including late-arriving order lines."""
    store, lines_df = _open(spark, data_dir, warehouse)
    orders.start_monthly_demand_stream(lines_df, store).awaitTermination()
    return VersionedTable(store / orders.MONTHLY_DEMAND).read()


def stream_route_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update the per-route lead time and volume metrics used for segmentation."""
    store, lines_df = _open(spark, data_dir, warehouse)
    orders.start_route_metrics_stream(
        lines_df, open_network(spark, data_dir), store
    ).awaitTermination()
    routes_df = VersionedTable(store / orders.ROUTE_METRICS).read()
    return routes_df.select(
        *ROUTE_KEY, "lead_time_days", "worst_days", "distance", "order_count"
    )


def stream_factory_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate each factory's incoming lines and units over a sliding seven-day window."""
    store, lines_df = _open(spark, data_dir, warehouse)
    orders.start_factory_load_stream(
        lines_df, open_network(spark, data_dir), store
    ).awaitTermination()
    return VersionedTable(store / orders.FACTORY_LOAD).read()


def stream_order_corrections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest state of each corrected line from out-of-order changes. Cancelled lines are retained."""
    store, changes_df = _open(spark, data_dir, warehouse, "order_corrections")
    orders.start_corrected_lines_stream(changes_df, store).awaitTermination()
    return VersionedTable(store / orders.CORRECTED_LINES).read()


def _open(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    table: str = "order_lines",
) -> tuple[Warehouse, DataFrame]:
    store = Warehouse.open(spark, warehouse)
    return store, stream_table(spark, data_dir, table, store / f"landing/{table}")
