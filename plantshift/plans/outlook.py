"""Jobs that forecast demand and compute promised lead times for orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.dates import is_before
from plantshift.operators import forecasting, promises
from plantshift.operators.promises import PromiseModel
from plantshift.plans.inputs import open_orders
from plantshift.session import run_concurrently
from plantshift.sources.scratch import interim_tables
from plantshift.sources.warehouse import Warehouse

DEMAND_FORECASTS = "demand_forecasts"
FORECAST_ERRORS = "forecast_errors"
PROMISE_MODEL = "models/promises.json"
ORDER_PROMISES = "order_promises"
PROMISE_REPORT = "promise_report"


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    origins: list[str] | None = None,
    months: int = 3,
) -> DataFrame:
    """Forecast monthly units per product and region from each forecast origin, using only earlier order lines.

    Origins are ``YYYY-MM`` months and default to 2025-10, which has actuals, and 2026-01. ``demand_forecasts`` and
    ``forecast_errors`` are partitioned by origin, and a run overwrites only its own partitions. Read them with
    ``load_by_origin``.
    """
    origin_indices = {
        origin: forecasting.to_month_index(origin)
        for origin in origins or ("2025-10", "2026-01")
    }
    store = Warehouse.open(spark, warehouse)
    settings = forecasting.ForecastSettings(months)

    def write_origin_forecast(demand_df: DataFrame, origin: str) -> None:
        forecast_df = forecasting.add_actuals(
            forecasting.forecast_monthly_units(
                demand_df, origin_indices[origin], settings
            ),
            demand_df,
        )
        stored_df = store.write(f"{DEMAND_FORECASTS}/origin={origin}", forecast_df)
        store.write(
            f"{FORECAST_ERRORS}/origin={origin}",
            forecasting.compute_forecast_errors(stored_df),
        )

    with interim_tables(spark) as materialize:
        demand_df = materialize(
            forecasting.aggregate_monthly_demand(open_orders(spark, data_dir))
        )
        run_concurrently(
            spark,
            (
                partial(write_origin_forecast, demand_df, origin)
                for origin in origin_indices
            ),
        )
    return (
        load_by_origin(store, DEMAND_FORECASTS)
        .where(F.col("origin").isin(*origin_indices))
        .drop("last_units")
    )


def load_by_origin(store: Warehouse, table: str) -> DataFrame:
    """Read all fully written origin partitions of the forecast or error table."""
    partition_paths = [
        str(store / table / name)
        for name in (store / table).names()
        if store.has(f"{table}/{name}")
    ]
    if not partition_paths:
        raise FileNotFoundError(
            f"{store.root} holds no {table}; run forecast_product_demand first."
        )
    df = store.spark.read.option("basePath", str(store / table)).parquet(
        *partition_paths
    )
    return df.select("origin", *df.drop("origin").columns)


def promise_order_lead_times(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    history_until: str = "2025-07-01",
    probability: float = 0.9,
    use_saved: bool = False,
) -> DataFrame:
    """Compute and evaluate promised lead times: the days within which a whole order ships with a given probability.

    The model is fitted on orders fully entered before ``history_until``, saved, and applied to all other orders.
    With ``use_saved``, the saved model is loaded instead, including its probability. The on-time rate is written
    to ``promise_report``.
    """
    store = Warehouse.open(spark, warehouse)
    is_history = is_before(F.col("entered_at"), history_until)
    with interim_tables(spark) as materialize:
        routes_df = materialize(
            promises.aggregate_order_routes(open_orders(spark, data_dir))
        )
        if not use_saved:
            PromiseModel.fit(routes_df.where(is_history), probability).save(
                store / PROMISE_MODEL
            )
        promises_df = store.write(
            ORDER_PROMISES,
            PromiseModel.load(store / PROMISE_MODEL).promise(
                routes_df.where(~is_history)
            ),
        )
    store.write(PROMISE_REPORT, promises.compute_promise_metrics(promises_df))
    return promises_df
