"""Demand per region and calendar month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.dates import year_month
from plantshift.functions.numbers import sum_or_zero
from plantshift.operators.orders import OrderBook
from plantshift.operators.sizing import repartition_by_size
from plantshift.sources.scratch import checkpoint

DEMAND_KEY = ("year_month", "region")

# Partition expression for a stored demand report: one partition per month.
MONTH_PARTITION_EXPR = (
    "cast(left(year_month, 4) AS int) * 12 + cast(right(year_month, 2) AS int)"
)


def get_demand_lines(book: OrderBook) -> OrderBook:
    """Return the lines that have a region and an order date, adding the order's ``year_month``."""
    return book.having("region", "order_date").with_columns(
        year_month=year_month(F.col("order_date"))
    )


def monthly_demand(book: OrderBook) -> DataFrame:
    """Aggregate distinct orders and net units for each month and region that has order lines."""
    lines_df = get_demand_lines(book).lines(*DEMAND_KEY, "order_id", "units")
    return (
        repartition_by_size(lines_df, *DEMAND_KEY, "order_id")
        .groupBy(*DEMAND_KEY)
        .agg(
            F.count_distinct("order_id").alias("order_volume"),
            sum_or_zero("units").alias("units"),
        )
    )


def compute_demand_growth(demand_df: DataFrame) -> DataFrame:
    """Zero-fill missing months, then add month-over-month and year-over-year growth and a 3-month moving average."""
    observed_df = checkpoint(demand_df.select("region", "year_month", "units"))
    first_month, last_month = (
        agg_fn("year_month").cast("date") for agg_fn in (F.min, F.max)
    )
    month_range = observed_df.agg(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ).scalar()
    date_spine_df = (
        observed_df.select("region").distinct().withColumn("months", month_range)
    )
    date_spine_df = date_spine_df.select("region", F.explode("months").alias("month"))
    filled_df = date_spine_df.select(
        "region", year_month(F.col("month")).alias("year_month")
    )
    filled_df = filled_df.join(observed_df, ["region", "year_month"], "left").fillna(
        {"units": 0}
    )

    region_window = Window.partitionBy("region").orderBy("year_month")

    def growth_rate(lag_months: int) -> Column:
        prior_units = F.lag("units", lag_months).over(region_window)
        return F.when(prior_units > 0, (F.col("units") - prior_units) / prior_units)

    rolling_sum = (
        F.col("units")
        + F.lag("units", 1).over(region_window)
        + F.lag("units", 2).over(region_window)
    )
    return filled_df.withColumns(
        {
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
            "trailing_units": rolling_sum / 3,
        }
    )


def compute_restatement(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the restated demand values and their deltas. A group missing from either report counts as 0 there."""
    old_df = before_df.withColumnsRenamed(
        {"order_volume": "old_orders", "units": "old_units"}
    )
    joined_df = after_df.join(old_df, list(DEMAND_KEY), "full").fillna(0)
    return joined_df.select(
        *after_df.columns,
        (F.col("order_volume") - F.col("old_orders")).alias("order_volume_change"),
        (F.col("units") - F.col("old_units")).alias("units_change"),
    )
