"""Business reports on sales, profit, factory utilization, ship modes and lead times.

Order lines with a null grouping key are excluded. Rankings break ties by name and sort nulls last.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.numbers import money_ratio, money_total, sum_or_zero
from plantshift.operators.orders import OrderBook, mean_lead_days
from plantshift.operators.ranking import add_row_numbers, global_row_number
from plantshift.sources.scratch import checkpoint

# Sales per unit of marker radius on the demand map.
SALES_PER_RADIUS = 10000


def sales_by_region(book: OrderBook) -> DataFrame:
    """Compute exact net sales per region, including returns, ranked in descending order."""
    totals = book.having("region").totals(["region"], "sales")
    return totals.withColumn("sales_rank", global_row_number(F.desc("sales"), "region"))


def margin_by_region(book: OrderBook) -> DataFrame:
    """Aggregate sales and profit per region. Margin is total profit over total sales, or null if there are no sales."""
    totals = book.having("region").totals(["region"], "sales", "gross_profit")
    return totals.withColumn(
        "profit_margin", money_ratio(F.col("gross_profit"), F.col("sales"))
    ).withColumns(
        {
            "sales_rank": global_row_number(F.desc("sales"), "region"),
            "margin_rank": global_row_number(
                F.asc_nulls_last("profit_margin"), "region"
            ),
        }
    )


def demand_centers(book: OrderBook) -> DataFrame:
    """Return each region's center coordinates, sales and a marker ``radius`` proportional to sales."""
    regions = book.network.attach_center(
        book.having("region").totals(["region"], "sales")
    )
    radius = F.col("sales").cast("double") / SALES_PER_RADIUS
    return regions.select(
        "region", "region_lat", "region_lon", "sales", radius.alias("radius")
    )


def get_region_locations(book: OrderBook) -> DataFrame:
    """Return the center coordinates of every region that has order lines."""
    return book.network.attach_center(book.rows.select("region").dropna().distinct())


def factory_locations(book: OrderBook) -> DataFrame:
    """Return the coordinates of every factory that has a known location and makes an ordered product."""
    return book.network.working_sites(book.rows)


def sales_by_factory(book: OrderBook) -> DataFrame:
    """Sum sales per factory, with or without coordinates. A product mapped to two factories counts fully in both."""
    return book.factory_totals([], "sales").withColumns(
        {
            "sales_share": money_ratio(
                F.col("sales"), F.sum("sales").over(Window.partitionBy())
            ),
            "sales_rank": global_row_number(F.desc("sales"), "factory"),
        }
    )


def factory_utilization(book: OrderBook) -> DataFrame:
    """Compute the exact distinct order count and net units per factory. Units include lines with a null order ID."""
    return (
        book.factory_lines("order_id", "units")
        .groupBy("factory")
        .agg(
            F.count_distinct("order_id").alias("order_volume"),
            sum_or_zero("units").alias("units"),
        )
    )


def ship_mode_distribution(book: OrderBook) -> DataFrame:
    """Return each ship mode's line count and its share of all lines with a non-null ship mode."""
    mode_counts = book.having("ship_mode").totals(["ship_mode"], "line_count")
    return mode_counts.withColumns(
        {
            "share": F.col("line_count")
            / F.sum("line_count").over(Window.partitionBy()),
            "mode_rank": global_row_number(F.desc("line_count"), "ship_mode"),
        }
    )


def lead_time_by_factory(book: OrderBook) -> DataFrame:
    """Return the count and average of lead times per factory, ranked fastest first. Outliers are not trimmed."""
    return _add_speed_rank(
        book.factory_totals([], "timed_lines", "total_days"), "factory"
    )


def lead_time_by_ship_mode(book: OrderBook) -> DataFrame:
    """Return the count and average of lead times per ship mode, ranked fastest first."""
    return _add_speed_rank(
        book.having("ship_mode").totals(["ship_mode"], "timed_lines", "total_days"),
        "ship_mode",
    )


def compute_lead_time_by_factory_mode(book: OrderBook) -> DataFrame:
    """Return the count and average of lead times for each observed combination of factory and ship mode."""
    return _add_avg_lead_time(
        book.having("ship_mode").factory_totals(
            ["ship_mode"], "timed_lines", "total_days"
        )
    )


def _add_avg_lead_time(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_lead_time", mean_lead_days()).drop("total_days")


def _add_speed_rank(totals: DataFrame, key: str) -> DataFrame:
    return _add_avg_lead_time(totals).withColumn(
        "speed_rank", global_row_number(F.asc_nulls_last("avg_lead_time"), key)
    )


def compute_product_profit(book: OrderBook) -> DataFrame:
    """Sum line-level gross profit per product, including unmapped products, ranked in descending order."""
    profits = book.having("product_name").totals(["product_name"], "gross_profit")
    return add_row_numbers(
        profits, [F.desc("gross_profit"), "product_name"], "profit_rank"
    )


def top_bottom_products(book: OrderBook, count: int = 5) -> DataFrame:
    """Return the top and bottom ``count`` products, each by descending profit. With few products, the two overlap."""
    profits = book.having("product_name").totals(["product_name"], "gross_profit")
    sort_order = [F.desc("gross_profit"), F.asc("product_name")]
    top = (
        profits.orderBy(*sort_order)
        .limit(count)
        .withColumn("category", F.lit(f"Top {count}"))
    )
    bottom = profits.orderBy(F.asc("gross_profit"), F.desc("product_name")).limit(count)
    combined = top.unionByName(bottom.withColumn("category", F.lit(f"Bottom {count}")))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(*sort_order))
    return combined.select(
        "category", rank.alias("place"), "product_name", "gross_profit"
    )


def compute_profit_concentration(book: OrderBook) -> DataFrame:
    """Rank each division's profitable products by descending profit, with individual and cumulative profit shares."""
    keys = ["division", "product_name"]
    profitable_products = checkpoint(
        book.having(*keys).totals(keys, "gross_profit").where(F.col("gross_profit") > 0)
    )
    division_totals = profitable_products.groupBy("division").agg(
        money_total("gross_profit").alias("division_profit")
    )
    ranked = add_row_numbers(
        profitable_products,
        [F.desc("gross_profit"), "product_name"],
        "profit_rank",
        per=["division"],
        running={"profit_so_far": "gross_profit"},
    )
    return ranked.join(division_totals, "division").select(
        *keys,
        "gross_profit",
        "profit_rank",
        money_ratio(F.col("gross_profit"), F.col("division_profit")).alias(
            "profit_share"
        ),
        money_ratio(F.col("profit_so_far"), F.col("division_profit")).alias(
            "cumulative_share"
        ),
    )


def build_insights(book: OrderBook) -> DataFrame:
    """Union the main reports into one long-format table with columns ``section, name, value, place``.

    Order lines are scanned twice: once for all the sums, and once for distinct order counts, which are non-additive.
    """
    aggregated = book.condensed(
        ["region", "ship_mode"],
        "line_count",
        "sales",
        "gross_profit",
        "units",
        "timed_lines",
        "total_days",
    )
    regions = margin_by_region(aggregated)
    products = top_bottom_products(aggregated)
    is_top = F.col("category").startswith("Top")
    orders = factory_utilization(book.keeping_copies()).withColumn(
        "place", global_row_number("factory")
    )
    units = aggregated.factory_totals([], "units").withColumn(
        "place", global_row_number("factory")
    )
    sections = {
        "region_sales": regions.select("region", "sales", "sales_rank"),
        "region_margin": regions.select("region", "profit_margin", "margin_rank"),
        "factory_sales": sales_by_factory(aggregated).select(
            "factory", "sales", "sales_rank"
        ),
        "factory_orders": orders.select("factory", "order_volume", "place"),
        "factory_units": units.select("factory", "units", "place"),
        "ship_mode_lines": ship_mode_distribution(aggregated).select(
            "ship_mode", "line_count", "mode_rank"
        ),
        "top_products": products.where(is_top).select(
            "product_name", "gross_profit", "place"
        ),
        "bottom_products": products.where(~is_top).select(
            "product_name", "gross_profit", "place"
        ),
        "factory_lead_time": lead_time_by_factory(aggregated).select(
            "factory", "avg_lead_time", "speed_rank"
        ),
    }
    section_dfs = (
        df.toDF("name", "value", "place").select(
            F.lit(section).alias("section"),
            "name",
            F.col("value").cast("double"),
            "place",
        )
        for section, df in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)
