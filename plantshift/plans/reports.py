"""Reports on sales, factory utilization, lead times and demand.

Order lines are deduplicated, and each line counts once for every factory that makes its product. When the data
directory is a warehouse, the reports use its cleaned table and the modelled lead times.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantshift.operators import demand, reports, statistics
from plantshift.operators.orders import MEASURES
from plantshift.plans.inputs import open_orders
from plantshift.session import run_concurrently
from plantshift.sources.scratch import interim_tables
from plantshift.sources.tables import create_small_table
from plantshift.sources.warehouse import Warehouse

EXPLORATION_TABLES = {
    "margin_by_region": reports.margin_by_region,
    "sales_by_factory": reports.sales_by_factory,
    "factory_utilization": reports.factory_utilization,
    "ship_mode_distribution": reports.ship_mode_distribution,
    "top_bottom_products": reports.top_bottom_products,
    "lead_time_histogram": statistics.lead_time_histogram,
    "lead_time_by_factory": reports.lead_time_by_factory,
    "lead_time_by_ship_mode": reports.lead_time_by_ship_mode,
    "monthly_demand": demand.monthly_demand,
    "correlation_matrix": statistics.order_correlations,
    "factory_locations": reports.factory_locations,
    "demand_centers": reports.demand_centers,
}


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, margin, factory utilization, ship modes, top and bottom products and lead times in one table."""
    return reports.build_insights(open_orders(spark, data_dir))


def publish_exploration_tables(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the twelve source tables for the exploration charts to ``reports/`` and return their row counts.

    Order lines are deduplicated and staged once, then reused for every table.
    """
    store = Warehouse.open(spark, warehouse)
    columns = (
        "order_id",
        "order_date",
        "region",
        "ship_mode",
        "lead_time_days",
        *MEASURES,
    )
    with interim_tables(spark) as materialize:
        orders = open_orders(spark, data_dir).staged(materialize, *columns)

        def publish_table(name: str) -> tuple[str, int]:
            return (
                name,
                store.write(
                    f"reports/{name}", EXPLORATION_TABLES[name](orders)
                ).count(),
            )

        row_counts = run_concurrently(
            spark, (partial(publish_table, name) for name in EXPLORATION_TABLES)
        )
    return create_small_table(spark, row_counts, "report string, row_count bigint")


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions by revenue."""
    return reports.sales_by_region(open_orders(spark, data_dir))


def margin_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's sales, gross profit and margin, ranked by highest revenue and by lowest margin."""
    return reports.margin_by_region(open_orders(spark, data_dir))


def sales_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue from each factory's products and its share of the total."""
    return reports.sales_by_factory(open_orders(spark, data_dir))


def factory_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders and net units per factory to identify overloaded and underused factories."""
    return reports.factory_utilization(open_orders(spark, data_dir))


def ship_mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order lines by ship mode. Misspelled modes are counted separately."""
    return reports.ship_mode_distribution(open_orders(spark, data_dir))


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product by its total gross profit."""
    return reports.compute_product_profit(open_orders(spark, data_dir))


def top_bottom_products(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List the most and the least profitable products."""
    return reports.top_bottom_products(open_orders(spark, data_dir), count)


def profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profitable product's share and cumulative share of gross profit within its division."""
    return reports.compute_profit_concentration(open_orders(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and units by region and order month to show seasonality and growth."""
    return demand.monthly_demand(open_orders(spark, data_dir))


def regional_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's month-over-month and year-over-year unit growth and trailing three-month average."""
    return demand.compute_demand_growth(monthly_demand(spark, data_dir))


def demand_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's coordinates, revenue and marker size for the demand map."""
    return reports.demand_centers(open_orders(spark, data_dir))


def factory_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the factories that have coordinates and orders, for the network map."""
    return reports.factory_locations(open_orders(spark, data_dir))


def region_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that have orders, with the coordinates used for distance calculations."""
    return reports.get_region_locations(open_orders(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between distance, lead time, sales, cost, profit and units."""
    return statistics.order_correlations(open_orders(spark, data_dir))


def lead_time_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factories by mean lead time, fastest first."""
    return reports.lead_time_by_factory(open_orders(spark, data_dir))


def lead_time_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ship modes by mean lead time, fastest first."""
    return reports.lead_time_by_ship_mode(open_orders(spark, data_dir))


def lead_time_by_factory_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lead time per factory and ship mode, to compare factories within the same mode."""
    return reports.compute_lead_time_by_factory_mode(open_orders(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-time histograms with 20 and 25 bins."""
    return statistics.lead_time_histogram(open_orders(spark, data_dir))


def lead_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, sample standard deviation and range of the lead times."""
    return statistics.summarize_lead_times(open_orders(spark, data_dir))


def approx_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts by factory and region, with subtotals, for utilization dashboards."""
    return statistics.estimate_order_volume(open_orders(spark, data_dir))


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per route, since the mean hides long tails."""
    return statistics.compute_route_percentiles(open_orders(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 0.5% of a region's order lines."""
    return statistics.find_frequent_products(open_orders(spark, data_dir))
