"""The data preparation job, and data quality checks on its inputs and outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.operators import prepare
from plantshift.operators.network import NETWORK_TABLES, Network
from plantshift.operators.orders import OrderBook
from plantshift.operators.ranking import get_top_n_rows
from plantshift.operators.reports import compute_lead_time_by_factory_mode
from plantshift.plans.inputs import (
    CLEAN_ORDERS,
    NETWORK_COPY,
    open_network,
    open_orders,
)
from plantshift.session import run_concurrently
from plantshift.sources.tables import read_table
from plantshift.sources.warehouse import Warehouse

REJECTED_ORDERS = "rejected_orders"

CLEAN_COLUMNS = (
    "line_id",
    "factory",
    "order_id",
    "order_date",
    "ship_mode",
    "customer_id",
    "division",
    "region",
    "product_name",
    "sales",
    "units",
    "cost",
    "gross_profit",
    "latitude",
    "longitude",
    "region_lat",
    "region_lon",
    "distance",
    "base_days",
    "lead_time_days",
    "ship_date",
)
_FORMULA_INPUTS = ("line_id", "order_date", "ship_mode", "region", "product_name")


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean raw order lines, add factory, distance, modelled lead time and ship date, and write the clean table.

    Lines with an invalid date or no factory coordinates are written to ``rejected_orders``. The stored table keeps
    every input column; only the standard columns are returned.
    """
    order_lines = read_table(spark, data_dir, "order_lines")
    network = open_network(spark, data_dir)
    clean_df = store_clean_orders(
        order_lines, network, Warehouse.open(spark, warehouse), seed
    )
    return clean_df.select(
        *(name for name in CLEAN_COLUMNS if name in clean_df.columns)
    )


def store_clean_orders(
    order_lines: DataFrame, network: Network, store: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the clean table, the quarantine table and a snapshot of the network used. Return the clean table."""
    tables = {
        CLEAN_ORDERS: prepare.build_clean_lines(order_lines, network, seed),
        REJECTED_ORDERS: prepare.get_rejected_lines(order_lines, network),
        **{
            f"{NETWORK_COPY}/{name}.parquet": network.tables[name]
            for name in NETWORK_TABLES
        },
    }
    clean_df, *_ = run_concurrently(
        store.spark, (partial(store.write, name, df) for name, df in tables.items())
    )
    return clean_df


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add factory, coordinates and shipping distance to every order line, leaving unmatched values null."""
    book = open_orders(spark, data_dir)
    lines_df = book.factory_lines(
        "line_id", "product_name", "division", "region", keep_unmapped=True
    )
    return book.network.attach_distance(lines_df).select(
        "line_id",
        "factory",
        "product_name",
        "division",
        "region",
        "latitude",
        "longitude",
        "region_lat",
        "region_lon",
        "distance",
    )


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that fail validation, each with its rejection reason, so that they can be fixed."""
    return prepare.get_rejected_lines(
        read_table(spark, data_dir, "order_lines"), open_network(spark, data_dir)
    )


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw order lines, and count the occurrences of each line."""
    return prepare.count_copies(read_table(spark, data_dir, "order_lines"))


def product_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose mapping would drop or duplicate their lines, and mapped products with no orders."""
    return prepare.audit_mapping(open_orders(spark, data_dir))


def order_preview(
    spark: SparkSession, data_dir: str, count: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Preview the first ``count`` cleaned rows without writing anything."""
    lines_df = read_table(spark, data_dir, "order_lines").select(*_FORMULA_INPUTS)
    preview_df = prepare.get_earliest_clean_lines(
        lines_df, open_network(spark, data_dir), count, seed
    ).select(
        "line_id",
        "order_date",
        "ship_mode",
        "region",
        "factory",
        "distance",
        "lead_time_days",
        "ship_date",
    )
    return get_top_n_rows(preview_df, ["line_id", "factory"], count)


def modelled_lead_times(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the mean modelled lead time per factory and ship mode, for comparison with recorded lead times."""
    network = open_network(spark, data_dir)
    lines_df = read_table(spark, data_dir, "order_lines").select(
        *_FORMULA_INPUTS, "order_id"
    )
    return compute_lead_time_by_factory_mode(
        OrderBook.of_clean(prepare.build_clean_lines(lines_df, network, seed), network)
    )


def division_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product ordered in each main division, for spot checks."""
    return prepare.get_first_product_per_division(open_orders(spark, data_dir).rows)


def sample_products(
    spark: SparkSession, data_dir: str, count: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of the ordered products."""
    return prepare.sample_distinct_products(
        open_orders(spark, data_dir).rows, count, seed
    )
