"""Helpers for loading job inputs from a data directory."""

from pyspark.sql import SparkSession

from plantshift.operators.network import Network
from plantshift.operators.orders import OrderBook
from plantshift.sources.tables import InputTables, read_table, get_table_location
from plantshift.sources.warehouse import Warehouse

CLEAN_ORDERS = "clean_orders"
NETWORK_COPY = "network"


def open_network(spark: SparkSession, data_dir: str) -> Network:
    return Network(InputTables(spark, data_dir))


def open_orders(spark: SparkSession, data_dir: str) -> OrderBook:
    """Load the raw order lines from ``data_dir``, or the clean orders if it points to a warehouse."""
    if not get_table_location(spark, data_dir, "order_lines").exists():
        store = Warehouse.open(spark, data_dir)
        if store.has(CLEAN_ORDERS):
            return open_clean_orders(store)
    return OrderBook.of_raw(
        read_table(spark, data_dir, "order_lines"), open_network(spark, data_dir)
    )


def open_clean_orders(store: Warehouse) -> OrderBook:
    """Load a warehouse's clean orders with the network snapshot taken when they were prepared."""
    return OrderBook.of_clean(
        store.read(CLEAN_ORDERS), open_network(store.spark, str(store / NETWORK_COPY))
    )
