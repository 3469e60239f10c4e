"""Recurring jobs that incrementally update warehouse tables. Each can be safely interrupted or rerun.

Input tables are assumed to be append-only. A table whose files have not changed since the last run is not read again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.dates import parse_day_first, year_month
from plantshift.operators import corrections, demand, line_store, recommend
from plantshift.operators.line_store import Feed, LineStore
from plantshift.operators.models import PlanningRule
from plantshift.operators.network import NETWORK_TABLES
from plantshift.operators.orders import OrderBook
from plantshift.operators.scenarios import Scenarios
from plantshift.plans.exchange import ingest_order_files
from plantshift.plans.inputs import open_network
from plantshift.sources.files import Location
from plantshift.sources.tables import find_table, read_table
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse

ORDERS = "orders"
DEMAND_LINES = "demand_lines"
MONTHLY_DEMAND = "monthly_demand"
ORDERS_WITH_FILES = "orders_with_files"
RULE_RANKING = "rule_ranking"
RULE_RECOMMENDATIONS = "rule_recommendations"
# Tracks the versions of the stored orders and the network used to compute the published rule ranking.
RANKING_BASIS = "rule_ranking_basis.json"
# The baseline ranking (order lines only) and the fingerprints of its input files.
FIRST_RANKING = "first_rule_ranking"
FIRST_BASIS = "first_rule_ranking_basis.json"

_VERSIONS_OF = {
    "order_lines": line_store.ordered_versions,
    "order_corrections": line_store.corrected_versions,
}


def upsert_order_corrections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert corrections, new lines and cancellations into the stored order table, and return its active lines."""
    orders = LineStore(
        VersionedTable(
            Warehouse.open(spark, warehouse) / ORDERS,
            corrections.LINE_RANGE_PARTITION_EXPR,
        )
    )
    _upsert_table(orders, spark, data_dir, "order_lines")
    _upsert_table(orders, spark, data_dir, "order_corrections")
    return corrections.get_active_lines(orders.table.read())


def refresh_monthly_demand(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Apply corrections to the stored monthly demand report, and return every group with its deltas.

    New order lines are loaded first, so the deltas reflect new corrections only. Lines are partitioned by month,
    and only the partitions that gain or lose a line are read, recomputed and rewritten.
    """
    store = Warehouse.open(spark, warehouse)
    network = open_network(spark, data_dir)
    lines = LineStore(
        VersionedTable(
            store / DEMAND_LINES, f"coalesce({demand.MONTH_PARTITION_EXPR}, 0)"
        ),
        _select_demand_columns,
    )
    report = VersionedTable(store / MONTHLY_DEMAND, demand.MONTH_PARTITION_EXPR)

    def upsert_and_refresh_report(table: str) -> DataFrame:
        _upsert_table(lines, spark, data_dir, table)
        # The report tracks the source folder of each month, so it also catches up after an interrupted run.
        folders = {
            str(month): folder for month, folder in lines.table.folders().items()
        }
        stale_months = {
            int(month) for month, _ in folders.items() ^ report.sources().items()
        }
        if stale_months or not report.exists():
            active_book = OrderBook(
                lines.table.read(stale_months).where("NOT cancelled"),
                network,
                drop_copies=False,
            )
            report.replace(
                demand.monthly_demand(active_book), stale_months, sources=folders
            )
        return report.read()

    baseline_df = upsert_and_refresh_report("order_lines")
    return demand.compute_restatement(
        baseline_df, upsert_and_refresh_report("order_corrections")
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since_last_run: bool = False,
) -> DataFrame:
    """Upsert landed files and corrections into the stored orders, republish the recommendations, and report changes.

    Recommendations use the planning rule with balanced priority. They are compared with the baseline (order lines
    only), which a new warehouse publishes first, or with the last published ones if ``since_last_run`` is set.
    ``rule_ranking`` and ``rule_recommendations`` are replaced together or not at all, and only if the orders or the
    network have changed. Invalid file records are written to ``rejected_records``.
    """
    store = Warehouse.open(spark, warehouse)
    orders = LineStore(
        VersionedTable(store / ORDERS_WITH_FILES, corrections.LINE_RANGE_PARTITION_EXPR)
    )

    def load_landed_versions() -> DataFrame:
        landing_times_df = read_table(spark, data_dir, "order_files").select(
            "file_id", "landed_at"
        )
        return line_store.get_latest_landed_versions(
            ingest_order_files(spark, data_dir, store.path).join(
                landing_times_df, "file_id"
            )
        )

    _upsert_table(orders, spark, data_dir, "order_lines")
    if since_last_run and store.has(RULE_RANKING):
        previous_ranking_df = store.read(RULE_RANKING)
    else:
        previous_ranking_df = _get_baseline_ranking(orders.table, data_dir, store)
    files_feed = (
        "order_files",
        find_table(spark, data_dir, "order_files"),
        load_landed_versions,
    )
    orders.take_in_all([files_feed, _build_feed(spark, data_dir, "order_corrections")])
    return recommend.compare_picks(
        previous_ranking_df, _publish_ranking(orders.table, data_dir, store)
    )


def _upsert_table(
    lines: LineStore, spark: SparkSession, data_dir: str, table: str
) -> None:
    lines.take_in(*_build_feed(spark, data_dir, table))


def _build_feed(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return (
        table,
        find_table(spark, data_dir, table),
        lambda: _VERSIONS_OF[table](read_table(spark, data_dir, table)),
    )


def _select_demand_columns(versions: DataFrame) -> DataFrame:
    order_date = parse_day_first(F.col("order_date")).alias("order_date")
    selected_df = versions.select(
        "line_id", "precedence", "cancelled", "order_id", "region", "units", order_date
    )
    return selected_df.withColumn("year_month", year_month(F.col("order_date")))


def _get_baseline_ranking(
    orders: VersionedTable, data_dir: str, store: Warehouse
) -> DataFrame:
    """Return the stored baseline ranking, recomputing it only if the order lines or the network have changed."""
    input_state = _get_fingerprints(store, data_dir, "order_lines", *NETWORK_TABLES)
    if not _matches_saved_state(store / FIRST_BASIS, input_state):
        # Until a ranking is published, the stored orders contain only the original order lines.
        is_first_run = not store.has(RULE_RANKING)
        ranking_df = (
            _publish_ranking(orders, data_dir, store)
            if is_first_run
            else _rank_by_planning_rule(open_orders(store.spark, data_dir))
        )
        with store.publish(FIRST_RANKING, FIRST_BASIS) as staging:
            staging.write(FIRST_RANKING, ranking_df)
            (staging / FIRST_BASIS).write_json(input_state)
    return store.read(FIRST_RANKING)


def _publish_ranking(
    orders: VersionedTable, data_dir: str, store: Warehouse
) -> DataFrame:
    """Republish the ranking and recommendations if their inputs have changed, and return the ranking."""
    input_state = {
        "orders": sorted(orders.folders().values()),
        "network": _get_fingerprints(store, data_dir, *NETWORK_TABLES),
    }
    if not _matches_saved_state(store / RANKING_BASIS, input_state):
        book = OrderBook.of_raw(
            corrections.get_active_lines(orders.read()),
            open_network(store.spark, data_dir),
        )
        with store.publish(
            RULE_RANKING, RULE_RECOMMENDATIONS, RANKING_BASIS
        ) as staging:
            ranking_df = staging.write(
                RULE_RANKING, _rank_by_planning_rule(book.keeping_copies())
            )
            staging.write(
                RULE_RECOMMENDATIONS,
                recommend.write_reports(ranking_df.repartition("product_name")),
            )
            (staging / RANKING_BASIS).write_json(input_state)
    return store.read(RULE_RANKING)


def _rank_by_planning_rule(book: OrderBook) -> DataFrame:
    return recommend.rank_factories(
        Scenarios.of(book).what_if(PlanningRule()), line_count=F.sum("region_lines")
    )


def _get_fingerprints(store: Warehouse, data_dir: str, *tables: str) -> list[str]:
    return [find_table(store.spark, data_dir, name).fingerprint() for name in tables]


def _matches_saved_state(state_file: Location, input_state: list | dict) -> bool:
    return state_file.exists() and state_file.read_json() == input_state
