"""Streaming order queries. Each takes any streaming DataFrame and writes its output and checkpoint to a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.functions.numbers import sum_or_zero
from plantshift.operators import corrections, lanes, prepare
from plantshift.operators.demand import DEMAND_KEY, get_demand_lines
from plantshift.operators.encoders import is_fully_encoded
from plantshift.operators.features import (
    CATEGORIES,
    LABEL,
    LINE_FEATURES,
    ROW_KEY,
    build_feature_rows,
)
from plantshift.operators.models import LeadTimeModel
from plantshift.operators.network import Network
from plantshift.operators.orders import OrderBook, aggregate_measures
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse
from plantshift.streaming.copies import deduplicate_stream
from plantshift.streaming.sinks import (
    StreamSettings,
    start_append_sink,
    start_aggregate_sink,
)

CLEAN_ORDERS = "live/clean_orders"
REJECTED_ORDERS = "live/rejected_orders"
PREDICTIONS = "live/predictions"
UNSCORED_LINES = "live/unscored_lines"
MONTHLY_DEMAND = "live/monthly_demand"
ROUTE_METRICS = "live/route_metrics"
FACTORY_LOAD = "live/factory_load"
CORRECTED_LINES = "live/corrected_lines"

LOAD_WINDOW_DAYS = 7


def start_clean_orders_stream(
    order_lines_df: DataFrame,
    network: Network,
    store: Warehouse,
    settings: StreamSettings = StreamSettings(),
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Append each line to ``CLEAN_ORDERS`` or ``REJECTED_ORDERS``, producing the same values as the batch job."""
    outputs = {
        store
        / CLEAN_ORDERS: lambda batch_df: prepare.build_clean_lines(
            batch_df, network, seed, drop_copies=False
        ),
        store
        / REJECTED_ORDERS: lambda batch_df: prepare.get_rejected_lines(
            batch_df, network
        ),
    }
    lines_df = deduplicate_stream(order_lines_df, ["line_id"])
    return start_append_sink(
        lines_df, store / CLEAN_ORDERS / "_progress", outputs, settings
    )


def start_predictions_stream(
    order_lines_df: DataFrame,
    network: Network,
    model: LeadTimeModel,
    store: Warehouse,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Score valid lines and append them to ``PREDICTIONS``. Lines with unseen categories go to ``UNSCORED_LINES``."""

    def encode(batch_df: DataFrame) -> DataFrame:
        return model.encode(
            build_feature_rows(OrderBook(batch_df, network, drop_copies=False))
        )

    def score(batch_df: DataFrame) -> DataFrame:
        predictions_df = model.predict(encode(batch_df).where(is_fully_encoded()))
        return predictions_df.select(
            *ROW_KEY, F.col("prediction").alias("predicted_lead_time")
        )

    outputs = {
        store / PREDICTIONS: score,
        store
        / UNSCORED_LINES: lambda df: encode(df)
        .where(~is_fully_encoded())
        .select("line_id", *CATEGORIES),
    }
    lines_df = _deduplicate_lines(order_lines_df, network, *LINE_FEATURES, LABEL)
    return start_append_sink(
        lines_df, store / PREDICTIONS / "_progress", outputs, settings
    )


def start_monthly_demand_stream(
    order_lines_df: DataFrame,
    store: Warehouse,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain the distinct order count and total units per month and region in ``MONTHLY_DEMAND``.

    Distinct counts are not additive across batches, but first occurrences are. Each line is therefore exploded into
    a line event with its units and an order event with a count of one. Events are deduplicated, then summed.
    """
    lines_df = get_demand_lines(OrderBook.of_raw(order_lines_df, Network({}))).rows
    is_line_event = F.col("about") == "line"
    events_df = lines_df.withColumn(
        "about", F.explode(F.lit(["line", "order"]))
    ).select(
        *DEMAND_KEY,
        F.when(is_line_event, F.col("line_id")).alias("line_id"),
        F.when(~is_line_event, F.col("order_id")).alias("order_id"),
        (~is_line_event & F.isnotnull("order_id")).cast("int").alias("order_volume"),
        F.when(is_line_event, F.col("units")).alias("units"),
    )

    def sum_demand(df: DataFrame) -> DataFrame:
        return df.groupBy(*DEMAND_KEY).agg(
            *(sum_or_zero(name).alias(name) for name in ("order_volume", "units"))
        )

    deduped_df = deduplicate_stream(events_df, [*DEMAND_KEY, "line_id", "order_id"])
    return start_aggregate_sink(
        deduped_df,
        VersionedTable(store / MONTHLY_DEMAND),
        sum_demand,
        sum_demand,
        settings,
    )


def start_route_metrics_stream(
    order_lines_df: DataFrame,
    network: Network,
    store: Warehouse,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain each route's mean and maximum lead time, distance and volume in ``ROUTE_METRICS``."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return lanes.describe_routes(
            lanes.route_totals(OrderBook(batch_df, network, drop_copies=False)), network
        )

    def merge_totals(routes_df: DataFrame) -> DataFrame:
        return lanes.describe_routes(
            aggregate_measures(routes_df, lanes.ROUTE_KEY, lanes.ROUTE_MEASURES),
            network,
        )

    lines_df = _deduplicate_lines(
        order_lines_df,
        network,
        "product_name",
        "region",
        "ship_mode",
        *lanes.ROUTE_MEASURES,
    )
    return start_aggregate_sink(
        lines_df,
        VersionedTable(store / ROUTE_METRICS),
        aggregate_batch,
        merge_totals,
        settings,
    )


def start_factory_load_stream(
    order_lines_df: DataFrame,
    network: Network,
    store: Warehouse,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Maintain line counts and units per factory in ``FACTORY_LOAD``, over seven-day windows from each midnight UTC."""
    measures = ("line_count", "units")

    def merge_totals(loads_df: DataFrame) -> DataFrame:
        return aggregate_measures(loads_df, ["factory", "window_start"], measures)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by day so that daily totals, not individual lines, are exploded into overlapping windows.
        daily_df = OrderBook(batch_df, network, drop_copies=False).factory_totals(
            ["day"], *measures
        )
        exploded_df = daily_df.withColumn(
            "days_back", F.explode(F.lit(list(range(LOAD_WINDOW_DAYS))))
        )
        return merge_totals(
            exploded_df.withColumn("window_start", F.date_sub("day", "days_back"))
        )

    dated_df = order_lines_df.withColumn("day", F.col("entered_at").cast("date"))
    lines_df = _deduplicate_lines(dated_df, network, "product_name", "day", *measures)
    return start_aggregate_sink(
        lines_df,
        VersionedTable(store / FACTORY_LOAD),
        aggregate_batch,
        merge_totals,
        settings,
    )


def start_corrected_lines_stream(
    changes_df: DataFrame, store: Warehouse, settings: StreamSettings = StreamSettings()
) -> StreamingQuery:
    """Upsert the latest version and change count of each corrected line into ``CORRECTED_LINES``."""

    def get_latest_changes(df: DataFrame) -> DataFrame:
        return corrections.get_latest_versions(
            df, F.sum("change_count").alias("change_count")
        )

    deduped_df = deduplicate_stream(changes_df, ["change_id"]).withColumn(
        "change_count", F.lit(1)
    )
    table = VersionedTable(
        store / CORRECTED_LINES, corrections.LINE_RANGE_PARTITION_EXPR
    )
    return start_aggregate_sink(
        deduped_df, table, get_latest_changes, get_latest_changes, settings
    )


def _deduplicate_lines(
    order_lines_df: DataFrame, network: Network, *columns: str
) -> DataFrame:
    """Select ``line_id`` and the given order book columns, keeping the first occurrence of each line."""
    return deduplicate_stream(
        OrderBook.of_raw(order_lines_df, network).rows.select("line_id", *columns),
        ["line_id"],
    )
