"""Estimate the promised lead time within which a whole order ships with a given probability.

A line's expected lead time is additive: a per-mile term plus ship mode, factory and region effects. An order ships
with its slowest line, and the more lines it has, the more likely one is late. The promise is therefore the maximum
expected lead time of its lines plus a margin: a quantile of the residuals of past orders with the same size class and
ship mode. That quantile also captures delays that affect all lines of an order together.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.operators.features import LABEL, filter_complete_lines
from plantshift.operators.joins import join_lookup
from plantshift.operators.orders import OrderBook
from plantshift.sources.files import Location

ROUTE_KEYS = ("ship_mode", "factory", "region")
# Regularization: each effect is shrunk as if it had this many extra lines with zero effect.
PRIOR_LINES = 2
BACKFITTING_ITERATIONS = 50
# Minimum expected number of late orders for a size class, or a (size class, ship mode) pair, to get its own margin.
MIN_LATE_ORDERS = 5


def aggregate_order_routes(book: OrderBook) -> DataFrame:
    """Aggregate complete lines by order and route, using current factories, with each order's latest ``entered_at``.

    Aggregation runs before the window, so even a very large order has only a few rows in its window partition.
    """
    complete_book = filter_complete_lines(book).having("order_id")
    lines_df = complete_book.lines(
        "line_id",
        "order_id",
        "product_name",
        "region",
        "ship_mode",
        LABEL,
        "entered_at",
    )
    factories_df = book.network.current_factories.toDF("product_name", "factory")
    joined_df = join_lookup(
        lines_df,
        factories_df,
        ["product_name"],
        ["line_id"],
        key_source=complete_book.rows,
    )
    order_routes_df = joined_df.groupBy("order_id", *ROUTE_KEYS).agg(
        F.count("*").alias("line_count"),
        F.count(LABEL).alias("timed_lines"),
        F.sum(LABEL).alias("total_days"),
        F.max(LABEL).alias("worst_days"),
        F.max(F.max("entered_at"))
        .over(Window.partitionBy("order_id"))
        .alias("entered_at"),
    )
    return book.network.locate(order_routes_df).select(
        *order_routes_df.columns, "distance"
    )


@dataclass(frozen=True)
class PromiseModel:
    """Lead time model with ``margins`` keyed by ``<size class>/<ship mode>``, size class, or ``""`` for all orders."""

    probability: float
    base_days: float
    days_per_mile: float
    effects: dict[str, dict[str, float]]
    margins: dict[str, float]

    @classmethod
    def fit(cls, history_df: DataFrame, probability: float) -> "PromiseModel":
        """Fit on the ``aggregate_order_routes`` output for past orders, ignoring lines without a lead time."""
        if not 0 < probability < 1:
            raise ValueError(f"probability must lie between 0 and 1, not {probability}")
        training_df = history_df.where(F.col("timed_lines") > 0).withColumn(
            "line_count", F.col("timed_lines")
        )
        model = cls(probability, *_fit_expected_days(training_df), {})
        # Rounding residuals to 0.01 days keeps their cardinality low enough for an exact percentile.
        orders_df = model._orders(training_df).withColumn(
            "needed", F.round(F.col("actual_days") - F.col("expected_days"), 2)
        )
        quantile = F.expr(
            f"percentile_disc({probability}) WITHIN GROUP (ORDER BY needed)"
        ).alias("margin")
        rollup_df = orders_df.rollup("size_class", "ship_mode").agg(
            quantile, F.count("*").alias("orders")
        )
        eligible_df = rollup_df.where(
            F.isnull("size_class")
            | (F.col("orders") * (1 - probability) >= MIN_LATE_ORDERS)
        )
        margins = eligible_df.select(
            F.concat_ws("/", "size_class", "ship_mode"), "margin"
        ).collect()
        return replace(model, margins=dict(sorted(margins)))

    def promise(self, order_routes_df: DataFrame) -> DataFrame:
        """Return ``order_id, line_count, actual_days, promised_days, kept`` for each order.

        An order's actual lead time does not affect its promise.
        """
        keys = (
            F.concat_ws("/", "size_class", "ship_mode"),
            F.col("size_class"),
            F.lit(""),
        )
        margin = F.coalesce(*(_lookup_value(self.margins, key) for key in keys))
        promised_days = (
            F.greatest(F.round(F.col("expected_days") + margin), F.lit(0))
            .cast("int")
            .alias("promised_days")
        )
        promises_df = self._orders(order_routes_df).select(
            "order_id", "line_count", "actual_days", promised_days
        )
        return promises_df.withColumn(
            "kept", F.col("actual_days") <= F.col("promised_days")
        )

    def save(self, location: Location) -> None:
        location.write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> "PromiseModel":
        return cls(**location.read_json())

    def _orders(self, order_routes_df: DataFrame) -> DataFrame:
        """Aggregate routes to one row per order, with its size class and maximum expected lead time.

        An unseen ship mode defaults to the slowest known one. An unseen factory or region has zero effect.
        """
        defaults = dict.fromkeys(ROUTE_KEYS, 0.0) | {
            "ship_mode": max(self.effects["ship_mode"].values())
        }
        effects = (
            F.coalesce(
                _lookup_value(self.effects[name], F.col(name)), F.lit(defaults[name])
            )
            for name in ROUTE_KEYS
        )
        expected_days = sum(
            effects, self.base_days + self.days_per_mile * F.col("distance")
        )
        orders_df = order_routes_df.groupBy("order_id").agg(
            F.sum("line_count").alias("line_count"),
            F.when(
                F.sum("timed_lines") == F.sum("line_count"), F.max("worst_days")
            ).alias("actual_days"),
            F.max(F.struct(expected_days.alias("expected_days"), "ship_mode")).alias(
                "slowest"
            ),
        )
        return orders_df.select(
            "*",
            "slowest.*",
            F.ceil(F.log2("line_count")).cast("string").alias("size_class"),
        )


def compute_promise_metrics(promises_df: DataFrame) -> DataFrame:
    """Return one summary row with the on-time rate and total days late and early for orders with a known lead time."""
    delay_days = F.col("actual_days") - F.col("promised_days").cast("long")
    return promises_df.agg(
        F.count("*").alias("orders"),
        F.count("kept").alias("known_orders"),
        F.avg(F.col("kept").cast("int")).alias("kept_share"),
        F.avg("promised_days").alias("avg_promised_days"),
        F.sum(F.when(delay_days > 0, delay_days).otherwise(0)).alias("days_late"),
        F.sum(F.when(delay_days < 0, -delay_days).otherwise(0)).alias("days_early"),
    )


def _fit_expected_days(
    training_df: DataFrame,
) -> tuple[float, float, dict[str, dict[str, float]]]:
    """Fit weighted least squares on route totals by backfitting, returning the intercept, slope and effects."""
    routes = sorted(
        training_df.groupBy(*ROUTE_KEYS, "distance")
        .agg(F.sum("timed_lines"), F.sum("total_days"))
        .collect()
    )
    if not routes:
        raise ValueError(
            "There are no past orders with lead times to learn promises from."
        )
    *categories, miles, weights, total_days = zip(*routes)
    encodings = [
        np.unique(np.array(values, object), return_inverse=True)
        for values in categories
    ]
    weights, mean_miles = np.array(weights), np.average(miles, weights=weights)
    centered_miles = np.array(miles) - mean_miles
    residuals = total_days / weights
    intercept = 0.0
    slope = 0.0
    effects = [np.zeros(len(levels)) for levels, _ in encodings]
    for _ in range(BACKFITTING_ITERATIONS):
        intercept_step = np.average(residuals, weights=weights)
        slope_step = (
            (weights * centered_miles) @ residuals / (weights @ centered_miles**2 + 1)
        )
        intercept = intercept + intercept_step
        slope = slope + slope_step
        residuals = residuals - intercept_step - slope_step * centered_miles
        for effect, (_, codes) in zip(effects, encodings):
            step = (np.bincount(codes, weights * residuals) - PRIOR_LINES * effect) / (
                np.bincount(codes, weights) + PRIOR_LINES
            )
            effect += step
            residuals -= step[codes]
    effects_by_key = {
        name: dict(zip(levels, effect.tolist()))
        for name, (levels, _), effect in zip(ROUTE_KEYS, encodings, effects)
    }
    return float(intercept - slope * mean_miles), float(slope), effects_by_key


def _lookup_value(mapping: dict[str, float], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
