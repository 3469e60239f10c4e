"""Build the clean table from raw order lines, with the related data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.functions.dates import is_bad_date, parse_day_first
from plantshift.functions.draws import DEFAULT_SEED, keyed_hash, keyed_uniform
from plantshift.functions.lead_time import handling_days, modelled_lead_days
from plantshift.operators.joins import join_lookup, join_dimension
from plantshift.operators.network import Network
from plantshift.operators.orders import OrderBook
from plantshift.operators.ranking import get_top_n_rows
from plantshift.operators.sizing import repartition_by_size
from plantshift.sources.scratch import checkpoint

MAIN_DIVISIONS = ("Chocolate", "Sugar", "Other")

_WINDOW_GROWTH_FACTOR = 32
_LOOKUP_COLUMNS = (
    "factory",
    "is_current",
    "latitude",
    "longitude",
    "region_lat",
    "region_lon",
    "distance",
)


def count_copies(order_lines: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    columns = order_lines.columns
    return (
        repartition_by_size(order_lines, *columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )


def add_lead_time(lines_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add or overwrite ``base_days``, the modelled ``lead_time_days`` and the derived ``ship_date``."""
    base_days = handling_days(
        F.col("ship_mode"), keyed_uniform(seed, "base", "line_id")
    )
    lead_days = modelled_lead_days(
        F.col("base_days"), F.col("distance"), keyed_uniform(seed, "noise", "line_id")
    )
    return (
        lines_df.drop("ship_date")
        .withColumn("base_days", base_days)
        .withColumn("lead_time_days", lead_days)
        .withColumn("ship_date", F.date_add("order_date", "lead_time_days"))
    )


def build_clean_lines(
    order_lines: DataFrame,
    network: Network,
    seed: int = DEFAULT_SEED,
    drop_copies: bool = True,
) -> DataFrame:
    """Return one row per valid line and factory with coordinates, adding distance, modelled lead time and ship date.

    Exactly one row per line is flagged ``is_current``, so lines can also be counted without a shuffle. A line
    without a date is valid and gets a null ship date. Unrelated columns pass through unchanged.
    """
    lines_df = order_lines.drop("ship_date", *_LOOKUP_COLUMNS)
    raw_date = F.col("order_date")
    parsed_df = lines_df.where(~is_bad_date(raw_date)).withColumn(
        "order_date", parse_day_first(raw_date)
    )
    assigned_df = join_lookup(
        parsed_df,
        network.assignments,
        ["product_name"],
        ["line_id"],
        "inner",
        order_lines,
        drop_copies,
    )
    return add_lead_time(
        network.locate(assigned_df).select(*lines_df.columns, *_LOOKUP_COLUMNS), seed
    )


def get_earliest_clean_lines(
    order_lines: DataFrame, network: Network, min_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return at least ``min_rows`` rows of ``build_clean_lines`` up to a ``line_id`` cutoff, or all if there are fewer.

    Only the lowest range of ids is cleaned, and it is widened until it has enough rows. The scan skips the other lines.
    """
    min_id, max_id = order_lines.agg(F.min("line_id"), F.max("line_id")).first()
    window_size = max(min_rows, 1) * _WINDOW_GROWTH_FACTOR
    while min_id is not None and min_id + window_size < max_id:
        clean_df = checkpoint(
            build_clean_lines(
                order_lines.where(F.col("line_id") <= min_id + window_size),
                network,
                seed,
            )
        )
        if clean_df.count() >= min_rows:
            return clean_df
        window_size *= _WINDOW_GROWTH_FACTOR
    return build_clean_lines(order_lines, network, seed)


def get_rejected_lines(order_lines: DataFrame, network: Network) -> DataFrame:
    """Return the (line, factory) pairs that ``build_clean_lines`` rejects, each with the first matching ``reason``."""
    factory_lines_df = network.attach_factory(
        order_lines.select("line_id", "order_date", "product_name")
    )
    joined_df = join_dimension(
        factory_lines_df,
        network.factories.withColumn("listed", F.lit(True)),
        "factory",
        "left",
    )
    reason = (
        F.when(is_bad_date(F.col("order_date")), "bad_date")
        .when(F.isnull("factory"), "unmapped_product")
        .when(F.isnull("listed"), "unknown_factory")
        .when(F.isnull("latitude") | F.isnull("longitude"), "no_coordinates")
    )
    # Deduplicate last: few lines are rejected, so the shuffle stays small.
    checked_df = joined_df.select(
        "line_id", "factory", "order_date", "product_name", reason.alias("reason")
    )
    return checked_df.where(F.isnotnull("reason")).distinct()


def audit_mapping(book: OrderBook) -> DataFrame:
    """Report, for each ordered or mapped product, whether its factory mapping would drop or duplicate its lines."""
    line_counts_df = book.having("product_name").totals(["product_name"], "line_count")
    mapping_df = (
        book.network.tables["product_factories"]
        .select("product_name", "factory")
        .dropna(subset="product_name")
    )
    factory_counts_df = (
        book.network.attach_site(mapping_df.distinct())
        .groupBy("product_name")
        .agg(
            F.count("factory").alias("factory_count"),
            F.count_if(F.isnotnull("latitude") & F.isnotnull("longitude")).alias(
                "located_count"
            ),
        )
    )
    status = (
        F.when(F.col("factory_count") == 0, "unmapped")
        .when(F.col("located_count") < F.col("factory_count"), "unlocated")
        .when(F.col("factory_count") > 1, "several_factories")
        .when(F.col("line_count") == 0, "never_ordered")
        .otherwise("ok")
    )
    return (
        line_counts_df.join(factory_counts_df, "product_name", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def get_first_product_per_division(
    lines_df: DataFrame, divisions: Sequence[str] = MAIN_DIVISIONS
) -> DataFrame:
    """Return each division's lowest ``line_id`` and its product, ignoring lines with a null product."""
    return (
        lines_df.where(F.col("division").isin(*divisions) & F.isnotnull("product_name"))
        .groupBy("division", "product_name")
        .agg(F.min("line_id").alias("first_line"))
        .groupBy("division")
        .agg(
            F.min("first_line").alias("line_id"),
            F.min_by("product_name", "first_line").alias("product_name"),
        )
    )


def sample_distinct_products(
    lines_df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic, uniform sample of distinct products, regardless of how often each was ordered."""
    products_df = lines_df.select("product_name").dropna().distinct()
    return get_top_n_rows(
        products_df,
        [keyed_hash(seed, "sample", "product_name"), "product_name"],
        sample_size,
        "draw",
    )
