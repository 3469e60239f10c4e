"""Distributions and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.numbers import sum_or_zero, has_multiple_values
from plantshift.operators.orders import OrderBook
from plantshift.sources.scratch import checkpoint
from plantshift.sources.tables import create_small_table

ROUTE_QUANTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}

# A HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def summarize_lead_times(book: OrderBook) -> DataFrame:
    """Return one row with total and timed line counts and the lead time mean, sample standard deviation and range."""
    days = F.col("lead_time_days")
    line_count = F.col("line_count")
    timed_lines = sum_or_zero(F.when(days.isNotNull(), line_count))
    # Integer sums are exact, so this variance formula does not suffer from catastrophic cancellation.
    sum_days, sum_squares = (
        F.sum(line_count.cast("decimal(38,0)") * term)
        for term in (days, days.cast("bigint") * days)
    )
    variance = F.try_divide(
        (timed_lines * sum_squares - sum_days * sum_days).cast("double"),
        timed_lines * (timed_lines - 1.0),
    )
    return book.totals(["lead_time_days"], "line_count").agg(
        sum_or_zero(line_count).alias("line_count"),
        timed_lines.alias("timed_lines"),
        F.try_divide(sum_days.cast("double"), timed_lines).alias("mean_days"),
        F.sqrt(variance).alias("std_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def lead_time_histogram(
    book: OrderBook, bin_counts: Sequence[int] = (20, 25)
) -> DataFrame:
    """Return the ``histogram`` of non-null lead times, built from the line count per lead time."""
    frequencies_df = book.having("lead_time_days").totals(
        ["lead_time_days"], "line_count"
    )
    return histogram(
        checkpoint(frequencies_df),
        "lead_time_days",
        bin_counts,
        weight=F.col("line_count"),
    )


def histogram(
    df: DataFrame, column: str, bin_counts: Sequence[int], weight: Column | None = None
) -> DataFrame:
    """Compute an equal-width histogram of a column for each bin count, as ``bins, bin, lo, hi, line_count``.

    Bins cover ``[lo, hi)``, except that the last includes ``hi``. Empty bins are included. A constant column has
    one bin, and an empty or all-null column has none. ``df`` is read twice, so pass a materialized DataFrame.
    """
    value = F.col(column).cast("double")
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return create_small_table(
            df.sparkSession,
            [],
            "bins int, bin int, lo double, hi double, line_count bigint",
        )
    value_range = max_value - min_value
    num_bins = F.col("bins")
    last_bin = num_bins if value_range else F.lit(1)

    def upper_edge(bin_number: Column) -> Column:
        return F.when(bin_number >= last_bin, max_value).otherwise(
            min_value + bin_number * value_range / num_bins
        )

    # Floating-point division can be off by one bin for a value on an edge, so correct against the reported edges.
    estimated_bin = F.floor((value - min_value) / (value_range or 1.0) * num_bins) + 1
    corrected_bin = (
        estimated_bin
        + (value >= upper_edge(estimated_bin)).cast("int")
        - (value < upper_edge(estimated_bin - 1)).cast("int")
    )
    exploded_bin_counts = F.explode(F.lit(sorted(set(bin_counts)))).alias("bins")
    binned_df = df.where(value.isNotNull()).select("*", exploded_bin_counts)
    binned_df = binned_df.select(
        "bins",
        F.least(corrected_bin, last_bin).cast("int"),
        F.lit(1) if weight is None else weight,
    )
    all_bins_df = df.sparkSession.range(1, numPartitions=1).select(exploded_bin_counts)
    all_bins_df = all_bins_df.select(
        "bins",
        F.explode(F.sequence(F.lit(1), last_bin)).alias("bin"),
        F.lit(0).alias("weight"),
    )
    counts_df = (
        all_bins_df.union(binned_df)
        .groupBy("bins", "bin")
        .agg(F.sum("weight").alias("line_count"))
    )
    return counts_df.select(
        "bins",
        "bin",
        upper_edge(F.col("bin") - 1).alias("lo"),
        upper_edge(F.col("bin")).alias("hi"),
        "line_count",
    )


def order_correlations(book: OrderBook) -> DataFrame:
    """Correlate distance, lead time and order amounts. Unmapped lines are included with a null distance."""
    amount_cols = ["sales", "cost", "gross_profit", "units"]
    lines_df = book.factory_lines(
        "region", "lead_time_days", *amount_cols, keep_unmapped=True
    )
    lines_df = book.network.attach_distance(lines_df).withColumnRenamed(
        "lead_time_days", book.lead_time_source
    )
    return compute_correlations(
        lines_df, ["distance", book.lead_time_source, *amount_cols]
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in one pass, using rows where both are non-null.

    ``corr`` is null where either column is constant over those rows.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    pair_structs = [
        F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.col(columns[a]).alias("x"),
            F.col(columns[b]).alias("y"),
        )
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    # Add an all-null row so every pair has a group, even if the input is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(None).cast("double") for _ in columns)
    )
    pairs_df = numeric_df.union(null_row_df).select(F.inline(F.array(*pair_structs)))
    both_non_null = F.isnotnull("x") & F.isnotnull("y")
    x = F.when(both_non_null, F.col("x"))
    y = F.when(both_non_null, F.col("y"))
    upper_triangle_df = pairs_df.groupBy("a", "b").agg(
        F.count(x).alias("pair_count"), pearson(x, y).alias("corr")
    )

    a = F.col("a")
    b = F.col("b")
    column_names = F.lit(list(columns))
    matrix_df = upper_triangle_df.withColumn(
        "pair", F.explode(F.array_distinct(F.array(F.array(a, b), F.array(b, a))))
    )
    return matrix_df.select(
        column_names[F.col("pair")[0]].alias("col_a"),
        column_names[F.col("pair")[1]].alias("col_b"),
        "pair_count",
        F.when(a == b, F.signum("corr")).otherwise(F.col("corr")).alias("corr"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Return a correlation aggregate, null if either column is constant. Both must be null in the same rows."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
    )


def estimate_order_volume(book: OrderBook) -> DataFrame:
    """Count lines and approximate distinct orders per factory and region, per factory, per region and in total.

    One HyperLogLog sketch is built per factory and region; subtotals merge the sketches without rescanning the lines.
    """
    hashed_book = book.having("order_id", "region").with_columns(
        order_hash=F.xxhash64("order_id")
    )
    sketches_df = (
        hashed_book.factory_lines("region", "order_hash")
        .groupBy("factory", "region")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_hash", SKETCH_PRECISION).alias("orders"),
        )
    )
    cube_df = sketches_df.cube("factory", "region").agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_volume"),
    )
    level = F.concat_ws(
        "_", *(F.when(F.isnotnull(key), key) for key in ("factory", "region"))
    )
    return cube_df.select(
        F.when(level == "", "total").otherwise(level).alias("level"), "*"
    )


def compute_route_percentiles(book: OrderBook) -> DataFrame:
    """Compute the median and tail lead time percentiles for each route.

    Lead times are whole days, so a frequency table is both exact and smaller than a quantile sketch.
    """
    group_keys = ["region", "ship_mode", "lead_time_days"]
    route_window = Window.partitionBy("factory", "region", "ship_mode")
    frequencies_df = book.having(*group_keys).factory_totals(group_keys, "line_count")
    frequencies_df = frequencies_df.withColumns(
        {
            "timed_lines": F.sum("line_count").over(route_window),
            "lines_so_far": F.sum("line_count").over(
                route_window.orderBy("lead_time_days")
            ),
        }
    )

    def lead_time_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("lines_so_far") * 100 >= F.col("timed_lines") * percent,
                F.col("lead_time_days"),
            )
        )

    return frequencies_df.groupBy("factory", "region", "ship_mode", "timed_lines").agg(
        *(
            lead_time_percentile(percent).alias(name)
            for name, percent in ROUTE_QUANTILES.items()
        )
    )


def find_frequent_products(
    book: OrderBook, support_denominator: int = 200
) -> DataFrame:
    """Return the products that account for at least ``1 / support_denominator`` of a region's order lines.

    At most ``support_denominator`` products can qualify, so each task emits only that many per region. Counts are exact.
    """
    group_keys = ["region", "product_name"]
    counts_df = book.having(*group_keys).totals(group_keys, "line_count")
    region_totals_df = counts_df.groupBy("region").agg(
        F.sum("line_count").alias("region_lines")
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("line_count"), "product_name")
    )
    top_products_df = counts_df.withColumn("place", rank).where(
        F.col("place") <= support_denominator
    )
    return (
        top_products_df.join(region_totals_df, "region")
        .where(F.col("line_count") * support_denominator >= F.col("region_lines"))
        .select(*group_keys, "region_lines", F.col("line_count").alias("line_estimate"))
    )
