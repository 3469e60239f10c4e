"""Tests for report behaviour not covered by the reference SQL comparisons."""

from decimal import Decimal

from pyspark.sql import functions as F

from plantshift.operators.statistics import compute_correlations, histogram
from plantshift.plans import reports, reports_sql
from plantshift.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
)
from tests.tables import make_order_line, write_tables


def test_published_tables_match_individual_reports_and_overwrite_previous_run(
    spark, empty, awkward, warehouse
):
    store = Warehouse.open(spark, warehouse)
    for input_dir in (empty, awkward):
        row_counts = dict(
            reports.publish_exploration_tables(spark, input_dir, warehouse).collect()
        )
        queries = {
            name: getattr(reports_sql, name.upper())
            for name in reports.EXPLORATION_TABLES
        }
        assert row_counts == {
            name: len(fetch_sql_rows(input_dir, sql)) for name, sql in queries.items()
        }
    for name, sql in queries.items():
        assert_matches_sql(store.read(f"reports/{name}"), awkward, sql)


def test_approx_order_volume_is_within_five_percent_at_every_level(spark, data_dir):
    def get_volume_by_group(rows):
        return {
            (row["level"], row["factory"], row["region"], row["line_count"]): row[
                "order_volume"
            ]
            for row in rows
        }

    exact = get_volume_by_group(
        fetch_sql_rows(data_dir, reports_sql.EXACT_ORDER_VOLUME)
    )
    estimated = get_volume_by_group(
        collect_dicts(reports.approx_order_volume(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - order_count) <= max(2, 0.05 * order_count)
        for group, order_count in exact.items()
    )


def test_top_and_bottom_lists_overlap_for_few_products_and_break_ties_by_name(
    spark, tmp_path
):
    lines = [
        make_order_line(line_id, product_name=name, gross_profit=Decimal(1))
        for line_id, name in enumerate("gfedcba")
    ]
    ranking_df = reports.top_bottom_products(
        spark, write_tables(tmp_path, order_lines=lines)
    )
    names = [
        row.product_name
        for row in ranking_df.orderBy(F.desc("category"), "place").collect()
    ]
    assert names == [*"abcde", *"cdefg"]


def test_histogram_counts_match_reported_bin_edges(spark):
    values = [i * 0.1 - 0.7 for i in range(91)]
    df = spark.range(91).select((F.col("id") * 0.1 - 0.7).alias("value"))
    bins = histogram(df, "value", [30]).orderBy("bin").collect()
    assert [row.hi for row in bins[:-1]] == [row.lo for row in bins[1:]]
    assert (bins[0].lo, bins[-1].hi) == (values[0], values[-1])
    for row in bins:
        assert row.line_count == sum(row.lo <= value < row.hi for value in values) + (
            row.bin == 30
        )


def test_constant_column_has_single_bin_and_null_correlation(spark):
    df = spark.range(1000, numPartitions=7).withColumn("same", F.lit(0.1))
    assert_same_rows(histogram(df, "same", [20]), [(20, 1, 0.1, 0.1, 1000)])
    expected = [
        ("id", "id", 1000, 1.0),
        ("id", "same", 1000, None),
        ("same", "id", 1000, None),
        ("same", "same", 1000, None),
    ]
    assert_same_rows(compute_correlations(df, ["id", "same"]), expected)
