from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from plantshift.operators import prepare
from plantshift.plans import preparation, preparation_sql, reports
from plantshift.plans.inputs import CLEAN_ORDERS, open_network
from plantshift.sources.tables import read_table
from plantshift.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.tables import make_order_line, write_tables

SIMULATED_COLUMNS = ("base_days", "lead_time_days", "ship_date")


@pytest.fixture(scope="module")
def prepared(spark, awkward, tmp_path_factory) -> Warehouse:
    store = Warehouse.open(spark, str(tmp_path_factory.mktemp("prepared")))
    preparation.clean_orders(spark, awkward, store.path)
    return store


def test_clean_orders_overwrites_clean_and_quarantine_tables(
    spark, sample, awkward, warehouse
):
    for input_dir in (sample, awkward):
        clean_df = preparation.clean_orders(spark, input_dir, warehouse)
        assert_matches_sql(
            clean_df.drop(*SIMULATED_COLUMNS),
            input_dir,
            preparation_sql.CLEAN_ORDERS_DETERMINISTIC_COLUMNS,
        )
        rejected_df = Warehouse.open(spark, warehouse).read(preparation.REJECTED_ORDERS)
        assert_matches_sql(rejected_df, input_dir, preparation_sql.REJECTED_LINES)


def test_lead_times_and_ship_dates_follow_simulation_formula(prepared):
    base_day_ranges = {
        "Same Day": (0, 1),
        "First Class": (1, 3),
        "Second Class": (3, 5),
    }
    noise = []
    for row in prepared.read(CLEAN_ORDERS).collect():
        low, high = base_day_ranges.get(row.ship_mode, (5, 9))
        assert low <= row.base_days < high
        assert row.lead_time_days >= 0
        assert row.ship_date == (
            row.order_date and row.order_date + timedelta(row.lead_time_days)
        )
        noise.append(row.lead_time_days - row.base_days - row.distance / 500)
    assert -1.5 <= min(noise) < -1 and 2 < max(noise) <= 2.5
    assert sum(noise) / len(noise) == pytest.approx(0.5, abs=0.15)


def test_simulated_values_depend_on_seed_but_not_row_order_or_optional_columns(
    spark, awkward, prepared
):
    lines_df = (
        read_table(spark, awkward, "order_lines")
        .drop("ship_date", "note", "customer_id")
        .repartition(5, "region")
    )
    network = open_network(spark, awkward)
    stored_rows = collect_tuples(
        prepared.read(CLEAN_ORDERS).select("line_id", "factory", *SIMULATED_COLUMNS)
    )
    assert_same_rows(
        prepare.build_clean_lines(lines_df, network).select(
            "line_id", "factory", *SIMULATED_COLUMNS
        ),
        stored_rows,
    )
    reseeded_df = prepare.build_clean_lines(lines_df, network, seed=1).select(
        "line_id", "factory", *SIMULATED_COLUMNS
    )
    assert set(collect_tuples(reseeded_df)).isdisjoint(stored_rows)


def test_clean_table_preserves_passthrough_columns(spark, awkward, prepared):
    passthrough_cols = ("line_id", "note", "entered_at", "customer_id")
    source_rows = set(
        collect_tuples(
            read_table(spark, awkward, "order_lines").select(*passthrough_cols)
        )
    )
    assert (
        set(collect_tuples(prepared.read(CLEAN_ORDERS).select(*passthrough_cols)))
        < source_rows
    )


def test_preview_returns_first_rows_of_clean_table(spark, awkward, prepared):
    preview_df = preparation.order_preview(spark, awkward)
    first_rows = (
        prepared.read(CLEAN_ORDERS)
        .orderBy("line_id", "factory")
        .select(*preview_df.columns[1:])
        .take(15)
    )
    assert_same_rows(
        preview_df, [(row_number, *row) for row_number, row in enumerate(first_rows, 1)]
    )


def test_insights_report_on_warehouse_matches_clean_table(spark, prepared):
    clean_pdf = prepared.read(CLEAN_ORDERS).toPandas()
    report = {
        (row["section"], row["name"]): row["value"]
        for row in collect_dicts(reports.insights_report(spark, prepared.path))
    }
    for factory, avg_days in clean_pdf.groupby("factory").lead_time_days.mean().items():
        assert report["factory_lead_time", factory] == pytest.approx(avg_days)
    for mode, line_count in clean_pdf.groupby("ship_mode").line_id.nunique().items():
        assert report["ship_mode_lines", mode] == line_count


def test_modelled_lead_times_match_clean_table_averages(spark, awkward, prepared):
    grouped = (
        prepared.read(CLEAN_ORDERS)
        .dropna(subset="ship_mode")
        .groupBy("factory", "ship_mode")
    )
    assert_same_rows(
        preparation.modelled_lead_times(spark, awkward),
        grouped.agg(F.count("*"), F.avg("lead_time_days")),
    )


def test_product_sample_depends_only_on_seed_and_distinct_products(spark, sample):
    sampled_rows = preparation.sample_products(spark, sample).collect()
    assert [row.draw for row in sampled_rows] == [1, 2, 3]
    assert len({row.product_name for row in sampled_rows} - {None}) == 3
    distinct_products_df = (
        read_table(spark, sample, "order_lines").select("product_name").distinct()
    )
    assert (
        prepare.sample_distinct_products(distinct_products_df, 3).collect()
        == sampled_rows
    )
    assert preparation.sample_products(spark, sample, seed=1).collect() != sampled_rows
    assert (
        prepare.sample_distinct_products(
            distinct_products_df.dropna().limit(2), 3
        ).count()
        == 2
    )


def test_preview_cleans_only_lowest_ids_even_when_many_are_rejected(spark, tmp_path):
    lines = [
        make_order_line(line_id, product_name="Unmapped" if line_id < 200 else "Bar")
        for line_id in range(5000)
    ]
    input_dir = write_tables(tmp_path, order_lines=lines[::-1] + lines[200:202])
    assert_same_rows(
        preparation.order_preview(spark, input_dir, count=3).select("line_id"),
        [(200,), (201,), (202,)],
    )
    clean_df = prepare.get_earliest_clean_lines(
        read_table(spark, input_dir, "order_lines"), open_network(spark, input_dir), 1
    )
    assert clean_df.count() < 1000
