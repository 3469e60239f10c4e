"""Tests that large-table plans bound partition sizes, minimize shuffles and match small-table results."""

import re

import pytest

from plantshift.operators import corrections, prepare, sizing
from plantshift.plans import (
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    reports,
    scenarios,
    scenarios_sql,
)
from plantshift.plans.inputs import open_network
from plantshift.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def small_shares(as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "SHARE_BYTES", 2000)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_repartition_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash shuffle with an explicit partition count."""
    return re.findall(r"hashpartitioning\((\w+)#.*REPARTITION_BY_NUM", plan)


def test_product_totals_repartition_before_aggregating(spark, awkward, plan_of):
    regions_df = scenarios.product_regions(spark, awkward)
    assert get_repartition_keys(plan_of(regions_df)) == ["_word"]
    assert_matches_sql(regions_df, awkward, scenarios_sql.PRODUCT_REGIONS)


def test_join_partition_estimate_is_bounded_by_input_file_size(spark, awkward):
    lines_df = spark.read.parquet(f"{awkward}/order_lines.parquet")
    assert (
        1
        < sizing.estimate_partition_count(lines_df.join(lines_df, "line_id"))
        <= 2 * sizing.estimate_partition_count(lines_df)
    )


def test_duplicate_counting_uses_single_shuffle_with_bounded_partitions(
    spark, awkward, plan_of
):
    deduplicated_df = preparation.dedup_order_lines(spark, awkward)
    plan = plan_of(deduplicated_df)
    assert get_repartition_keys(plan) == ["line_id"] and plan.count("Exchange") == 1
    assert_matches_sql(deduplicated_df, awkward, preparation_sql.LINES_WITH_COPY_COUNTS)


def test_monthly_demand_is_stored_and_aggregated_in_bounded_partitions(
    spark, awkward, plan_of
):
    lines_df = spark.read.parquet(f"{awkward}/order_lines.parquet")
    assert get_repartition_keys(plan_of(corrections.to_initial_versions(lines_df))) == [
        "run"
    ]
    assert get_repartition_keys(plan_of(reports.monthly_demand(spark, awkward))) == [
        "year_month",
        "line_id",
    ]
    assert_matches_sql(
        maintenance.refresh_monthly_demand(spark, awkward),
        awkward,
        maintenance_sql.RESTATED_DEMAND,
    )


def test_files_and_corrections_rewrite_orders_once_without_rebalancing(
    spark, awkward, monkeypatch
):
    original_replace = VersionedTable.replace
    rebalance_flags = []

    def spy_replace(table, *args, **kwargs):
        rebalance_flags.append(kwargs.get("rebalance", True))
        original_replace(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", spy_replace)
    assert_matches_sql(
        maintenance.refresh_recommendations(spark, awkward),
        awkward,
        maintenance_sql.CHANGED_PICKS,
    )
    assert rebalance_flags == [False, False]


def test_cleaning_reuses_join_shuffle_for_deduplication(spark, awkward, plan_of):
    lines_df = spark.read.parquet(f"{awkward}/order_lines.parquet")
    network = open_network(spark, awkward)
    clean_df = prepare.build_clean_lines(lines_df.union(lines_df), network)
    plan = plan_of(clean_df)
    assert get_repartition_keys(plan) == ["product_name"] and not re.search(
        "hashpartitioning.*line_id", plan
    )
    assert_same_rows(
        clean_df,
        prepare.build_clean_lines(lines_df.distinct(), network, drop_copies=False),
    )


def test_demand_aggregation_reuses_deduplication_partitioning(spark, awkward, plan_of):
    profiles_df = scenarios.product_profiles(spark, awkward)
    assert get_repartition_keys(plan_of(profiles_df)) == ["product_name"]
    assert_matches_sql(profiles_df, awkward, scenarios_sql.PRODUCT_PROFILES)
