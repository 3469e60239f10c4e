"""Tests for the physical query plans, which determine how the jobs scale to large tables."""

import re

import pytest

from plantshift.operators.models import PlanningRule
from plantshift.operators.recommend import rank_factories, write_reports
from plantshift.operators.scenarios import Scenarios
from plantshift.plans import features, reports
from plantshift.plans.inputs import open_orders


@pytest.fixture
def plan_of(capsys, as_if_large):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)", plan)
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(reports.sales_by_region(spark, sample))
    assert (
        "ReadSchema: struct<line_id:bigint,region:string,sales:decimal(18,4)>" in plan
    )
    assert "PushedFilters: [IsNotNull(region)]" in plan


def test_order_lines_are_never_partitioned_by_product_alone(spark, sample, plan_of):
    shuffle_keys = get_shuffle_keys(plan_of(features.lead_time_features(spark, sample)))
    assert ["product_name", "_share"] in shuffle_keys
    assert ["product_name"] not in shuffle_keys


def test_scenario_scoring_ranking_and_reporting_use_single_shuffle(
    spark, sample, plan_of
):
    base_scenarios = Scenarios.of(open_orders(spark, sample))
    scenarios = Scenarios(
        base_scenarios.demand,
        base_scenarios.network.sites,
        base_scenarios.network,
        base_scenarios.tasks,
    )
    plan = plan_of(write_reports(rank_factories(scenarios.what_if(PlanningRule()))))
    assert get_shuffle_keys(plan) == [["product_name"]]
    assert not re.search("Cartesian|NestedLoop|Python", plan)
