"""Build ranked factory recommendations, with explanations, from what-if rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.functions.numbers import one_decimal
from plantshift.functions.text import format_template
from plantshift.operators.features import filter_complete_lines
from plantshift.operators.joins import join_lookup
from plantshift.operators.models import Predictor
from plantshift.operators.orders import OrderBook
from plantshift.operators.prepare import (
    MAIN_DIVISIONS,
    sample_distinct_products,
    get_first_product_per_division,
)
from plantshift.operators.scenarios import HIGH_RISK, Scenarios, candidate_rank
from plantshift.sources.scratch import checkpoint, stage

# Weights of the speed score and the risk score for each priority. Unknown priorities default to balanced.
PRIORITY_WEIGHTS = {"speed": (0.9, 0.1), "balanced": (0.5, 0.5), "profit": (0.1, 0.9)}
BALANCED = "balanced"

# Points per percent of lead time saved: a 20% reduction scores 100, equal to the penalty for high risk in every region.
POINTS_PER_PERCENT = 5

RANKING_COLUMNS = (
    "factory",
    "is_current",
    "total_regions",
    "risk_count",
    "avg_lead_time",
    "avg_pct_change",
    "std_pct_change",
    "confidence",
    "speed_score",
    "risk_score",
    "composite_score",
    "factory_rank",
)
PICK_COLUMNS = (
    "current_factory",
    "recommended_factory",
    "is_current_best",
    "composite_score",
    "confidence",
)


def applied_priority(priority: Column) -> Column:
    """Return the priority if it exactly matches a known one, otherwise default to balanced."""
    return F.when(priority.isin(*PRIORITY_WEIGHTS), priority).otherwise(BALANCED)


def rank_factories(
    what_if: DataFrame, priorities: Sequence[str] = (BALANCED,), **extra_aggs: Column
) -> DataFrame:
    """Score and rank every candidate factory of every product, once per ``priority``.

    ``extra_aggs`` specifies additional named aggregates over each candidate's what-if rows to include in the output.
    """
    exploded_priority = F.explode(
        F.array_distinct(F.transform(F.lit(list(priorities)), applied_priority))
    )
    candidates_df = _aggregate_candidates(
        what_if, ["product_name"], **extra_aggs
    ).withColumn("priority", exploded_priority)
    return _rank_candidates(candidates_df, ["product_name"])


def _aggregate_candidates(
    what_if: DataFrame, group_keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate what-if rows by ``group_keys`` and factory. Regions are weighted equally, regardless of volume."""
    return what_if.groupBy(*group_keys, "current_factory", "factory", "is_current").agg(
        F.count("*").alias("total_regions"),
        F.count_if(F.col("risk_flag") == HIGH_RISK).alias("risk_count"),
        F.avg("predicted_lead_time").alias("avg_lead_time"),
        F.avg("pct_change").alias("avg_pct_change"),
        F.zeroifnull(F.stddev_samp("pct_change")).alias("std_pct_change"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def _rank_candidates(candidates_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    weights = F.create_map(
        *(
            F.lit(item)
            for name, pair in PRIORITY_WEIGHTS.items()
            for item in (name, list(pair))
        )
    )
    speed_weight, risk_weight = (weights[F.col("priority")][index] for index in (0, 1))
    # Subtract from 0 instead of negating to avoid negative zero in the current factory's scores.
    speed_score = 0.0 - POINTS_PER_PERCENT * F.col("avg_pct_change")
    risk_score = 0.0 - 100 * F.col("risk_count") / F.col("total_regions")
    scored_df = candidates_df.withColumns(
        {
            # Confidence measures how consistent the lead time change is across regions. It does not affect the rank.
            "confidence": F.rint(
                F.greatest(100 - F.col("std_pct_change"), F.lit(0.0)) * 10
            )
            / 10,
            "speed_score": speed_score,
            "risk_score": risk_score,
            "composite_score": speed_weight * speed_score + risk_weight * risk_score,
        }
    )
    return scored_df.withColumn(
        "factory_rank",
        candidate_rank(-F.col("composite_score"), *group_keys, "priority"),
    )


def get_top_picks(ranking: DataFrame) -> DataFrame:
    """Return the rank 1 rows. The current factory scores 0 and wins ties, so only a positive score outranks it."""
    top_ranked_df = ranking.where(F.col("factory_rank") == 1)
    return top_ranked_df.withColumnsRenamed(
        {"factory": "recommended_factory", "is_current": "is_current_best"}
    )


def compare_picks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each product's line count, top pick and score across two rankings, with a change ``status``.

    Both rankings must include a ``line_count`` column.
    """
    pick_dfs = [
        get_top_picks(ranking)
        .select("product_name", "line_count", "recommended_factory", "composite_score")
        .toDF("product_name", f"lines_{suffix}", f"factory_{suffix}", f"score_{suffix}")
        for suffix, ranking in (("before", before), ("after", after))
    ]
    status = (
        F.when(F.isnull("factory_before"), "new")
        .when(F.isnull("factory_after"), "dropped")
        .when(F.col("factory_before") != F.col("factory_after"), "changed")
        .otherwise("same")
    )
    joined_df = (
        pick_dfs[0]
        .join(pick_dfs[1], "product_name", "full")
        .fillna(0, ["lines_before", "lines_after"])
    )
    columns = (
        f"{name}_{suffix}"
        for name in ("lines", "factory", "score")
        for suffix in ("before", "after")
    )
    return joined_df.select("product_name", status.alias("status"), *columns)


def compare_picks_by_priority(what_if: DataFrame) -> DataFrame:
    """Return each product's top pick and score, pivoted by priority."""
    priorities = list(PRIORITY_WEIGHTS)

    def get_pivot_value(priority: str, column: str) -> Column:
        return F.max(F.when(F.col("priority") == priority, F.col(column)))

    return (
        get_top_picks(rank_factories(what_if, priorities))
        .groupBy("product_name", "current_factory")
        .agg(
            *(
                get_pivot_value(priority, "recommended_factory").alias(
                    f"{priority}_factory"
                )
                for priority in priorities
            ),
            *(
                get_pivot_value(priority, "composite_score").alias(
                    f"{priority}_composite"
                )
                for priority in priorities
            ),
            (F.min("recommended_factory") == F.max("recommended_factory")).alias(
                "priorities_agree"
            ),
        )
    )


def reason() -> Column:
    """Build the four-line explanation for a ranking row."""
    pct_change = F.col("avg_pct_change")
    percent = one_decimal(F.abs(pct_change))
    lead_time_text = (
        F.when(pct_change < 0, format_template("Lead time reduced by %s%", percent))
        .when(pct_change > 0, format_template("Lead time increased by %s%", percent))
        .otherwise("No change in average lead time")
    )
    high_risk_text = format_template(
        "%s of %s regions flagged high logistics risk", "risk_count", "total_regions"
    )
    risk_text = F.when(F.col("risk_count") > 0, high_risk_text).otherwise(
        "Low operational risk (0 regions flagged)"
    )
    template = "Reason:\n- %s\n- Profit impact: %s\n- Confidence Score: %s%"
    return format_template(
        template, lead_time_text, risk_text, one_decimal(F.col("confidence"))
    )


def write_reports(ranking: DataFrame) -> DataFrame:
    """Return the ``PICK_COLUMNS`` and a ``report_text`` listing every candidate, per product and priority."""
    entry = format_template(
        "%s. %s%s | Score: %s\n    %s",
        "factory_rank",
        "factory",
        F.when(F.col("is_current"), " (Current)").otherwise(""),
        one_decimal(F.col("composite_score")),
        F.replace("reason", F.lit("\n"), F.lit("\n    ")),
    )
    candidate = F.struct(
        "factory_rank",
        F.col("factory").alias("recommended_factory"),
        F.col("is_current").alias("is_current_best"),
        "composite_score",
        "confidence",
        "reason",
        entry.alias("entry"),
    )
    # The collected list is bounded: one entry per factory, regardless of the product's line count.
    grouped_df = (
        ranking.withColumn("reason", reason())
        .groupBy("product_name", "priority", "current_factory")
        .agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))
        .withColumn("best", F.col("candidates")[0])
        .select("*", "best.*")
    )
    keep_current_text = format_template("Keep Current Factory (%s)", "current_factory")
    report_text = format_template(
        "Current Factory: %s\nRecommended Factory: %s\n%s\n\n--- All Ranked Alternatives ---\n%s",
        "current_factory",
        F.when(F.col("is_current_best"), keep_current_text).otherwise(
            F.col("recommended_factory")
        ),
        "reason",
        F.array_join("candidates.entry", "\n"),
    )
    return grouped_df.select(
        "product_name", "priority", *PICK_COLUMNS, report_text.alias("report_text")
    )


def answer_requests(
    requests_df: DataFrame, scenarios: Scenarios, predictor: Predictor
) -> DataFrame:
    """Return each request's ``status`` and, if it is ``ok``, the top pick for its product, priority and region.

    Requests are deduplicated first, so each distinct query is computed only once.
    """
    scope_keys = ["product_name", "scope"]
    query_keys = [*scope_keys, "priority"]
    normalized_df = requests_df.select(
        "request_id",
        "product_name",
        F.coalesce("target_region", F.lit("")).alias("scope"),
        applied_priority(F.col("priority")).alias("priority"),
    )
    queries_df = checkpoint(
        normalized_df.select(*query_keys)
        .distinct()
        .join(scenarios.demand, "product_name", "left_semi")
    )

    # Each demand row applies both to queries for its region and to queries for all regions (empty scope).
    scoped_demand_df = scenarios.demand.withColumn(
        "scope", F.explode(F.array_distinct(F.array("region", F.lit(""))))
    )
    priorities_df = queries_df.groupBy(*scope_keys).agg(
        F.sort_array(F.collect_list("priority")).alias("priorities")
    )
    what_if = replace(
        scenarios, demand=scoped_demand_df.join(priorities_df, scope_keys)
    ).what_if(predictor)
    candidates_df = _aggregate_candidates(
        what_if, [*scope_keys, "priorities"]
    ).withColumn("priority", F.explode("priorities"))
    picks_df = get_top_picks(_rank_candidates(candidates_df, scope_keys)).select(
        *query_keys, "total_regions", *PICK_COLUMNS
    )

    is_served = F.isnotnull("recommended_factory")
    results_df = queries_df.join(picks_df, query_keys, "left").withColumns(
        {
            "status": F.when(is_served, "ok").otherwise("region_not_served"),
            "applied_priority": F.when(is_served, F.col("priority")),
        }
    )
    responses_df = join_lookup(
        normalized_df, stage(results_df), query_keys, ["request_id"], "left"
    )
    responses_df = responses_df.fillna({"status": "unknown_product"})
    return responses_df.select(
        "request_id", "status", "applied_priority", "total_regions", *PICK_COLUMNS
    )


def select_spot_check_products(book: OrderBook) -> list[str]:
    """Return the first eligible product of each main division.

    If there are none, fall back to a random sample of as many products as there are main divisions.
    """
    eligible_df = (
        filter_complete_lines(book)
        .rows.groupBy("division", "product_name")
        .agg(F.min("line_id").alias("line_id"))
    )
    eligible_df = eligible_df.join(
        book.network.located_mapping, "product_name", "left_semi"
    )
    selected_rows = (
        get_first_product_per_division(eligible_df).collect()
        or sample_distinct_products(eligible_df, len(MAIN_DIVISIONS)).collect()
    )
    return [row.product_name for row in selected_rows]
