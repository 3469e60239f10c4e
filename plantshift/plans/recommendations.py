"""Jobs that recommend a factory for each product and explain the recommendation.

A candidate's score weighs the lead time it saves against the share of regions it would put at logistics risk.
``priority`` sets the weights: ``speed``, ``profit``, or anything else for balanced.
"""

from pyspark.sql import DataFrame, SparkSession

from plantshift.operators import recommend
from plantshift.operators.models import PlanningRule
from plantshift.operators.recommend import BALANCED, PRIORITY_WEIGHTS, RANKING_COLUMNS
from plantshift.operators.scenarios import Scenarios
from plantshift.plans.inputs import open_orders
from plantshift.plans.scenarios import open_scenarios
from plantshift.sources.tables import read_table
from plantshift.sources.warehouse import Warehouse

FACTORY_RANKING = "factory_ranking"
RECOMMENDATIONS = "recommendations"


def recommend_factories(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    priority: str = BALANCED,
    products: list[str] | None = None,
    target_region: str | None = None,
) -> DataFrame:
    """Rank every candidate factory for every product by predicted speed and logistics risk.

    Returns the stored ``factory_ranking``. Each product's recommended factory and report text are written to
    ``recommendations``. Raises ``ValueError`` if a requested product or region has no match.
    """
    store = Warehouse.open(spark, warehouse)
    scenarios, fitted_model = open_scenarios(
        spark, data_dir, store, model, products, target_region
    )
    ranking_df = store_recommendations(scenarios.what_if(fitted_model), store, priority)
    return ranking_df.select("product_name", *RANKING_COLUMNS)


def store_recommendations(
    what_if: DataFrame, store: Warehouse, priority: str = BALANCED
) -> DataFrame:
    """Publish the ranking and its derived recommendations together or not at all. Return the ranking."""
    with store.publish(FACTORY_RANKING, RECOMMENDATIONS) as staging:
        ranking_df = staging.write(
            FACTORY_RANKING, recommend.rank_factories(what_if, [priority])
        )
        # Repartition by product first to shuffle the numeric columns instead of the much larger report text.
        staging.write(
            RECOMMENDATIONS,
            recommend.write_reports(ranking_df.repartition("product_name")),
        )
    return ranking_df


def recommend_with_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    priority: str = BALANCED,
    products: list[str] | None = None,
    target_region: str | None = None,
) -> DataFrame:
    """Return each product's recommended factory and report text, based on a model's predictions.

    Takes the same options as ``recommend_factories``, but does not modify the stored recommendations.
    """
    scenarios, fitted_model = open_scenarios(
        spark,
        data_dir,
        Warehouse.open(spark, warehouse),
        model,
        products,
        target_region,
    )
    return recommend.write_reports(
        recommend.rank_factories(scenarios.what_if(fitted_model), [priority])
    )


def spot_check_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Generate a model's reports under every priority for one product per main division, for manual review.

    Falls back to three randomly sampled products if no main division has a usable line.
    """
    products = recommend.select_spot_check_products(open_orders(spark, data_dir))
    scenarios, fitted_model = open_scenarios(
        spark, data_dir, Warehouse.open(spark, warehouse), model, products
    )
    return recommend.write_reports(
        recommend.rank_factories(
            scenarios.what_if(fitted_model), list(PRIORITY_WEIGHTS)
        )
    )


def rule_factory_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every factory for every product using the planning rule, under each of the three priorities."""
    ranking_df = recommend.rank_factories(
        _run_rule_what_if(spark, data_dir), list(PRIORITY_WEIGHTS)
    )
    return ranking_df.select("product_name", "priority", *RANKING_COLUMNS)


def priority_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's planning rule recommendation under each priority, and whether all three agree."""
    return recommend.compare_picks_by_priority(_run_rule_what_if(spark, data_dir))


def explain_candidates(
    spark: SparkSession, data_dir: str, priority: str = BALANCED
) -> DataFrame:
    """Return a human-readable explanation of the planning rule's rank for every product and candidate factory."""
    ranking_df = recommend.rank_factories(
        _run_rule_what_if(spark, data_dir), [priority]
    )
    return ranking_df.select(
        "product_name", "factory", "factory_rank", recommend.reason().alias("reason")
    )


def recommendation_reports(
    spark: SparkSession, data_dir: str, priority: str = BALANCED
) -> DataFrame:
    """Generate each product's planning rule report: the recommended factory, the reason and all ranked alternatives."""
    reports_df = recommend.write_reports(
        recommend.rank_factories(_run_rule_what_if(spark, data_dir), [priority])
    )
    return reports_df.select(
        "product_name", "recommended_factory", "is_current_best", "report_text"
    )


def answer_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a table of planners' requests using the planning rule. Each has its own product, priority and region."""
    requests_df = read_table(spark, data_dir, "recommendation_requests")
    return recommend.answer_requests(
        requests_df, Scenarios.of(open_orders(spark, data_dir)), PlanningRule()
    )


def _run_rule_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return Scenarios.of(open_orders(spark, data_dir)).what_if(PlanningRule())
