"""What-if jobs. See ``training.saved_model`` for the ``model`` parameter; rule-based jobs need no model."""

from pyspark.sql import DataFrame, SparkSession

from plantshift.operators import attributions, scenarios
from plantshift.operators.features import AMOUNTS
from plantshift.operators.models import LeadTimeModel, PlanningRule
from plantshift.operators.scenarios import MEAN_COLUMNS, Scenarios
from plantshift.plans.inputs import open_orders
from plantshift.plans.training import BEST, saved_model, load_model_split
from plantshift.sources.tables import create_small_table
from plantshift.sources.warehouse import Warehouse

UNSCORED_DEMAND = "unscored_demand"

SCENARIO_KEY = ("product_name", "region", "factory")
WHAT_IF_COLUMNS = (
    *SCENARIO_KEY,
    "distance",
    "is_current",
    "risk_flag",
    "predicted_lead_time",
    "pct_change",
    "region_rank",
)


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current factory, most frequent ship mode and average order line amounts."""
    return scenarios.get_product_profiles(
        scenarios.aggregate_product_demand(open_orders(spark, data_dir))
    )


def product_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that each product ships to, with the order line count for each."""
    return scenarios.aggregate_product_regions(open_orders(spark, data_dir))


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scenarios for moving each product to each active factory, and flag large increases in shipping distance."""
    grid_df = Scenarios.of(open_orders(spark, data_dir)).grid()
    output_df = grid_df.select(
        *SCENARIO_KEY, "ship_mode", *AMOUNTS, "distance", "is_current", "risk_flag"
    )
    return output_df.withColumnsRenamed(MEAN_COLUMNS)


def rule_what_if(
    spark: SparkSession, data_dir: str, products: list[str] | None = None
) -> DataFrame:
    """Compare all factories for each product and region using only the planning rule."""
    return (
        Scenarios.of(open_orders(spark, data_dir), products)
        .what_if(PlanningRule())
        .select(*WHAT_IF_COLUMNS)
    )


def what_if_lead_times(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    products: list[str] | None = None,
) -> DataFrame:
    """Predict each product's lead time from every factory to each of its regions and compare with its current factory.

    ``products`` limits the job to the given products; a product with no usable order lines raises ``ValueError``.
    """
    candidates, fitted_model = open_scenarios(
        spark, data_dir, Warehouse.open(spark, warehouse), model, products
    )
    return candidates.what_if(fitted_model).select(*WHAT_IF_COLUMNS)


def ship_mode_what_if(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each product's lead time for every combination of factory and standard ship mode."""
    candidates, fitted_model = open_scenarios(
        spark, data_dir, Warehouse.open(spark, warehouse), model
    )
    used_modes_df = create_small_table(
        spark,
        zip(scenarios.get_used_standard_modes(open_orders(spark, data_dir))),
        "ship_mode string",
    )
    known_modes = fitted_model.encoders.known(used_modes_df, "ship_mode").collect()
    return candidates.across_ship_modes(
        fitted_model, [row.ship_mode for row in known_modes]
    )


def prediction_attributions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
    products: list[str] | None = None,
    order_pairs: int = attributions.PERMUTATION_PAIRS,
) -> DataFrame:
    """Compute each feature's contribution, in days, to each what-if prediction relative to a training-set baseline.

    For tree models, Shapley values are estimated from ``order_pairs`` random feature permutations and their
    reverses. Pass 0 for exact values, which scores all 512 feature coalitions instead of about 60.
    """
    store = Warehouse.open(spark, warehouse)
    candidates, fitted_model = open_scenarios(
        spark, data_dir, store, model or BEST, products
    )
    baseline = attributions.compute_baseline_inputs(
        load_model_split(fitted_model, store, "train"), fitted_model.features
    )
    return attributions.compute_shapley_values(
        candidates.grid(fitted_model), SCENARIO_KEY, fitted_model, baseline, order_pairs
    )


def open_scenarios(
    spark: SparkSession,
    data_dir: str,
    store: Warehouse,
    model: str | None,
    products: list[str] | None = None,
    target_region: str | None = None,
) -> tuple[Scenarios, LeadTimeModel]:
    """Build the scenarios first to fail fast on invalid names, then load or fit the scoring model.

    Products, regions, ship modes and factories unseen by the model are written to ``unscored_demand``.
    """
    candidates = Scenarios.of(open_orders(spark, data_dir), products, target_region)
    fitted_model = saved_model(spark, data_dir, store, model)
    scorable_candidates, unscored_df = candidates.known_to(
        fitted_model.encoders, products
    )
    store.write(UNSCORED_DEMAND, unscored_df)
    return scorable_candidates, fitted_model
