"""Capacity-constrained assignment of products to factories.

A factory's load is the number of order lines for its products. Its capacity is the larger of its current load and the
average load, so busy factories never exceed their current load and underused ones can fill up to the average.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.operators.ranking import add_running_totals
from plantshift.operators.recommend import rank_factories
from plantshift.operators.scenarios import comparable
from plantshift.sources.scratch import stage, successive_tables

# Number of hash buckets per product size class, to avoid skew when many products bid for the same factory.
QUEUE_SLICES = 1024


def balance_load(what_if: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one ``assigned_factory`` per product, within capacity and with no single improving move left.

    All products bid in parallel rounds until no assignment changes. Every move raises a product's score, so the loop
    converges, though a large catalogue can take dozens of rounds.
    """
    # A checkpoint would carry the optimizer's inferred constraints across rounds, and they multiply on the driver.
    with successive_tables(what_if.sparkSession) as materialize:
        plan = materialize(_build_initial_plan(what_if))
        loads = _compute_factory_loads(plan)[0]
        factories = [row.factory for row in sites.collect()]
        average_load = -(-sum(loads.values()) // max(len(factories), 1))
        capacities = {
            factory: max(loads.get(factory, 0), average_load) for factory in factories
        }

        changed = bool(loads)
        while changed:
            plan = materialize(
                _bid_once(
                    plan,
                    {
                        factory: capacity - loads.get(factory, 0)
                        for factory, capacity in capacities.items()
                    },
                )
            )
            loads, changed = _compute_factory_loads(plan)
        assigned_factory = F.col("held.factory").alias("assigned_factory")
        return stage(
            plan.select(
                "product_name",
                "current_factory",
                "line_count",
                assigned_factory,
                "held.composite_score",
            )
        )


def _build_initial_plan(what_if: DataFrame) -> DataFrame:
    """Return each product's current assignment (``held``) and its higher-scoring ``options``, best first."""
    ranked_df = rank_factories(what_if, line_count=F.sum("region_lines"))
    option = F.struct("factory_rank", "factory", "composite_score")
    return ranked_df.groupBy("product_name", "current_factory", "line_count").agg(
        F.collect_list(F.when(F.col("is_current"), option))[0].alias("held"),
        F.sort_array(
            F.collect_list(F.when(comparable(F.col("composite_score")) > 0, option))
        ).alias("options"),
        F.lit(False).alias("moved"),
    )


def _compute_factory_loads(plan: DataFrame) -> tuple[dict[str, int], bool]:
    """Return the load of each factory and whether the last round reassigned any product."""
    totals = (
        plan.groupBy("held.factory")
        .agg(F.sum("line_count"), F.bool_or("moved"))
        .collect()
    )
    return {factory: load for factory, load, _ in totals}, any(
        moved for *_, moved in totals
    )


def _bid_once(plan: DataFrame, room: dict[str, int]) -> DataFrame:
    """Run one bidding round, given each factory's remaining capacity in ``room``.

    Each product bids for the best factory that improves its score and has capacity for it. Factories accept bids until
    full, smaller products first, which packs them tightly in one round and minimizes the number of rounds.
    """
    spare_capacity = F.map_from_arrays(F.lit(list(room)), F.lit(list(room.values())))
    current_score = comparable(F.col("held.composite_score"))
    line_count = F.col("line_count")
    eligible_options = F.filter(
        "options",
        lambda option: (comparable(option.composite_score) > current_score)
        & (line_count <= spare_capacity[option.factory]),
    )
    bids_df = plan.withColumns(
        {"bid": F.get(eligible_options, 0), "moved": F.lit(False)}
    )
    bucket = F.floor(F.log2(line_count)) * QUEUE_SLICES + F.pmod(
        F.hash("product_name"), F.lit(QUEUE_SLICES)
    )
    bucketed_df = bids_df.where(F.isnotnull("bid")).withColumns(
        {"wanted": F.col("bid.factory"), "slice": bucket}
    )
    cumulative_df = add_running_totals(
        bucketed_df, ["wanted"], "slice", ["product_name"], {"lines_so_far": line_count}
    )
    is_accepted = F.col("lines_so_far") <= spare_capacity[F.col("wanted")]
    resolved_df = cumulative_df.withColumns(
        {
            "held": F.when(is_accepted, F.col("bid")).otherwise(F.col("held")),
            "moved": is_accepted,
        }
    )
    return resolved_df.select(*plan.columns).union(
        bids_df.where(F.isnull("bid")).select(*plan.columns)
    )
