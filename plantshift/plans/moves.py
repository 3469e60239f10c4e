"""Jobs that reassign work between factories. Product moves follow the planning rule's balanced ranking."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.operators import balancing, moves
from plantshift.operators.models import PlanningRule
from plantshift.operators.scenarios import (
    Scenarios,
    flag_unseen_categories,
    expand_candidate_sites,
)
from plantshift.operators.sizing import (
    estimate_size_bytes,
    estimate_partition_count,
    estimate_task_count,
)
from plantshift.plans.inputs import open_orders
from plantshift.plans.training import saved_model
from plantshift.sources.scratch import interim_tables
from plantshift.sources.versioned import VersionedTable
from plantshift.sources.warehouse import Warehouse

PRODUCT_MAPPING = "product_mapping"
LINE_ASSIGNMENTS = "line_assignments"
UNASSIGNED_LINES = "unassigned_lines"

MAPPING_BYTES_PER_PARTITION = 128 << 20
LINE_BYTES_PER_TASK = 8 << 20


def factory_load_after_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each factory's products, orders and units before and after all recommended moves."""
    book = open_orders(spark, data_dir)
    scenarios = Scenarios.of(book)
    return moves.compute_load_after_moves(
        book, scenarios.what_if(PlanningRule()), scenarios.sites
    )


def move_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recommended moves by the days and freight that they would have saved on actual volumes."""
    return moves.compute_move_savings(
        Scenarios.of(open_orders(spark, data_dir)).what_if(PlanningRule())
    )


def balance_factory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively move products to better factories until convergence, without overloading any factory."""
    scenarios = Scenarios.of(open_orders(spark, data_dir))
    return balancing.balance_load(scenarios.what_if(PlanningRule()), scenarios.sites)


def factory_outage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outage plan for each factory: backup factories, profit at risk, and added lead time and load."""
    book = open_orders(spark, data_dir)
    return moves.build_outage_plan(book, Scenarios.of(book).what_if(PlanningRule()))


def reassign_order_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Assign each order line to the factory with the lowest predicted lead time, excluding much longer routes.

    Factory load is ignored. Factories unseen in training are not candidates, and lines with an unseen category are
    written to ``unassigned_lines``. See ``training.saved_model`` for ``model``.
    """
    store = Warehouse.open(spark, warehouse)
    book = open_orders(spark, data_dir)
    fitted_model = saved_model(spark, data_dir, store, model)
    with interim_tables(spark) as materialize:
        lines_df = materialize(
            flag_unseen_categories(
                moves.get_lines_with_current_factory(book), fitted_model.encoders
            )
        )
        store.write(UNASSIGNED_LINES, lines_df.where(F.isnotnull("reason")))
        sites_df = fitted_model.encoders.known(
            book.network.working_sites(lines_df), "factory"
        )
        valid_df = lines_df.where(F.isnull("reason"))
        candidates_df = materialize(
            expand_candidate_sites(
                valid_df.select(*moves.LANE_KEYS).distinct(), sites_df, book.network
            )
        )
        # Co-locate similar lines in a partition, where the packed trees score rows with identical bins only once.
        num_partitions = max(
            estimate_partition_count(lines_df),
            estimate_task_count(lines_df, LINE_BYTES_PER_TASK),
        )
        partitioned_df = valid_df.repartitionByRange(
            num_partitions,
            *moves.LANE_KEYS,
            "ship_mode_code",
            "product_code",
            "line_id",
        )
        fastest_df = moves.select_fastest_factories(
            partitioned_df, candidates_df, fitted_model
        )
        assignments_df = fastest_df.select(
            "line_id", F.lit(fitted_model.name).alias("model"), *fastest_df.columns[1:]
        )
        return store.write(LINE_ASSIGNMENTS, assignments_df)


def apply_factory_moves(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the recommended moves into the warehouse's product mapping, recording each product's previous factory.

    The stored mapping is initialized from the input mapping, which is never modified. Later runs also sync changes
    from the input, and rewrite only the partitions that differ.
    """
    store = Warehouse.open(spark, warehouse)
    book = open_orders(spark, data_dir)
    mapping_df = book.network.mapping.withColumn(
        "previous_factory", F.lit(None).cast("string")
    )
    num_partitions = max(
        1, math.ceil(estimate_size_bytes(mapping_df) / MAPPING_BYTES_PER_PARTITION)
    )
    table = VersionedTable(
        store / PRODUCT_MAPPING, f"pmod(hash(product_name), {num_partitions})"
    )
    if not table.exists():
        table.replace(mapping_df)
    with interim_tables(spark) as materialize:
        moves_df = materialize(
            moves.get_recommended_moves(Scenarios.of(book).what_if(PlanningRule()))
        )
        updated_df = materialize(moves.apply_moves(mapping_df, moves_df))
        stored_df = table.read()
        if changed_partitions := table.partitions_of(
            updated_df.subtract(stored_df).union(stored_df.subtract(updated_df))
        ):
            table.replace(
                updated_df.where(table.partition().isin(changed_partitions)),
                changed_partitions,
            )
    return table.read()
