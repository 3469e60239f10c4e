"""Impact of the recommended moves: factory loads, savings and the updated product mapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.functions.lead_time import MILES_PER_DAY
from plantshift.functions.numbers import money_total
from plantshift.operators.ensembles import Ensemble
from plantshift.operators.features import AMOUNTS, LINE_FEATURES, filter_complete_lines
from plantshift.operators.joins import join_lookup, join_dimension
from plantshift.operators.models import LeadTimeModel, get_input_columns
from plantshift.operators.orders import OrderBook
from plantshift.operators.ranking import add_row_numbers
from plantshift.operators.recommend import rank_factories, get_top_picks
from plantshift.operators.scenarios import LOW_RISK, comparable
from plantshift.sources.scratch import stage

# Lines with the same values in these columns have the same candidate factories.
LANE_KEYS = ("region", "current_factory")


def get_recommended_moves(what_if_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the balanced recommendations that change factory, with any ``extra_aggs`` over their what-if rows."""
    recommendations_df = get_top_picks(rank_factories(what_if_df, **extra_aggs)).where(
        ~F.col("is_current_best")
    )
    moves_df = recommendations_df.withColumnsRenamed(
        {"current_factory": "from_factory", "recommended_factory": "to_factory"}
    )
    return moves_df.select("product_name", "from_factory", "to_factory", *extra_aggs)


def compute_load_after_moves(
    book: OrderBook, what_if_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Count products, distinct orders and units per candidate factory, before and after all moves."""
    recommendations_df = get_top_picks(
        rank_factories(what_if_df, units=F.sum("region_units"))
    )
    assignments_df = stage(
        recommendations_df.select(
            "product_name", "current_factory", "recommended_factory", "units"
        )
    )

    def unpivot_states(df: DataFrame, *id_cols: str) -> DataFrame:
        states_df = df.withColumnsRenamed(
            {"current_factory": "before", "recommended_factory": "after"}
        )
        return states_df.unpivot(list(id_cols), ["before", "after"], "state", "factory")

    def sum_by_factory(df: DataFrame, **measures: Column) -> DataFrame:
        return df.groupBy("factory").agg(
            *(
                F.sum(F.when(F.col("state") == state, measure)).alias(f"{name}_{state}")
                for name, measure in measures.items()
                for state in ("before", "after")
            )
        )

    product_loads_df = sum_by_factory(
        unpivot_states(assignments_df, "units"), products=F.lit(1), units=F.col("units")
    )
    # Only the distinct order count needs to rescan the lines. Duplicates cannot affect it, so skip deduplication.
    lines_df = (
        filter_complete_lines(book)
        .having("order_id")
        .rows.select("line_id", "product_name", "order_id")
    )
    orders_df = unpivot_states(
        join_lookup(lines_df, assignments_df, ["product_name"], ["line_id"]), "order_id"
    ).distinct()
    loads_df = sites_df.join(product_loads_df, "factory", "left").join(
        sum_by_factory(orders_df, orders=F.lit(1)), "factory", "left"
    )
    load_cols = (
        f"{name}_{state}"
        for name in ("products", "orders", "units")
        for state in ("before", "after")
    )
    return loads_df.select("factory", *load_cols).fillna(0)


def compute_move_savings(what_if_df: DataFrame) -> DataFrame:
    """Compute the days and unit-miles each move would have saved on historical lines, ranked by most days saved.

    Savings can be negative: recommendations weight a product's regions equally, while this weights them by volume.
    """
    miles_saved = F.col("current_distance") - F.col("distance")
    savings_df = get_recommended_moves(
        what_if_df,
        line_count=F.sum("region_lines"),
        days_saved=F.sum(miles_saved * F.col("region_lines")) / MILES_PER_DAY,
        unit_miles_saved=F.sum(miles_saved * F.col("region_units")),
    )
    return add_row_numbers(
        savings_df, [F.round("days_saved", 4).desc(), "product_name"], "saving_rank"
    )


def build_outage_plan(book: OrderBook, what_if_df: DataFrame) -> DataFrame:
    """Compute the load transferred if a factory closes and each product moves to its top-ranked alternative."""
    extra_miles = (F.col("distance") - F.col("current_distance")) * F.col(
        "region_lines"
    )
    ranking_df = rank_factories(
        what_if_df,
        line_count=F.sum("region_lines"),
        extra_days=F.sum(extra_miles) / MILES_PER_DAY,
    )
    best_backup = F.min_by(
        F.struct("factory", "risk_count", "line_count", "extra_days"), "factory_rank"
    ).alias("backup")
    backups_df = (
        ranking_df.where(~F.col("is_current"))
        .groupBy("product_name", "current_factory")
        .agg(best_backup)
    )
    profits_df = filter_complete_lines(book).totals(["product_name"], "gross_profit")
    transfers_df = stage(
        backups_df.join(profits_df, "product_name")
        .groupBy(
            F.col("current_factory").alias("closed_factory"),
            F.col("backup.factory").alias("backup_factory"),
        )
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("backup.risk_count") > 0).alias("risky_products"),
            F.sum("backup.line_count").alias("line_count"),
            money_total("gross_profit").alias("gross_profit"),
            F.sum("backup.extra_days").alias("extra_days"),
        )
    )
    # A factory's current load equals the total it would transfer if it closed.
    current_load_df = transfers_df.groupBy(
        F.col("closed_factory").alias("backup_factory")
    ).agg(F.sum("line_count").alias("own"))
    load_growth = (F.col("line_count") / F.col("own")).alias("load_growth")
    return transfers_df.join(current_load_df, "backup_factory", "left").select(
        *transfers_df.columns, load_growth
    )


def get_lines_with_current_factory(book: OrderBook) -> DataFrame:
    """Return deduplicated complete lines with their features and their product's ``current_factory``."""
    lines_df = filter_complete_lines(book).lines("line_id", *LINE_FEATURES)
    assigned_df = join_lookup(
        lines_df,
        book.network.current_factories,
        ["product_name"],
        ["line_id"],
        key_source=book.rows,
    )
    return assigned_df.withColumns(
        {name: F.col(name).cast("double") for name in AMOUNTS}
    )


def select_fastest_factories(
    lines: DataFrame, offers: DataFrame, model: LeadTimeModel
) -> DataFrame:
    """Return each assigned line's current factory and fastest low-risk candidate. Ties favour the current factory.

    ``offers`` is the materialised output of ``expand_candidate_sites`` for each lane (``LANE_KEYS``) in ``lines``.
    """
    low_risk_df = offers.where(F.col("risk_flag") == LOW_RISK)
    select_fastest = (
        _select_fastest_from_arrays
        if isinstance(model.regressor, Ensemble)
        else _select_fastest_from_rows
    )
    fastest_df = select_fastest(lines, low_risk_df, model)
    return fastest_df.withColumns(
        {
            "best_factory": F.col("best.factory"),
            "best_distance": F.col("best.distance"),
            "best_lead_time": F.col("best.prediction"),
            "days_saved": F.col("current_lead_time") - F.col("best.prediction"),
        }
    ).drop("best")


def _select_fastest_from_rows(
    lines: DataFrame, offers: DataFrame, model: LeadTimeModel
) -> DataFrame:
    """Score one row per candidate. A line's candidates are co-located, so they are aggregated before any shuffle."""
    predictions_df = model.predict(join_dimension(lines, offers, list(LANE_KEYS)))
    sort_key = F.struct(
        comparable(F.col("prediction")), ~F.col("is_current"), "factory"
    )
    return predictions_df.groupBy("line_id", "current_factory", "current_distance").agg(
        F.max(F.when(F.col("is_current"), F.col("prediction"))).alias(
            "current_lead_time"
        ),
        F.min_by(F.struct("factory", "distance", "prediction"), sort_key).alias("best"),
    )


def _select_fastest_from_arrays(
    lines: DataFrame, offers: DataFrame, model: LeadTimeModel
) -> DataFrame:
    """Score each line's candidates as arrays with a packed ensemble, avoiding row fan-out and re-aggregation."""
    array_cols = {
        "factory": "factories",
        "factory_code": "factory_codes",
        "distance": "distances",
    }
    # Sort in tie-break order: the current factory first, then the others by name.
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct((~F.col("is_current")).alias("is_move"), *array_cols))
    )
    by_lane = model.encode_strictly(offers).groupBy(*LANE_KEYS, "current_distance")
    lanes_df = stage(
        by_lane.agg(
            *(
                sorted_candidates[field].alias(name)
                for field, name in array_cols.items()
            )
        )
    )
    input_cols = get_input_columns(model.features)
    predicted_days = model.regressor.predict_options(
        input_cols,
        {field: name for field, name in array_cols.items() if field in input_cols},
    )
    predictions_df = join_dimension(
        model.encode_strictly(lines), lanes_df, list(LANE_KEYS)
    ).withColumn("days", predicted_days)
    best_index = (
        F.array_position(
            F.transform("days", comparable), comparable(F.array_min("days"))
        )
        - 1
    )
    output_fields = {
        "factory": "factories",
        "distance": "distances",
        "prediction": "days",
    }
    return predictions_df.withColumn("place", best_index.cast("int")).select(
        "line_id",
        "current_factory",
        "current_distance",
        F.col("days")[0].alias("current_lead_time"),
        F.struct(
            *(
                F.get(name, "place").alias(field)
                for field, name in output_fields.items()
            )
        ).alias("best"),
    )


def apply_moves(mapping_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    """Replace each moved product's mapping rows with a single row that records its ``previous_factory``."""
    moved_df = moves_df.withColumnsRenamed(
        {"to_factory": "factory", "from_factory": "previous_factory"}
    )
    return mapping_df.join(moves_df, "product_name", "left_anti").unionByName(moved_df)
