"""What-if scenarios for shipping each product from every active factory to each of its regions.

Order lines are first aggregated to one row per product and region, then partitioned by product once, so building,
scoring and ranking the scenarios needs no further shuffle. Packed tree ensembles score all of a row's candidates
up front as an array, so the exploded scenarios are never shuffled or sent to Python row by row.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.geo import haversine_miles
from plantshift.functions.lead_time import HANDLING_DAYS
from plantshift.operators.encoders import Encoders, unseen_reason
from plantshift.operators.ensembles import Ensemble
from plantshift.operators.features import AMOUNTS, CATEGORIES, filter_complete_lines
from plantshift.operators.joins import join_dimension
from plantshift.operators.models import LeadTimeModel, Predictor, get_input_columns
from plantshift.operators.network import Network
from plantshift.operators.orders import OrderBook
from plantshift.operators.sizing import estimate_task_count
from plantshift.sources.scratch import stage

# Flag a route as high risk when its distance exceeds this multiple of the distance from the current factory.
RISKY_DISTANCE_RATIO = 1.5
HIGH_RISK, LOW_RISK = "High Logistics Risk", "OK"

# Predictions and scores that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 6

# Report aliases for the amount columns, which hold per-product averages in a scenario.
MEAN_COLUMNS = {name: f"avg_{name}" for name in AMOUNTS}

DEMAND_BYTES_PER_TASK = 4 << 20

_PROFILE_COLUMNS = ("current_factory", "ship_mode", *AMOUNTS)
# Demand rows that share these keys have the same candidates.
_LANE_KEYS = ["region", "current_factory", "usual_mode"]
# Maps each feature that varies between candidates to its array column.
_FEATURE_ARRAY_COLUMNS = {
    "factory_code": "factory_codes",
    "ship_mode_code": "ship_mode_codes",
    "distance": "distances",
}
_CANDIDATE_COLUMNS = (
    "factory",
    "distance",
    "current_distance",
    "is_current",
    "risk_flag",
    "factory_code",
)


def comparable(value: Column) -> Column:
    """Return a sort key that compares values rounded to ``TIE_DECIMALS`` decimal places."""
    return F.rint(value * 10**TIE_DECIMALS)


def candidate_rank(cost: Column, *partition_cols: str) -> Column:
    """Rank factories per partition from 1 by ascending cost, nulls last. Break ties by current factory, then name."""
    sort_order = comparable(cost).asc_nulls_last(), F.desc("is_current"), "factory"
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_order))


def aggregate_product_regions(book: OrderBook) -> DataFrame:
    """Count complete order lines per product and region, for products mapped to a factory with coordinates."""
    counts = filter_complete_lines(book).totals(
        ["product_name", "region"], "line_count"
    )
    return counts.join(book.network.located_mapping, "product_name", "left_semi")


def aggregate_product_demand(book: OrderBook) -> DataFrame:
    """Return one row per product and region with ``region_lines``, ``region_units`` and the product profile.

    The profile consists of the current factory, the most frequent ship mode (ties broken by name) and the average
    of each amount column across all regions.
    """
    totals = filter_complete_lines(book).product_totals(
        ["region", "ship_mode"], "line_count", *AMOUNTS
    )
    totals = totals.repartition("product_name").join(
        book.network.current_factories, "product_name"
    )
    window = Window.partitionBy("product_name")
    mode_line_count = F.sum("line_count").over(
        Window.partitionBy("product_name", "ship_mode")
    )
    with_profile = totals.withColumn("rarity", -mode_line_count).withColumns(
        {
            "region_units": F.col("units"),
            "ship_mode": F.min_by("ship_mode", F.struct("rarity", "ship_mode")).over(
                window
            ),
            **{
                name: F.sum(name).over(window).cast("double")
                / F.sum("line_count").over(window)
                for name in AMOUNTS
            },
        }
    )
    return with_profile.groupBy("product_name", "region", *_PROFILE_COLUMNS).agg(
        F.sum("line_count").alias("region_lines"),
        F.sum("region_units").alias("region_units"),
    )


def get_product_profiles(demand: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_product_demand`` to one row per product."""
    profiles = demand.groupBy("product_name", *_PROFILE_COLUMNS).agg(
        F.sum("region_lines").alias("line_count")
    )
    return profiles.select(
        "product_name", "line_count", *_PROFILE_COLUMNS
    ).withColumnsRenamed(MEAN_COLUMNS)


def expand_candidate_sites(
    df: DataFrame, sites: DataFrame, network: Network
) -> DataFrame:
    """Cross join rows with all sites and flag high-risk distances. Requires ``region`` and ``current_factory``."""
    current_sites = network.sites.toDF("current_factory", "home_lat", "home_lon")
    grid = network.from_every_site(
        join_dimension(df, current_sites, "current_factory"), sites
    )
    current_miles = haversine_miles("home_lat", "home_lon", "region_lat", "region_lon")
    is_high_risk = F.col("distance") > RISKY_DISTANCE_RATIO * current_miles
    return grid.select(
        *df.columns,
        "factory",
        "distance",
        current_miles.alias("current_distance"),
        (F.col("factory") == F.col("current_factory")).alias("is_current"),
        F.when(is_high_risk, HIGH_RISK).otherwise(LOW_RISK).alias("risk_flag"),
    )


def flag_unseen_categories(df: DataFrame, encoders: Encoders) -> DataFrame:
    """Encode rows using their ``current_factory`` and set ``reason`` where an unseen category prevents scoring."""
    encoded = encoders.encode(df.withColumn("factory", F.col("current_factory")))
    return encoded.withColumn("reason", unseen_reason()).drop("factory", "factory_code")


@dataclass(frozen=True)
class Scenarios:
    """Staged ``aggregate_product_demand`` output, its candidate ``sites`` and the number of scoring ``tasks``."""

    demand: DataFrame
    sites: DataFrame
    network: Network
    tasks: int

    @classmethod
    def of(
        cls,
        book: OrderBook,
        products: Collection[str] | None = None,
        target_region: str | None = None,
    ) -> "Scenarios":
        """Build scenarios, optionally filtered to ``products`` and ``target_region``.

        Filtering does not affect product profiles or the candidates, which are always all active factories. Raises
        ``ValueError`` if a requested product or region has no matching rows.
        """
        filtered_book = (
            book
            if products is None
            else book.where(F.col("product_name").isin(list(products)))
        )
        demand = stage(aggregate_product_demand(filtered_book))
        sites = book.network.working_sites(
            demand if products is None else filter_complete_lines(book).rows
        )
        _require_products(demand, products, "has no usable order lines")
        if target_region:
            demand = demand.where(F.col("region") == target_region)
            _require_products(
                demand, products, f"does not ship to region {target_region!r}"
            )
            if demand.isEmpty():
                raise ValueError(f"No product ships to region {target_region!r}")
        return cls(
            demand,
            sites,
            book.network,
            estimate_task_count(demand, DEMAND_BYTES_PER_TASK),
        )

    def known_to(
        self, encoders: Encoders, products: Collection[str] | None = None
    ) -> tuple["Scenarios", DataFrame]:
        """Return the scenarios that can be scored with these encoders, and the excluded demand rows and sites.

        Each excluded row has a ``reason``. Raises ``ValueError`` if all rows of a requested product are excluded.
        """
        flagged = stage(flag_unseen_categories(self.demand, encoders))
        demand = flagged.where(F.isnull("reason")).drop("reason")
        _require_products(
            demand,
            products,
            "has only values that the model has never seen; train it again",
        )
        # Computing the sites may scan all order lines, so stage them to avoid a rescan by each consumer.
        all_sites = stage(self.sites)
        sites = encoders.known(all_sites, "factory")
        unseen_sites = all_sites.join(sites, "factory", "left_anti").selectExpr(
            "factory", "'unseen_factory' AS reason"
        )
        unseen_demand = flagged.where(F.isnotnull("reason")).withColumnRenamed(
            "current_factory", "factory"
        )
        excluded = unseen_demand.select(
            *CATEGORIES, "region_lines", "reason"
        ).unionByName(unseen_sites, True)
        return replace(self, demand=demand, sites=sites), excluded

    def grid(self, predictor: Predictor | None = None) -> DataFrame:
        """Build one feature row per product, region and candidate ``factory``, with ``is_current`` and ``risk_flag``.

        If ``predictor`` is given, it encodes the demand before the cross join multiplies the rows.
        """
        demand = predictor.encode(self.demand) if predictor else self.demand
        # Set the partition count explicitly because AQE coalescing cannot anticipate the downstream fan-out.
        return expand_candidate_sites(
            demand.repartition(self.tasks, "product_name"), self.sites, self.network
        )

    def what_if(self, predictor: Predictor) -> DataFrame:
        """Score the grid, adding ``predicted_lead_time``, ``pct_change`` and each candidate's ``region_rank``.

        The baseline is the same predictor's estimate for the current factory rather than the observed lead time,
        which cancels out model bias. ``pct_change`` is null when the baseline is 0.
        """
        if _supports_array_scoring(predictor):
            return self._what_if_from_arrays(predictor)
        scored = predictor.predict(self.grid(predictor)).withColumnRenamed(
            "prediction", "predicted_lead_time"
        )
        days = F.col("predicted_lead_time")
        baseline = F.max(F.when(F.col("is_current"), days)).over(
            Window.partitionBy("product_name", "region")
        )
        return scored.withColumns(
            {
                "pct_change": F.try_divide(100 * (days - baseline), baseline),
                "region_rank": candidate_rank(days, "product_name", "region"),
            }
        )

    def across_ship_modes(
        self, predictor: Predictor, ship_modes: Collection[str]
    ) -> DataFrame:
        """Return the prediction averaged over regions and the days saved, per product, factory and requested ship mode.

        The baseline is the current factory with the product's usual mode, even if that mode is not in ``ship_modes``.
        """
        requested = F.lit(sorted(ship_modes)).cast("array<string>")
        modes = F.when(
            F.col("is_current"), F.array_union(requested, F.array("usual_mode"))
        ).otherwise(requested)
        if _supports_array_scoring(predictor):
            return self._modes_from_arrays(predictor, modes).where(
                F.array_contains(requested, F.col("ship_mode"))
            )
        grid = (
            self.grid(predictor)
            .drop("ship_mode_code")
            .withColumnRenamed("ship_mode", "usual_mode")
        )
        is_usual_mode = (F.col("ship_mode") == F.col("usual_mode")).alias(
            "is_usual_mode"
        )
        candidates = (
            predictor.predict(grid.withColumn("ship_mode", F.explode(modes)))
            .groupBy(
                "product_name", "factory", "ship_mode", "is_current", is_usual_mode
            )
            .agg(
                F.count_if(F.col("risk_flag") == HIGH_RISK).alias("risk_count"),
                F.avg("prediction").alias("avg_lead_time"),
            )
        )
        baseline = F.max(
            F.when(F.col("is_current") & F.col("is_usual_mode"), F.col("avg_lead_time"))
        )
        days_saved = baseline.over(Window.partitionBy("product_name")) - F.col(
            "avg_lead_time"
        )
        return candidates.withColumn("days_saved", days_saved).where(
            F.array_contains(requested, F.col("ship_mode"))
        )

    def _score_options(
        self,
        model: LeadTimeModel,
        expand_modes: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the demand with a predicted ``days`` array, partitioned by product, and each lane's ``offers`` array.

        ``expand_modes`` may add candidates for other ship modes. Both arrays start with the current factory and usual
        mode, followed by the remaining candidates by name, which matches the tie-breaking order.
        """
        demand = self.demand.withColumn("usual_mode", F.col("ship_mode"))
        inputs = get_input_columns(model.features)
        grid = expand_modes(
            expand_candidate_sites(
                demand.select(*_LANE_KEYS, "ship_mode").distinct(),
                self.sites,
                self.network,
            )
        )
        flags = (~F.col("is_current")).alias("is_move"), (
            F.col("ship_mode") != F.col("usual_mode")
        ).alias("is_other")
        candidates = F.sort_array(
            F.collect_list(
                F.struct(*flags, *_CANDIDATE_COLUMNS, "ship_mode", "ship_mode_code")
            )
        )
        lanes = (
            model.encode_strictly(grid)
            .groupBy(*_LANE_KEYS)
            .agg(candidates.alias("offers"))
        )
        lanes = stage(
            lanes.withColumns(
                {
                    name: F.col("offers")[field]
                    for field, name in _FEATURE_ARRAY_COLUMNS.items()
                }
            )
        )

        # Trees rebuild their leaf lists for each region and mode, so range partition to minimize those pairs per task.
        encoded = model.encode_strictly(demand).repartitionByRange(
            self.tasks, "region", "ship_mode", "product_name"
        )
        days = model.regressor.predict_options(
            inputs,
            {
                field: _FEATURE_ARRAY_COLUMNS[field]
                for field in inputs
                if field in _FEATURE_ARRAY_COLUMNS
            },
        )
        scored = join_dimension(encoded, lanes.drop("offers"), _LANE_KEYS).select(
            *encoded.columns, days.alias("days")
        )
        return scored.repartition(self.tasks, "product_name"), lanes.select(
            *_LANE_KEYS, "offers"
        )

    def _what_if_from_arrays(self, model: LeadTimeModel) -> DataFrame:
        scored, lanes = self._score_options(model)
        sort_keys = F.transform(
            "days",
            lambda days, i: F.struct(comparable(days).alias("key"), i.alias("place")),
        )
        ranked = join_dimension(
            scored.withColumn("places", F.sort_array(sort_keys)["place"]),
            lanes,
            _LANE_KEYS,
        )
        candidate = F.get("offers", "place")
        days = F.get("days", "place")
        baseline = F.when(F.col("offers")[0]["is_current"], F.col("days")[0])
        return ranked.select(
            "*", F.posexplode("places").alias("faster", "place")
        ).select(
            *scored.drop("usual_mode", "days").columns,
            *(candidate[name].alias(name) for name in _CANDIDATE_COLUMNS),
            days.alias("predicted_lead_time"),
            F.try_divide(100 * (days - baseline), baseline).alias("pct_change"),
            (F.col("faster") + 1).alias("region_rank"),
        )

    def _modes_from_arrays(self, model: LeadTimeModel, modes: Column) -> DataFrame:
        """Compare ship modes by summing arrays element-wise, since a product's regions share the same candidates."""
        scored, lanes = self._score_options(
            model, lambda df: df.withColumn("ship_mode", F.explode(modes))
        )
        risk_flags = F.transform(
            "offers.risk_flag", lambda flag: (flag == HIGH_RISK).cast("int")
        ).alias("risks")

        def sum_elementwise(array_col: str, element_type: str) -> Column:
            arrays = F.collect_list(array_col)
            first = arrays[0].cast(f"array<{element_type}>")
            rest = F.slice(arrays, 2, F.size(arrays))
            return F.aggregate(
                rest, first, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
            )

        totals = (
            join_dimension(scored, lanes.select(*_LANE_KEYS, risk_flags), _LANE_KEYS)
            .groupBy("product_name", "current_factory", "usual_mode")
            .agg(
                F.min("region").alias("region"),
                F.count("*").alias("regions"),
                sum_elementwise("days", "double").alias("days"),
                sum_elementwise("risks", "int").alias("risks"),
            )
        )
        candidates = join_dimension(totals, lanes, _LANE_KEYS).select(
            "*", F.posexplode("days").alias("place", "total")
        )
        candidate = F.get("offers", "place")
        avg_lead_time = F.col("total") / F.col("regions")
        baseline = F.when(
            F.col("offers")[0]["is_current"], F.col("days")[0] / F.col("regions")
        )
        return candidates.select(
            "product_name",
            *(
                candidate[name].alias(name)
                for name in ("factory", "ship_mode", "is_current")
            ),
            (~candidate["is_other"]).alias("is_usual_mode"),
            F.get("risks", "place").cast("bigint").alias("risk_count"),
            avg_lead_time.alias("avg_lead_time"),
            (baseline - avg_lead_time).alias("days_saved"),
        )


def get_used_standard_modes(book: OrderBook) -> list[str]:
    """Return the subset of the four standard ship modes present in the feature rows."""
    lines = filter_complete_lines(book).rows.where(
        F.col("ship_mode").isin(*HANDLING_DAYS)
    )
    product_modes = lines.select("product_name", "ship_mode").distinct()
    matched = product_modes.join(
        book.network.located_mapping, "product_name", "left_semi"
    )
    return [row.ship_mode for row in matched.select("ship_mode").distinct().collect()]


def _supports_array_scoring(predictor: Predictor) -> bool:
    return isinstance(predictor, LeadTimeModel) and isinstance(
        predictor.regressor, Ensemble
    )


def _require_products(
    demand: DataFrame, products: Collection[str] | None, error_message: str
) -> None:
    if products is not None:
        found = {
            row.product_name
            for row in demand.select("product_name").distinct().collect()
        }
        if missing := sorted(set(products) - found):
            raise ValueError(
                "; ".join(f"Product {name!r} {error_message}" for name in missing)
            )
