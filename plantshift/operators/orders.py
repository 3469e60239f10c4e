"""The order book: order line deduplication and aggregation shared by all reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.functions.dates import parse_day_first
from plantshift.functions.numbers import money_total, sum_or_zero
from plantshift.operators.joins import deduplicate_with_salting, join_lookup
from plantshift.operators.network import Network
from plantshift.operators.sizing import repartition_by_size, estimate_partition_count
from plantshift.sources.scratch import Materializer, stage

# Aggregate function for each measure. Re-aggregating partial totals gives the same result as aggregating the lines,
# so measures can be pre-aggregated per product before a join, or per streaming micro-batch.
MEASURES = {
    "line_count": sum_or_zero,
    "order_count": sum_or_zero,
    "units": sum_or_zero,
    "sales": money_total,
    "cost": money_total,
    "gross_profit": money_total,
    "timed_lines": sum_or_zero,
    "total_days": sum_or_zero,
    "worst_days": F.max,
}


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and aggregate the given ``MEASURES``."""
    return df.groupBy(*keys).agg(
        *(MEASURES[name](name).alias(name) for name in measures)
    )


def mean_lead_days() -> Column:
    """Return the mean lead time of an aggregated row, or null if none of its lines has a lead time."""
    return F.try_divide("total_days", "timed_lines")


def _add_measures(lines_df: DataFrame) -> DataFrame:
    lead_days = F.col("lead_time_days")
    return lines_df.withColumns(
        {
            "line_count": F.lit(1),
            "order_count": F.col("order_id").isNotNull().cast("int"),
            "timed_lines": lead_days.isNotNull().cast("int"),
            "total_days": lead_days,
            "worst_days": lead_days,
        }
    )


@dataclass(frozen=True)
class OrderBook:
    """Order lines together with the network that serves them.

    Callers specify the columns they need, so that deduplication shuffles only those. The same reports and
    models run on raw lines, where ``lead_time_days`` is the recorded lead time, and on the clean table, where it
    is the modelled one.
    """

    rows: DataFrame
    network: Network
    drop_copies: bool = True
    is_clean: bool = False

    @classmethod
    def of_raw(cls, order_lines: DataFrame, network: Network) -> "OrderBook":
        """Create a book from the order system's raw lines. Rows that share a ``line_id`` are duplicates."""
        recorded_days = (
            F.col("recorded_lead_days")
            if "recorded_lead_days" in order_lines.columns
            else F.lit(None)
        )
        typed_df = order_lines.withColumns(
            {
                "order_date": parse_day_first(F.col("order_date")),
                "lead_time_days": recorded_days.cast("int"),
            }
        )
        return cls(_add_measures(typed_df), network)

    @classmethod
    def of_clean(cls, clean_orders: DataFrame, network: Network) -> "OrderBook":
        """Create a book from the clean table (one row per line and factory) and the network it was prepared with."""
        return cls(
            _add_measures(clean_orders), network, drop_copies=False, is_clean=True
        )

    @property
    def lead_time_source(self) -> str:
        """The input column that ``lead_time_days`` comes from."""
        return "lead_time_days" if self.is_clean else "recorded_lead_days"

    def where(self, condition: Column) -> "OrderBook":
        return replace(self, rows=self.rows.where(condition))

    def having(self, *columns: str) -> "OrderBook":
        """Filter to lines where all the given columns are non-null."""
        return self.where(
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        )

    def with_columns(self, **columns: Column) -> "OrderBook":
        return replace(self, rows=self.rows.withColumns(columns))

    def keeping_copies(self) -> "OrderBook":
        """Skip the deduplication shuffle. Use when there are no duplicates or they cannot affect the result."""
        return replace(self, drop_copies=False)

    def lines(self, *columns: str) -> DataFrame:
        """Return the given columns with one row per order line."""
        book = self.where(F.col("is_current")) if self.is_clean else self
        return book._once(*columns).select(*columns)

    def factory_lines(
        self,
        *columns: str,
        keep_unmapped: bool = False,
        mapping: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``factory`` and the given columns, with one row per line and factory that makes its product.

        For raw lines, a materialized ``mapping`` with a ``product_rows`` count can replace the network's mapping, and
        ``columns`` may include its extra columns. Deduplication and the join then share a single shuffle.
        """
        df = self.rows
        how = "left" if keep_unmapped else "inner"
        if mapping is not None:
            line_columns = (name for name in columns if name not in mapping.columns)
            lines_df = self.keeping_copies()._once("product_name", *line_columns)
            options = {"drop_copies": self.drop_copies, "counted_in": "product_rows"}
            df = join_lookup(
                lines_df, mapping, ["product_name"], ["line_id"], how, **options
            )
        elif not self.is_clean:
            df = self.network.attach_factory(
                self._once("product_name", *columns), how, key_source=self.rows
            )
        return df.select("factory", *columns)

    def totals(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate the given ``MEASURES`` by ``keys``. Null keys form their own group.

        Sums only need the distinct line count for each set of values. Adjacent ids are therefore packed into a
        64-bit bitmap, where duplicates set the same bit, and the bitmaps are shuffled instead of the lines.
        Adjacent ids rarely share a product, so per-product totals repartition the lines before building the bitmaps.
        """
        if not self.drop_copies:
            return aggregate_measures(self.lines(*keys, *measures), keys, measures)
        bitmap = F.bit_or(F.expr("shiftleft(1L, cast(line_id & 63 AS int))"))
        word_index = F.shiftright("line_id", 6).alias("_word")
        df = self.rows.select(word_index, *dict.fromkeys(["line_id", *keys, *measures]))
        if "product_name" in keys:
            df = repartition_by_size(df, "_word")
        counts_df = df.groupBy("_word", *keys, *measures).agg(
            F.bit_count(bitmap).alias("lines")
        )
        line_count = F.col("lines").cast("bigint")
        weighted_measures = {
            name: F.col(name) * line_count
            for name in measures
            if MEASURES[name] is not F.max
        }
        return aggregate_measures(
            counts_df.withColumns(weighted_measures), keys, measures
        )

    def product_totals(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Compute ``totals`` by ``product_name`` and ``keys`` when cardinality is too high for bitmaps to help.

        Deduplication partitions the lines by product, so they are partially aggregated before the next shuffle.
        """
        keys = ["product_name", *keys]
        lines_df = self.keeping_copies()._once(*keys, *measures)
        if not self.drop_copies or estimate_partition_count(lines_df) == 1:
            return self.totals(keys, *measures)
        return aggregate_measures(
            deduplicate_with_salting(lines_df, ["product_name"], ["line_id"]),
            keys,
            measures,
        )

    def factory_totals(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Aggregate the given ``MEASURES`` by ``factory`` and ``keys``.

        Lines are pre-aggregated per product before joining the mapping, so a best-seller does not become a hot key.
        """
        df = self.rows
        if not self.is_clean:
            product_totals_df = self.totals(
                list(dict.fromkeys(["product_name", *keys])), *measures
            )
            df = product_totals_df.join(self.network.mapping, "product_name")
        return aggregate_measures(df, ["factory", *keys], measures)

    def staged(self, materialize: Materializer, *columns: str) -> "OrderBook":
        """Return a deduplicated, materialized book of the given columns, for jobs that run many reports."""
        factory_columns = ["factory", "is_current"] if self.is_clean else []
        return replace(
            self,
            rows=materialize(self._once(*factory_columns, "product_name", *columns)),
            drop_copies=False,
        )

    def condensed(self, keys: Sequence[str], *measures: str) -> "OrderBook":
        """Return a book pre-aggregated by product and ``keys`` in one pass, for jobs that need several rollups."""
        factory_columns = ["factory", "is_current"] if self.is_clean else []
        totals_df = replace(self, is_clean=False).totals(
            [*factory_columns, "product_name", *keys], *measures
        )
        return replace(self, rows=stage(totals_df), drop_copies=False)

    def _once(self, *columns: str) -> DataFrame:
        id_columns = ["line_id"] if "line_id" in self.rows.columns else []
        df = self.rows.select(*dict.fromkeys([*id_columns, *columns]))
        return (
            repartition_by_size(df, *df.columns).distinct() if self.drop_copies else df
        )
