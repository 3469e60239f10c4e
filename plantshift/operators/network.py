"""Supply network reference data: the product-factory mapping, factory coordinates and region centres."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantshift.functions.geo import haversine_miles
from plantshift.operators.joins import cross_join_options, join_lookup, join_dimension

NETWORK_TABLES = ("product_factories", "factories", "region_centers")

# Latitude and longitude of the standard sales regions, for datasets without a table of region centres.
STANDARD_CENTERS = {
    "Interior": (40.0, -95.0),
    "Atlantic": (39.0, -76.0),
    "Gulf": (30.0, -90.0),
    "Pacific": (37.0, -120.0),
}
# Geographic centre of the contiguous United States, the default destination for a missing or unknown region.
FALLBACK_CENTER = {"region_lat": 39.8283, "region_lon": -98.5795}


def add_distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``: miles from the row's factory to the centre of its region."""
    return rows.withColumn(
        "distance", haversine_miles("latitude", "longitude", "region_lat", "region_lon")
    )


@dataclass(frozen=True)
class Network:
    """Lookups over the ``NETWORK_TABLES``. Join keys are sensitive to case, whitespace and Unicode form."""

    tables: Mapping[str, DataFrame]

    @cached_property
    def mapping(self) -> DataFrame:
        """Distinct product-factory pairs. The table is maintained manually, so a product may have several factories."""
        return (
            self.tables["product_factories"]
            .select("product_name", "factory")
            .dropna()
            .distinct()
        )

    @cached_property
    def factories(self) -> DataFrame:
        return self.tables["factories"].select("factory", "latitude", "longitude")

    @cached_property
    def sites(self) -> DataFrame:
        """Factories that have both coordinates."""
        return self.factories.dropna()

    @cached_property
    def located_mapping(self) -> DataFrame:
        return join_dimension(self.mapping, self.sites, "factory", "left_semi")

    @cached_property
    def current_factories(self) -> DataFrame:
        """Each product's ``current_factory``: the first by name among its factories with coordinates."""
        return self.located_mapping.groupBy("product_name").agg(
            F.min("factory").alias("current_factory")
        )

    @cached_property
    def assignments(self) -> DataFrame:
        """``located_mapping`` with an ``is_current`` flag for each product's current factory."""
        current_factory = F.min("factory").over(Window.partitionBy("product_name"))
        return self.located_mapping.withColumn(
            "is_current", F.col("factory") == current_factory
        )

    def working_sites(self, orders_df: DataFrame) -> DataFrame:
        """Return the factories with coordinates that make at least one ``product_name`` in ``orders_df``."""
        products_df = orders_df.select("product_name").distinct()
        active_factories_df = (
            self.mapping.join(products_df, "product_name", "left_semi")
            .select("factory")
            .distinct()
        )
        return join_dimension(active_factories_df, self.sites, "factory")

    def attach_factory(
        self,
        lines_df: DataFrame,
        how: str = "left",
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join each order line to every factory that makes its product. A left join keeps unmapped lines."""
        return join_lookup(
            lines_df, self.mapping, ["product_name"], ["line_id"], how, key_source
        )

    def attach_site(self, rows: DataFrame) -> DataFrame:
        """Add the factory's ``latitude`` and ``longitude``, null where unknown."""
        return join_dimension(rows, self.factories, "factory", "left")

    def attach_center(self, rows: DataFrame) -> DataFrame:
        """Add ``region_lat`` and ``region_lon``; a missing or unknown region gets the fallback centre."""
        centers_df = self.tables["region_centers"].select("region", *FALLBACK_CENTER)
        return join_dimension(rows, centers_df, "region", "left").fillna(
            FALLBACK_CENTER
        )

    def attach_distance(self, rows: DataFrame) -> DataFrame:
        """Add origin and destination coordinates and ``distance``, which is null if the factory lacks coordinates."""
        return add_distance(self.attach_center(self.attach_site(rows)))

    def locate(self, rows: DataFrame) -> DataFrame:
        """Like ``attach_distance``, but keep only rows whose factory has coordinates."""
        return add_distance(
            self.attach_center(join_dimension(rows, self.sites, "factory"))
        )

    def from_every_site(self, rows: DataFrame, sites: DataFrame) -> DataFrame:
        """Cross join ``rows`` with ``sites`` and add the ``distance`` from each site to the row's region."""
        return add_distance(
            cross_join_options(self.attach_center(rows), sites, register=self.factories)
        )
