"""Ordinal encoding of products, factories, regions and ship modes.

Codes are stored in a lookup table and applied with joins. The product catalogue is unbounded, so it cannot be held
as a list inside the model, as it would be with MLlib's ``StringIndexer``.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.operators.joins import join_lookup, join_dimension
from plantshift.operators.ranking import add_row_numbers
from plantshift.sources.files import Location

CODE_COLUMNS = {
    "product_name": "product_code",
    "factory": "factory_code",
    "region": "region_code",
    "ship_mode": "ship_mode_code",
}


def category_codes(rows: DataFrame) -> DataFrame:
    """Return ``feature, value, code`` for each categorical column in ``rows``, indexed from 0 in code point order."""
    values_df = rows.unpivot(
        [], [name for name in CODE_COLUMNS if name in rows.columns], "feature", "value"
    ).distinct()
    numbered_df = add_row_numbers(values_df, ["value"], "position", per=["feature"])
    return numbered_df.select(
        "feature", "value", (F.col("position") - 1).cast("int").alias("code")
    )


def is_fully_encoded() -> Column:
    """Return a predicate that is true when every code column is non-null."""
    return F.expr(
        " AND ".join(f"{code_col} IS NOT NULL" for code_col in CODE_COLUMNS.values())
    )


def unseen_reason() -> Column:
    """Return the reason an encoded row cannot be scored, such as ``unseen_region``, or null if it is fully encoded."""
    return F.coalesce(
        *(
            F.when(F.isnull(code_col), f"unseen_{feature}")
            for feature, code_col in CODE_COLUMNS.items()
        )
    )


@dataclass(frozen=True)
class Encoders:
    """Persisted category codes, partitioned by feature so that each join gets its own size estimate.

    A new value shifts the codes after it, so encoded rows are valid only with encoders of the same ``version``.
    """

    location: Location
    version: str

    @classmethod
    def save(
        cls, codes: DataFrame, location: Location, version: str | None = None
    ) -> "Encoders":
        codes.write.option("partitionOverwriteMode", "static").parquet(
            str(location), "overwrite", "feature"
        )
        (location / "_version.json").write_json(version or uuid.uuid4().hex)
        return cls.load(location)

    @classmethod
    def load(cls, location: Location) -> "Encoders":
        if not (location / "_version.json").exists():
            raise FileNotFoundError(f"No encoders are saved at {location}")
        return cls(location, (location / "_version.json").read_json())

    def copy_to(self, location: Location) -> "Encoders":
        return self.save(self.codes(), location, self.version)

    def codes(self) -> DataFrame:
        codes_df = self.location.spark.read.schema(
            "value string, code int, feature string"
        ).parquet(str(self.location))
        return codes_df.select("feature", "value", "code")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add a code column for each categorical column in ``rows`` that lacks one. Unseen values map to null."""
        for feature, code_col in CODE_COLUMNS.items():
            if feature not in rows.columns or code_col in rows.columns:
                continue
            if feature == "product_name":
                salt_cols = ["line_id"] if "line_id" in rows.columns else rows.columns
                rows = join_lookup(
                    rows, self._lookups[feature], [feature], salt_cols, "left"
                )
            else:
                rows = join_dimension(rows, self._lookups[feature], feature, "left")
        return rows

    def known(self, rows: DataFrame, feature: str) -> DataFrame:
        """Filter to the rows whose ``feature`` value (factory, region or ship mode) has a code."""
        return join_dimension(rows, self._lookups[feature], feature, "left_semi")

    @cached_property
    def _lookups(self) -> dict[str, DataFrame]:
        dir_entries = self.location.names()
        lookups = {}
        for feature, code_col in CODE_COLUMNS.items():
            partition_paths = [
                str(self.location / name)
                for name in dir_entries
                if name == f"feature={feature}"
            ]
            codes_df = self.location.spark.read.schema(
                "value string, code int"
            ).parquet(*partition_paths)
            lookups[feature] = codes_df.toDF(feature, code_col)
        return lookups
