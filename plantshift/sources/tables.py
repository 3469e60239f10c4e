"""Schemas and readers for the input tables, which are stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantshift.sources.files import Location

MONEY = "decimal(18,4)"

# Value columns of an order line. Each correction carries a full replacement for all of them.
LINE_VALUES = {
    "order_id": "string",
    "order_date": "string",
    "ship_mode": "string",
    "division": "string",
    "region": "string",
    "product_name": "string",
    "sales": MONEY,
    "units": "int",
    "cost": MONEY,
    "gross_profit": MONEY,
    "recorded_lead_days": "int",
}

SCHEMAS = {
    "order_lines": {
        "line_id": "bigint",
        **LINE_VALUES,
        "ship_date": "string",
        "customer_id": "bigint",
        "note": "string",
        "entered_at": "timestamp_ntz",
    },
    "order_corrections": {
        "change_id": "bigint",
        "line_id": "bigint",
        "changed_at": "timestamp_ntz",
        "cancelled": "boolean",
        **LINE_VALUES,
    },
    "order_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "product_factories": {
        "division": "string",
        "product_name": "string",
        "factory": "string",
    },
    "factories": {"factory": "string", "latitude": "double", "longitude": "double"},
    "region_centers": {
        "region": "string",
        "region_lat": "double",
        "region_lon": "double",
    },
    "recommendation_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "product_name": "string",
        "priority": "string",
        "target_region": "string",
    },
}

# No job inspects these columns, so they can have any type.
OPAQUE_COLUMNS = {"ship_date", "customer_id", "note"}
OPTIONAL_COLUMNS = {
    "order_lines": {"recorded_lead_days", "entered_at", *OPAQUE_COLUMNS}
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_declared_types(table: str) -> dict[str, str]:
    """Return the declared column types that jobs rely on, excluding opaque columns."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name not in OPAQUE_COLUMNS
    }


def get_required_columns(table: str) -> list[str]:
    return [
        name for name in SCHEMAS[table] if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise a ``ValueError`` listing the missing required columns, if there are any."""
    if missing := sorted(set(required_columns) - set(columns)):
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def get_table_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    return Location(spark, str(data_dir)) / f"{table}.parquet"


def find_table(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Return an input table's location, or raise ``FileNotFoundError`` if it does not exist."""
    location = get_table_location(spark, data_dir, table)
    if not location.exists():
        raise FileNotFoundError(
            f"Input table {table} is missing: nothing lies at {location}"
        )
    return location


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and check that its required columns exist. Extra columns are preserved."""
    df = spark.read.parquet(str(find_table(spark, data_dir, table)))
    require_columns(df.columns, get_required_columns(table), table)
    return df


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so Spark knows their size."""
    schema = StructType.fromDDL(ddl)
    column_values = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, map(list, column_values)))), schema
    )


class InputTables(dict[str, DataFrame]):
    """Input tables keyed by name. They are loaded lazily, so only the tables a job reads need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark, self._data_dir = spark, data_dir

    def __missing__(self, table: str) -> DataFrame:
        return self.setdefault(table, read_table(self._spark, self._data_dir, table))
