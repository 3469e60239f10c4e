"""CSV import and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.operators import order_files
from plantshift.operators.network import STANDARD_CENTERS, Network
from plantshift.operators.prepare import build_clean_lines
from plantshift.plans.inputs import open_network
from plantshift.plans.preparation import REJECTED_ORDERS, store_clean_orders
from plantshift.sources.csv_tables import (
    read_csv_table,
    read_export,
    read_order_records,
    split_records,
    write_csv,
)
from plantshift.sources.scratch import interim_tables
from plantshift.sources.tables import (
    SCHEMAS,
    to_ddl,
    read_table,
    create_small_table,
    get_table_location,
)
from plantshift.sources.warehouse import Warehouse

INGESTED_ORDERS = "ingested_orders"
REJECTED_RECORDS = "rejected_records"
MALFORMED_RECORDS = "malformed_records"
CSV_EXPORT = "clean_orders_csv"

_PREPARED_COLUMNS = (
    "order_id",
    "order_date",
    "ship_mode",
    "customer_id",
    "division",
    "region",
    "product_name",
    "sales",
    "units",
    "cost",
    "gross_profit",
    "distance",
    "lead_time_days",
    "ship_date",
)


def ingest_order_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load landed order files into a typed table, resolving each file's columns from its own header.

    Malformed records are written to ``rejected_records`` with their file, line number, raw text and error.
    Records and files are not deduplicated.
    """
    store = Warehouse.open(spark, warehouse)
    with interim_tables(spark) as materialize:
        records_df = materialize(
            order_files.read_records(read_table(spark, data_dir, "order_files"))
        )
        store.write(REJECTED_RECORDS, order_files.get_malformed_records(records_df))
        return store.write(
            INGESTED_ORDERS, order_files.get_valid_records(records_df)
        ).drop("extra_columns")


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed order file for missing columns, malformed records and duplicate delivery."""
    return order_files.audit_files(read_table(spark, data_dir, "order_files"))


def load_dimensions(
    spark: SparkSession, mapping_csv: str, factories_csv: str
) -> DataFrame:
    """Load the product mapping and factories from CSV, and join the factory coordinates onto each mapping row."""
    mapping_df = read_csv_table(spark, mapping_csv, "product_factories")
    network = Network({"factories": read_csv_table(spark, factories_csv, "factories")})
    enriched_df = network.attach_site(mapping_df.select(*SCHEMAS["product_factories"]))
    return enriched_df.select(*SCHEMAS["product_factories"], "latitude", "longitude")


def import_csv_tables(
    spark: SparkSession,
    data_dir: str,
    orders_csv: str,
    mapping_csv: str,
    factories_csv: str,
    centers_csv: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Populate a new data directory from CSV files as input for the other jobs, and return the order lines.

    Malformed order records are written to ``malformed_records``. Set ``multi_line`` if order fields contain line
    breaks; each file is then read by a single task. Without ``centers_csv``, the four standard regions are used.
    Existing tables are never overwritten.
    """
    tables = {
        "product_factories": read_csv_table(spark, mapping_csv, "product_factories"),
        "factories": read_csv_table(spark, factories_csv, "factories"),
        "region_centers": (
            read_csv_table(spark, centers_csv, "region_centers")
            if centers_csv
            else _build_default_region_centers(spark)
        ),
    }
    with interim_tables(spark) as materialize:
        lines_df, malformed_df = split_records(
            materialize(read_order_records(spark, orders_csv, multi_line))
        )
        for name, df in {
            "order_lines": lines_df,
            MALFORMED_RECORDS: malformed_df,
            **tables,
        }.items():
            df.write.parquet(str(get_table_location(spark, data_dir, name)))
    return read_table(spark, data_dir, "order_lines")


def prepare_csv_orders(
    spark: SparkSession,
    data_dir: str,
    orders_csv: str,
    mapping_csv: str,
    factories_csv: str,
    warehouse: str | None = None,
    multi_line: bool = False,
    customer_id_type: str = "bigint",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and store the clean table from three CSV files, and return the ``status`` of every order line.

    The status is ``clean``, the rejection reason from ``rejected_orders``, or ``bad_record`` if any record for the
    line is in ``malformed_records``. Only ``region_centers`` is read from the data directory; if it is missing, the
    four standard regions are used. See ``import_csv_tables`` for ``multi_line``.
    """
    store = Warehouse.open(spark, warehouse)
    has_centers = get_table_location(spark, data_dir, "region_centers").exists()
    tables = {
        "product_factories": read_csv_table(spark, mapping_csv, "product_factories"),
        "factories": read_csv_table(spark, factories_csv, "factories"),
        "region_centers": (
            read_table(spark, data_dir, "region_centers")
            if has_centers
            else _build_default_region_centers(spark)
        ),
    }
    with interim_tables(spark) as materialize:
        lines_df, malformed_df = split_records(
            materialize(
                read_order_records(spark, orders_csv, multi_line, customer_id_type)
            )
        )
        network = Network({name: materialize(df) for name, df in tables.items()})
        malformed_ids_df = (
            store.write(MALFORMED_RECORDS, malformed_df)
            .select("line_id")
            .dropna()
            .distinct()
        )
        clean_df = store_clean_orders(
            lines_df.join(malformed_ids_df, "line_id", "left_anti"),
            network,
            store,
            seed,
        )
    output_columns = (name for name in _PREPARED_COLUMNS if name in clean_df.columns)
    rejected_df = store.read(REJECTED_ORDERS).select(
        "line_id", "factory", F.col("reason").alias("status")
    )
    return (
        clean_df.select(
            "line_id", "factory", F.lit("clean").alias("status"), *output_columns
        )
        .unionByName(rejected_df, allowMissingColumns=True)
        .unionByName(
            malformed_ids_df.withColumn("status", F.lit("bad_record")),
            allowMissingColumns=True,
        )
    )


def export_orders_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export all clean order columns as CSV with a header, then read the export back and return its main columns."""
    clean_df = build_clean_lines(
        read_table(spark, data_dir, "order_lines"), open_network(spark, data_dir), seed
    )
    export_dir = str(Warehouse.open(spark, warehouse) / CSV_EXPORT)
    write_csv(clean_df, export_dir, mode="overwrite")
    output_columns = (
        "line_id",
        "factory",
        "order_id",
        "order_date",
        "ship_mode",
        "region",
        "product_name",
        "sales",
        "units",
        "distance",
        "note",
        "lead_time_days",
        "ship_date",
    )
    return read_export(spark, export_dir, clean_df.schema).select(
        *(c for c in output_columns if c in clean_df.columns)
    )


def _build_default_region_centers(spark: SparkSession) -> DataFrame:
    centers = [(region, *center) for region, center in STANDARD_CENTERS.items()]
    return create_small_table(
        spark, centers, to_ddl(SCHEMAS["region_centers"])
    ).coalesce(1)
