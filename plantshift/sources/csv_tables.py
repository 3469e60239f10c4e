"""CSV files with headers: lossless exports, and imports that match columns by header name."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantshift.sources.tables import (
    get_declared_types,
    require_columns,
    get_required_columns,
)

# Standard CSV dialect: quotes are escaped by doubling, whitespace is preserved, and null is an empty field.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from values that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files cannot be split across tasks, so limit the size of each exported file.
RECORDS_PER_FILE = 500_000

# Corrupt record column, which holds the raw text of a malformed record. No header maps to this name.
RAW_TEXT = "_raw_text"


def header_of(column: str) -> str:
    """Convert a column name to its business CSV header, e.g. ``gross_profit`` to ``Gross Profit``."""
    return (
        "Row ID"
        if column == "line_id"
        else re.sub(r"\bId$", "ID", column.replace("_", " ").title())
    )


def column_of(header: str) -> str:
    """Convert a CSV header to its column name, e.g. ``Gross Profit`` to ``gross_profit``."""
    return (
        "line_id"
        if header == "Row ID"
        else re.sub(r"\W+", "_", header).strip("_").lower()
    )


def rename_to_csv_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*map(header_of, df.columns))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame to a directory of UTF-8 CSV files with headers."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path, mode=mode)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. Values round-trip unchanged, except that empty strings become null."""
    return _create_csv_reader(spark).schema(schema).csv(path)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a lookup table from a CSV file, or a directory of files with the same layout, in any column order.

    Declared columns use their declared types and the rest are read as strings. Values may contain line breaks. A
    missing required header raises ``ValueError``; a value that cannot be parsed as its type fails the job.
    """
    schema = _build_schema_from_header(
        spark, path, get_declared_types(table), get_required_columns(table)
    )
    return (
        _create_csv_reader(spark)
        .schema(schema)
        .csv(path)
        .toDF(*map(column_of, schema.names))
    )


def read_order_records(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    customer_id_type: str = "string",
) -> DataFrame:
    """Read order lines like ``read_csv_table``, but capture malformed records in ``RAW_TEXT`` instead of failing.

    Files are splittable across tasks unless ``multi_line`` is set to allow line breaks inside values. Files without a
    ``Row ID`` get monotonically increasing IDs that preserve file order. Materialize the result before using it: Spark
    validates only the columns it reads, and the generated IDs depend on how it partitions the files.
    """
    required_columns = [
        name for name in get_required_columns("order_lines") if name != "line_id"
    ]
    schema = _build_schema_from_header(
        spark,
        path,
        get_declared_types("order_lines") | {"customer_id": customer_id_type},
        required_columns,
    )
    columns = [*map(column_of, schema.names), RAW_TEXT]
    reader = _create_csv_reader(spark).options(
        multiLine=multi_line, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_TEXT
    )
    df = reader.schema(schema.add(RAW_TEXT, "string")).csv(path).toDF(*columns)
    return (
        df
        if "line_id" in columns
        else df.select(F.monotonically_increasing_id().alias("line_id"), "*")
    )


def split_records(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized records into parsed order lines and malformed records (``line_id, raw_text``)."""
    malformed_df = records_df.where(F.isnotnull(RAW_TEXT)).select(
        "line_id", F.col(RAW_TEXT).alias("raw_text")
    )
    return records_df.where(F.isnull(RAW_TEXT)).drop(RAW_TEXT), malformed_df


def _build_schema_from_header(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    required_columns: Collection[str],
) -> StructType:
    headers = _create_csv_reader(spark).csv(path).columns
    require_columns(headers, map(header_of, required_columns), path)
    schema = StructType()
    for header in headers:
        schema.add(
            header, StructType.fromDDL(column_types.get(column_of(header), "string"))
        )
    return schema


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
