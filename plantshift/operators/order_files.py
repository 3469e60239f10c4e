"""Parse landed order files: CSV text where each file has its own header and any record may be malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plantshift.functions.csv_text import parse_field, split_fields, split_lines
from plantshift.operators.joins import join_lookup
from plantshift.operators.sizing import estimate_task_count
from plantshift.sources.csv_tables import header_of
from plantshift.sources.scratch import stage
from plantshift.sources.tables import SCHEMAS, get_required_columns

ORDER_COLUMNS = {
    name: "date" if name == "order_date" else SCHEMAS["order_lines"][name]
    for name in get_required_columns("order_lines")
}
REQUIRED_HEADERS = sorted(map(header_of, ORDER_COLUMNS))

LINES_PER_BLOCK = 500
STORED_BYTES_PER_TASK = 32 << 20


def read_records(order_files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, setting ``fault`` and ``raw_text`` if it is malformed."""
    lines_df = _split_into_blocks(order_files).select(
        "*", F.posexplode("lines").alias("offset", "raw_text")
    )
    split_df = lines_df.where(F.col("raw_text") != "").select(
        "file_id",
        (F.col("first_line") + F.col("offset")).alias("line_no"),
        "raw_text",
        "headers",
        "positions",
        "extra_headers",
        split_fields(F.col("raw_text")).alias("fields"),
    )
    raw_fields_df = split_df.withColumns(
        {
            f"{name}_text": _get_field_at(F.col("positions")[index])
            for index, name in enumerate(ORDER_COLUMNS)
        }
    )
    typed_df = raw_fields_df.withColumns(
        {
            name: parse_field(F.col(f"{name}_text"), DataType.fromDDL(dtype))
            for name, dtype in ORDER_COLUMNS.items()
        }
    )
    extras = F.transform(
        "extra_headers",
        lambda header: _get_field_at(F.array_position("headers", header).cast("int")),
    )
    return typed_df.withColumn("fault", _get_first_parse_error()).select(
        "file_id",
        "line_no",
        *ORDER_COLUMNS,
        F.when(F.isnotnull("fields"), F.map_from_arrays("extra_headers", extras)).alias(
            "extra_columns"
        ),
        F.when(F.isnotnull("fault"), F.col("raw_text")).alias("raw_text"),
        "fault",
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid, typed records. Non-required columns are kept in the ``extra_columns`` map, keyed by header."""
    return records_df.where(F.isnull("fault")).drop("raw_text", "fault")


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, each with its file, line number, raw text and first parse error."""
    return records_df.where(F.isnotnull("fault")).select(
        "file_id", "line_no", "raw_text", "fault"
    )


def audit_files(order_files: DataFrame) -> DataFrame:
    """Report each file's missing headers, valid and malformed record counts, and any earlier file it duplicates."""
    # Compare contents by SHA-256 digest so that duplicate detection does not shuffle the file text.
    text = F.nullif(F.col("csv_text"), F.lit(""))
    headers = _parse_headers(split_lines(F.substring_index(text, "\n", 2)))
    files_df = stage(
        order_files.select(
            "file_id",
            "file_name",
            F.array_join(F.array_except(F.lit(REQUIRED_HEADERS), headers), ",").alias(
                "missing_columns"
            ),
            F.sha2(text, 256).alias("digest"),
        )
    )
    originals_df = (
        files_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"))
    )
    counts_df = (
        read_records(order_files)
        .groupBy("file_id")
        .agg(F.count("*").alias("record_count"), F.count("fault").alias("bad_records"))
    )
    return (
        join_lookup(files_df, originals_df, ["digest"], ["file_id"], "left")
        .join(counts_df, "file_id", "left")
        .fillna(0, ["record_count", "bad_records"])
        .select(
            "file_id",
            "file_name",
            "missing_columns",
            "record_count",
            (F.col("record_count") - F.col("bad_records")).alias("good_records"),
            "bad_records",
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )


def _parse_headers(lines: Column) -> Column:
    """Parse the headers from the first line, returning an empty array if its quoting is malformed."""
    return F.coalesce(split_fields(lines[0]), F.array().cast("array<string>"))


def _split_into_blocks(order_files: DataFrame) -> DataFrame:
    """Split files into blocks of lines with their headers, and repartition so a large file is parsed in parallel."""
    files_df = order_files.select(
        "file_id", split_lines(F.col("csv_text")).alias("lines")
    )
    files_df = files_df.withColumn("headers", _parse_headers(F.col("lines")))
    blocks = F.transform(
        F.sequence(
            F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_BLOCK)
        ),
        lambda start: F.struct(
            start.alias("first_line"),
            F.slice("lines", start, LINES_PER_BLOCK).alias("lines"),
        ),
    )
    positions = F.array(
        *(
            F.array_position("headers", header_of(name)).cast("int")
            for name in ORDER_COLUMNS
        )
    )
    return files_df.select(
        "file_id",
        "headers",
        positions.alias("positions"),
        F.array_except("headers", F.lit(REQUIRED_HEADERS)).alias("extra_headers"),
        F.inline(blocks),
    ).repartition(
        estimate_task_count(order_files, STORED_BYTES_PER_TASK), "file_id", "first_line"
    )


def _get_field_at(position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or missing."""
    return F.nullif(F.get("fields", position - 1), F.lit(""))


def _get_first_parse_error() -> Column:
    error = (
        F.when(F.array_contains("positions", 0), "missing_header")
        .when(F.isnull("fields"), "broken_quoting")
        .when(F.size("fields") != F.size("headers"), "wrong_field_count")
    )
    for name, dtype in ORDER_COLUMNS.items():
        if dtype != "string":
            error = error.when(
                F.isnotnull(f"{name}_text") & F.isnull(name), f"bad_{name}"
            )
    return error
