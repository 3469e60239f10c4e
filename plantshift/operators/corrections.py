"""Apply a change log (CDC) to order lines.

Conflicts are resolved by last-write-wins: the latest ``changed_at``, then the highest ``change_id``. Cancelled lines
are kept as tombstones, so a late-arriving older change cannot restore them. Applying changes is therefore
order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.operators.sizing import repartition_by_size
from plantshift.sources.tables import LINE_VALUES, SCHEMAS

VERSION_COLUMNS = ("change_id", "changed_at", "cancelled", *LINE_VALUES)

# Partition expression for tables keyed by line. Corrections mostly affect recent lines, which share partitions.
LINE_RANGE_PARTITION_EXPR = "line_id div 16777216"
# Lines whose IDs differ only in this many low-order bits go to the same shuffle partition.
ID_RANGE_BITS = 14


def repartition_by_id_range(lines_df: DataFrame) -> DataFrame:
    """Repartition lines into bounded-size partitions by ID range (``run``), as adjacent IDs compress well together."""
    return repartition_by_size(
        lines_df.withColumn("run", F.shiftright("line_id", ID_RANGE_BITS)), "run"
    )


def to_initial_versions(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert lines to deduplicated change records that sort before any real change, keeping ``extra_cols``."""
    null_defaults = {
        name: F.lit(None).cast(SCHEMAS["order_corrections"][name])
        for name in VERSION_COLUMNS
    }
    existing_cols = {
        name: F.col(name) for name in LINE_VALUES if name in lines_df.columns
    }
    versions_df = lines_df.withColumns(
        null_defaults | existing_cols | {"cancelled": F.lit(False)}
    )
    return (
        repartition_by_id_range(
            versions_df.select("line_id", *VERSION_COLUMNS, *extra_cols)
        )
        .distinct()
        .drop("run")
    )


def get_latest_versions(changes_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest change for each line, with ``extra_aggs`` computed over all of the line's changes."""
    latest_version = F.max_by(F.struct(*VERSION_COLUMNS), _version_order_key()).alias(
        "newest"
    )
    latest_df = changes_df.groupBy("line_id").agg(latest_version, *extra_aggs)
    return latest_df.select("line_id", "newest.*", *latest_df.columns[2:])


def merge_versions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert newer versions from ``incoming_df`` into ``stored_df``.

    Both must have one version per line. The comparison reads only the stored line IDs and version ordering keys.
    """
    stored_keys_df = stored_df.join(incoming_df, "line_id", "left_semi").select(
        "line_id", _version_order_key().alias("held")
    )
    upserts_df = (
        incoming_df.join(stored_keys_df, "line_id", "left")
        .where(F.isnull("held") | (_version_order_key() > F.col("held")))
        .drop("held")
    )
    return stored_df.join(upserts_df, "line_id", "left_anti").unionByName(upserts_df)


def get_active_lines(versions_df: DataFrame) -> DataFrame:
    """Return the lines that are not cancelled, with the ``change_id`` of their last update, if any."""
    return versions_df.where(~F.col("cancelled")).select(
        "line_id", *LINE_VALUES, "change_id"
    )


def _version_order_key() -> Column:
    return F.struct("changed_at", "change_id")
