"""Row numbers and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.sources.scratch import checkpoint


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number for small results: one row per factory, region or ship mode, or a limit's output.

    All rows are sorted in a single partition. For data that grows with order volume, use ``add_row_numbers``.
    """
    return F.row_number().over(Window.orderBy(*order_by))


def get_top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task keeps its local top rows, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(global_row_number(*order_by).alias(output_column), "*")
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    per: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers within each group of the non-null ``per`` columns, for groups of any size.

    ``running`` maps extra output names to the columns to compute running totals of. ``order_by`` must have no ties.
    """
    amounts = {
        output_column: F.lit(1),
        **{name: F.col(column) for name, column in (running or {}).items()},
    }
    # Range boundaries are sampled. The checkpoint makes every reader, and any retried task, see the same ones.
    partitioned_df = checkpoint(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    return add_running_totals(partitioned_df, per, "_slice", order_by, amounts).drop(
        "_slice"
    )


def add_running_totals(
    df: DataFrame,
    per: Sequence[str],
    partition_column: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of ``amounts`` within each group, ordered by ``partition_column`` and then ``order_by``.

    This is a distributed prefix sum: each partition is summed independently, starting from an offset row with the
    totals of the preceding partitions. The group-wide window therefore processes only one row per partition.
    """
    keys = [*per, partition_column]
    offset_window = (
        Window.partitionBy(*per)
        .orderBy(partition_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = df.groupBy(*keys).agg(
        F.lit(True).alias("_carried"),
        *(
            F.sum(F.sum(amount)).over(offset_window).alias(name)
            for name, amount in amounts.items()
        ),
    )
    # Use a union because a join squares Spark's size estimate, which stalls the planner in iterative jobs.
    combined_df = df.withColumns({"_carried": F.lit(False), **amounts}).unionByName(
        offsets_df, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = combined_df.withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
    )
    return totals_df.where(~F.col("_carried")).drop("_carried")
