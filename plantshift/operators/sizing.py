"""DataFrame size estimates for choosing broadcast joins and partition counts."""

from pyspark.sql import Column, DataFrame, SparkSession

# A task that groups mostly distinct rows holds them all in memory, at tens of times their Parquet size.
SHARE_BYTES = 4 << 20
MAX_SHARES = 1 << 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters. Runs no Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a size-based task count for compute-heavy work, from one per core up to ``get_parallelism``."""
    spark = df.sparkSession
    tasks_by_size = -(-estimate_size_bytes(df) // bytes_per_task)
    return min(
        max(tasks_by_size, spark.sparkContext.defaultParallelism),
        get_parallelism(spark),
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the number of ``SHARE_BYTES`` partitions needed, rounded up to a multiple of the core count.

    The result is capped at ``MAX_SHARES``, and is 1 if the DataFrame is small, is streaming, or reads no files.
    """
    if rows.isStreaming:
        return 1
    # Spark estimates a join as the product of its sides, so cap the estimate at the total size of the source files.
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    file_relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    size_bytes = min(
        estimate_size_bytes(rows),
        sum(int(str(leaf.stats().sizeInBytes())) for leaf in file_relations),
    )
    if size_bytes <= SHARE_BYTES:
        return 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(num_cores * -(-size_bytes // (num_cores * SHARE_BYTES)), MAX_SHARES)


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition into bounded-size partitions, replacing the shuffle of a later grouping that includes ``keys``.

    Use this for aggregations that merge few rows, where Spark's partial hash aggregation of each file split is wasted.
    """
    num_partitions = estimate_partition_count(rows)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows
