"""Size-aware joins that broadcast small tables and salt hot keys when a broadcast is not possible."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.operators.sizing import (
    SHARE_BYTES,
    repartition_by_size,
    estimate_size_bytes,
    fits_broadcast,
    estimate_partition_count,
    get_parallelism,
)
from plantshift.sources.tables import create_small_table

# Broadcast threshold for dimension tables (sites, regions), which do not grow with order volume.
REGISTER_BYTES = 1 << 20
# Salt buckets are hash-partitioned across tasks, so they must be much smaller than a task to balance the load.
SHARES_PER_TASK = 16
KEY_SAMPLE_FRACTION = 0.02


def join_dimension(
    rows: DataFrame, register: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a dimension table, broadcasting it if small. Otherwise shuffle and let AQE handle any skew."""
    return rows.join(
        (
            F.broadcast(register)
            if estimate_size_bytes(register) <= REGISTER_BYTES
            else register
        ),
        key,
        how,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    drop_copies: bool = False,
    counted_in: str | None = None,
) -> DataFrame:
    """Inner or left join a large DataFrame, skewed on ``keys``, to a lookup table that may grow with it.

    A lookup within the session's broadcast threshold is broadcast. Otherwise each hot key is salted with a hash of
    the ``spread_by`` columns, with a bucket count proportional to its frequency, and only hot keys' lookup rows are
    replicated. Hot keys are detected in a sample of ``key_source`` (default: ``rows``), which may be any cheaper
    table with the same skew. Sampling affects only the partitioning, never the result. With ``drop_copies``,
    ``rows`` is deduplicated, reusing the join's shuffle.

    For a materialised lookup, ``counted_in`` may name a column of per-key row counts. This skips sampling and, if
    the lookup partitions are small, uses a shuffle hash join instead of a sort-merge join.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        left_df = (
            repartition_by_size(rows, *spread_by).distinct() if drop_copies else rows
        )
        return left_df.join(F.broadcast(lookup), keys, how)

    num_partitions = max(
        estimate_partition_count(rows) if drop_copies else 1,
        get_parallelism(rows.sparkSession),
    )
    if counted_in:
        key_counts_df = lookup.groupBy(F.xxhash64(*keys).alias("_key")).agg(
            F.sum(counted_in).alias("count")
        )
    else:
        key_counts_df = _sample_key_counts(
            rows if key_source is None else key_source, keys
        )
    hot_keys_df = _compute_hot_key_salt_counts(key_counts_df, num_partitions)
    # The source partition ID spreads out even identical rows and, unlike a random salt, is stable across task retries.
    salt = (
        F.hash(*spread_by)
        if drop_copies
        else F.hash(*spread_by, F.spark_partition_id())
    )
    left_df = _add_salt(rows, keys, hot_keys_df, F.pmod(salt, "_shares"))
    if drop_copies:
        left_df = left_df.repartition(num_partitions, *keys, "_share").distinct()
    right_df = _add_salt(
        lookup, keys, hot_keys_df, F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    if (
        counted_in
        and estimate_size_bytes(lookup) * SHARES_PER_TASK
        <= num_partitions * SHARE_BYTES
    ):
        right_df = right_df.hint("shuffle_hash")
    return left_df.join(right_df, [*keys, "_share"], how).drop("_share")


def deduplicate_with_salting(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the distinct rows, partitioned by ``keys``. Hot keys are salted as in ``join_lookup``."""
    keys = list(keys)
    num_partitions = estimate_partition_count(rows)
    hot_keys_df = _compute_hot_key_salt_counts(
        _sample_key_counts(rows, keys), num_partitions
    )
    salted_df = _add_salt(
        rows, keys, hot_keys_df, F.pmod(F.hash(*spread_by), "_shares")
    )
    return (
        salted_df.repartition(num_partitions, *keys, "_share").distinct().drop("_share")
    )


def _add_salt(
    rows: DataFrame, keys: list[str], hot: DataFrame, share: Column
) -> DataFrame:
    """Add the salt column ``_share``. The ``share`` expression may reference ``_shares``, the key's bucket count."""
    joined_df = rows.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot), "_key", "left"
    )
    return (
        joined_df.fillna({"_shares": 1})
        .withColumn("_share", share)
        .drop("_key", "_shares")
    )


def _sample_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.select(F.xxhash64(*keys).alias("_key"))
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )


def _compute_hot_key_salt_counts(counts: DataFrame, num_partitions: int) -> DataFrame:
    """Return the hash and salt bucket count of each key too frequent to fit in a single bucket.

    The number of hot keys is bounded by the total number of buckets.
    """
    total_buckets = SHARES_PER_TASK * num_partitions
    salt_count = F.ceil(
        F.try_divide(
            F.col("count") * total_buckets, counts.agg(F.sum("count")).scalar()
        )
    )
    hot_keys_df = counts.select("_key", salt_count.alias("_shares")).where(
        F.col("_shares") > 1
    )
    # Materialise the result so both sides of the join are guaranteed to see the same salt counts.
    return create_small_table(
        counts.sparkSession, hot_keys_df.collect(), "_key bigint, _shares int"
    )


def cross_join_options(
    rows: DataFrame, options_df: DataFrame, register: DataFrame
) -> DataFrame:
    """Cross join ``rows`` with ``options_df``, a subset of the dimension table ``register``.

    For a small dimension table, the options are sent to each task as one array, which avoids shuffling ``rows``.
    Otherwise they are bucketed into arrays of about ``REGISTER_BYTES`` and joined on the bucket number.
    """
    options_array = F.collect_list(F.struct(*options_df.columns)).alias("_options")
    num_buckets = math.ceil(estimate_size_bytes(register) / REGISTER_BYTES)
    if num_buckets <= 1:
        with_options_df = rows.withColumn(
            "_options", options_df.agg(options_array).scalar()
        )
    else:
        buckets_df = options_df.groupBy(
            F.pmod(F.hash(*options_df.columns), F.lit(num_buckets)).alias("_pack")
        ).agg(options_array)
        replicated_df = rows.withColumn(
            "_pack", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
        with_options_df = join_lookup(
            replicated_df, buckets_df, ["_pack"], spread_by=rows.columns
        )
    return with_options_df.select(*rows.columns, F.inline("_options"))
