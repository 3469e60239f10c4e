"""Tests for the join and ranking operators that avoid single-task bottlenecks on large or skewed tables."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from plantshift.operators import joins
from plantshift.operators.ranking import add_row_numbers
from plantshift.operators.sizing import fits_broadcast
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    cold_keys_df = spark.range(0, 500, 2).select(
        F.col("id").cast("string").alias("key"), F.col("id").alias("value")
    )
    return cold_keys_df.union(spark.range(2).select(F.lit("hot"), "id"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        joins.join_lookup(skewed, lookup, ["key"], ["id"], how),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    skewed, lookup, as_if_large
):
    def get_max_partition_fraction(df):
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.5
    assert (
        get_max_partition_fraction(
            joins.join_lookup(skewed, lookup, ["key"], ["id"], "left")
        )
        < 0.3
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**17).join(spark.range(10**17), "id"))


@pytest.mark.parametrize("register_bytes", [joins.REGISTER_BYTES, 16])
def test_cross_join_returns_all_pairs_regardless_of_dimension_size(
    spark, monkeypatch, register_bytes
):
    monkeypatch.setattr(joins, "REGISTER_BYTES", register_bytes)
    sites_df = spark.range(9).toDF("site")
    pairs_df = joins.cross_join_options(
        spark.range(4), sites_df.where("site != 2"), sites_df
    )
    assert_same_rows(
        pairs_df,
        [(row_id, site) for row_id in range(4) for site in range(9) if site != 2],
    )


def test_row_numbers_and_running_totals_span_partitions(spark, as_if_large):
    df = spark.range(3000).select(
        F.least(F.col("id") % 9, F.lit(4)).alias("team"),
        "id",
        (F.col("id") % 7).alias("points"),
    )
    expected = []
    for team in range(5):
        member_ids = sorted(
            (n for n in range(3000) if min(n % 9, 4) == team),
            key=lambda n: (-(n % 7), n),
        )
        running_totals = accumulate(n % 7 for n in member_ids)
        expected += [
            (team, n, n % 7, rank, total)
            for rank, (n, total) in enumerate(zip(member_ids, running_totals), 1)
        ]
    ranked_df = add_row_numbers(
        df,
        [F.desc("points"), "id"],
        "place",
        per=["team"],
        running={"so_far": "points"},
    )
    assert_same_rows(ranked_df, expected)
