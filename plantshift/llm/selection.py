"""Join, deduplication and sampling helpers that minimize the text shuffled from large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.operators.sizing import estimate_size_bytes
from plantshift.sources.scratch import stage
from plantshift.sources.tables import create_small_table

# Broadcast threshold for materialized id tables: about a million rows.
BROADCAST_BYTES = 8 << 20


def broadcast_or_shuffle_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow Parquet table, using a broadcast join if it is small and a shuffle join otherwise.

    Neither side of the shuffle join is pre-partitioned, which lets adaptive query execution split skewed keys.
    """
    return rows.join(
        (
            F.broadcast(lookup_df)
            if estimate_size_bytes(lookup_df) <= BROADCAST_BYTES
            else lookup_df
        ),
        on,
        how,
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Only the id column is scanned to find duplicates, and a table without any is returned unchanged.
    """
    id_counts = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = id_counts.where(F.col("count") > 1).select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = stage(duplicate_ids)
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated_df = (
        broadcast_or_shuffle_join(packed_df, duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        broadcast_or_shuffle_join(packed_df, duplicate_ids, "doc_id", "anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def bounded_sample(
    rows: DataFrame, text: str, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, limiting the ``text`` column to ``max_chars`` in total.

    Rows that exceed the remaining budget are skipped, never truncated. Only hashes and lengths are shuffled to select
    the sample.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    sampled_hashes = []
    remaining_chars = max_chars
    lengths_df = rows.select(
        row_hash.alias("draw"), F.coalesce(F.length(text), F.lit(0))
    ).distinct()
    for hash_value, text_length in lengths_df.orderBy("draw").limit(max_rows).collect():
        if text_length <= remaining_chars:
            sampled_hashes.append((hash_value,))
            remaining_chars -= text_length
    hashes_df = create_small_table(rows.sparkSession, sampled_hashes, "_ticket long")
    return (
        rows.withColumn("_ticket", row_hash)
        .join(F.broadcast(hashes_df), "_ticket", "semi")
        .drop("_ticket")
        .distinct()
    )
