"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "\0",
    "\ufeffÉtÉ İß 😀\xa0é\r\n",
    "z" * 50_000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_small_table(spark, enumerate(texts), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus names that need quoting or collide with operators' internal ones."""
    return df.withColumns(
        {name: F.lit("clutter") for name in ("id", "count", "row", "_0", "a.b", *names)}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return df.orderBy(df.columns[0]).collect()


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, rows, "vec_id long, vector array<long>")
