"""Feature engineering and the train/test split for the lead-time models."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plantshift.functions.draws import DEFAULT_SEED, keyed_hash
from plantshift.operators.orders import OrderBook

CATEGORIES = ("product_name", "factory", "region", "ship_mode")
AMOUNTS = ("sales", "units", "cost", "gross_profit")
FEATURES = (*CATEGORIES, *AMOUNTS, "distance")
LINE_FEATURES = ("product_name", "region", "ship_mode", *AMOUNTS)
LABEL = "lead_time_days"
ROW_KEY = ("line_id", "factory")

TEST_SHARE = Fraction(1, 5)

_BITS_PER_PASS = 12
_FEW_ROWS = 10_000


def filter_complete_lines(book: OrderBook) -> OrderBook:
    """Keep order lines that have all line-level features. Returns and zero amounts count as complete."""
    return book.having(*LINE_FEATURES)


def build_feature_rows(
    book: OrderBook, *extra_cols: str, mapping: DataFrame | None = None
) -> DataFrame:
    """Build the features and nullable label for every complete line at each of its factories with coordinates.

    See ``OrderBook.factory_lines`` for ``mapping``.
    """
    lines_df = filter_complete_lines(book).factory_lines(
        "line_id", *LINE_FEATURES, LABEL, *extra_cols, mapping=mapping
    )
    amount_cols = (F.col(name).cast("double") for name in AMOUNTS)
    return book.network.locate(lines_df).select(
        "line_id", *CATEGORIES, *amount_cols, "distance", LABEL, *extra_cols
    )


def get_used_product_mapping(book: OrderBook) -> DataFrame:
    """Return the product-factory pairs in the feature rows.

    ``product_rows`` counts the product's complete rows, including duplicates.
    """
    product_counts_df = (
        filter_complete_lines(book)
        .rows.groupBy("product_name")
        .agg(F.count("*").alias("product_rows"))
    )
    return product_counts_df.join(book.network.located_mapping, "product_name")


def get_category_combinations(book: OrderBook) -> DataFrame:
    """Return the distinct combinations of ``CATEGORIES`` in the feature rows, without building those rows."""
    combinations_df = (
        filter_complete_lines(book)
        .rows.select("product_name", "region", "ship_mode")
        .distinct()
    )
    return combinations_df.join(book.network.located_mapping, "product_name")


def get_labelled_shipments(book: OrderBook, *extra_cols: str) -> DataFrame:
    """Return factory, ship mode, distance and label for labelled feature rows, pruning columns before the shuffle."""
    lines_df = (
        filter_complete_lines(book)
        .having(LABEL)
        .factory_lines("region", "ship_mode", LABEL, *extra_cols)
    )
    return book.network.locate(lines_df).select(
        "factory", "ship_mode", "distance", LABEL, *extra_cols
    )


def assign_split(
    rows: DataFrame,
    key: Sequence[str] = ROW_KEY,
    test_share: Fraction = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``ceil(test_share * n)`` random rows, ``train`` for the rest.

    Each row's unique ``key`` is hashed, and the lowest hashes form the test set. Finding the threshold scans the
    key columns several times without shuffling the rows, so ``rows`` should be materialised.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    split_hash = keyed_hash(seed, "split", *key).alias("ticket")
    threshold_row = _find_split_threshold(rows.select(split_hash, *key), test_share)
    if threshold_row is None:
        return rows.withColumn("split", F.lit("train"))
    threshold = F.struct(
        *(F.lit(value).alias(name) for name, value in threshold_row.asDict().items())
    )
    return rows.withColumn(
        "split",
        F.when(F.struct(split_hash, *key) <= threshold, "test").otherwise("train"),
    )


def _find_split_threshold(hashes_df: DataFrame, share: Fraction) -> Row | None:
    """Find the row with the highest hash in the lowest ``share`` of rows, using radix selection on leading bits."""
    target_rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = F.shiftright("ticket", shift)
        bucket_counts = sorted(hashes_df.groupBy(leading_bits).count().collect())
        if target_rank is None:
            target_rank = math.ceil(share * sum(count for _, count in bucket_counts))
        if target_rank == 0:
            return None
        for prefix, count in bucket_counts:
            if target_rank <= count:
                hashes_df = hashes_df.where(leading_bits == prefix)
                break
            target_rank -= count
        if count <= _FEW_ROWS:
            break
    return hashes_df.orderBy(*hashes_df.columns).offset(target_rank - 1).first()
