"""Feature engineering jobs for the lead-time models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.dates import is_before
from plantshift.functions.draws import DEFAULT_SEED
from plantshift.operators import encoders
from plantshift.operators.encoders import CODE_COLUMNS, Encoders
from plantshift.operators.features import (
    AMOUNTS,
    CATEGORIES,
    FEATURES,
    LABEL,
    ROW_KEY,
    assign_split,
    get_category_combinations,
    build_feature_rows,
    get_used_product_mapping,
)
from plantshift.operators.models import save_feature_order
from plantshift.operators.orders import OrderBook
from plantshift.operators.sizing import fits_broadcast
from plantshift.plans.inputs import open_orders
from plantshift.session import run_concurrently
from plantshift.sources.scratch import Materializer, interim_tables
from plantshift.sources.tables import to_ddl
from plantshift.sources.warehouse import Warehouse

TRAINING_FOLDER = "training"
SPLITS = f"{TRAINING_FOLDER}/splits"
TRAINING_ENCODERS = f"{TRAINING_FOLDER}/encoders"
# The encoder version used for the stored splits; null while they are being rebuilt.
SPLITS_VERSION = f"{TRAINING_FOLDER}/version.json"
CATEGORY_CODES = "category_codes"
EARLIER_CODES = "earlier_category_codes"
ENCODED_LINES = "encoded_new_lines"
UNSEEN_LINES = "lines_with_unseen_values"

SPLIT_COLUMNS = {
    "line_id": "bigint",
    "factory": "string",
    **dict.fromkeys(CODE_COLUMNS.values(), "int"),
    **dict.fromkeys(AMOUNTS, "double"),
    "distance": "double",
    LABEL: "int",
    "split": "string",
}


def lead_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine model features and the nullable lead-time label for every usable order line."""
    return build_feature_rows(open_orders(spark, data_dir))


def category_codes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Assign an integer code to each product, factory, region and ship mode, and save the encoders."""
    codes_df = encoders.category_codes(
        get_category_combinations(open_orders(spark, data_dir))
    )
    return Encoders.save(
        codes_df, Warehouse.open(spark, warehouse) / CATEGORY_CODES
    ).codes()


def encode_new_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: str = "2025-01-01",
) -> DataFrame:
    """Encode order lines entered on or after ``since``, using saved encoders fitted on the earlier lines.

    Unseen categories get a null code. Their lines are not ``accepted`` and are written to ``lines_with_unseen_values``.
    """
    store = Warehouse.open(spark, warehouse)
    orders = open_orders(spark, data_dir)
    is_earlier = is_before(F.col("entered_at"), since)
    Encoders.save(
        encoders.category_codes(get_category_combinations(orders.where(is_earlier))),
        store / EARLIER_CODES,
    )
    new_df = build_feature_rows(orders.where(~is_earlier)).select(
        "line_id", *CATEGORIES
    )
    encoder = Encoders.load(store / EARLIER_CODES)
    encoded_df = store.write(
        ENCODED_LINES,
        encoder.encode(new_df).withColumn("accepted", encoders.is_fully_encoded()),
    )
    store.write(UNSEEN_LINES, encoded_df.where(~F.col("accepted")).drop("accepted"))
    return encoded_df.select(*ROW_KEY, *CODE_COLUMNS.values(), "accepted")


def build_training_splits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Encode the labelled lines and store an 80/20 train/test split with its encoders and feature order."""
    return store_splits(
        open_orders(spark, data_dir), Warehouse.open(spark, warehouse), seed
    )


def store_splits(
    orders: OrderBook, store: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the training directory and return the train and test rows.

    The encoders also cover unlabelled lines, so that a model can score those later.
    """
    with interim_tables(store.spark) as materialize:
        features_df, applied_codes = _materialize_features(orders, materialize)
        (store / SPLITS_VERSION).write_json(None)

        def save_encoders() -> Encoders:
            codes_df = reduce(
                DataFrame.union, applied_codes, encoders.category_codes(features_df)
            )
            return Encoders.save(codes_df, store / TRAINING_ENCODERS)

        encoder, labelled_df = run_concurrently(
            store.spark,
            [
                save_encoders,
                lambda: assign_split(features_df.dropna(subset=LABEL), seed=seed),
            ],
        )
        save_feature_order(store / TRAINING_FOLDER, FEATURES)
        splits_df = store.write(
            SPLITS,
            encoder.encode(labelled_df).select(*SPLIT_COLUMNS),
            partition_by=("split",),
        )
    (store / SPLITS_VERSION).write_json(encoder.version)
    return splits_df


def get_splits_version(store: Warehouse) -> str | None:
    """Return the encoder version of the stored splits, or None if they are missing or incomplete."""
    return (
        (store / SPLITS_VERSION).read_json()
        if (store / SPLITS_VERSION).exists()
        else None
    )


def load_splits(store: Warehouse) -> DataFrame:
    """Load the stored train and test splits."""
    return store.read(SPLITS, to_ddl(SPLIT_COLUMNS))


def load_split(store: Warehouse, split: str) -> DataFrame:
    """Load the ``train`` or ``test`` split, reading only that partition."""
    return load_splits(store).where(F.col("split") == split)


def load_training_encoders(store: Warehouse) -> Encoders:
    return Encoders.load(store / TRAINING_ENCODERS)


def _materialize_features(
    orders: OrderBook, materialize: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Materialize the feature rows, and return them with the code tables of any columns that are already encoded.

    If joining the mapping requires a shuffle, products are indexed first, so one shuffle both joins and encodes.
    """
    if orders.is_clean or fits_broadcast(orders.network.mapping):
        return materialize(build_feature_rows(orders)), []
    used_mapping_df = materialize(get_used_product_mapping(orders))
    codes_df = encoders.category_codes(used_mapping_df.select("product_name"))
    products_df = codes_df.selectExpr("value AS product_name", "code AS product_code")
    mapping_df = materialize(used_mapping_df.join(products_df, "product_name"))
    return materialize(
        build_feature_rows(orders, "product_code", mapping=mapping_df).drop(
            "product_name"
        )
    ), [codes_df]
