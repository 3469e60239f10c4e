import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from plantshift.operators import features as feature_operators
from plantshift.operators.encoders import CODE_COLUMNS
from plantshift.operators.features import assign_split
from plantshift.plans import features, features_sql
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows


def held_out(df, **options) -> set[int]:
    return {
        row.id
        for row in assign_split(df, ["id"], **options)
        .where(F.col("split") == "test")
        .collect()
    }


@pytest.mark.parametrize("count", [0, 1, 5, 6, 10_001])
def test_split_holds_out_20_percent_by_default(spark, count):
    assert len(held_out(spark.range(count))) == math.ceil(count / 5)


def test_split_is_random_and_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(30_000)
    test_ids = held_out(df)
    for subset in (range(10_000), range(0, 30_000, 5), held_out(df, seed=1)):
        assert len(test_ids.intersection(subset)) / len(subset) == pytest.approx(
            0.2, abs=0.02
        )
    # Force the multi-pass cutoff search that very large tables require.
    monkeypatch.setattr(feature_operators, "_FEW_ROWS", 0)
    assert held_out(df.repartition(3, -F.col("id"))) == test_ids


def test_holdout_fraction_is_configurable_and_validated(spark):
    assert len(held_out(spark.range(10), test_share=Fraction(1))) == 10
    with pytest.raises(ValueError, match="test_share"):
        held_out(spark.range(10), test_share=Fraction(3, 2))


def test_stored_splits_contain_encoded_labelled_features(spark, awkward, warehouse):
    splits_df = features.build_training_splits(spark, awkward, warehouse)
    codes = {
        (row["feature"], row["value"]): row["code"]
        for row in fetch_sql_rows(awkward, features_sql.CATEGORY_CODES)
    }
    expected = [
        row
        | {
            code_column: codes[feature, row[feature]]
            for feature, code_column in CODE_COLUMNS.items()
        }
        for row in fetch_sql_rows(awkward, features_sql.LEAD_TIME_FEATURES)
        if row["lead_time_days"] is not None
    ]
    assert_same_rows(
        splits_df.drop("split"),
        [[row[name] for name in splits_df.columns[:-1]] for row in expected],
    )

    store = Warehouse.open(spark, warehouse)
    test_row_count = math.ceil(len(expected) / 5)
    assert features.load_split(store, "test").count() == test_row_count
    assert features.load_split(store, "train").count() == len(expected) - test_row_count
    assert_matches_sql(
        features.load_training_encoders(store).codes(),
        awkward,
        features_sql.CATEGORY_CODES,
    )


def test_lines_with_unseen_categories_are_quarantined(spark, awkward, warehouse):
    rejected_df = features.encode_new_lines(spark, awkward, warehouse).where(
        "NOT accepted"
    )
    quarantined_df = Warehouse.open(spark, warehouse).read(features.UNSEEN_LINES)
    assert_same_rows(
        quarantined_df.select("line_id", "factory"),
        rejected_df.select("line_id", "factory"),
    )
    assert {
        row.product_name
        for row in quarantined_df.where("product_code IS NULL").collect()
    } == {"Rare"}
