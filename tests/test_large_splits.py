"""Tests for building training splits when the product catalogue is too large to broadcast."""

from plantshift.operators import encoders, network
from plantshift.plans import features, features_sql
from plantshift.session import session_settings
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import LARGE_TABLE_CONF


def test_single_join_adds_factory_and_product_code(
    spark, awkward, warehouse, monkeypatch
):
    expected_df = features.build_training_splits(spark, awkward)
    for module in (encoders, network):
        monkeypatch.delattr(module, "join_lookup")
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            features.build_training_splits(spark, awkward, warehouse), expected_df
        )
    codes_df = features.load_training_encoders(Warehouse.open(spark, warehouse)).codes()
    assert_matches_sql(codes_df, awkward, features_sql.CATEGORY_CODES)
