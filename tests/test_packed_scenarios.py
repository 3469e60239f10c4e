"""Test that array-based scoring with packed trees (one row per product and region) matches row-wise scoring."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from plantshift.operators import regressors
from plantshift.operators.ensembles import Ensemble
from plantshift.operators.models import BOOSTING, LeadTimeModel
from plantshift.operators.regressors import ModelSettings
from plantshift.operators.scenarios import Scenarios
from plantshift.plans import training
from plantshift.plans.inputs import open_orders
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def packed(spark, awkward, tmp_path_factory) -> LeadTimeModel:
    store = Warehouse.open(spark, str(tmp_path_factory.mktemp("packed")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(regressors, "MLLIB_ROWS", 100)
        training.boosted_lead_time_fit(
            spark, awkward, store.path, ModelSettings(boosting_trees=4)
        )
    return training.saved_model(spark, awkward, store, BOOSTING)


@pytest.fixture(scope="module")
def by_rows(packed) -> LeadTimeModel:
    return replace(packed, regressor=SimpleNamespace(predict=packed.regressor.predict))


@pytest.fixture(scope="module")
def options(spark, awkward) -> Scenarios:
    return Scenarios.of(open_orders(spark, awkward))


def test_array_based_candidate_scoring_matches_row_wise_scoring(
    options, packed, by_rows, monkeypatch
):
    expected_df = options.what_if(by_rows)
    monkeypatch.delattr(Ensemble, "predict")
    actual_df = options.what_if(packed)
    assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "modes", [["Same Day", "First Class", "Standard Class"], ["Same Day"]]
)
def test_array_based_ship_mode_scoring_matches_row_wise_scoring(
    options, packed, by_rows, monkeypatch, modes
):
    expected_df = options.across_ship_modes(by_rows, modes)
    monkeypatch.delattr(Ensemble, "predict")
    actual_df = options.across_ship_modes(packed, modes)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
