"""Tests for the tree ensembles used when a training set is too large for MLlib."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.operators import ensembles, regressors
from plantshift.operators.attributions import compute_shapley_values
from plantshift.operators.encoders import Encoders
from plantshift.operators.ensembles import Ensemble
from plantshift.operators.features import LABEL
from plantshift.operators.models import BOOSTING, LeadTimeModel
from plantshift.operators.regressors import (
    Bins,
    ModelSettings,
    fit_boosting,
    fit_forest,
)
from plantshift.plans import moves, training
from plantshift.sources.files import Location
from plantshift.sources.tables import create_small_table
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows

INPUT_COLUMNS = ["a", "b", "c"]
SETTINGS = ModelSettings(
    forest_trees=4, forest_depth=7, boosting_trees=4, boosting_depth=3
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(regressors, "MLLIB_ROWS", 100)
    monkeypatch.setattr(ensembles, "ROWS_PER_BLOCK", 1500)
    monkeypatch.setattr(ensembles, "ROUNDS_PER_CHECKPOINT", 2)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "id % 5 AS a",
        "pmod(hash(id), 7) AS b",
        "pmod(hash(id, 2), 11) AS c",
    )
    return spark.range(6000).selectExpr(
        "id", *feature_exprs, f"a * b + pmod(hash(id, 1), 9) AS {LABEL}"
    )


@pytest.fixture(scope="module")
def bins(rows) -> Bins:
    return Bins.of(rows, INPUT_COLUMNS, SETTINGS)


def collect_predictions(regressor, rows) -> np.ndarray:
    return (
        regressor.predict(rows, INPUT_COLUMNS)
        .toPandas()
        .sort_values("id")
        .prediction.to_numpy()
    )


@pytest.mark.parametrize("depth", [5, 6])
def test_packed_boosting_matches_mllib(rows, bins, monkeypatch, depth):
    settings = replace(SETTINGS, boosting_depth=depth)
    packed_model = fit_boosting(rows, bins, settings)
    monkeypatch.setattr(regressors, "MLLIB_ROWS", 6000)
    mllib_model = fit_boosting(rows, bins, settings)
    assert isinstance(packed_model, Ensemble) and not isinstance(mllib_model, Ensemble)
    np.testing.assert_allclose(
        collect_predictions(packed_model, rows),
        collect_predictions(mllib_model, rows),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        packed_model.importances(), mllib_model.importances(), atol=0.05
    )


def test_packed_model_save_load_round_trip(spark, rows, bins, tmp_path):
    base_dir = Location(spark, str(tmp_path))
    codes = [("region", "Gulf", 0)]
    encoders = Encoders.save(
        create_small_table(spark, codes, "feature string, value string, code int"),
        base_dir / "codes",
    )
    model = LeadTimeModel.fit(
        BOOSTING, rows, encoders, tuple(INPUT_COLUMNS), SETTINGS, bins
    )
    model.save(base_dir / "model")
    LeadTimeModel.copy(base_dir / "model", base_dir / "copy")
    reloaded = LeadTimeModel.load(base_dir / "copy")
    np.testing.assert_array_equal(
        collect_predictions(reloaded.regressor, rows),
        collect_predictions(model.regressor, rows),
    )
    assert reloaded.importances() == model.importances()


def test_packed_forest_bootstraps_full_depth_trees_regardless_of_partitioning(
    rows, bins
):
    forest = fit_forest(rows, bins, SETTINGS)
    sample_sizes = [tree["weight"][0] for tree in forest.trees]
    assert len(set(sample_sizes)) == SETTINGS.forest_trees and all(
        5700 < size < 6300 for size in sample_sizes
    )
    assert {tree["depth"].max() for tree in forest.trees} == {SETTINGS.forest_depth}
    refit_forest = fit_forest(rows.repartition(3, "c"), bins, SETTINGS)
    np.testing.assert_array_equal(
        collect_predictions(refit_forest, rows), collect_predictions(forest, rows)
    )


def test_packed_forest_fits_noiseless_label_and_ignores_irrelevant_features(rows, bins):
    noiseless_df = rows.withColumn(LABEL, F.expr("10 * a + if(b > 2, a + 1, 0)"))
    forest = fit_forest(noiseless_df, bins, SETTINGS)
    np.testing.assert_array_equal(
        collect_predictions(forest, noiseless_df), noiseless_df.toPandas()[LABEL]
    )
    assert forest.importances()[2] == 0 and sum(forest.importances()) == pytest.approx(
        1
    )


@pytest.mark.parametrize("fit", [fit_forest, fit_boosting])
def test_packed_trees_do_not_split_on_constant_label(rows, bins, fit):
    ensemble = fit(
        rows.withColumn(LABEL, F.lit(3)), bins, replace(SETTINGS, forest_depth=3)
    )
    assert ensemble.importances() == [0, 0, 0] and set(
        collect_predictions(ensemble, rows)
    ) == {3}


def test_packed_shapley_values_match_coalition_scoring_without_explode(
    spark, rows, bins, tmp_path, capsys
):
    ensemble = fit_boosting(rows, bins, SETTINGS)
    baseline = {"a": 2, "b": 3.5, "c": 1}
    model = LeadTimeModel(
        BOOSTING,
        ensemble,
        Encoders(Location(spark, str(tmp_path)), "unused"),
        tuple(INPUT_COLUMNS),
    )
    reference_model = replace(
        model, regressor=SimpleNamespace(predict=ensemble.predict)
    )
    shapley_df = compute_shapley_values(rows.where("id < 200"), ["id"], model, baseline)
    assert_same_rows(
        shapley_df,
        compute_shapley_values(
            rows.where("id < 200"), ["id"], reference_model, baseline
        ),
    )
    shapley_df.explain()
    assert "Generate" not in capsys.readouterr().out


def test_boosting_needs_one_job_for_tree_that_splits_on_leading_features(
    spark, rows, bins
):
    noiseless_df = rows.withColumn(LABEL, F.expr("a * b"))
    sc = spark.sparkContext
    job_counts = []
    for depth in (1, 5):
        sc.setJobGroup(f"depth {depth}", "boosting")
        ensemble = fit_boosting(
            noiseless_df,
            bins,
            replace(SETTINGS, boosting_trees=1, boosting_depth=depth),
        )
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert ensemble.trees[0]["depth"].max() == 5 and job_counts[1] <= job_counts[0] + 1


@pytest.mark.parametrize("fit", [fit_forest, fit_boosting])
def test_trees_are_independent_of_leading_feature_selection(
    rows, bins, monkeypatch, fit
):
    settings = replace(
        SETTINGS, forest_trees=10, forest_depth=3, boosting_trees=9, boosting_depth=4
    )
    noisy_df = rows.withColumn(LABEL, F.expr(f"{LABEL} + if(c > 8, 5 * (a - 2), 0)"))
    monkeypatch.setattr(ensembles, "ROUNDS_PER_CHECKPOINT", 20)
    reference_model = fit(noisy_df, bins, settings)
    monkeypatch.setattr(ensembles, "MOST_RUNS", 1)
    monkeypatch.setattr(ensembles, "ROUNDS_PER_CACHE", 1)
    np.testing.assert_array_equal(
        np.concatenate(fit(noisy_df, bins, settings).trees),
        np.concatenate(reference_model.trees),
    )


def test_extra_boosting_rounds_add_no_jobs_when_splitting_on_leading_features(
    spark, rows, bins
):
    noiseless_df = rows.withColumn(LABEL, F.expr("a * a + 3 * b"))
    sc = spark.sparkContext
    job_counts = []
    for num_trees in (1, 12):
        sc.setJobGroup(f"{num_trees} trees", "boosting")
        ensemble = fit_boosting(
            noiseless_df,
            bins,
            replace(SETTINGS, boosting_trees=num_trees, boosting_depth=2),
        )
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_trees} trees"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert [tree["depth"].max() for tree in ensemble.trees] == [2] * 12 and job_counts[
        1
    ] <= job_counts[0] + 1


@pytest.mark.parametrize("most_runs", [1, 7, 4096])
def test_boosting_on_noise_matches_mllib_when_speculative_splits_fail(
    rows, bins, monkeypatch, most_runs
):
    noise_df = rows.withColumn(LABEL, F.expr("pmod(hash(id, 3), 1000)"))
    settings = replace(SETTINGS, boosting_trees=8, boosting_depth=4)
    monkeypatch.setattr(ensembles, "MOST_RUNS", most_runs)
    packed_model = fit_boosting(noise_df, bins, settings)
    monkeypatch.setattr(regressors, "MLLIB_ROWS", 6000)
    mllib_model = fit_boosting(noise_df, bins, settings)
    np.testing.assert_allclose(
        collect_predictions(packed_model, noise_df),
        collect_predictions(mllib_model, noise_df),
        atol=1e-6,
    )


def test_training_data_is_packed_once_for_both_ensembles(
    spark, awkward, warehouse, monkeypatch
):
    original_pack, pack_calls = ensembles._pack, []
    monkeypatch.setattr(
        ensembles,
        "_pack",
        lambda *args: pack_calls.append(args) or original_pack(*args),
    )
    importances_df = training.feature_importances(
        spark, awkward, warehouse, ModelSettings(2, 2, 2, 2)
    )
    assert importances_df.count() == 18 and len(pack_calls) == 1


def test_vectorized_reassignment_matches_row_wise_scoring(
    spark, awkward, warehouse, monkeypatch
):
    training.boosted_lead_time_fit(spark, awkward, warehouse, SETTINGS)
    with monkeypatch.context() as patch:
        patch.delattr(Ensemble, "predict")
        vectorized_rows = moves.reassign_order_lines(
            spark, awkward, warehouse, BOOSTING
        ).collect()
    model = training.saved_model(
        spark, awkward, Warehouse.open(spark, warehouse), BOOSTING
    )
    row_wise_model = replace(
        model, regressor=SimpleNamespace(predict=model.regressor.predict)
    )
    monkeypatch.setattr(moves, "saved_model", lambda *_: row_wise_model)
    assert sorted(vectorized_rows) == sorted(
        moves.reassign_order_lines(spark, awkward, warehouse).collect()
    )
    assert {row.best_factory == row.current_factory for row in vectorized_rows} == {
        True,
        False,
    }


def test_boosting_concurrent_with_forest_uses_half_the_cores_then_releases_them(
    spark, rows, bins, monkeypatch
):
    packed = bins.pack(rows)
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    standalone_model = fit_boosting(rows, bins, SETTINGS, packed)
    original_close = ensembles._ResidualCache.close
    monkeypatch.setattr(
        ensembles._ResidualCache,
        "close",
        lambda self: partition_counts.append(self.blocks.getNumPartitions())
        or original_close(self),
    )
    packed.side_by_side.set()
    concurrent_model = fit_boosting(
        rows, bins, SETTINGS, packed._replace(blocks=packed.blocks.repartition(cores))
    )
    assert partition_counts == [max(cores // 2, 1)] and packed.cores == cores
    np.testing.assert_array_equal(
        np.concatenate(concurrent_model.trees), np.concatenate(standalone_model.trees)
    )
