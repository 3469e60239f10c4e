import shutil
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from plantshift.operators import regressors
from plantshift.operators.evaluation import compare_models, compute_error_metrics
from plantshift.operators.features import FEATURES, LABEL, build_feature_rows
from plantshift.operators.models import (
    BOOSTING,
    FOREST,
    LINEAR,
    MODEL_NAMES,
    LeadTimeModel,
    get_input_columns,
)
from plantshift.operators.regressors import (
    Bins,
    ModelSettings,
    compute_bin_edges,
    fit_boosting,
    fit_forest,
    fit_linear,
)
from plantshift.plans import predictions, scenarios, training
from plantshift.plans.features import SPLITS, build_training_splits, load_split
from plantshift.plans.inputs import open_orders
from plantshift.session import session_settings
from plantshift.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.tables import SMALL_MODEL_SETTINGS

INPUT_COLUMNS = get_input_columns(FEATURES)


@pytest.fixture(scope="module")
def store(spark, trained) -> Warehouse:
    return Warehouse.open(spark, trained)


@pytest.fixture(scope="module")
def comparison(store) -> dict:
    return {row.model: row for row in store.read(training.MODEL_COMPARISON).collect()}


@pytest.fixture(scope="module")
def reloaded(store) -> dict[str, LeadTimeModel]:
    return {
        name: LeadTimeModel.load(training.get_model_folder(store, name))
        for name in MODEL_NAMES
    }


def reference_least_squares(pdf, input_cols):
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[input_cols]])
    return design_matrix @ np.linalg.lstsq(design_matrix, pdf[LABEL], rcond=1e-11)[0]


def test_default_model_hyperparameters():
    assert ModelSettings() == ModelSettings(
        200, 12, boosting_trees=200, boosting_depth=5, learning_rate=0.1, seed=42
    )


def test_linear_fit_matches_numpy_least_squares(spark, data_dir, warehouse):
    fitted_df = training.linear_lead_time_fit(spark, data_dir, warehouse)
    splits_df = Warehouse.open(spark, warehouse).read(SPLITS)
    scored_pdf = (
        fitted_df.drop(LABEL).join(splits_df, ["line_id", "factory"], "full").toPandas()
    )
    np.testing.assert_allclose(
        scored_pdf.prediction,
        reference_least_squares(scored_pdf, INPUT_COLUMNS),
        atol=1e-8,
    )


@pytest.mark.parametrize("count", [1, 2, 500])
def test_linear_fit_handles_constant_collinear_and_underdetermined_inputs(spark, count):
    df = spark.range(count).selectExpr(
        "id",
        "id * 0.1D AS scaled",
        "0.1D AS same",
        "sin(id) AS wave",
        f"id % 7 AS {LABEL}",
    )
    input_cols = df.columns[:-1]
    scored_pdf = fit_linear(df, input_cols).predict(df, input_cols).toPandas()
    np.testing.assert_allclose(
        scored_pdf.prediction,
        reference_least_squares(scored_pdf, input_cols),
        atol=1e-8,
    )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_reloaded_model_matches_reported_test_metrics(
    store, comparison, reloaded, name
):
    scored_df = reloaded[name].predict(load_split(store, "test"))
    for metric in ("rmse", "mae", "r2"):
        assert comparison[name][metric] == pytest.approx(
            RegressionEvaluator(labelCol=LABEL, metricName=metric).evaluate(scored_df)
        )
    assert comparison[name].r2 > 0.4
    assert comparison[name].test_rows == scored_df.count()
    assert (
        comparison[name].train_rows + comparison[name].test_rows
        == store.read(SPLITS).count()
    )


def test_tree_models_have_configured_tree_count_and_depth(reloaded):
    for name, num_trees, max_depth in [
        (FOREST, SMALL_MODEL_SETTINGS.forest_trees, SMALL_MODEL_SETTINGS.forest_depth),
        (
            BOOSTING,
            SMALL_MODEL_SETTINGS.boosting_trees,
            SMALL_MODEL_SETTINGS.boosting_depth,
        ),
    ]:
        trees = [
            tree
            for member in reloaded[name].regressor.members
            for tree in member.stages[-1].trees
        ]
        assert (
            len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) == num_trees
        )
        assert max(tree.depth for tree in trees) == max_depth


def test_best_model_has_lowest_rmse_and_is_default(spark, sample, store, comparison):
    best = min(comparison.values(), key=lambda row: row.rmse)
    assert [row for row in comparison.values() if row.is_best] == [best]
    summary = predictions.residual_summary(spark, sample, store.path).first()
    assert (summary.model, summary.rmse) == (best.model, pytest.approx(best.rmse))
    assert summary.rmse**2 == pytest.approx(
        summary.mean_residual**2 + summary.std_residual**2
    )


def test_compare_models_selects_first_model_on_tie(spark):
    def compute_metrics_with_offset(offset_days):
        return compute_error_metrics(
            spark.range(4)
            .toDF(LABEL)
            .withColumn("prediction", F.col(LABEL) + offset_days)
        )

    comparison_df = compare_models(
        {
            "worse": compute_metrics_with_offset(3.0),
            "second": compute_metrics_with_offset(1.0),
            "last": compute_metrics_with_offset(-1.0),
        }
    )
    assert [row.model for row in comparison_df.where("is_best").collect()] == ["second"]


@pytest.mark.parametrize(
    "name, job",
    [
        (FOREST, training.forest_lead_time_fit),
        (BOOSTING, training.boosted_lead_time_fit),
    ],
)
def test_fit_ignores_test_labels_and_row_order(
    spark, sample, store, reloaded, warehouse, name, job
):
    shutil.copytree(f"{store.path}/training", f"{warehouse}/training")
    corrupted_df = store.read(SPLITS).withColumn(
        LABEL, F.when(F.col("split") == "test", 999).otherwise(F.col(LABEL))
    )
    Warehouse.open(spark, warehouse).write(
        SPLITS, corrupted_df.repartition(3, "sales"), partition_by=("split",)
    )
    refitted_df = job(spark, sample, warehouse, SMALL_MODEL_SETTINGS).drop(LABEL)
    assert_same_rows(
        refitted_df,
        reloaded[name].predict(store.read(SPLITS)).select(*refitted_df.columns),
    )


def test_boosting_on_aggregated_rows_matches_boosting_on_raw_rows(spark):
    df = spark.range(2000).selectExpr(
        "id % 5 AS a",
        "pmod(hash(id), 4) AS b",
        f"a * b + pmod(hash(id, 1), 9) AS {LABEL}",
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    reference_model = GBTRegressor(
        labelCol=LABEL, maxIter=3, maxDepth=2, stepSize=0.05
    ).fit(assembled_df.coalesce(1))
    settings = ModelSettings(boosting_trees=3, boosting_depth=2)
    model = fit_boosting(df, Bins.of(df, ["a", "b"], settings), settings)
    assert_same_rows(
        model.predict(df, ["a", "b"]),
        reference_model.transform(assembled_df).drop("features"),
    )


def test_second_boosted_tree_is_scaled_by_learning_rate(spark):
    # The first stump fits the 10 * a term and leaves residuals of -2 and 2, which the second stump fits.
    df = spark.range(40).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", f"10 * a + 4 * b AS {LABEL}"
    )
    settings = ModelSettings(boosting_trees=2, boosting_depth=1)
    scored_df = fit_boosting(df, Bins.of(df, ["a", "b"], settings), settings).predict(
        df, ["a", "b"]
    )
    assert_same_rows(
        scored_df.distinct(),
        [(0, 0, 0, 1.8), (0, 1, 4, 2.2), (1, 0, 10, 11.8), (1, 1, 14, 12.2)],
    )


def test_forest_bootstrap_samples_duplicate_rows_individually(spark):
    df = spark.range(5000).selectExpr("0 AS a", f"id % 2 AS {LABEL}")
    settings = ModelSettings(forest_trees=5, forest_depth=1)
    trees = (
        fit_forest(df, Bins.of(df, ["a"], settings), settings)
        .members[0]
        .stages[-1]
        .trees
    )
    sample_sizes = [
        tree._java_obj.rootNode().impurityStats().rawCount() for tree in trees
    ]
    assert len(set(sample_sizes)) > 1 and all(
        4700 < size < 5300 for size in sample_sizes
    )


def test_multi_task_forest_is_independent_of_shuffle_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(regressors, "FOREST_ROWS_PER_TASK", 50)
    df = spark.range(1000).selectExpr(
        "id % 31 AS a", f"a + pmod(hash(id), 9) AS {LABEL}"
    )
    settings = ModelSettings(forest_trees=3, forest_depth=3)
    results = []
    for num_partitions in ("2", "64"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(
                fit_forest(df, Bins.of(df, ["a"], settings), settings)
                .predict(df, ["a"])
                .collect()
            )
    assert_same_rows(*results)


def test_each_lane_distance_has_its_own_bin(store, reloaded):
    distances = (
        load_split(store, "train").select("distance").distinct().toPandas().distance
    )
    edges = (
        reloaded[FOREST]
        .regressor.members[0]
        .stages[0]
        .getSplitsArray()[INPUT_COLUMNS.index("distance")]
    )
    assert (
        len(set(np.digitize(distances, list(edges))))
        == len(distances)
        > SMALL_MODEL_SETTINGS.bins
    )


def test_forest_predictions_stay_within_training_label_range(store, reloaded):
    scored_pdf = reloaded[FOREST].predict(store.read(SPLITS)).toPandas()
    labels = scored_pdf[scored_pdf.split == "train"][LABEL]
    assert (
        labels.min() <= scored_pdf.prediction.min()
        and scored_pdf.prediction.max() <= labels.max()
    )


def test_refitting_same_model_type_does_not_overwrite_best_model(
    spark, sample, store, comparison, warehouse
):
    shutil.copytree(store.path, warehouse)
    best = min(comparison.values(), key=lambda row: row.rmse)
    refit = {
        FOREST: training.forest_lead_time_fit,
        BOOSTING: training.boosted_lead_time_fit,
    }[best.model]
    refit(spark, sample, warehouse, ModelSettings(1, 1, 1, 1))
    assert predictions.residual_summary(
        spark, sample, warehouse
    ).first().rmse == pytest.approx(best.rmse)
    assert (
        predictions.residual_summary(spark, sample, warehouse, best.model).first().rmse
        > best.rmse + 0.1
    )


def test_default_model_predicts_shorter_lead_times_for_faster_ship_modes(
    spark, sample, store
):
    what_if_df = scenarios.ship_mode_what_if(spark, sample, store.path)
    avg_days = dict(what_if_df.groupBy("ship_mode").avg("avg_lead_time").collect())
    assert (
        avg_days["Same Day"]
        < avg_days["First Class"]
        < avg_days["Second Class"]
        < avg_days["Standard Class"]
    )


def test_bins_are_equal_frequency_and_separate_rare_values(spark):
    df = spark.range(1000).selectExpr("id AS many", "least(id, 2) AS few", "7 AS same")
    inner_edges = [
        edges[1:-1] for edges in compute_bin_edges(df, df.columns, [4, 4, 4])
    ]
    assert inner_edges == [[249.5, 499.5, 749.5], [0.5, 1.5], [0.0]]


def test_ship_mode_and_distance_have_highest_feature_importance(spark, sample, trained):
    importances_pdf = training.feature_importances(spark, sample, trained).toPandas()
    assert set(importances_pdf.model) == {FOREST, BOOSTING}
    for _, ranked_pdf in importances_pdf.sort_values("importance_rank").groupby(
        "model"
    ):
        assert sorted(ranked_pdf.feature) == sorted(FEATURES)
        assert list(ranked_pdf.feature[:2]) == ["ship_mode", "distance"]
        assert (
            ranked_pdf.importance.is_monotonic_decreasing
            and ranked_pdf.importance.min() >= 0
        )
        assert ranked_pdf.importance.sum() == pytest.approx(1)


def test_load_uses_saved_feature_order_or_falls_back_to_default(
    spark, store, reloaded, warehouse, tmp_path
):
    linear_model = reloaded[LINEAR]
    test_df = load_split(store, "test")
    root_dir = Warehouse.open(spark, warehouse).root
    LeadTimeModel.fit(
        LINEAR, load_split(store, "train"), linear_model.encoders, FEATURES[::-1]
    ).save(root_dir / "reversed")
    assert_same_rows(
        LeadTimeModel.load(root_dir / "reversed").predict(test_df),
        linear_model.predict(test_df),
    )
    ignore_feature_order = shutil.ignore_patterns("*feature_order*")
    shutil.copytree(
        str(training.get_model_folder(store, LINEAR)),
        str(root_dir / "bare"),
        ignore=ignore_feature_order,
    )
    assert (
        replace(LeadTimeModel.load(root_dir / "bare"), encoders=linear_model.encoders)
        == linear_model
    )


def test_evaluation_raises_if_splits_were_rebuilt_after_training(
    spark, awkward, store, warehouse
):
    shutil.copytree(store.path, warehouse)
    build_training_splits(spark, awkward, warehouse)
    with pytest.raises(ValueError, match="training sets have changed"):
        predictions.residual_summary(spark, awkward, warehouse, LINEAR)


def test_scoring_raises_error_naming_unseen_category(spark, sample, reloaded):
    df = build_feature_rows(open_orders(spark, sample)).withColumn(
        "region", F.concat("region", F.lit(" East"))
    )
    with pytest.raises(Exception, match="never seen the region .* East"):
        reloaded[LINEAR].predict(df).select("prediction").collect()


def test_unknown_model_and_missing_labels_raise_clear_errors(
    spark, sample, empty, store
):
    with pytest.raises(ValueError, match="Unknown model 'Hunch'"):
        training.saved_model(spark, sample, store, "Hunch")
    with pytest.raises(ValueError, match="no labelled rows"):
        training.train_lead_time_models(spark, empty)


def test_open_lines_are_scored_by_best_model_trained_on_demand(
    spark, awkward, warehouse, monkeypatch
):
    train_small_models = partial(
        training.train_lead_time_models, settings=SMALL_MODEL_SETTINGS
    )
    monkeypatch.setattr(training, "train_lead_time_models", train_small_models)
    scored_pdf = predictions.score_open_lines(spark, awkward, warehouse).toPandas()
    best = (
        Warehouse.open(spark, warehouse)
        .read(training.MODEL_COMPARISON)
        .where("is_best")
        .first()
    )
    unlabelled_df = (
        build_feature_rows(open_orders(spark, awkward))
        .where(F.isnull(LABEL))
        .select(*scored_pdf.columns[:4])
    )
    assert_same_rows(scored_pdf.iloc[:, :4].itertuples(index=False), unlabelled_df)
    assert "Untimed" in set(scored_pdf.ship_mode)
    assert (
        set(scored_pdf.model) == {best.model}
        and np.isfinite(scored_pdf.predicted_lead_time).all()
    )


def test_histogram_grid_and_sample_match_test_set_predictions(
    spark, sample, store, reloaded
):
    test_pdf = (
        reloaded[LINEAR]
        .predict(load_split(store, "test"))
        .toPandas()
        .sort_values(["line_id", "factory"])
    )
    counts, edges = np.histogram(test_pdf.prediction - test_pdf[LABEL], 30)
    expected_histogram = zip(
        range(1, 31),
        edges.tolist(),
        edges[1:].tolist(),
        counts.tolist(),
        [len(test_pdf)] * 30,
    )
    assert_same_rows(
        predictions.residual_histogram(spark, sample, store.path, LINEAR),
        expected_histogram,
    )
    cell_counts = Counter(zip(test_pdf[LABEL], map(round, test_pdf.prediction)))
    expected_grid = [
        (*cell, count, count / (test_pdf[LABEL] == cell[0]).sum())
        for cell, count in cell_counts.items()
    ]
    assert_same_rows(
        predictions.actual_vs_predicted(spark, sample, store.path, LINEAR),
        expected_grid,
    )
    selected_pdf = test_pdf[["line_id", "factory", LABEL, "prediction"]]
    expected_sample = [
        (
            row_number,
            line_id,
            factory,
            actual,
            round(predicted, 2),
            round(predicted - actual, 2),
        )
        for row_number, (line_id, factory, actual, predicted) in enumerate(
            selected_pdf.head(10).values, 1
        )
    ]
    assert_same_rows(
        predictions.prediction_sample(spark, sample, store.path, LINEAR),
        expected_sample,
    )


def test_each_lane_distance_has_its_own_bin_at_high_cardinality(spark):
    df = spark.range(5_000).selectExpr(
        "least(id, 699) * 1.5D AS distance", "id AS sales"
    )
    assert [
        len(edges) - 1
        for edges in Bins.of(df, df.columns, ModelSettings()).edges.values()
    ] == [700, 64]
