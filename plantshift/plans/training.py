"""Jobs that fit lead-time models using a warehouse's train/test splits, which are built first if missing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.operators.evaluation import compare_models, compute_error_metrics
from plantshift.operators.features import LABEL, ROW_KEY
from plantshift.operators.models import (
    BOOSTING,
    FOREST,
    LINEAR,
    MODEL_NAMES,
    LeadTimeModel,
    load_feature_order,
    get_input_columns,
)
from plantshift.operators.regressors import Bins, ModelSettings
from plantshift.plans.features import (
    TRAINING_FOLDER,
    load_split,
    load_splits,
    load_training_encoders,
    get_splits_version,
    store_splits,
)
from plantshift.plans.inputs import open_orders
from plantshift.session import run_concurrently
from plantshift.sources.files import Location
from plantshift.sources.scratch import checkpoint
from plantshift.sources.tables import create_small_table
from plantshift.sources.warehouse import Warehouse

BEST, SERVING = "best", "serving"
MODEL_COMPARISON = "model_comparison"
MODEL_FOLDERS = {
    LINEAR: "models/linear_regression",
    FOREST: "models/random_forest",
    BOOSTING: "models/gradient_boosting",
    BEST: "models/best",
    SERVING: "models/serving",
}
METRICS_FILE = "metrics.json"
ALL_LINES_MODEL = "models/linear_regression_all_lines"


def train_lead_time_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the linear, forest and boosted models, compare them on the test set, and publish the best."""
    return store_models(open_training_store(spark, data_dir, warehouse), settings)


def store_models(
    store: Warehouse, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit and save all three models concurrently, publish a copy of the best, and return the saved comparison table."""
    fit_model = _make_fit_function(store, MODEL_NAMES, settings)

    def fit_and_evaluate(name: str) -> DataFrame:
        return checkpoint(
            compute_error_metrics(fit_model(name).predict(load_split(store, "test")))
        )

    metrics = run_concurrently(
        store.spark, (partial(fit_and_evaluate, name) for name in MODEL_NAMES)
    )
    comparison_df = compare_models(dict(zip(MODEL_NAMES, metrics)))
    train_row_count = (
        F.lit(load_split(store, "train").count()).cast("bigint").alias("train_rows")
    )
    saved_df = store.write(
        MODEL_COMPARISON,
        comparison_df.select("model", train_row_count, *comparison_df.columns[1:]),
    )
    best_row = saved_df.where("is_best").first()
    publish_model(
        store, BEST, get_model_folder(store, best_row.model), best_row.asDict()
    )
    return saved_df


def publish_model(
    store: Warehouse, role: str, source_folder: Location, metrics: dict
) -> None:
    """Copy a model and its metrics to a separate ``best`` or ``serving`` folder that later fits do not overwrite."""
    with store.publish(MODEL_FOLDERS[role]) as staging_store:
        LeadTimeModel.copy(source_folder, get_model_folder(staging_store, role))
        (get_model_folder(staging_store, role) / METRICS_FILE).write_json(metrics)


def linear_lead_time_fit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit the linear model on all labelled lines (train and test) and return each line's fitted value."""
    store = open_training_store(spark, data_dir, warehouse)
    return (
        fit_on_all_lines(store)
        .predict(load_splits(store))
        .select(*ROW_KEY, LABEL, "prediction")
    )


def fit_on_all_lines(store: Warehouse) -> LeadTimeModel:
    """Fit the linear model on both splits and save it separately from the models evaluated on the test set."""
    features = load_feature_order(store / TRAINING_FOLDER)
    model = LeadTimeModel.fit(
        LINEAR, load_splits(store), load_training_encoders(store), features
    )
    model.save(store / ALL_LINES_MODEL)
    return model


def forest_lead_time_fit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the random forest, and return actual and predicted days for every labelled line."""
    return _compute_fitted_values(
        open_training_store(spark, data_dir, warehouse), FOREST, settings
    )


def boosted_lead_time_fit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the gradient-boosted trees, and return actual and predicted days for every labelled line."""
    return _compute_fitted_values(
        open_training_store(spark, data_dir, warehouse), BOOSTING, settings
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Rank features by importance for the random forest and the boosted trees. Ties are broken by feature order."""
    rows = [
        (model.name, feature, importance, rank)
        for model in _load_or_fit_models(
            spark,
            data_dir,
            Warehouse.open(spark, warehouse),
            [FOREST, BOOSTING],
            settings,
        )
        for rank, (feature, importance) in enumerate(
            sorted(model.importances().items(), key=lambda item: -item[1]), 1
        )
    ]
    return create_small_table(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int",
    )


def saved_model(
    spark: SparkSession, data_dir: str, store: Warehouse, model: str | None = None
) -> LeadTimeModel:
    """Load a model from the warehouse, fitting it first if it is missing.

    ``model`` is one of ``MODEL_NAMES``, ``best`` for the best of the three in the latest comparison, or ``serving``
    for the model last promoted by ``retrain_and_promote``. It defaults to the serving model if one exists, so a
    rejected challenger is never used implicitly, and falls back to the best model otherwise.
    """
    model = model or (
        SERVING if LeadTimeModel.is_saved(get_model_folder(store, SERVING)) else BEST
    )
    if model in MODEL_NAMES:
        return _load_or_fit_models(spark, data_dir, store, [model], ModelSettings())[0]
    if model == BEST and not LeadTimeModel.is_saved(get_model_folder(store, BEST)):
        train_lead_time_models(spark, data_dir, store.path)
    return LeadTimeModel.load(get_model_folder(store, model))


def load_model_split(model: LeadTimeModel, store: Warehouse, split: str) -> DataFrame:
    """Load a model's ``train`` or ``test`` split.

    Raises ``ValueError`` if the splits have changed since the model was fitted, as their encodings and rows differ.
    """
    if model.encoders.version != get_splits_version(store):
        raise ValueError(
            f"The training sets have changed since the {model.name} model was fitted; train it again."
        )
    return load_split(store, split)


def load_best_model_metrics(store: Warehouse) -> dict:
    """Load the best model's metrics from the model comparison."""
    return (get_model_folder(store, BEST) / METRICS_FILE).read_json()


def get_model_folder(store: Warehouse, name: str) -> Location:
    if name not in MODEL_FOLDERS:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(MODEL_FOLDERS)}"
        )
    return store / MODEL_FOLDERS[name]


def open_training_store(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Warehouse:
    """Open a warehouse, building its train/test splits from the data directory if they are missing."""
    store = Warehouse.open(spark, warehouse)
    if not get_splits_version(store):
        store_splits(open_orders(spark, data_dir), store)
    return store


def _load_or_fit_models(
    spark: SparkSession,
    data_dir: str,
    store: Warehouse,
    names: Sequence[str],
    settings: ModelSettings,
) -> list[LeadTimeModel]:
    if missing_names := [
        name
        for name in names
        if not LeadTimeModel.is_saved(get_model_folder(store, name))
    ]:
        open_training_store(spark, data_dir, store.path)
        fit_model = _make_fit_function(store, missing_names, settings)
        run_concurrently(spark, (partial(fit_model, name) for name in missing_names))
    return run_concurrently(
        spark,
        (partial(LeadTimeModel.load, get_model_folder(store, name)) for name in names),
    )


def _make_fit_function(
    store: Warehouse, names: Sequence[str], settings: ModelSettings
) -> Callable[[str], LeadTimeModel]:
    """Return a function that fits and saves any of the named models. Tree models share their bins and packed rows."""
    train_df = load_split(store, "train")
    features = load_feature_order(store / TRAINING_FOLDER)
    bins = (
        Bins.of(train_df, get_input_columns(features), settings)
        if set(names) != {LINEAR}
        else None
    )
    packed_rows = bins.pack(train_df) if bins else None
    if packed_rows and {FOREST, BOOSTING} <= set(names):
        packed_rows.side_by_side.set()

    def fit_model(name: str) -> LeadTimeModel:
        model = LeadTimeModel.fit(
            name,
            train_df,
            load_training_encoders(store),
            features,
            settings,
            bins,
            packed_rows,
        )
        model.save(get_model_folder(store, name))
        return model

    return fit_model


def _compute_fitted_values(
    store: Warehouse, name: str, settings: ModelSettings
) -> DataFrame:
    predictions_df = _make_fit_function(store, [name], settings)(name).predict(
        load_splits(store)
    )
    return predictions_df.select(*ROW_KEY, "split", LABEL, "prediction")
