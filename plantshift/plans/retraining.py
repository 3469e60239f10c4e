"""Retrain on newer orders and decide whether to promote the new model to serving."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plantshift.functions.dates import is_before
from plantshift.operators.encoders import CODE_COLUMNS, unseen_reason
from plantshift.operators.evaluation import compute_error_metrics
from plantshift.operators.features import CATEGORIES, LABEL, build_feature_rows
from plantshift.operators.models import LeadTimeModel
from plantshift.operators.regressors import ModelSettings
from plantshift.plans.features import load_split, store_splits
from plantshift.plans.inputs import open_orders
from plantshift.plans.training import (
    BEST,
    METRICS_FILE,
    SERVING,
    get_model_folder,
    publish_model,
    store_models,
)
from plantshift.session import run_concurrently
from plantshift.sources.scratch import interim_tables
from plantshift.sources.tables import create_small_table
from plantshift.sources.warehouse import Warehouse

INCUMBENT, CHALLENGER = ROLES = ("incumbent", "challenger")
UNCOMPARED_LINES = "uncompared_lines"
PROMOTION_REPORT = "promotion_report"

_REPORT_COLUMNS = (
    "role string, model string, train_rows bigint, test_rmse double, reloaded_rmse double, unseen_rows bigint, "
    "compared_rows bigint, later_rmse double, is_serving boolean"
)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    incumbent_until: str = "2025-01-01",
    challenger_until: str = "2025-07-01",
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train an incumbent and a challenger on lines entered before their cutoff dates, and promote the better model.

    Both are evaluated on the same out-of-time holdout set. Lines with a category unseen by either model are excluded
    and written to ``uncompared_lines``. The challenger is promoted only if its RMSE is strictly lower. The promoted
    model becomes the default for scoring jobs. The serving model is replaced atomically at the end, so an interrupted
    run leaves the previous one in use.
    """
    store = Warehouse.open(spark, warehouse)
    orders = open_orders(spark, data_dir)
    with interim_tables(spark) as materialize:
        model_folders, test_sets = {}, {}
        for role, cutoff in zip(ROLES, (incumbent_until, challenger_until)):
            store_splits(
                orders.where(is_before(F.col("entered_at"), cutoff)),
                store,
                settings.seed,
            )
            store_models(store, settings)
            model_folders[role], test_sets[role] = get_model_folder(
                store, BEST
            ), materialize(load_split(store, "test"))
        holdout_orders = orders.where(
            ~is_before(F.col("entered_at"), challenger_until)
        ).having(LABEL)
        loaders = (partial(LeadTimeModel.load, model_folders[role]) for role in ROLES)
        holdout_df, *loaded_models = run_concurrently(
            spark, [lambda: materialize(build_feature_rows(holdout_orders)), *loaders]
        )
        models = dict(zip(ROLES, loaded_models))
        # Materialize each model's category codes with the rows so sampling and scoring don't repeat the encoding joins.
        for role in ROLES:
            codes = F.struct(*CODE_COLUMNS.values()).alias(f"{role}_codes")
            holdout_df = materialize(
                models[role]
                .encode(holdout_df)
                .select(*holdout_df.columns, unseen_reason().alias(role), codes)
            )
        is_comparable = F.isnull(F.coalesce(*ROLES))
        excluded_df = store.write(
            UNCOMPARED_LINES,
            holdout_df.where(~is_comparable).select("line_id", *CATEGORIES, *ROLES),
        )

        def evaluate_model(role: str) -> list[Row]:
            eval_sets = test_sets[role], holdout_df.where(is_comparable).select(
                "*", f"{role}_codes.*"
            )
            return [
                compute_error_metrics(models[role].predict(df)).first()
                for df in eval_sets
            ]

        eval_results = run_concurrently(
            spark, (partial(evaluate_model, role) for role in ROLES)
        )
        test_metrics, holdout_metrics = (
            dict(zip(ROLES, metric_rows)) for metric_rows in zip(*eval_results)
        )

    should_promote = (
        holdout_metrics[CHALLENGER].line_count
        and holdout_metrics[CHALLENGER].rmse < holdout_metrics[INCUMBENT].rmse
    )
    serving_role = CHALLENGER if should_promote else INCUMBENT
    unseen_counts = excluded_df.agg(
        *(F.count(role).alias(role) for role in ROLES)
    ).first()
    saved_metrics = {
        role: (model_folders[role] / METRICS_FILE).read_json() for role in ROLES
    }
    report_rows = [
        (
            role,
            *(saved_metrics[role][name] for name in ("model", "train_rows", "rmse")),
            test_metrics[role].rmse,
            unseen_counts[role],
            holdout_metrics[role].line_count,
            holdout_metrics[role].rmse,
            role == serving_role,
        )
        for role in ROLES
    ]
    publish_model(
        store, SERVING, model_folders[serving_role], saved_metrics[serving_role]
    )
    return store.write(
        PROMOTION_REPORT, create_small_table(spark, report_rows, _REPORT_COLUMNS)
    )
