"""End-to-end pipeline from raw orders to one recommendation per product, in resumable stages."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.operators.models import MODEL_NAMES, LeadTimeModel
from plantshift.operators.network import NETWORK_TABLES
from plantshift.operators.recommend import PICK_COLUMNS
from plantshift.operators.regressors import ModelSettings
from plantshift.operators.scenarios import Scenarios
from plantshift.plans.features import SPLITS, TRAINING_ENCODERS, store_splits
from plantshift.plans.inputs import (
    CLEAN_ORDERS,
    NETWORK_COPY,
    open_clean_orders,
    open_network,
)
from plantshift.plans.preparation import REJECTED_ORDERS, store_clean_orders
from plantshift.plans.recommendations import (
    FACTORY_RANKING,
    RECOMMENDATIONS,
    store_recommendations,
)
from plantshift.plans.routes import ROUTE_SEGMENTS, segment_model_file, store_segments
from plantshift.plans.scenarios import WHAT_IF_COLUMNS
from plantshift.plans.training import (
    BEST,
    MODEL_COMPARISON,
    MODEL_FOLDERS,
    load_best_model_metrics,
    get_model_folder,
    store_models,
)
from plantshift.session import run_concurrently
from plantshift.sources.files import Location
from plantshift.sources.tables import find_table, read_table
from plantshift.sources.warehouse import Warehouse

WHAT_IF = "what_if"


class Stage(NamedTuple):
    """A stage's warehouse outputs (main table first) and its upstream dependency."""

    outputs: tuple[str, ...]
    after: str | None


STAGES = {
    "prepare": Stage((CLEAN_ORDERS, REJECTED_ORDERS, NETWORK_COPY), after=None),
    "split": Stage((SPLITS, TRAINING_ENCODERS), after="prepare"),
    "train": Stage(
        (MODEL_COMPARISON, *(MODEL_FOLDERS[name] for name in (*MODEL_NAMES, BEST))),
        after="split",
    ),
    "segment": Stage((ROUTE_SEGMENTS, segment_model_file()), after="prepare"),
    "what_if": Stage((WHAT_IF,), after="train"),
    "recommend": Stage((RECOMMENDATIONS, FACTORY_RANKING), after="what_if"),
}
# Stages in a wave are independent. Segmentation consists of many small jobs, which can run alongside training.
WAVES = (("prepare",), ("train", "segment"), ("recommend",))


def sourcing_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    stage: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the pipeline from raw orders to one balanced recommendation per product, using the best model.

    Downstream stages read the stored clean table and its modelled lead times. Completed stages are skipped. If
    ``stage`` is given, run any incomplete upstream stages, then that stage even if complete, and return its table.
    """
    run = SourcingRun(data_dir, Warehouse.open(spark, warehouse), settings)
    if stage is not None:
        return run.execute(stage)
    for wave in WAVES:
        run_concurrently(
            spark,
            [partial(run.execute, name) for name in wave if not run.is_finished(name)],
        )
    return run.summary()


@dataclass(frozen=True)
class SourcingRun:
    """A pipeline run over one data directory and one warehouse.

    After writing all its output, a stage saves a manifest of its input and output fingerprints. The stage is
    complete only while that manifest still matches, so an interrupted run, new input or an upstream rerun cannot
    leave stale output in use.
    """

    data_dir: str
    store: Warehouse
    settings: ModelSettings = ModelSettings()

    def is_finished(self, stage: str) -> bool:
        upstream = STAGES[stage].after
        manifest = self._receipt(stage)
        if upstream and not self.is_finished(upstream):
            return False
        return manifest.exists() and manifest.read_json() == self._input_state(
            stage
        ) | self._output_state(stage)

    def execute(self, stage: str) -> DataFrame:
        """Run one stage and return its main table."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        outputs, upstream = STAGES[stage]
        if upstream and not self.is_finished(upstream):
            self.execute(upstream)
        # Fingerprint the inputs first, so that rows arriving mid-stage cause the next run to repeat the stage.
        input_state = self._input_state(stage)
        self._receipt(stage).write_json({"running": True})
        self._work(stage)
        self._receipt(stage).write_json(input_state | self._output_state(stage))
        return self.store.read(outputs[0])

    def summary(self) -> DataFrame:
        """Return each product's order line count and recommendation, with the best model's name and test RMSE."""
        best_metrics = load_best_model_metrics(self.store)
        current_df = self.store.read(WHAT_IF).where("is_current")
        volumes_df = current_df.groupBy("product_name").agg(
            F.sum("region_lines").alias("line_count")
        )
        return volumes_df.join(self.store.read(RECOMMENDATIONS), "product_name").select(
            *volumes_df.columns,
            *PICK_COLUMNS,
            F.lit(best_metrics["model"]).alias("best_model"),
            F.lit(best_metrics["rmse"]).alias("test_rmse"),
        )

    def _work(self, stage: str) -> None:
        store = self.store
        spark = self.store.spark
        seed = self.settings.seed
        match stage:
            case "prepare":
                order_lines_df = read_table(spark, self.data_dir, "order_lines")
                store_clean_orders(
                    order_lines_df, open_network(spark, self.data_dir), store, seed
                )
            case "split":
                store_splits(open_clean_orders(store), store, seed)
            case "train":
                store_models(store, self.settings)
            case "segment":
                store_segments(open_clean_orders(store), store, seed)
            case "what_if":
                best_model = LeadTimeModel.load(get_model_folder(store, BEST))
                what_if_df = Scenarios.of(open_clean_orders(store)).what_if(best_model)
                store.write(
                    WHAT_IF,
                    what_if_df.select(
                        *WHAT_IF_COLUMNS, "current_factory", "region_lines"
                    ),
                )
            case "recommend":
                store_recommendations(store.read(WHAT_IF), store)

    def _receipt(self, stage: str) -> Location:
        return self.store / f"stages/{stage}.json"

    def _input_state(self, stage: str) -> dict:
        if upstream := STAGES[stage].after:
            inputs = [self.store / name for name in STAGES[upstream].outputs]
        else:
            inputs = [
                find_table(self.store.spark, self.data_dir, name)
                for name in ("order_lines", *NETWORK_TABLES)
            ]
        settings = (
            asdict(self.settings) if stage == "train" else {"seed": self.settings.seed}
        )
        return {
            "settings": settings,
            "read": [location.fingerprint() for location in inputs],
        }

    def _output_state(self, stage: str) -> dict:
        return {
            "wrote": [
                (self.store / name).fingerprint() for name in STAGES[stage].outputs
            ]
        }
