"""Lead-time predictors: fitted models, saved as self-contained artifacts, and the planning rule."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.functions.lead_time import planned_lead_days
from plantshift.operators.encoders import CODE_COLUMNS, Encoders
from plantshift.operators.ensembles import Ensemble, PackedRows
from plantshift.operators.features import FEATURES
from plantshift.operators.regressors import (
    Bins,
    LinearFit,
    ModelSettings,
    TreeFit,
    fit_boosting,
    fit_forest,
    fit_linear,
)
from plantshift.sources.files import Location

LINEAR, FOREST, BOOSTING = MODEL_NAMES = (
    "Linear Regression",
    "Random Forest",
    "Gradient Boosting",
)


class Predictor(Protocol):
    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the categorical columns already present. Optional, but cheaper before a row fan-out than after."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, in days, neither rounded nor clipped, to a DataFrame with the feature columns."""


class PlanningRule:
    """Predicts from ship mode and distance using the lead-time formula. Requires no training."""

    def encode(self, df: DataFrame) -> DataFrame:
        return df

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prediction", planned_lead_days(F.col("ship_mode"), F.col("distance"))
        )


def get_input_columns(features: Sequence[str]) -> list[str]:
    """Return the numeric input column for each feature. Category codes are treated as plain numbers."""
    return [CODE_COLUMNS.get(feature, feature) for feature in features]


def save_feature_order(folder: Location, features: Sequence[str]) -> None:
    (folder / "feature_order.json").write_json(list(features))


def load_feature_order(folder: Location) -> tuple[str, ...]:
    """Load the feature order from ``folder``, falling back to the default order if none is saved."""
    path = folder / "feature_order.json"
    return tuple(path.read_json()) if path.exists() else FEATURES


@dataclass(frozen=True)
class LeadTimeModel:
    """A fitted regressor with the encoders and the feature order that it was trained with."""

    name: str
    regressor: LinearFit | TreeFit | Ensemble
    encoders: Encoders
    features: tuple[str, ...] = FEATURES

    @classmethod
    def fit(
        cls,
        name: str,
        train_df: DataFrame,
        encoders: Encoders,
        features: tuple[str, ...] = FEATURES,
        settings: ModelSettings = ModelSettings(),
        bins: Bins | None = None,
        packed_rows: PackedRows | None = None,
    ) -> "LeadTimeModel":
        """Fit one of ``MODEL_NAMES`` on encoded, labelled rows.

        Tree models compute ``bins`` and the corresponding ``packed_rows`` unless they are provided.
        """
        input_cols = get_input_columns(features)
        if name == LINEAR:
            regressor = fit_linear(train_df, input_cols)
        elif name in (FOREST, BOOSTING):
            fit_trees = fit_forest if name == FOREST else fit_boosting
            regressor = fit_trees(
                train_df,
                bins or Bins.of(train_df, input_cols, settings),
                settings,
                packed_rows,
            )
        else:
            raise ValueError(
                f"Unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
            )
        return cls(name, regressor, encoders, features)

    def encode(self, df: DataFrame) -> DataFrame:
        return self.encoders.encode(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows, encoded or not. A category that the model has never seen fails the job and is named."""
        return self.regressor.predict(
            self.encode_strictly(df), get_input_columns(self.features)
        )

    def encode_strictly(self, df: DataFrame) -> DataFrame:
        """Like ``encode``, but fail the job on an unseen category."""
        validated_codes = {
            code_col: F.coalesce(
                code_col,
                F.raise_error(
                    F.concat(F.lit(f"The model has never seen the {feature} "), feature)
                ),
            )
            for feature, code_col in CODE_COLUMNS.items()
            if feature in df.columns
        }
        return self.encode(df).withColumns(validated_codes)

    def importances(self) -> dict[str, float]:
        """Return the feature importances of a tree model."""
        return dict(zip(self.features, self.regressor.importances(), strict=True))

    def save(self, folder: Location) -> None:
        """Save to a self-contained folder, so rebuilding the training sets cannot change the model's encodings."""
        (folder / "model.json").write_json({"name": self.name, "complete": False})
        self.encoders.copy_to(folder / "encoders")
        save_feature_order(folder, self.features)
        self.regressor.save(folder / "regressor")
        is_packed = isinstance(self.regressor, Ensemble)
        (folder / "model.json").write_json(
            {"name": self.name, "complete": True, "packed": is_packed}
        )

    @staticmethod
    def copy(source: Location, destination: Location) -> None:
        """Copy a saved model to a new folder, without loading or serialising its trees again."""
        Encoders.load(source / "encoders").copy_to(destination / "encoders")
        for name in ("feature_order.json", "regressor", "model.json"):
            (source / name).copy_to(destination / name)

    @staticmethod
    def is_saved(folder: Location) -> bool:
        return (folder / "model.json").exists() and (folder / "model.json").read_json()[
            "complete"
        ]

    @classmethod
    def load(cls, folder: Location) -> "LeadTimeModel":
        if not cls.is_saved(folder):
            raise FileNotFoundError(f"No finished model is saved at {folder}")
        metadata = (folder / "model.json").read_json()
        name = metadata["name"]
        tree_cls = Ensemble if metadata.get("packed") else TreeFit
        regressor = (LinearFit if name == LINEAR else tree_cls).load(
            folder / "regressor"
        )
        return cls(
            name,
            regressor,
            Encoders.load(folder / "encoders"),
            load_feature_order(folder),
        )
