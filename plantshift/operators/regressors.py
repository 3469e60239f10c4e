"""Linear, random forest and GBT regressors. Each trains on numeric features and ``LABEL`` and adds a ``prediction``."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.functions.numbers import has_multiple_values
from plantshift.operators.ensembles import (
    Ensemble,
    PackedRows,
    fit_boosted_trees,
    fit_random_forest,
    pack_rows,
)
from plantshift.operators.features import LABEL
from plantshift.operators.layout import repartition_deterministically
from plantshift.operators.ranking import add_row_numbers
from plantshift.session import run_concurrently
from plantshift.sources.files import Location
from plantshift.sources.scratch import checkpoint

# Relative singular value cutoff for the pseudo-inverse. Below it, standardized features are treated as collinear.
COLLINEARITY_CUTOFF = 1e-12

# Maximum row count for training tree models with MLlib. Larger datasets train the same models on packed rows.
MLLIB_ROWS = 400_000

TREES_PER_GROVE = 25
# Each task builds and shuffles a histogram per active node. With fewer rows per task, that overhead dominates.
FOREST_ROWS_PER_TASK = 400_000
BOOSTING_ROWS_PER_TASK = 45_000
# Approximate fraction of cores used by sub-forests. The rest stay free so short boosting jobs do not queue behind them.
FOREST_CORE_SHARE = 0.5


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the tree models.

    Each feature is discretized into at most ``bins`` bins for split finding. Distance is exempt because it is what
    a factory reassignment changes: every factory-to-region lane gets its own bin, regardless of the lane count.
    """

    forest_trees: int = 200
    forest_depth: int = 12
    boosting_trees: int = 200
    boosting_depth: int = 5
    learning_rate: float = 0.1
    bins: int = 64
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Bins:
    """Bin edges for each feature, reusable across both tree models."""

    edges: dict[str, list[float]]

    @classmethod
    def of(
        cls, train: DataFrame, input_cols: Sequence[str], settings: ModelSettings
    ) -> "Bins":
        bin_counts = [
            None if name == "distance" else settings.bins for name in input_cols
        ]
        return cls(
            dict(zip(input_cols, compute_bin_edges(train, input_cols, bin_counts)))
        )

    @property
    def columns(self) -> list[str]:
        return [f"{name}_bin" for name in self.edges]

    @property
    def by_column(self) -> dict[str, list[float]]:
        return dict(zip(self.columns, self.edges.values()))

    @property
    def most(self) -> int:
        return max(map(len, self.edges.values())) - 1

    def steps(self) -> tuple[Bucketizer, VectorAssembler]:
        """Return the pipeline stages that bucketize the features and assemble the bin indices into a vector."""
        splits = list(self.edges.values())
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(self.edges), outputCols=self.columns
        )
        return bucketizer, VectorAssembler(inputCols=self.columns, outputCol="features")

    def apply(self, train: DataFrame) -> DataFrame:
        """Return the bin indices and label of each row.

        Columns are ordered by ascending bin count, so that after sorting, adjacent rows reach the same tree nodes.
        """
        cols_by_bin_count = sorted(zip(map(len, self.edges.values()), self.columns))
        # Clear the column metadata so MLlib does not treat bin indices as unordered categorical features.
        bin_indices = (
            F.col(name).cast("int").alias(name, metadata={})
            for _, name in cols_by_bin_count
        )
        return self.steps()[0].transform(train).select(*bin_indices, LABEL)

    def pack(self, train: DataFrame) -> PackedRows | None:
        """Pack the rows for either tree model, or return ``None`` if the dataset is small enough for MLlib."""
        return (
            pack_rows(self.apply(train), self.by_column)
            if train.count() > MLLIB_ROWS
            else None
        )


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: list[float]

    def predict(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        terms = (
            F.col(name) * coefficient
            for name, coefficient in zip(input_cols, self.coefficients, strict=True)
        )
        return rows.withColumn("prediction", sum(terms, F.lit(self.intercept)))

    def save(self, location: Location) -> None:
        (location / "linear.json").write_json(vars(self))

    @classmethod
    def load(cls, location: Location) -> "LinearFit":
        return cls(**(location / "linear.json").read_json())


@dataclass(frozen=True)
class TreeFit:
    """A weighted average of MLlib pipelines, each with a tree ensemble as its final stage."""

    members: list[PipelineModel]
    weights: list[int]

    def predict(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        scored = rows.withColumn("_total", F.lit(0.0))
        for member, weight in zip(self.members, self.weights, strict=True):
            weighted_sum = F.col("_total") + weight * F.col("prediction")
            scored = member.transform(scored).select(
                *rows.columns, weighted_sum.alias("_total")
            )
        return scored.select(
            *rows.columns, (F.col("_total") / sum(self.weights)).alias("prediction")
        )

    def importances(self) -> list[float]:
        """Return normalized feature importances (squared error reduction), or all zeros if there are no splits."""
        scores = np.array(self.weights) @ [
            member.stages[-1].featureImportances.toArray() for member in self.members
        ]
        return (scores / (scores.sum() or 1)).tolist()

    def save(self, location: Location) -> None:
        run_concurrently(
            location.spark,
            (
                partial(
                    member.write().overwrite().save, str(location / f"member_{index}")
                )
                for index, member in enumerate(self.members)
            ),
        )
        (location / "weights.json").write_json(self.weights)

    @classmethod
    def load(cls, location: Location) -> "TreeFit":
        weights = (location / "weights.json").read_json()
        loaders = (
            partial(PipelineModel.load, str(location / f"member_{index}"))
            for index in range(len(weights))
        )
        return cls(run_concurrently(location.spark, loaders), weights)


def fit_linear(train: DataFrame, input_cols: Sequence[str]) -> LinearFit:
    """Fit ordinary least squares with an intercept in two aggregations: the means, then the centered Gram matrix.

    Profit is usually sales minus cost, so collinear features are expected. In that case MLlib falls back to an
    iterative solver that only approximates the optimum, whereas the pseudo-inverse of the small Gram matrix is exact.
    """
    columns = [F.col(name).cast("double") for name in (*input_cols, LABEL)]
    means = train.agg(
        *(
            F.when(has_multiple_values(column), F.avg(column)).otherwise(F.min(column))
            for column in columns
        )
    ).first()
    if means[-1] is None:
        raise ValueError("There are no labelled rows to fit a model on.")
    centered = train.select(
        *(
            (column - mean).alias(f"x{i}")
            for i, (column, mean) in enumerate(zip(columns, means))
        )
    )
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(
        pairs, centered.selectExpr(*(f"sum(x{i} * x{j})" for i, j in pairs)).first()
    ):
        gram[i, j] = gram[j, i] = total

    scale = np.sqrt(gram.diagonal()[:-1])
    scale[scale == 0] = 1
    correlations = gram[:-1, :-1] / np.outer(scale, scale)
    coefficients = (
        np.linalg.pinv(correlations, COLLINEARITY_CUTOFF, hermitian=True)
        @ (gram[:-1, -1] / scale)
        / scale
    )
    return LinearFit(
        float(means[-1] - coefficients @ means[:-1]), coefficients.tolist()
    )


def fit_forest(
    train: DataFrame,
    bins: Bins,
    settings: ModelSettings,
    packed: PackedRows | None = None,
) -> TreeFit | Ensemble:
    """Fit a random forest with one bootstrap sample per tree, considering all features at every split.

    Trees are independent, so they are trained as concurrent sub-forests. MLlib serializes all unfinished trees with
    every task, which makes a single fit of many deep trees several times slower than smaller fits in parallel.
    Concurrency scales with the core count and does not affect the resulting trees.
    """
    if packed := packed or bins.pack(train):
        return fit_random_forest(
            packed, settings.forest_trees, settings.forest_depth, settings.seed
        )
    stages = bins.steps()
    rows = repartition_deterministically(
        train, stages[1], FOREST_ROWS_PER_TASK, prepare=bins.apply
    )
    offsets = range(0, settings.forest_trees, TREES_PER_GROVE)
    tree_counts = [
        min(TREES_PER_GROVE, settings.forest_trees - offset) for offset in offsets
    ]
    seeds = (
        np.random.default_rng(settings.seed)
        .integers(2**31, size=len(tree_counts))
        .tolist()
    )
    estimators = (
        RandomForestRegressor(
            labelCol=LABEL,
            numTrees=num_trees,
            maxDepth=settings.forest_depth,
            maxBins=bins.most,
            featureSubsetStrategy="all",
            bootstrap=True,
            cacheNodeIds=True,
            seed=seed,
        )
        for num_trees, seed in zip(tree_counts, seeds)
    )
    spark = train.sparkSession
    concurrency = int(
        FOREST_CORE_SHARE
        * spark.sparkContext.defaultParallelism
        / rows.rdd.getNumPartitions()
    )
    models = run_concurrently(
        spark,
        (partial(estimator.fit, rows) for estimator in estimators),
        max(concurrency, 2),
    )
    return TreeFit([PipelineModel([*stages, model]) for model in models], tree_counts)


def fit_boosting(
    train: DataFrame,
    bins: Bins,
    settings: ModelSettings,
    packed: PackedRows | None = None,
) -> TreeFit | Ensemble:
    """Fit gradient-boosted trees with squared loss. Each tree after the first is scaled by ``learning_rate``.

    Training scans the data once per tree level. Under squared loss, rows with identical bin indices are equivalent
    to a single row with their mean label, weighted by their count. Pre-aggregating them means each scan reads a
    table whose size plateaus as order volume grows.
    """
    if packed := packed or bins.pack(train):
        return fit_boosted_trees(
            packed,
            settings.boosting_trees,
            settings.boosting_depth,
            settings.learning_rate,
        )
    stages = bins.steps()
    weighted = (
        bins.apply(train)
        .groupBy(*bins.columns)
        .agg(F.avg(LABEL).alias(LABEL), F.count("*").alias("weight"))
    )
    rows = repartition_deterministically(
        checkpoint(weighted), stages[1], BOOSTING_ROWS_PER_TASK
    )
    estimator = GBTRegressor(
        labelCol=LABEL,
        weightCol="weight",
        lossType="squared",
        maxIter=settings.boosting_trees,
        maxDepth=settings.boosting_depth,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxBins=bins.most,
        seed=settings.seed,
    )
    return TreeFit([PipelineModel([*stages, estimator.fit(rows)])], [1])


def compute_bin_edges(
    rows: DataFrame, columns: Sequence[str], bin_counts: Sequence[int | None]
) -> list[list[float]]:
    """Compute equal-frequency bin edges for each column, up to its limit in ``bin_counts``.

    If the limit is ``None`` or at least the column's cardinality, each distinct value gets its own bin, however rare.
    Value counts are exact, so the edges are deterministic.
    """
    bins = F.coalesce(F.lit(list(bin_counts))[F.col("column")], "values")
    unpivoted = rows.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("column", "value")
    )
    value_counts = checkpoint(
        unpivoted.groupBy("column", "value").agg(F.count("*").alias("rows"))
    )
    totals = value_counts.groupBy("column").agg(
        F.count("*").alias("values"), F.sum("rows").alias("all_rows")
    )
    ranked = add_row_numbers(
        value_counts,
        ["value"],
        "position",
        per=["column"],
        running={"rows_so_far": "rows"},
    )
    quantile_bin = F.floor(
        (F.col("rows_so_far") - F.col("rows")) * bins / F.col("all_rows")
    )
    bin_bounds = (
        ranked.join(totals, "column")
        .groupBy(
            "column",
            F.when(F.col("values") <= bins, F.col("position")).otherwise(quantile_bin),
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .select("column", "low", "high")
    )
    splits = [[] for _ in columns]
    for lower_bin, upper_bin in pairwise(sorted(bin_bounds.collect())):
        if lower_bin.column == upper_bin.column:
            splits[lower_bin.column].append((lower_bin.high + upper_bin.low) / 2)
    # Bucketizer requires at least one interior split, even for a constant column.
    return [
        [-math.inf, *(interior_splits or [0.0]), math.inf] for interior_splits in splits
    ]
