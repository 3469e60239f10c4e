"""Shapley attributions: each feature's contribution to a prediction, relative to a baseline order line."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.functions.draws import DEFAULT_SEED
from plantshift.operators.encoders import CODE_COLUMNS
from plantshift.operators.ensembles import Ensemble
from plantshift.operators.models import LINEAR, LeadTimeModel, get_input_columns

PERMUTATION_PAIRS = 4


def compute_baseline_inputs(
    encoded_df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return the baseline model inputs: the mode of each categorical feature and the mean of each numeric one."""
    counts_df = (
        encoded_df.unpivot([], list(CODE_COLUMNS.values()), "input", "code")
        .groupBy("input", "code")
        .count()
    )
    modes_df = counts_df.groupBy("input").agg(
        F.min_by("code", F.struct(-F.col("count"), "code"))
    )
    means_df = encoded_df.agg(
        *(F.avg(name).alias(name) for name in features if name not in CODE_COLUMNS)
    )
    return dict(modes_df.collect()) | means_df.first().asDict()


def compute_shapley_values(
    df: DataFrame,
    key_cols: Sequence[str],
    model: LeadTimeModel,
    baseline: Mapping[str, float],
    order_pairs: int = PERMUTATION_PAIRS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``base_lead_time``, ``predicted_lead_time`` and one ``<feature>_days`` attribution per feature.

    ``key_cols`` must uniquely identify a row. Features are switched from the baseline to the row's values one at a
    time, and their marginal contributions are averaged over ``order_pairs`` random permutations and their reverses.
    Attributions always sum to the prediction minus the baseline prediction. If three or more features interact, they
    only approximate the Shapley values; set ``order_pairs`` to 0 for exact values over all permutations.
    """
    input_cols = get_input_columns(model.features)
    if model.name == LINEAR:
        # Without interactions every permutation gives the same contributions, so one is enough.
        coalition_weights = _sampled_shapley_weights([range(len(input_cols))])
    elif order_pairs:
        coalition_weights = _sampled_shapley_weights(
            _sample_antithetic_permutations(len(input_cols), order_pairs, seed)
        )
    else:
        coalition_weights = _exact_shapley_weights(len(input_cols))

    if isinstance(model.regressor, Ensemble):
        # Ensembles score all of a row's coalitions without a shuffle; those shared by adjacent rows are scored once.
        weight_matrix = np.array(
            [
                [mask == 0, mask == max(coalition_weights), *weights]
                for mask, weights in coalition_weights.items()
            ]
        )
        weighted_sums = model.regressor.blend(
            input_cols,
            [baseline[name] for name in input_cols],
            list(coalition_weights),
            weight_matrix,
        )
        output_cols = [
            "base_lead_time",
            "predicted_lead_time",
            *(f"{feature}_days" for feature in model.features),
        ]
        sums_df = model.encode_strictly(df).select(
            *key_cols, weighted_sums.alias("_sums")
        )
        return sums_df.select(
            *key_cols,
            *(F.col("_sums")[i].alias(name) for i, name in enumerate(output_cols)),
        )

    # "mix" is a coalition: a bitmask of the features that use the row's value instead of the baseline.
    coalitions = F.posexplode(F.lit(list(coalition_weights))).alias("mix_number", "mix")
    coalitions_df = model.encode(df).select(*key_cols, *input_cols, coalitions)
    coalitions_df = coalitions_df.withColumns(
        {
            name: F.when(F.bit_get("mix", F.lit(bit)) == 1, F.col(name)).otherwise(
                baseline[name]
            )
            for bit, name in enumerate(input_cols)
        }
    )
    prediction = F.col("prediction")
    weights = (
        F.lit(column.tolist())[F.col("mix_number")]
        for column in np.array(list(coalition_weights.values())).T
    )
    scored_df = model.predict(coalitions_df)
    return scored_df.groupBy(*key_cols).agg(
        F.max(F.when(F.col("mix") == 0, prediction)).alias("base_lead_time"),
        F.max(F.when(F.col("mix") == max(coalition_weights), prediction)).alias(
            "predicted_lead_time"
        ),
        *(
            F.sum(weight * prediction).alias(f"{feature}_days")
            for feature, weight in zip(model.features, weights)
        ),
    )


def _sample_antithetic_permutations(
    n_features: int, n_pairs: int, seed: int
) -> list[Sequence[int]]:
    rng = np.random.default_rng(seed)
    permutations = [rng.permutation(n_features).tolist() for _ in range(n_pairs)]
    return permutations + [permutation[::-1] for permutation in permutations]


def _sampled_shapley_weights(
    permutations: Sequence[Sequence[int]],
) -> dict[int, np.ndarray]:
    """Map each coalition visited by ``permutations`` to its prediction's weight in each feature's attribution."""
    weights = defaultdict(lambda: np.zeros(len(permutations[0])))
    for permutation in permutations:
        mask = 0
        for feature in permutation:
            weights[mask][feature] -= 1 / len(permutations)
            mask |= 1 << feature
            weights[mask][feature] += 1 / len(permutations)
    return dict(weights)


def _exact_shapley_weights(n_features: int) -> dict[int, np.ndarray]:
    """Compute ``_sampled_shapley_weights`` over all permutations in closed form.

    Each weight comes from the fraction of permutations in which a feature directly follows a given set of others.
    """

    def compute_weight(mask: int, feature: int) -> float:
        fraction = 1 / (
            n_features * math.comb(n_features - 1, (mask & ~(1 << feature)).bit_count())
        )
        return fraction if mask >> feature & 1 else -fraction

    return {
        mask: np.array([compute_weight(mask, feature) for feature in range(n_features)])
        for mask in range(1 << n_features)
    }
