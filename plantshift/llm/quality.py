"""Text quality classification using weak supervision, without labelled examples.

The ``quality_rules`` vote on every text or abstain. Expectation-maximisation uses their agreement to estimate each
rule's accuracy on good and bad texts. Texts are then filtered by their posterior probability of being good, so one
unreliable negative vote does not reject a text, as it would if all rules had to pass.

Texts are processed with built-in Spark functions only and are never shuffled. Fitting needs only the count of each
vote pattern, a table whose size is independent of corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.logistic import sigmoid
from plantshift.llm.quality_rules import (
    BAD,
    GOOD,
    QUALITY_RULES,
    QualityRule,
    add_text_counts,
)
from plantshift.sources.scratch import stage

# Model priors. Each rule detects a single defect, so it passes many bad texts that have a different one.
EXPECTED_GOOD_SHARE = 0.8
EXPECTED_ON_GOOD = 0.99
EXPECTED_ON_BAD = 0.3
# Strength of the priors, as a pseudo-count of texts.
PRIOR_TEXTS = 20
MAX_EM_STEPS = 1_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a text: minimum word count, maximum repeated-word percentage and minimum probability."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class RuleModel:
    """Label model holding the fraction of good texts and each rule's accuracy on good and bad texts."""

    rules: Sequence[QualityRule]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and each rule's log-likelihood ratios for GOOD and BAD votes."""
        good_vote_weights = np.log(self.on_good / (1 - self.on_bad))
        bad_vote_weights = np.log((1 - self.on_good) / self.on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            good_vote_weights,
            bad_vote_weights,
        )

    def probability(self, votes: Column) -> Column:
        prior, good_vote_weights, bad_vote_weights = self.evidence()
        vote_weights = np.column_stack(
            [bad_vote_weights, np.zeros(len(self.rules)), good_vote_weights]
        ).tolist()
        terms = F.zip_with(
            votes, F.lit(vote_weights), lambda vote, weights: weights[vote - BAD]
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(prior), lambda acc, term: acc + term))
        )


def fit_rule_model(
    text_stats: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> RuleModel:
    """Fit a model on the ``counts`` of every row. Empty input and rules that always abstain fall back to the priors."""
    patterns = sorted(
        text_stats.groupBy(_votes(rules).alias("votes")).count().collect()
    )
    matrix = np.array([[*votes, count] for votes, count in patterns], float).reshape(
        -1, len(rules) + 1
    )
    return estimate_accuracies(rules, matrix[:, :-1], matrix[:, -1])


def estimate_accuracies(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> RuleModel:
    """Fit a ``RuleModel`` to vote patterns and their ``counts`` using expectation-maximisation."""
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def smooth_ratio(
        numerator: np.ndarray, denominator: np.ndarray, prior_mean: float
    ) -> np.ndarray:
        return (numerator + PRIOR_TEXTS * prior_mean) / (denominator + PRIOR_TEXTS)

    def run_m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> RuleModel:
        accuracy_on_good = smooth_ratio(
            good_counts @ good_votes,
            good_counts @ (good_votes + bad_votes),
            EXPECTED_ON_GOOD,
        )
        accuracy_on_bad = smooth_ratio(
            bad_counts @ bad_votes,
            bad_counts @ (good_votes + bad_votes),
            EXPECTED_ON_BAD,
        )
        # A rule may be uninformative, but its BAD vote must never increase the quality probability.
        accuracy_on_bad = np.maximum(accuracy_on_bad, 1 - accuracy_on_good)
        return RuleModel(
            rules,
            smooth_ratio(
                good_counts.sum(),
                good_counts.sum() + bad_counts.sum(),
                EXPECTED_GOOD_SHARE,
            ),
            accuracy_on_good,
            accuracy_on_bad,
        )

    posteriors = np.zeros(len(counts))
    model = run_m_step(0 * counts, 0 * counts)
    for _ in range(MAX_EM_STEPS):
        prior, good_vote_weights, bad_vote_weights = model.evidence()
        previous = posteriors
        posteriors = sigmoid(
            prior + good_votes @ good_vote_weights + bad_votes @ bad_vote_weights
        )
        model = run_m_step(counts * posteriors, counts * (1 - posteriors))
        if np.allclose(posteriors, previous, rtol=0, atol=1e-9):
            break
    return model


def classify_quality(
    text_stats: DataFrame,
    model: RuleModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``objections`` (failed rule names), ``quality_probability``, ``base_failed`` and ``kept`` from ``counts``.

    ``base_failed`` flags texts with too few words or too many repeated words, including null and empty texts. Any
    other text is kept if its probability is at least ``min_probability``. Each row is classified independently and in
    full, so duplicate rows get identical results. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    counts = F.col("counts")
    votes = _votes(model.rules)
    rule_names = F.lit([rule.name for rule in model.rules])
    too_repetitive = (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    scored = text_stats.withColumns(
        {
            "objections": F.array_compact(
                F.zip_with(
                    votes, rule_names, lambda vote, name: F.when(vote == BAD, name)
                )
            ),
            "quality_probability": model.probability(votes),
            "base_failed": (counts["n_words"] < thresholds.min_words) | too_repetitive,
        }
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("quality_probability") >= thresholds.min_probability),
    )


def score_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return ``doc_id``, ``counts`` and the ``classify_quality`` columns for every row, scanning the texts once."""
    text_stats = stage(add_text_counts(docs.select("doc_id", "text")).drop("text"))
    return classify_quality(text_stats, fit_rule_model(text_stats, rules), thresholds)


def _votes(rules: Sequence[QualityRule]) -> Column:
    return F.array(*(rule.vote(F.col("counts")) for rule in rules))
