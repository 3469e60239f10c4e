"""PII detection and masking using weak supervision, without labelled examples.

The ``labelers`` vote on every candidate span in the corpus. Expectation-maximisation uses their agreement to estimate
each labeler's reliability per candidate type, and the resulting soft labels train a logistic span classifier.
Both steps need only the count of each vote and feature pattern, a table whose size is independent of corpus size.
Text processing uses only built-in Spark functions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.labelers import (
    PII_DETECTORS,
    LABELER_PRIORS,
    SPAN_FEATURES,
    all_candidates,
)
from plantshift.llm.logistic import fit_logistic, sigmoid
from plantshift.llm.spans import cut, let, prefix_scan
from plantshift.sources.scratch import stage

# Strength of the reliability priors, as a pseudo-count of votes.
PRIOR_VOTES = 20
# Assume every labeler is better than chance, but none is perfect.
RELIABILITY_RANGE = (0.55, 0.995)
MAX_EM_STEPS = 1_000


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights (votes, span features and bias), with one row per detector."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        features = F.concat(candidate["votes"], candidate["traits"], F.array(F.lit(1)))
        terms = F.zip_with(
            features,
            F.lit(self.weights.tolist())[candidate["finder"]],
            lambda x, weight: x * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidates in the ``text`` column. Types with no candidates keep their prior reliabilities."""
    return _fit_from_candidates(docs, all_candidates("text"))


def list_personal_data(docs: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and return their ``doc_id, personal_spans``, scanning each text only once."""
    doc_candidates = stage(
        docs.select("doc_id", all_candidates("text").alias("candidates"))
    )
    model = _fit_from_candidates(doc_candidates, F.col("candidates"))
    return doc_candidates.select(
        "doc_id",
        _filter_accepted_spans(F.col("candidates"), model).alias("personal_spans"),
    )


def _fit_from_candidates(df: DataFrame, candidates: Column) -> SpanModel:
    patterns = sorted(
        df.select(F.inline(candidates))
        .groupBy("finder", "votes", "traits")
        .count()
        .collect()
    )
    reliabilities, weights = [], []
    for detector_index in range(len(PII_DETECTORS)):
        detector_rows = [
            [*row.votes, *row.traits, 1, row["count"]]
            for row in patterns
            if row.finder == detector_index
        ]
        matrix = np.array(detector_rows, float).reshape(
            -1, len(LABELER_PRIORS) + len(SPAN_FEATURES) + 2
        )
        votes = matrix[:, : len(LABELER_PRIORS)]
        features = matrix[:, :-1]
        counts = matrix[:, -1]
        reliabilities.append(estimate_reliabilities(votes, counts))
        # Regularize towards the label model so that votes never seen in this corpus still have well-defined weights.
        prior = np.pad(_log_odds(reliabilities[-1]), (0, len(SPAN_FEATURES) + 1))
        weights.append(
            fit_logistic(
                features,
                _compute_soft_labels(votes, reliabilities[-1]),
                1.0,
                counts,
                prior,
            )
        )
    return SpanModel(np.array(reliabilities), np.array(weights))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, from vote patterns and their counts."""
    # Resolving a disagreement takes at least three votes. Patterns with fewer would only reinforce the current estimate.
    counts = counts * (np.count_nonzero(votes, axis=1) > 2)
    reliabilities = priors = np.array(list(LABELER_PRIORS.values()))
    for _ in range(MAX_EM_STEPS):
        soft_labels = _compute_soft_labels(votes, reliabilities)[:, None]
        correct_counts = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        estimates = (correct_counts + PRIOR_VOTES * priors) / (
            counts @ abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-9):
            break
    return reliabilities


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``personal_spans``: an array of ``kind, start, end, base, probability``, sorted by start, then detector.

    Well-formed emails, IP addresses, card numbers and international phone numbers are the ``base`` spans. They are
    always reported, even when they overlap. The classifier adds national phone numbers, social security numbers,
    IBANs, secrets, street addresses and names, unless they are nested in an earlier span.

    Each text is scanned independently and in full, so duplicate rows get identical results. Null or empty texts have
    no spans. An existing ``personal_spans`` column is overwritten, and empty input produces empty output.
    """
    return docs.withColumn(
        "personal_spans", _filter_accepted_spans(all_candidates("text"), model)
    )


def _filter_accepted_spans(candidates: Column, model: SpanModel) -> Column:
    def classify_candidate(candidate: Column) -> Column:
        is_base = F.lit([detector.base for detector in PII_DETECTORS])[
            candidate["finder"]
        ]
        is_well_formed = candidate["votes"][list(LABELER_PRIORS).index("format")] > 0
        return let(
            model.probability(candidate),
            lambda probability: F.when(
                F.when(is_base, is_well_formed).otherwise(probability > 0.5),
                F.struct(
                    F.lit([detector.kind for detector in PII_DETECTORS])[
                        candidate["finder"]
                    ].alias("kind"),
                    candidate["start"].alias("start"),
                    candidate["end"].alias("end"),
                    is_base.alias("base"),
                    probability.alias("probability"),
                ),
            ),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            ),
        )

    classified = F.transform(F.sort_array(candidates), classify_candidate)
    return let(F.filter(classified, lambda span: span.isNotNull()), drop_nested_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Spans covered by earlier ones get no placeholder."""

    def apply_masks(max_ends: Column) -> Column:
        def build_gap(start: Column, i: Column) -> Column:
            end = F.greatest(
                start, F.coalesce(F.get(spans, i)["start"], F.length(text))
            )
            return F.struct(start.alias("start"), end.alias("end"))

        placeholders = F.transform(
            spans,
            lambda span, i: F.when(
                span["end"] > max_ends[i], F.format_string("[%S]", span["kind"])
            ),
        )
        gaps = cut(text, F.transform(max_ends, build_gap))
        return F.array_join(
            F.zip_with(
                gaps,
                placeholders,
                lambda gap, placeholder: F.concat_ws("", gap, placeholder),
            ),
            "",
        )

    return F.when(
        F.size(spans) > 0, let(_running_max_ends(spans), apply_masks)
    ).otherwise(text)


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ _log_odds(reliabilities))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
