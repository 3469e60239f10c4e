"""Multi-label toxicity classification with a chain of linear classifiers.

Each category has a logistic model whose features are the terms present in a text and the probabilities of the preceding
categories. In training those probabilities are out-of-fold predictions, so a later model learns how reliable the
earlier ones are on unseen texts. Terms can only increase a probability, so padding a text does not hide abuse.

A term is a token, stem or bigram with a minimum occurrence count. All terms are learned from the labels: Spark builds
an inverted index and screens its posting lists, and stepwise regression selects among the few terms that pass.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from plantshift.llm.batches import (
    append_arrow_columns,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_batches,
)
from plantshift.llm.logistic import fit_logistic, sigmoid
from plantshift.llm.selection import bounded_sample
from plantshift.sources.scratch import interim_tables

# A token's stems are its prefixes of these lengths, which it shares with its inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# An n-gram yields one term for each of these occurrence counts that it reaches in a text.
TERM_COUNT_THRESHOLDS = (1, 2, 4)
TERMS_PER_STEP = 16
# Within a step, a term is deferred if a single higher-scoring term covers this fraction of its positive rows.
REPEATED_SHARE = 0.8
# Significance score a term must exceed to pass screening. Fewer than 1% of benign terms reach it.
SCREENING_THRESHOLD = 5.0

_POSTINGS_SCHEMA = pa.schema({"term": pa.string(), "rows": pa.list_(pa.int32())})
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. Whole labelled texts are sampled by hash, up to ``max_rows`` and ``max_chars`` in total."""

    max_rows: int = 10_000
    max_chars: int = 50_000_000
    folds: int = 3
    ridge: float = 0.1


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category. The weights are ordered as bias, preceding categories, then terms."""

    terms: list[str]
    weights: np.ndarray

    def predict(
        self, term_matrix: np.ndarray, previous_probs: list[np.ndarray]
    ) -> np.ndarray:
        return sigmoid(
            _build_feature_matrix(term_matrix, previous_probs) @ self.weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Each category's classifier in chain order, and the ``precision, recall`` of its out-of-fold predictions."""

    links: dict[str, CategoryClassifier]
    held_out: dict[str, tuple[float, float]]

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        automaton = ahocorasick.Automaton()
        for column, ngram in enumerate(
            {
                term[1:]
                for classifier in self.links.values()
                for term in classifier.terms
            }
        ):
            automaton.add_word(ngram, column)
        automaton.make_automaton()
        counts = np.zeros((len(texts), len(automaton)), np.int64)
        probs = []
        for row, text in zip(counts, texts.to_pylist() if len(automaton) else ()):
            np.add.at(
                row,
                [
                    column
                    for _, column in automaton.iter(f" {' '.join(_tokenize(text))} ")
                ],
                1,
            )
        for classifier in self.links.values():
            term_counts = counts[
                :, [automaton.get(term[1:]) for term in classifier.terms]
            ]
            probs.append(
                classifier.predict(
                    term_counts >= [int(term[0]) for term in classifier.terms], probs
                )
            )
        return probs


def extract_terms(text: str | None) -> list[str]:
    """Return a text's terms: a ``TERM_COUNT_THRESHOLDS`` value, then an n-gram as it appears in space-padded text."""
    tokens = _tokenize(text)
    counts = Counter([f" {first} {second} " for first, second in pairwise(tokens)])
    for token, count in Counter(tokens).items():
        for ngram in [
            f" {token} ",
            *[f" {token[:length]}" for length in STEM_LENGTHS if length <= len(token)],
        ]:
            counts[ngram] = counts.get(ngram, 0) + count
    return [
        f"{min_count}{ngram}"
        for min_count in TERM_COUNT_THRESHOLDS
        for ngram, count in counts.items()
        if count >= min_count
    ]


def find_label_columns(labels: DataFrame) -> list[str]:
    """Return the columns other than ``doc_id`` whose non-null values are all 0, 1 or boolean."""
    fields = labels.drop("doc_id").schema
    names = [
        field.name
        for field in fields
        if isinstance(field.dataType, IntegralType | BooleanType)
    ]
    checks = (F.bool_and(F.col(f"`{name}`").cast("long").isin(0, 1)) for name in names)
    return [
        name
        for name, is_binary in zip(names, labels.agg(F.array(*checks)).first()[0])
        if is_binary
    ]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = ChainSettings.max_rows
) -> DataFrame:
    """Join ``text`` onto at most ``max_rows`` rows of ``labels``, replacing any existing text. No text is shuffled."""
    matched_labels = (
        labels.drop("text").join(docs.select("doc_id"), "doc_id", "semi").distinct()
    )
    sample = matched_labels.orderBy(
        F.xxhash64("doc_id"), *(f"`{name}`" for name in matched_labels.columns)
    ).limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fit_classifier_chain(
    labelled_docs: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier for each of the ``categories``, in order, from ``text`` and a label column of 0, 1 or null.

    A null label excludes the row from that category's fit. Rows are deduplicated on text and labels; rows with the
    same text but conflicting labels are all kept and assigned to the same fold. Categories with no positive rows are
    omitted, so empty input produces an empty chain.
    """
    labels = F.array(
        *(
            F.coalesce(F.col(f"`{category}`").cast("int"), F.lit(-1))
            for category in categories
        )
    )
    fold_col = (F.crc32(F.coalesce("text", F.lit(""))) % settings.folds).alias("fold")
    with interim_tables(labelled_docs.sparkSession) as materialize:
        examples = labelled_docs.select(
            "text", labels.cast("array<int>").alias("labels"), fold_col
        )
        sample = bounded_sample(examples, "text", settings.max_rows, settings.max_chars)
        sample = materialize(sample.withColumn("row", F.xxhash64("text", "labels")))
        table = sample.drop("text").toArrow().sort_by("row")
        targets = (
            flatten_lists(table["labels"])[0].reshape(len(table), len(categories)).T
        )
        folds = table["fold"].to_numpy()
        # Each category is fitted once per held-out fold, and finally on all folds.
        splits = {
            category: [
                _TrainingMasks(target > 0, (target >= 0) & (folds != fold))
                for fold in range(settings.folds + 1)
            ]
            for category, target in zip(categories, targets)
            if (target > 0).any()
        }
        terms, postings = _screen_terms(
            sample, table["row"].to_numpy(), sum(splits.values(), [])
        )

    classifiers, metrics, previous_probs = {}, {}, []
    for category, (*cv_splits, full_split) in splits.items():
        selected, weights = full_split.stepwise(
            postings, previous_probs, settings.ridge
        )
        classifiers[category], oof_probs = CategoryClassifier(
            [terms[i] for i in selected], weights
        ), np.empty(len(table))
        for fold, split in enumerate(cv_splits):
            selected, weights = split.stepwise(postings, previous_probs, settings.ridge)
            probs = sigmoid(
                _build_feature_matrix(
                    postings.matrix(selected, len(table)), previous_probs
                )
                @ weights
            )
            oof_probs[folds == fold] = probs[folds == fold]
        flagged = full_split.used & (oof_probs > 0.5)
        true_positives = int((flagged & full_split.positive).sum())
        metrics[category] = true_positives / max(
            int(flagged.sum()), 1
        ), true_positives / int(full_split.positive.sum())
        previous_probs.append(oof_probs)
    return ClassifierChain(classifiers, metrics)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``<category>_probability`` column for each category in the chain, replacing any of the same name.

    Each ``text`` is scored independently and in full, so duplicate rows get identical results and empty input produces
    empty output. A null or empty text has no terms, and is scored like a text that matches none of the model's terms.
    """
    schema = ", ".join(
        f"`{category.lower()}_probability` double" for category in chain.links
    )
    return (
        append_arrow_columns(docs, ["text"], chain.predict, schema) if schema else docs
    )


@dataclass(frozen=True)
class _Postings:
    """Concatenated posting lists: for each term, the indices of the rows that contain it."""

    rows: np.ndarray
    lengths: np.ndarray

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            row_values[self.rows], lengths_to_offsets(self.lengths)[:-1]
        )

    def matrix(self, term_ids: Sequence[int], n_rows: int) -> np.ndarray:
        term_matrix = np.zeros((n_rows, len(term_ids)), bool)
        lengths = self.lengths[term_ids]
        term_matrix[
            self.rows[
                concat_ranges(lengths_to_offsets(self.lengths)[term_ids], lengths)
            ],
            lengths_to_segment_ids(lengths),
        ] = True
        return term_matrix


@dataclass(frozen=True)
class _TrainingMasks:
    """Boolean masks for the positive rows and for the rows used in training."""

    positive: np.ndarray
    used: np.ndarray

    def passes_screen(self, postings: _Postings) -> np.ndarray:
        base_rate = (self.positive & self.used).sum() / max(self.used.sum(), 1)
        return self._surprise(postings, base_rate) > SCREENING_THRESHOLD

    def stepwise(
        self, postings: _Postings, previous_probs: list[np.ndarray], ridge: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Iteratively add the terms that best explain the missed positives, until no candidate is significant."""
        term_ids = np.empty(0, np.int64)
        eligible = self.passes_screen(postings)
        # Correct for multiple testing: each term that passes by chance implies many more that were tested and failed.
        threshold = SCREENING_THRESHOLD + np.log1p(eligible.sum())
        while True:
            features = _build_feature_matrix(
                postings.matrix(term_ids, len(self.used)), previous_probs
            )
            weights = fit_logistic(features[self.used], self.positive[self.used], ridge)
            if not (
                has_positive_weight := weights[1 + len(previous_probs) :] > 0
            ).all():
                term_ids = term_ids[has_positive_weight]
                continue
            new_ids = list(
                islice(
                    self._telling(
                        postings, sigmoid(features @ weights), eligible, threshold
                    ),
                    TERMS_PER_STEP,
                )
            )
            if not new_ids:
                return term_ids, weights
            eligible[new_ids], term_ids = False, np.union1d(term_ids, new_ids)

    def _telling(
        self,
        postings: _Postings,
        probs: np.ndarray,
        eligible: np.ndarray,
        threshold: float,
    ) -> Iterator[int]:
        """Yield term ids by descending significance, skipping terms whose positives an earlier term mostly covers."""
        scores = self._surprise(postings, probs).round(6) * eligible
        positive = self.positive & self.used
        overlap_limit = REPEATED_SHARE * postings.sums(positive)
        while scores.max(initial=0) > threshold:
            yield (best := int(scores.argmax()))
            scores *= (
                postings.sums(positive & postings.matrix([best], len(positive))[:, 0])
                < overlap_limit
            )

    def _surprise(self, postings: _Postings, probs: np.ndarray | float) -> np.ndarray:
        """Return the negative log of Bennett's bound on the probability of a benign term having this many positives."""
        excess = np.maximum(postings.sums(self.used * (self.positive - probs)), 0)
        variance = postings.sums(self.used * probs * (1 - probs))
        return (variance + excess) * np.log1p(excess / (variance + 1e-9)) - excess


def _screen_terms(
    sample: DataFrame, row_keys: np.ndarray, splits: list[_TrainingMasks]
) -> tuple[list[str], _Postings]:
    """Return terms that pass screening in any split, deduplicated by posting list, preferring the longest unigram."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows_by_term = defaultdict(list)
            for text, row in zip(
                batch["text"].to_pylist(),
                np.searchsorted(row_keys, batch["row"]).tolist(),
            ):
                for term in extract_terms(text):
                    rows_by_term[term].append(row)
            yield pa.record_batch(
                [list(rows_by_term), list(rows_by_term.values())], _POSTINGS_SCHEMA
            )

    def screen(rows: pa.Array) -> tuple[np.ndarray]:
        postings = _Postings(*flatten_lists(rows))
        return (
            np.any(
                [
                    np.zeros(len(rows), bool),
                    *(split.passes_screen(postings) for split in splits),
                ],
                axis=0,
            ),
        )

    partial_postings = sample.select("text", "row").mapInArrow(
        build_postings, "term string, rows array<int>"
    )
    index = partial_postings.groupBy("term").agg(
        F.sort_array(F.flatten(F.collect_list("rows"))).alias("rows")
    )
    screened = append_arrow_columns(
        index.where(F.size("rows") > 1), ["rows"], screen, "passes boolean"
    ).where("passes")
    priority = F.struct(~F.col("term").rlike(" .* ."), F.length("term"), "term")
    table = (
        screened.groupBy("rows")
        .agg(F.max_by("term", priority).alias("term"))
        .toArrow()
        .sort_by("term")
    )
    return table["term"].to_pylist(), _Postings(*flatten_lists(table["rows"]))


def _build_feature_matrix(
    term_matrix: np.ndarray, previous_probs: list[np.ndarray]
) -> np.ndarray:
    return np.column_stack([np.ones(len(term_matrix)), *previous_probs, term_matrix])


def _tokenize(text: str | None) -> list[str]:
    """Split text into lowercase words and runs of other non-whitespace characters."""
    return _TOKEN_PATTERN.findall((text or "").lower())
