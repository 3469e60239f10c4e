"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams, of all lengths up to four, that two texts share, normalised so that
self-similarity is 1. It is approximated with a few landmark texts (the Nyström method), and a one-vs-rest
ridge regression is fitted for each language.

One-vs-rest always predicts some language, so unknown languages are detected by n-gram coverage instead: the fraction
of a text's n-grams found in the landmarks of the top two languages, since a text may mix two. Coverage is rescaled
between the level a language reaches when held out of the model and the level typical of the predicted language.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantshift.llm.batches import append_arrow_columns, run_offsets, sum_batches
from plantshift.llm.selection import broadcast_or_shuffle_join
from plantshift.sources.scratch import Materializer, interim_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 18
# Above this many landmarks, an n-gram must occur in two to count for a language, so none inflates its own coverage.
FEW_LANDMARKS_THRESHOLD = 4
# Minimum standard deviations from a language's median coverage down to zero familiarity, even for similar languages.
MIN_DEVIATIONS = 5
# The ratio of held-out to known-language coverage is clipped to this range, because the known languages may all use
# different scripts or be nearly identical.
UNKNOWN_COVERAGE_RANGE = (0.5, 0.65)
# Dense matrices are built in blocks of about this many cells.
MAX_MATRIX_CELLS = 1 << 21
_TRAINING_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class KernelSettings:
    """Training settings. At most ``rows_per_language`` texts are sampled per language, regardless of language count.

    The ``landmarks`` are split evenly across languages, with at least two each. The model uses four bytes per
    language for each distinct landmark n-gram, so at most one megabyte per language.
    """

    rows_per_language: int = 2_000
    landmarks: int = 256
    ridge: float = 0.05


def count_hashed_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lower-cased text, and their counts.

    Each run of ASCII non-letters is collapsed to one space.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 128))
    chars = np.where(is_separator, np.uint32(ord(" ")), chars)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]
    hashes = np.ones(len(chars) + 1, np.uint32)
    ngrams = []
    for shift in range(min(MAX_NGRAM_LENGTH, len(chars))):
        hashes = hashes[:-1]
        hashes = ((hashes ^ hashes >> np.uint32(15)) + chars[shift:]) * np.uint32(
            0x9E3779B1
        )
        ngrams.append(hashes)
    ngrams = np.sort(np.concatenate(ngrams) >> np.uint32(32 - HASH_BITS))
    offsets = run_offsets(ngrams)
    return ngrams[offsets[:-1]], offsets[1:] - offsets[:-1]


class _NgramSpace:
    """Maps landmark n-grams to matrix columns. Out-of-vocabulary n-grams share the last column."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        vocabulary = np.unique(np.concatenate([np.empty(0, np.int64), *landmarks]))
        self.width = len(vocabulary) + 1
        self._columns = np.full(1 << HASH_BITS, len(vocabulary), np.int32)
        self._columns[vocabulary] = np.arange(len(vocabulary))

    def presence(self, ngram_sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield blocks of presence vectors, one per text, whose dot product with a landmark's vector is their kernel."""
        block_size = max(1, MAX_MATRIX_CELLS // self.width)
        for start in range(0, len(ngram_sets), block_size):
            block = np.zeros(
                (min(block_size, len(ngram_sets) - start), self.width), np.float32
            )
            for row, ngrams in zip(block, ngram_sets[start : start + block_size]):
                row[self._columns[ngrams]] = len(ngrams) ** -0.5
            yield block

    def kernel(
        self, ngram_sets: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.block(
            [
                [rows @ columns.T for columns in self.presence(landmarks)]
                for rows in self.presence(ngram_sets)
            ]
        )

    def blend(
        self, landmarks: Sequence[np.ndarray], coefficients: np.ndarray
    ) -> np.ndarray:
        """Convert dual ``coefficients`` over the landmarks to equivalent primal weights over the n-gram columns."""
        weights = np.zeros((self.width, coefficients.shape[1]))
        for ngrams, row in zip(landmarks, coefficients):
            weights[self._columns[ngrams]] += row * len(ngrams) ** -0.5
        return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    For each language, ``known`` holds an n-gram bitmap and ``scale`` holds the baseline (unknown-language) and median
    coverage.
    """

    languages: list[str]
    space: _NgramSpace
    weights: np.ndarray
    known: np.ndarray
    scale: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        strings = texts.to_pylist()
        predicted, (scores, familiarity) = np.full(
            len(strings), UNDETERMINED, object
        ), np.zeros((2, len(strings)))
        valid_indices = [
            i for i, text in enumerate(strings) if text and any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            profiles = [count_hashed_ngrams(strings[i]) for i in valid_indices]
            blocks = self.space.presence([ngrams for ngrams, _ in profiles])
            outputs = np.vstack([block @ self.weights for block in blocks]).astype(
                float
            )
            clipped_outputs = np.maximum(outputs, 1e-9)
            best_indices = outputs.argmax(axis=1)
            predicted[valid_indices] = np.array(self.languages, object)[best_indices]
            scores[valid_indices] = clipped_outputs.max(axis=1) / clipped_outputs.sum(
                axis=1
            )
            top_two = np.argsort(-outputs, kind="stable")[:, :2]
            coverage = [
                _compute_ngram_coverage([self.known[n] for n in pair], *profile)
                for pair, profile in zip(top_two, profiles)
            ]
            baseline, median = self.scale[best_indices].T
            familiarity[valid_indices] = np.clip(
                (coverage - baseline) / np.maximum(median - baseline, 1e-9), 0, 1
            )
        return predicted, scores, familiarity


def fit_language_model(
    labelled_df: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, sampling by text hash independently of ids.

    Rows with no language or no letters are skipped, and duplicate texts count once. If no rows remain,
    the model has no languages.
    """
    with interim_tables(labelled_df.sparkSession) as materialize:
        sample_df = _sample_by_language(
            labelled_df, settings.rows_per_language, materialize
        )
        languages = sorted(
            row.lang
            for row in sample_df.where(F.col("place") == 1).select("lang").collect()
        )
        if not languages:
            return LanguageModel([], _NgramSpace([]), *np.zeros((3, 0, 0)))
        by_language = _landmarks(
            sample_df.where(
                F.col("place") <= max(2, settings.landmarks // len(languages))
            )
        )
        landmarks = [
            ngrams for language in languages for ngrams in by_language[language]
        ]
        space = _NgramSpace(landmarks)
        gram, targets = np.hsplit(
            _compute_kernel_moments(sample_df, languages, space, landmarks),
            [len(landmarks)],
        )
        penalty = settings.ridge * (
            space.kernel(landmarks, landmarks) + 1e-4 * np.eye(len(landmarks))
        )
        weights = space.blend(landmarks, np.linalg.solve(gram + penalty, targets))
        bitmaps = np.array(
            [_build_ngram_bitmap(by_language[language]) for language in languages]
        )
        return LanguageModel(
            languages,
            space,
            weights,
            bitmaps,
            _calibrate_coverage(sample_df, languages, bitmaps),
        )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` columns, computed from ``text`` only.

    ``score`` is the predicted language's share of the positive regression outputs. ``familiarity`` ranges from 0, for
    the n-gram coverage expected of an unseen language, to 1 for coverage typical of ``lang_pred``.

    Texts are never truncated. A text that is null or has no letters gets ``und`` and zeros, as does every text
    if the model has no languages. Ties are broken by language sort order. Duplicate rows get identical results,
    empty input gives empty output, and existing columns with the output names are replaced.
    """
    return append_arrow_columns(
        docs_df,
        ["text"],
        model.predict,
        "lang_pred string, score double, familiarity double",
    )


def _sample_by_language(
    labelled_df: DataFrame, rows_per_language: int, materialize: Materializer
) -> DataFrame:
    """Return a stratified sample as ``text, lang, place``, where ``place`` is the rank within the language.

    Prefiltering by approximate counts keeps a large language from skewing one task.
    """
    valid_df = labelled_df.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    counts_df = materialize(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    candidates_df = broadcast_or_shuffle_join(valid_df, counts_df, "lang").where(
        hash_fraction * F.col("texts") < 1.25 * rows_per_language + 20
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("lang").orderBy(hash_fraction, "text"))
        .alias("place")
    )
    ranked_df = (
        candidates_df.select("text", "lang")
        .distinct()
        .select("*", rank)
        .where(F.col("place") <= rows_per_language)
    )
    expected_rows = (
        counts_df.agg(F.sum(F.least("texts", F.lit(rows_per_language)))).first()[0] or 0
    )
    return materialize(
        ranked_df.repartition(max(1, expected_rows // _TRAINING_ROWS_PER_TASK), "text")
    )


def _landmarks(landmarks_df: DataFrame) -> dict[str, list[np.ndarray]]:
    """Collect the n-gram sets of each language's landmarks. Unlike the raw texts, these are bounded in size."""
    ngrams_df = append_arrow_columns(
        landmarks_df,
        ["text"],
        lambda texts: ([count_hashed_ngrams(text)[0] for text in texts.to_pylist()],),
        "ngrams array<int>",
        False,
    )
    table = ngrams_df.toArrow().sort_by("place")
    by_language = defaultdict(list)
    for language, ngrams in zip(table["lang"].to_pylist(), table["ngrams"]):
        by_language[language].append(ngrams.values.to_numpy())
    return by_language


def _compute_kernel_moments(
    sample_df: DataFrame,
    languages: list[str],
    space: _NgramSpace,
    landmarks: list[np.ndarray],
) -> np.ndarray:
    """Aggregate ``K'[K Y]`` in Spark, where K is the row-by-landmark kernel matrix and Y the one-hot language labels."""

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        kernels = space.kernel(
            [count_hashed_ngrams(text)[0] for text in batch["text"].to_pylist()],
            landmarks,
        ).astype(float)
        one_hot = np.equal.outer(
            np.array(batch["lang"].to_pylist(), object), np.array(languages, object)
        )
        return kernels.T @ np.hstack([kernels, one_hot])

    return sum_batches(sample_df, compute_batch_moments).reshape(len(landmarks), -1)


def _build_ngram_bitmap(landmarks: list[np.ndarray]) -> np.ndarray:
    doc_frequencies = np.bincount(np.concatenate(landmarks), minlength=1 << HASH_BITS)
    return np.packbits(
        doc_frequencies > (len(landmarks) > FEW_LANDMARKS_THRESHOLD), bitorder="little"
    )


def _compute_ngram_coverage(
    bitmaps: Sequence[np.ndarray], ngrams: np.ndarray, counts: np.ndarray
) -> float:
    """Return the fraction of a text's n-gram occurrences found in any of the given language bitmaps."""
    merged_bytes = np.zeros(len(ngrams), np.uint8)
    byte_indices = (ngrams >> 3).astype(np.intp)
    for bitmap in bitmaps:
        merged_bytes |= bitmap.take(byte_indices)
    return (merged_bytes >> (ngrams & 7) & 1) @ counts / counts.sum()


def _calibrate_coverage(
    sample_df: DataFrame, languages: list[str], bitmaps: np.ndarray
) -> np.ndarray:
    """Return each language's baseline (unknown-language) coverage and the median coverage of its own texts."""

    def compute_own_and_held_out_coverage(text: str, language: str) -> list[float]:
        profile = count_hashed_ngrams(text)
        index = languages.index(language)
        other_bitmaps = sorted(
            [*bitmaps[:index], *bitmaps[index + 1 :]],
            key=lambda bitmap: -_compute_ngram_coverage([bitmap], *profile),
        )
        return [
            _compute_ngram_coverage(pair, *profile)
            for pair in ([bitmaps[index], *other_bitmaps[:1]], other_bitmaps[:2])
        ]

    def compute_batch_coverage(texts: pa.Array, labels: pa.Array) -> np.ndarray:
        return np.transpose(
            list(
                map(
                    compute_own_and_held_out_coverage,
                    texts.to_pylist(),
                    labels.to_pylist(),
                )
            )
        )

    coverage_df = append_arrow_columns(
        sample_df,
        ["text", "lang"],
        compute_batch_coverage,
        "own double, left_out double",
    )
    held_out_ratio = F.coalesce(F.median(F.try_divide("left_out", "own")), F.lit(0.0))
    # The 16th percentile is about one standard deviation below the median.
    rows = (
        coverage_df.groupBy("lang")
        .agg(F.median("own"), F.percentile("own", 0.16), held_out_ratio)
        .collect()
    )
    median, p16, ratios = np.array([row[1:] for row in sorted(rows)]).T
    baseline = median * np.clip(np.median(ratios), *UNKNOWN_COVERAGE_RANGE)
    return np.column_stack(
        [np.clip(median - MIN_DEVIATIONS * (median - p16), 0, baseline), median]
    )
