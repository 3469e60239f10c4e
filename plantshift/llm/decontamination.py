"""Detect and remove benchmark contamination by streaming a corpus through suffix automata of the benchmark items."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import (
    append_arrow_columns,
    build_list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from plantshift.llm.suffix_automaton import SuffixAutomaton
from plantshift.llm.words import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    distinct_pairs,
    split_words,
    texts_to_bytes,
)
from plantshift.sources.scratch import stage, successive_tables

# Long spans are split into lanes of this many words, plus overlap, which the automaton scans in parallel.
LANE_WORDS = 128

_SCAN_RESULT_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, clean_text string"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds and memory limits for contamination detection.

    A hit is a match of ``window`` consecutive words, or of an entire shorter item. A document is flagged as
    contaminated when hits cover at least ``percent`` percent of its words.

    The other two settings limit memory use per task and do not affect the result: the benchmark is sharded into
    automata of about ``chars_per_automaton`` characters, and each corpus scan uses up to ``automata_per_pass`` of them.
    """

    window: int = 13
    percent: int = 5
    chars_per_automaton: int = 1_000_000
    automata_per_pass: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap of its ``text`` and the ``item_id, text`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The added columns, which
    overwrite any of the same name, are ``n_words``, ``hit_words`` (0-based positions), ``n_hit``, ``item_ids``
    (sorted as strings), ``contaminated`` and ``clean_text``, the text with each run of matched words removed.

    Each row is evaluated in full and independently, so duplicate rows get identical results. A null or empty text
    has no words and is left unchanged. Items without words match nothing, items are deduplicated, and an item with a
    null id still matches but is omitted from ``item_ids``. An empty benchmark leaves every document clean, and an
    empty corpus produces an empty result.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where(F.length("text") > 0)
        .distinct()
    )
    n_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0)
            / rule.chars_per_automaton
        ),
    )
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))

    annotated = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    with successive_tables(docs.sparkSession) as stage_temporary:
        for first_shard in range(0, n_shards, rule.automata_per_pass):
            shard_ids = range(
                first_shard, min(first_shard + rule.automata_per_pass, n_shards)
            )
            indexes = [
                _ItemIndex(items.where(item_shard == shard_id).toArrow(), rule.window)
                for shard_id in shard_ids
            ]
            # The last pass is evaluated lazily, so its input must outlive the temporary tables.
            materialize = stage if shard_ids.stop == n_shards else stage_temporary
            pass_input = (
                materialize(annotated.drop("clean_text")) if first_shard else annotated
            )
            annotated = append_arrow_columns(
                pass_input,
                ["text", "hit_words", "item_ids"],
                partial(_scan_texts, indexes),
                _SCAN_RESULT_SCHEMA,
            )

    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    clean_text = F.coalesce("clean_text", "text")
    return annotated.withColumns(
        {"clean_text": clean_text, "n_hit": n_hit, "contaminated": contaminated}
    )


class _ItemIndex:
    """Suffix automaton for one shard of benchmark items, with their vocabulary and ids."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_MASK)
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._automaton = SuffixAutomaton(sequences, len(words.vocabulary), window)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._window = window

    def mark(
        self, words: TokenizedTexts, hit_mask: np.ndarray, item_ids: list[set]
    ) -> None:
        """Set ``hit_mask`` for every word in a matched window, and add the window's item ids to that text's set."""
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        last_positions, windows = self._automaton.occurrences(
            codes, *self._lanes(codes >= 0, words.offsets)
        )
        lengths = self._automaton.window_lengths[windows]
        hit_mask[concat_ranges(last_positions - lengths + 1, lengths)] = True
        for text_index, window in zip(
            *distinct_pairs(
                np.searchsorted(words.offsets, last_positions, "right") - 1, windows
            )
        ):
            item_ids[text_index].update(
                self._item_ids[item] for item in self._automaton.window_items[window]
            )

    def _lanes(
        self, in_vocabulary: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of lanes that cover every candidate window.

        An out-of-vocabulary word resets the automaton, so it also ends a lane.
        """
        starts, ends = _runs(in_vocabulary, text_offsets)
        meets_min_length = ends - starts >= self._automaton.window_lengths.min(
            initial=self._window
        )
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        lane_counts = -((starts - ends) // LANE_WORDS)
        lane_starts = np.repeat(starts, lane_counts) + LANE_WORDS * concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        return lane_starts, np.minimum(
            lane_starts + LANE_WORDS + self._window - 1, np.repeat(ends, lane_counts)
        )


def _scan_texts(
    indexes: list[_ItemIndex],
    texts: pa.Array,
    earlier_hits: pa.Array,
    earlier_items: pa.Array,
) -> tuple:
    words = split_words(texts, ALPHANUMERIC_MASK)
    hit_mask = np.zeros(len(words.codes), bool)
    positions, counts = flatten_lists(earlier_hits)
    hit_mask[positions + words.offsets[lengths_to_segment_ids(counts)]] = True
    item_ids = [set(ids) for ids in earlier_items.to_pylist()]
    for index in indexes:
        index.mark(words, hit_mask, item_ids)

    positions = np.flatnonzero(hit_mask)
    counts = np.diff(np.searchsorted(positions, words.offsets))
    hit_words = build_list_array(
        lengths_to_offsets(counts),
        (positions - words.offsets[lengths_to_segment_ids(counts)]).astype(np.int32),
    )
    return (
        words.counts,
        hit_words,
        [sorted(ids - {None}) for ids in item_ids],
        _remove_matched_words(texts, words, hit_mask),
    )


def _remove_matched_words(
    texts: pa.Array, words: TokenizedTexts, hit_mask: np.ndarray
) -> list[str | None]:
    """Return each text with its runs of matched words removed, or ``None`` if it has no matches."""
    data, byte_offsets = texts_to_bytes(texts)
    starts, ends = _runs(hit_mask, words.offsets)
    first_bytes = words.first_bytes[starts]
    end_bytes = (
        words.first_bytes[ends - 1]
        + pc.binary_length(words.vocabulary).to_numpy()[words.codes[ends - 1]]
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(first_bytes, end_bytes - first_bytes)] = False
    cleaned = [None] * len(texts)
    for text_index in np.unique(np.searchsorted(words.offsets, starts, "right") - 1):
        text_slice = slice(byte_offsets[text_index], byte_offsets[text_index + 1])
        cleaned[text_index] = (
            data[text_slice][keep_mask[text_slice]].tobytes().decode(errors="replace")
        )
    return cleaned


def _runs(mask: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values in ``mask``, split at text boundaries."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])
    continues_run[text_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
