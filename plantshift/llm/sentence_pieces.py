"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common prefixes.

Texts are split into words with boundary markers, and only the distinct words of a batch are segmented. Sorted order
is a depth-first traversal of their trie, so each word reuses the forward scores of the prefix it shares with the
previous word.

A unigram model takes the highest-scoring path. A BPE model allows a transition between two pieces only if applying
the merges to their concatenation yields exactly those two pieces. Exactly one path consists entirely of such
transitions, and it equals the result of merging the whole word. In both cases the ids match the SentencePiece
library, which is used here only to read the model and to normalize text.
"""

import math
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from plantshift.llm.batches import (
    append_arrow_columns,
    build_list_array,
    lengths_to_offsets,
)
from plantshift.llm.words import build_binary_array, texts_to_bytes
from plantshift.sources.files import Location

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece marks the start of a word with this character. This module represents it as a plain space.
WORD_BOUNDARY_MARKER = "▁"
# An unknown character scores this much below the lowest-scoring piece of a unigram model.
UNKNOWN_PENALTY = 10
# A task clears its word cache or transition cache once that cache exceeds this many entries.
MAX_CACHE_SIZE = 400_000


class SentencePieceModel:
    """The vocabulary, scores and segmentation settings of a SentencePiece model."""

    def __init__(self, serialized: bytes, is_bpe: bool, strips_first_mark: bool):
        processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.serialized = serialized
        self.is_bpe = is_bpe
        self.strips_first_mark = strips_first_mark
        self.unknown_id = processor.unk_id()
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(piece[3:5])
                self.byte_ids[surface[0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = processor.decode([piece_id]).encode()
            else:
                surface = piece.encode()
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
            self.surfaces.append(surface)

    def spell(self, character: str) -> list[int]:
        """Return byte-fallback ids for an out-of-vocabulary character, or the unknown id if the model has none."""
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


def load_model(spark: SparkSession, path: str | None = None) -> SentencePieceModel:
    """Read a unigram or BPE ``.model`` file from any file system that Spark can access.

    Defaults to ``DEFAULT_MODEL`` in the directory set by ``TOKENIZER_DIR``.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass the path of a SentencePiece model, or set TOKENIZER_DIR to the folder that holds it."
        )
    serialized = Location(
        spark, path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    ).read_bytes()
    model = ModelProto.FromString(serialized)
    has_unsupported_pieces = any(
        piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
    )
    if has_unsupported_pieces or model.trainer_spec.model_type not in (
        TrainerSpec.UNIGRAM,
        TrainerSpec.BPE,
    ):
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported."
        )
    strips_first_mark = (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    return SentencePieceModel(
        serialized, model.trainer_spec.model_type == TrainerSpec.BPE, strips_first_mark
    )


def encode(
    docs: DataFrame, model: SentencePieceModel, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``. ``verify`` also adds ``round_trip``: whether they decode back to it.

    Null or empty text produces no ids. Control strings such as ``</s>`` are treated as ordinary characters.
    Duplicate rows get identical results, empty input gives empty output, and existing output columns are replaced.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)
    if not verify:
        return append_arrow_columns(
            docs, ["text"], encoder.encode, "token_ids array<int>"
        )

    def encode_and_verify(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        (ids,) = encoder.encode(texts)
        return ids, pc.equal(*decoder.decode(ids), texts.fill_null(""))

    return append_arrow_columns(
        docs, ["text"], encode_and_verify, "token_ids array<int>, round_trip boolean"
    )


def decode(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, replacing any existing column of that name.

    The result is the normalized input text; as in SentencePiece, a literal ``▁`` decodes to a space. A null or
    empty list decodes to an empty string. Control ids are skipped, null and invalid ids map to the unknown piece, and
    invalid UTF-8 bytes become U+FFFD.
    """
    return append_arrow_columns(
        df, ["token_ids"], _Decoder(model).decode, "decoded_text string"
    )


class _Decoder:
    def __init__(self, model: SentencePieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        word_start_ids = [
            piece_id for piece, piece_id in model.ids.items() if piece.startswith(" ")
        ]
        self._strippable = np.zeros(len(model.surfaces), bool)
        self._strippable[word_start_ids] = model.strips_first_mark

    def decode(self, id_lists: pa.Array) -> tuple[pa.Array]:
        ids = pc.list_flatten(id_lists).fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown_id, ids)
        data, piece_offsets = texts_to_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        starts = (
            text_offsets[:-1] + np.append(self._strippable[ids], False)[first_nonempty]
        )
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        ]
        return (pa.array(texts, pa.string()),)


class _Encoder:
    """Tokenizes batches of texts. Each task has its own copy, which caches word segmentations."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._unknown_score = min(model.scores.values(), default=0) - UNKNOWN_PENALTY
        self._piece_endings = {
            piece[start:] for piece in model.ids for start in range(len(piece))
        }
        # Whether two bytes can be adjacent within a piece or a character. Any other pair is a word boundary.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for piece in map(str.encode, model.ids):
            self._joinable[list(piece[:-1]), list(piece[1:])] = True
        self._known_words: dict[bytes, bytes] = {}
        self._known_steps: dict[tuple[str, str], bool] = {}
        self._normalizer = None

    def encode(self, texts: pa.Array) -> tuple[pa.Array]:
        if self._normalizer is None:
            self._normalizer = sentencepiece.SentencePieceProcessor(
                model_proto=self._model.serialized
            )
        for cache in (self._known_words, self._known_steps):
            if len(cache) > MAX_CACHE_SIZE:
                cache.clear()
        normalized = [
            self._normalizer.normalize(text or "").replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = texts_to_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached_words = sorted(
            word for word in distinct_words if word not in self._known_words
        )
        self._known_words.update(
            zip(uncached_words, self._segment(word.decode() for word in uncached_words))
        )
        packed_ids = pa.array(
            [self._known_words[word] for word in distinct_words], pa.large_binary()
        )
        id_bytes, id_offsets = texts_to_bytes(packed_ids.take(words.indices))
        ids = id_bytes.view(np.int32)
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return (self._with_unknown_runs_merged(ids, offsets),)

    def _segment(self, sorted_words: Iterable[str]) -> Iterator[bytes]:
        """Yield each word's packed ids. The two stacks hold the best path to each node on the current trie branch."""
        piece_ids = self._model.ids
        get_fallback_ids = self._model.spell
        forward_scores = [0.0]
        last_pieces = [""]
        previous_word = ""
        for word in sorted_words:
            prefix_length = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                prefix_length += 1
            del forward_scores[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            self._descend(word, forward_scores, last_pieces)
            reversed_ids = []
            end = len(word)
            previous_word = word
            while end:
                piece = last_pieces[end]
                reversed_ids += (
                    (piece_ids[piece],)
                    if piece in piece_ids
                    else reversed(get_fallback_ids(piece))
                )
                end -= len(piece)
            yield array("i", reversed_ids[::-1]).tobytes()

    def _descend(
        self, word: str, forward_scores: list[float], last_pieces: list[str]
    ) -> None:
        """Run the Viterbi forward pass, extending both stacks to the end of the word."""
        scores = self._model.scores
        suffixes = self._piece_endings
        transition_cache = self._known_steps
        is_bpe = self._model.is_bpe
        for end in range(len(last_pieces), len(word) + 1):
            best_score, best_piece = -math.inf, word[end - 1]
            if best_piece not in scores:
                best_score = forward_scores[-1] + self._unknown_score
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                if piece not in scores:
                    if piece not in suffixes:
                        break
                elif is_bpe:
                    transition = last_pieces[start], piece
                    if (is_allowed := transition_cache.get(transition)) is None:
                        is_allowed = transition_cache[transition] = self._merges_into(
                            *transition
                        )
                    if is_allowed:
                        best_score, best_piece = 0.0, piece
                        break
                elif forward_scores[start] + scores[piece] >= best_score:
                    best_score = forward_scores[start] + scores[piece]
                    best_piece = piece
            forward_scores.append(best_score)
            last_pieces.append(best_piece)

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) yield exactly these two pieces."""
        get_score = self._model.scores.get
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])

    def _with_unknown_runs_merged(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        unknown_positions = np.flatnonzero(ids == self._model.unknown_id)
        repeat_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return build_list_array(
            offsets - np.searchsorted(repeat_positions, offsets),
            np.delete(ids, repeat_positions),
        )
