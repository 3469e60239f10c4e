"""Vectorized tokenization and word shingling of text batches, operating on UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantshift.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Masks of the byte values allowed in a word: all but ASCII whitespace, or letters, digits and all non-ASCII bytes.
NON_SPACE_MASK = ~np.isin(np.arange(256), list(string.whitespace.encode()))
ALPHANUMERIC_MASK = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
) | (np.arange(256) > 127)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word. Unlike codes, hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize into maximal runs of the bytes allowed by ``word_byte_mask``."""
    data, offsets = texts_to_bytes(pc.ascii_lower(texts))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_mask.tobytes()), bool)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    encoded = build_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    word_starts = np.flatnonzero(is_start)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, concatenated. Codes are collision-free: only equal shingles share one."""

    codes: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build shingles of ``width`` whitespace-delimited words. A shorter, non-empty text yields a single shingle."""
    tokenized = split_words(texts, NON_SPACE_MASK)
    word_counts = tokenized.counts
    # Right-pad each text with code 0 so that short texts still fill a shingle.
    text_starts = lengths_to_offsets(word_counts + width)
    padded_codes = np.zeros(text_starts[-1], np.int64)
    padded_codes[concat_ranges(text_starts[:-1], word_counts)] = tokenized.codes + 1
    word_hashes = np.append(np.uint64(0), tokenized.vocabulary_hashes())

    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    shingle_starts = concat_ranges(text_starts[:-1], shingle_counts)
    keys = np.zeros(len(shingle_starts), np.int64)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        if int(keys.max(initial=0)) * len(word_hashes) >= 1 << 62:
            keys = pd.factorize(keys)[0]
        word_codes = padded_codes[shingle_starts + offset]
        keys = keys * len(word_hashes) + word_codes
        hashes = mix_hashes(hashes + word_hashes[word_codes])

    codes, unique_keys = pd.factorize(keys)
    hash_by_code = np.empty(len(unique_keys), np.uint64)
    hash_by_code[codes] = hashes
    text_ids, codes = distinct_pairs(lengths_to_segment_ids(shingle_counts), codes)
    return ShingleSets(
        codes, np.bincount(text_ids, minlength=len(word_counts)), hash_by_code[codes]
    )


def distinct_pairs(
    segment_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (segment ID, code) pairs. All values must be below 2**31."""
    pairs = np.sort(segment_ids.astype(np.int64) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = (hashes ^ hashes >> np.uint64(32)) * _ODD_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)
