"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Compute a signature for every document, and deduplicate identical shingle sets to one representative.
2. Index the representatives by each (coordinate, value) pair of their signature.
3. Apply prefix filtering: two signatures that collide on ``t`` of ``n`` coordinates share one of the ``n - t + 1``
   shortest posting lists of either. Only these prefix lists are merged. The long lists are skipped, and their
   collisions are counted by probing the signatures. Pairs with at least ``t`` collisions become candidates, unless
   their set sizes or parity bitmaps rule out a match.
4. Re-index the members of oversized posting lists (such as pages sharing a template) by their rarest shingles, keeping
   only postings with enough remaining shingles to reach the required overlap. This adds no false negatives.
5. Within each connected component of candidate pairs, verify edges against the full shingle sets.

The texts needed by steps 4 and 5 are fetched once, and no other text is materialized.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import (
    append_arrow_columns,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from plantshift.llm.components import connected_components
from plantshift.llm.grouped_links import MatchFn, find_spanning_edges
from plantshift.llm.selection import broadcast_or_shuffle_join, deduplicate_documents
from plantshift.llm.words import (
    ShingleSets,
    build_binary_array,
    mix_hashes,
    build_shingle_sets,
    texts_to_bytes,
)
from plantshift.operators.joins import join_lookup
from plantshift.sources.scratch import Materializer, interim_tables, stage

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature array<long>, coordinates binary, bitmap array<long>"
_SKETCH_COLUMNS = ("n_shingles", "coordinates", "bitmap")
# A sketch's block weight increases by one per this many shingles, since its bitmap grows with the shingle count.
_SHINGLES_PER_SKETCH = 10_000


@dataclass(frozen=True)
class MinHashJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold; the probability drops
    sharply above it. The block sizes limit per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-7
    seed: int = 0
    signatures_per_block: int = 2_000
    shingles_per_block: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100."
            )
        if not self.match_threshold:
            raise ValueError(
                f"{self.coordinates} coordinates are too few to find pairs at {self.percent}%."
            )

    @cached_property
    def match_threshold(self) -> int:
        """The highest collision threshold that keeps the false negative probability within ``miss_chance``."""
        n = self.coordinates
        p = self.percent / 100
        miss_probability = 0.0
        for collisions in range(n):
            miss_probability += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_chance:
                return collisions
        return n

    def sign(self, texts: pa.Array) -> tuple:
        """Return each text's shingle count, 128-bit set digest, signature, one-byte coordinate hashes and bitmap."""
        sets = build_shingle_sets(texts, self.shingle_words)
        non_empty = sets.sizes > 0
        starts = lengths_to_offsets(sets.sizes)[:-1][non_empty]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.add.reduceat(
            np.column_stack([sets.hashes, mix_hashes(sets.hashes)]), starts
        )
        signatures = np.zeros((len(texts), self.coordinates), np.uint64)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )
        permuted = np.empty_like(sets.hashes)
        for coordinate, multiplier in enumerate(multipliers):
            signatures[non_empty, coordinate] = np.minimum.reduceat(
                np.multiply(sets.hashes, multiplier, permuted), starts
            )
        row_offsets = np.arange(len(texts) + 1)
        return (
            sets.sizes,
            build_binary_array(digests, row_offsets * 16),
            build_list_array(
                row_offsets * self.coordinates, signatures.ravel().view(np.int64)
            ),
            build_binary_array(
                mix_hashes(signatures).astype(np.uint8), row_offsets * self.coordinates
            ),
            _build_parity_bitmaps(sets),
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[pa.Array]:
        sets = build_shingle_sets(texts, self.shingle_words)
        return (
            build_list_array(
                lengths_to_offsets(sets.sizes), sets.hashes.view(np.int64)
            ),
        )

    def retains(self, sketches: pa.StructArray) -> MatchFn:
        """Build a candidate filter that checks the collision count and the size and bitmap bounds.

        Collisions are counted on one byte per coordinate, which can overcount but never undercount.
        """
        coordinate_bytes = texts_to_bytes(sketches.field("coordinates"))[0].reshape(
            -1, self.coordinates
        )
        sizes = sketches.field("n_shingles").to_numpy()
        bitmaps = sketches.field("bitmap")

        def matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            is_match = (
                np.count_nonzero(
                    coordinate_bytes[candidates] == coordinate_bytes[probe], axis=1
                )
                >= self.match_threshold
            )
            if len(colliding := candidates[is_match]):
                min_distances = np.maximum(
                    _hamming_distances(bitmaps, probe, colliding),
                    abs(sizes[colliding] - sizes[probe]),
                )
                is_match[is_match] = self._close_enough(
                    sizes[probe] + sizes[colliding], min_distances
                )
            return is_match

        return matches

    def similar(self, texts: pa.Array) -> MatchFn:
        """Build a match function that checks exact Jaccard similarity.

        Each set is delta-encoded against the shingles present in a majority of the texts. This preserves pairwise
        symmetric differences and leaves only a few entries to intersect per near-duplicate.
        """
        sets = build_shingle_sets(texts, self.shingle_words)
        doc_indices = lengths_to_segment_ids(sets.sizes)
        doc_freqs = np.bincount(sets.codes)
        is_majority_code = 2 * doc_freqs > len(texts)
        in_majority = is_majority_code[sets.codes]
        is_missing = np.ones((len(texts), is_majority_code.sum()), bool)
        is_missing[
            doc_indices[in_majority],
            np.cumsum(is_majority_code)[sets.codes[in_majority]] - 1,
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        doc_indices = np.concatenate([doc_indices[~in_majority], missing_rows])
        codes = np.concatenate(
            [sets.codes[~in_majority], np.flatnonzero(is_majority_code)[missing_cols]]
        )

        delta_sizes = np.bincount(doc_indices, minlength=len(texts))
        list_sizes = np.bincount(codes)
        codes_by_doc = codes[np.argsort(doc_indices, kind="stable")]
        doc_offsets = lengths_to_offsets(delta_sizes)
        docs_by_code = doc_indices[np.argsort(codes)]
        code_offsets = lengths_to_offsets(list_sizes)

        def matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            probe_codes = codes_by_doc[doc_offsets[probe] : doc_offsets[probe + 1]]
            overlaps = np.bincount(
                docs_by_code[
                    concat_ranges(code_offsets[probe_codes], list_sizes[probe_codes])
                ],
                minlength=len(texts),
            )
            distances = (
                delta_sizes[probe] + delta_sizes[candidates] - 2 * overlaps[candidates]
            )
            return self._close_enough(
                sets.sizes[probe] + sets.sizes[candidates], distances
            )

        return matches

    def _close_enough(
        self, total_sizes: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold, given each pair's summed set sizes and symmetric difference size."""
        return 100 * (total_sizes - distances) >= self.percent * (
            total_sizes + distances
        )


def find_duplicate_groups(
    docs: DataFrame, minhash: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Group near-duplicates and return one row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept. Null or
    blank texts have no shingles and never match. Texts are not truncated. Rows are deduplicated by id, keeping the
    maximum text; rows with a null id are dropped. Other columns are ignored, and empty input produces empty output.
    """
    return _group_documents(
        deduplicate_documents(docs.select("doc_id", "text")), minhash
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashJoin = MinHashJoin()
) -> DataFrame:
    """Return one full row per document kept by ``find_duplicate_groups``. Rows with a null id are preserved."""
    docs = deduplicate_documents(docs)
    duplicate_ids = stage(
        _group_documents(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    return broadcast_or_shuffle_join(docs, duplicate_ids, "doc_id", "anti")


def _group_documents(docs: DataFrame, minhash: MinHashJoin) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(
        F.col("id").isNotNull()
    )
    with interim_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            append_arrow_columns(texts, ["text"], minhash.sign, _SIGNATURE_SCHEMA).drop(
                "text"
            )
        )
        signature_aggs = [
            F.first(column).alias(column) for column in ("signature", *_SKETCH_COLUMNS)
        ]
        by_digest = signatures.where(F.col("n_shingles") > 0).groupBy("digest")
        representatives = materialize(
            by_digest.agg(F.min("id").alias("id"), *signature_aggs)
        )

        candidate_edges, payloads = _find_similar_pairs(
            representatives, texts, minhash, materialize
        )
        members = materialize(
            _build_component_members(
                connected_components(candidate_edges, materialize),
                representatives,
                minhash,
            )
        )
        verified_edges = find_spanning_edges(
            members, payloads, minhash.similar, minhash.shingles_per_block, materialize
        )
        components = representatives.join(
            connected_components(verified_edges, materialize), "id", "left"
        )

        component_lookup = materialize(
            components.select(
                "digest", F.coalesce("component", "id").alias("component")
            )
        )
        with_components = join_lookup(
            signatures.select("id", "n_shingles", "digest"),
            component_lookup,
            ["digest"],
            ["id"],
            "left",
        )
        component_id = F.coalesce("component", "id")
        result = with_components.select(
            "id", "n_shingles", component_id, component_id == F.col("id")
        )
        return stage(result.toDF("doc_id", "n_shingles", "component_id", "kept"))


def _find_similar_pairs(
    signatures: DataFrame,
    texts: DataFrame,
    minhash: MinHashJoin,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return edges spanning the candidate pairs, and a materialized ``id, payload`` table with all endpoint texts."""
    sizes = signatures.select("id", "n_shingles")
    sketches = signatures.select("id", F.struct(*_SKETCH_COLUMNS).alias("payload"))

    def find_candidate_edges(postings: DataFrame) -> DataFrame:
        members = postings.select(
            "group",
            "id",
            F.ceil(F.col("n_shingles") / _SHINGLES_PER_SKETCH).alias("weight"),
        )
        return find_spanning_edges(
            members,
            sketches,
            minhash.retains,
            minhash.signatures_per_block,
            materialize,
        )

    coordinates = signatures.select("id", F.posexplode("signature")).select(
        "id", F.xxhash64("pos", "col").alias("key")
    )
    prefixes = materialize(
        _build_prefix_postings(
            coordinates, sizes, F.lit(minhash.match_threshold), materialize
        )
    )
    oversized_groups = materialize(
        prefixes.groupBy("group")
        .count()
        .where(F.col("count") > minhash.signatures_per_block)
    )
    edges = find_candidate_edges(
        broadcast_or_shuffle_join(prefixes, oversized_groups, "group", "anti")
    )

    ids_to_reindex = broadcast_or_shuffle_join(
        prefixes, oversized_groups, "group", "semi"
    ).select("id", F.lit(True).alias("in_crowd"))
    ids_to_fetch = ids_to_reindex.union(
        edges.select(F.explode(F.array("id", "root")), F.lit(False))
    )
    candidate_texts = materialize(
        broadcast_or_shuffle_join(
            texts,
            materialize(
                ids_to_fetch.groupBy("id").agg(F.max("in_crowd").alias("in_crowd"))
            ),
            "id",
        )
    )
    if not oversized_groups.isEmpty():
        edges = edges.union(
            find_candidate_edges(
                materialize(
                    _build_shingle_prefix_postings(
                        candidate_texts.where("in_crowd"), minhash, materialize
                    )
                )
            )
        )
    return edges, candidate_texts.select("id", F.col("text").alias("payload"))


def _build_shingle_prefix_postings(
    texts: DataFrame, minhash: MinHashJoin, materialize: Materializer
) -> DataFrame:
    """Build prefix postings by shingle, pruning those that cannot match any other member of their posting list.

    The overlap of two sets is at most the ``remaining`` count at their rarest common shingle, which bounds the size
    of a matching set. For the smaller set of a similar pair, this bound must be at least its own size.
    """
    sets = materialize(
        append_arrow_columns(
            texts, ["text"], minhash.shingle_hashes, "keys array<long>"
        ).select("id", "keys")
    )
    postings = sets.select("id", F.explode("keys").alias("key"))
    sizes = sets.select("id", F.size("keys").cast("long").alias("n_shingles"))
    size = F.col("n_shingles")
    prefixes = _build_prefix_postings(
        postings,
        sizes,
        F.expr(f"({minhash.percent} * n_shingles + 99) div 100"),
        materialize,
    )
    max_match_size = (
        F.expr(f"remaining * {100 + minhash.percent} div {minhash.percent}") - size
    )
    prefixes = materialize(prefixes.withColumn("room", max_match_size))
    smaller_sets = prefixes.where(F.col("room") >= size).groupBy("group")
    size_bounds = materialize(
        smaller_sets.agg(
            F.min(size).alias("least_size"), F.max("room").alias("most_room")
        )
    )
    within_bounds = (F.col("room") >= F.col("least_size")) & (
        size <= F.col("most_room")
    )
    return (
        broadcast_or_shuffle_join(prefixes, size_bounds, "group")
        .where(within_bounds)
        .select("group", "id", size)
    )


def _build_prefix_postings(
    postings: DataFrame,
    sizes: DataFrame,
    min_overlap: Column,
    materialize: Materializer,
) -> DataFrame:
    """Apply prefix filtering to the postings and return ``group, id, n_shingles, remaining``.

    Each id is kept in just enough of its shortest posting lists for ids with ``min_overlap`` common keys to share
    one. ``remaining`` counts the id's lists from that position onward. Groups are keyed by a list's minimum and
    maximum member hash, so lists with nearly the same members are merged once, as their union.
    """
    member_hash = F.xxhash64("id")
    group_key = F.xxhash64(F.min(member_hash), F.max(member_hash)).alias("group")
    list_stats = postings.groupBy("key").agg(F.count("*").alias("length"), group_key)
    # Singleton lists sort first in every prefix, but cannot produce collisions.
    colliding = join_lookup(
        postings, materialize(list_stats.where(F.col("length") > 1)), ["key"], ["id"]
    )
    sorted_lists = colliding.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("length", "group"))).alias("lists")
    )
    prefix = F.slice(
        "lists.group",
        1,
        F.greatest(F.size("lists") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    exploded = sorted_lists.join(sizes, "id").select(
        "id", "n_shingles", F.size("lists").alias("lists"), F.posexplode(prefix)
    )
    remaining = F.max(F.col("lists") - F.col("pos")).cast("long").alias("remaining")
    return exploded.groupBy(F.col("col").alias("group"), "id", "n_shingles").agg(
        remaining
    )


def _build_component_members(
    components: DataFrame, representatives: DataFrame, minhash: MinHashJoin
) -> DataFrame:
    """Return component members as ``group, id, weight``, weighted to limit both rows and shingles per block."""
    roots = components.select(F.col("component").alias("id"), "component").distinct()
    weight = F.greatest(
        "n_shingles", F.lit(minhash.shingles_per_block // minhash.signatures_per_block)
    )
    members = components.union(roots).join(representatives, "id")
    return members.select(
        F.col("component").alias("group"), "id", weight.alias("weight")
    )


def _build_parity_bitmaps(sets: ShingleSets) -> pa.ListArray:
    """Build a bitmap of 64-bit words for each set, in which every shingle flips one bit.

    The width is a power of two, with two to four bits per shingle. Shared shingles cancel out, so the Hamming
    distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(sets.sizes / 32, 1))).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    doc_indices = lengths_to_segment_ids(sets.sizes)
    flip_counts = np.zeros(64 * offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        (64 * offsets)[doc_indices]
        + (sets.hashes.view(np.int64) & (64 * widths - 1)[doc_indices]),
        np.uint8(1),
    )
    return build_list_array(offsets, np.packbits(flip_counts & 1).view(np.int64))


def _hamming_distances(
    bitmaps: pa.ListArray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance from the probe to each candidate, XOR-folding the wider bitmap to equal width."""
    words = bitmaps.values.to_numpy().view(np.uint64)
    offsets = bitmaps.offsets.to_numpy()
    probe_words = words[offsets[probe] : offsets[probe + 1]]
    widths = offsets[candidates + 1] - offsets[candidates]
    distances = np.empty(len(candidates), np.int64)
    for width in set(widths.tolist()):
        rows = np.flatnonzero(widths == width)
        min_width = min(width, len(probe_words))
        candidate_words = words[
            offsets[candidates[rows], None] + np.arange(width)
        ].reshape(len(rows), -1, min_width)
        diff_bits = np.bitwise_xor.reduce(
            candidate_words, axis=1
        ) ^ np.bitwise_xor.reduce(probe_words.reshape(-1, min_width))
        distances[rows] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
