"""Exact top-k search by integer inner product, with block-max pruning.

Each dimension contributes two terms: its positive and its negative direction. The index sorts the rows of each shard so
that similar vectors are adjacent, and splits them into blocks that store the maximum of every term. A query's weighted
sum of those maxima is an upper bound on every score in the block, so blocks are scored in descending order of upper
bound until the bounds fall below the query's k-th best score.

The index is built once and never shuffled; queries are broadcast in size-limited batches. A query's k-th best score is
its pruning threshold and carries over between shards within a task. A first pass over a subset of the shards provides
the initial thresholds for the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantshift.llm.vectors import (
    INT64_INFO,
    clip_to_int64,
    select_exact_dtype,
    to_integer_matrix,
    pack,
    reach,
    unpack,
    filter_complete_vectors,
)
from plantshift.sources.scratch import Materializer, interim_tables, stage

# Shards are hashed into this many buckets. The first pass searches one of them.
NUM_BUCKETS = 8
# Approximate number of (query, block) upper bounds held in memory at a time.
_MAX_BOUNDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Maximum rows per shard and per block, and the approximate size in bytes of a query batch in each task.

    These settings do not affect results. Smaller blocks prune better, but each bound costs as much as scoring two rows.
    """

    shard_rows: int = 10_000
    query_bytes: int = 16 << 20
    block_rows: int = 32


@dataclass(frozen=True)
class SearchResult:
    """The ``query_id, rank, vec_id, score`` matches, and the average fraction of blocks scored per query."""

    rows: DataFrame
    share_scored: float


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` candidates of each query, excluding its own id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and duplicate ids are resolved to the greatest vector.
    Shorter vectors are zero-padded. Scores are exact, but clipped to the int64 range. The result is empty if either
    input is empty. The index is deleted afterwards; to reuse it, persist the output of ``build_index`` yourself.
    """
    with interim_tables(candidates.sparkSession) as materialize:
        return search_index(
            materialize(build_index(candidates, config)), queries, k, config
        ).rows


def build_index(
    candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Build one row per shard, with its blocks' forward indexes and term maxima. Candidates are shuffled once."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(config.shard_rows):
                yield Shard.of(
                    chunk["vec_id"].to_numpy(),
                    to_integer_matrix(chunk["vector"]),
                    config.block_rows,
                ).packed()

    index = _clean_vectors(candidates).mapInArrow(
        build_shards, "ids binary, forward binary, maxima binary, block_rows long"
    )
    return index.withColumn("lot", F.pmod(F.hash("ids"), F.lit(NUM_BUCKETS)))


def search_index(
    index: DataFrame, queries: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> SearchResult:
    """Search a persisted index, with the same semantics as ``top_k``."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )

    def merge_top_k(results: list[DataFrame]) -> DataFrame:
        matches = reduce(DataFrame.union, results).select(F.inline("offers"))
        return matches.select("query_id", rank, "vec_id", "score").where(
            F.col("rank") <= k
        )

    with interim_tables(index.sparkSession) as materialize:
        queries, results = materialize(_clean_vectors(queries)), []
        n_queries, n_dims = queries.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first()
        n_batches = max(
            1, math.ceil(8 * n_queries * (1 + n_dims + 2 * k) / config.query_bytes)
        )
        in_first_bucket = F.col("lot") == index.agg(F.min("lot")).first()[0]
        for batch_id in range(n_batches):
            batch = queries.where(
                F.pmod(F.hash("vec_id"), F.lit(n_batches)) == batch_id
            ).toDF("query_id", "vector")
            without_thresholds = batch.withColumns(
                dict.fromkeys(["score", "vec_id"], F.lit(None).cast("long"))
            )
            results.append(
                _search_shards(
                    index.where(in_first_bucket), without_thresholds, k, materialize
                )
            )
            with_thresholds = batch.join(
                merge_top_k(results[-1:]).where(F.col("rank") == k), "query_id", "left"
            )
            results.append(
                _search_shards(
                    index.where(~in_first_bucket), with_thresholds, k, materialize
                )
            )
        fraction_scored = (
            reduce(DataFrame.union, results)
            .agg(F.try_divide(F.sum("scored"), F.sum("bounded")))
            .first()[0]
        )
        return SearchResult(stage(merge_top_k(results)), fraction_scored or 0.0)


@dataclass(frozen=True)
class Shard:
    """Vectors in blocks of ``block_rows`` rows. ``maxima`` holds each block's component-wise maxima, then minima."""

    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> "Shard":
        order = np.concatenate(
            _bisect_into_blocks(vectors.astype(float), np.argsort(ids), block_rows)
        )
        block_starts = np.arange(0, len(ids), block_rows)
        extrema = [
            ufunc.reduceat(vectors[order], block_starts)
            for ufunc in (np.maximum, np.minimum)
        ]
        return cls(ids[order], vectors[order], np.hstack(extrema), block_rows)

    @classmethod
    def unpacked(
        cls, ids: bytes, forward: bytes, maxima: bytes, block_rows: int
    ) -> "Shard":
        return cls(
            unpack(ids).astype(np.int64), unpack(forward), unpack(maxima), block_rows
        )

    def packed(self) -> pa.RecordBatch:
        arrays = {
            name: [pack(getattr(self, name))] for name in ("ids", "forward", "maxima")
        }
        return pa.record_batch({**arrays, "block_rows": [self.block_rows]})


class TopKBuffer:
    """Running top-k candidates for a batch of queries. Unfilled slots hold the threshold score and tie-breaking id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        scores: np.ndarray,
        ids: np.ndarray,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._found = np.zeros(len(queries), np.int64)
        self._scores, self._ids = (
            np.repeat(threshold[:, None], k, axis=1) for threshold in (scores, ids)
        )
        self.blocks_scored = self.blocks_bounded = 0

    def search(self, shard: Shard) -> None:
        n_dims = shard.forward.shape[1]
        batch_size = math.ceil(_MAX_BOUNDS_PER_BATCH / len(shard.maxima))
        for start in range(0, len(self._queries), batch_size):
            queries = self._queries[start : start + batch_size, :n_dims]
            dtype = select_exact_dtype(
                n_dims * max(reach(queries), 1) * max(reach(shard.maxima), 1)
            )
            self._search(
                shard,
                start,
                np.pad(queries, [(0, 0), (0, n_dims - queries.shape[1])]).astype(dtype),
            )

    def offers(self) -> pa.StructArray:
        query_idx, slots = np.nonzero(
            np.arange(self._ids.shape[1]) < self._found[:, None]
        )
        columns = (
            self._query_ids[query_idx],
            self._ids[query_idx, slots],
            self._scores[query_idx, slots],
        )
        return pa.StructArray.from_arrays(columns, ["query_id", "vec_id", "score"])

    def _search(self, shard: Shard, start: int, queries: np.ndarray) -> None:
        """Scan blocks in rounds of growing size, so one matrix product scores a block for all queries that need it."""
        dtype = queries.dtype
        block_rows = shard.block_rows
        query_slice = slice(start, start + len(queries))
        vectors = shard.forward.astype(dtype)
        min_ids = np.minimum.reduceat(shard.ids, range(0, len(shard.ids), block_rows))
        bounds = clip_to_int64(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
            @ shard.maxima.astype(dtype).T
        )
        block_order = np.argsort(bounds, axis=1)[:, ::-1]
        n_visited = 0
        self.blocks_bounded += bounds.size
        while n_visited < len(min_ids):
            kth_scores = self._scores[query_slice, -1:]
            kth_ids = self._ids[query_slice, -1:]
            to_score = np.zeros(bounds.shape, bool)
            np.put_along_axis(
                to_score, block_order[:, n_visited : 4 * n_visited + 1], True, axis=1
            )
            if not (to_score & (bounds >= kth_scores)).any():
                break
            to_score &= (bounds > kth_scores) | (
                (bounds == kth_scores) & (min_ids <= kth_ids)
            )
            thresholds, hits = kth_scores.astype(dtype), []
            for block in np.flatnonzero(to_score.any(axis=0)).tolist():
                query_idx = np.flatnonzero(to_score[:, block])
                scores = (
                    queries[query_idx]
                    @ vectors[block * block_rows : (block + 1) * block_rows].T
                )
                scores = clip_to_int64(scores) if dtype == object else scores
                rows, cols = np.divmod(
                    np.flatnonzero(scores >= thresholds[query_idx]), scores.shape[1]
                )
                hits.append(
                    (
                        start + query_idx[rows],
                        shard.ids[block * block_rows + cols],
                        clip_to_int64(scores[rows, cols]),
                    )
                )
            if hits:
                self._admit(*map(np.concatenate, zip(*hits)))
            self.blocks_scored, n_visited = (
                self.blocks_scored + int(to_score.sum()),
                4 * n_visited + 1,
            )

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        qualifies = (scores > self._scores[query_idx, -1]) | (
            ids <= self._ids[query_idx, -1]
        )
        query_idx, ids, scores = (
            col[qualifies & (ids != self._query_ids[query_idx])]
            for col in (query_idx, ids, scores)
        )
        (updated_idx, hit_counts), k = (
            np.unique(query_idx, return_counts=True),
            self._ids.shape[1],
        )
        query_idx = np.append(query_idx, updated_idx.repeat(k))
        ids, scores = np.append(ids, self._ids[updated_idx]), np.append(
            scores, self._scores[updated_idx]
        )
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self._ids[updated_idx], self._scores[updated_idx] = (
            ids[top_idx],
            scores[top_idx],
        )
        self._found[updated_idx] += hit_counts


def _search_shards(
    shards: DataFrame, queries: DataFrame, k: int, materialize: Materializer
) -> DataFrame:
    """Return each task's block counts and the matches that outrank each query's ``score`` and ``vec_id``, if set."""
    table = queries.toArrow()
    query_ids = table["query_id"].to_numpy()
    scores = table["score"].fill_null(INT64_INFO.min).to_numpy()
    ids = table["vec_id"].fill_null(INT64_INFO.max).to_numpy()
    broadcast = shards.sparkSession.sparkContext.broadcast(
        (query_ids, to_integer_matrix(table["vector"]), k, scores, ids)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = TopKBuffer(*broadcast.value)
        for batch in batches:
            for row in zip(*batch.columns):
                buffer.search(Shard.unpacked(*(value.as_py() for value in row)))
        matches = buffer.offers()
        block_counts = {
            "scored": [buffer.blocks_scored],
            "bounded": [buffer.blocks_bounded],
        }
        yield pa.record_batch(
            {
                "offers": pa.ListArray.from_arrays([0, len(matches)], matches),
                **block_counts,
            }
        )

    try:
        schema = "offers array<struct<query_id: long, vec_id: long, score: long>>, scored long, bounded long"
        return materialize(
            shards.select("ids", "forward", "maxima", "block_rows").mapInArrow(
                search_partition, schema
            )
        )
    finally:
        broadcast.destroy()


def _clean_vectors(df: DataFrame) -> DataFrame:
    return (
        filter_complete_vectors(df)
        .dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _bisect_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Bisect rows along their highest-variance dimension until they fit a block. Similar rows give tight bounds."""
    if len(rows) <= block_rows:
        return [rows]
    rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    middle = math.ceil(len(rows) / block_rows) // 2 * block_rows
    return _bisect_into_blocks(
        vectors, rows[:middle], block_rows
    ) + _bisect_into_blocks(vectors, rows[middle:], block_rows)
