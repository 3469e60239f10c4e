import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.llm import queries, queries_sql
from plantshift.llm.top_k import (
    TopKBuffer,
    SearchConfig,
    Shard,
    build_index,
    search_index,
    top_k,
)
from plantshift.llm.vectors import quantize, unpack
from plantshift.sources.scratch import stage
from plantshift.sources.tables import create_small_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, make_vectors_df, with_extra_columns


def test_nearest_embeddings_match_sql(spark, sample):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample),
        sample,
        queries_sql.NEAREST_EMBEDDINGS,
    )


@pytest.mark.parametrize("reach", [1, 200])
def test_sharded_search_with_duplicates_and_ties_matches_brute_force(spark, reach):
    matrix = np.random.default_rng(reach).integers(-reach, reach + 1, (600, 5))
    matrix[::3] = matrix[0]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, enumerate(matrix.tolist())), "score", "rank", "shard"
    )
    expected = []
    for query_id in range(0, 600, 10):
        ranked = sorted(
            (-int(score), candidate_id)
            for candidate_id, score in enumerate(matrix @ matrix[query_id])
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:7], 1)
        ]
    assert_same_rows(
        top_k(
            vectors_df.where("vec_id % 10 = 0"),
            vectors_df,
            7,
            SearchConfig(50, 4_000, 4),
        ),
        expected,
    )


def test_staged_index_contains_each_candidate_once_and_search_prunes_across_shards(
    spark,
):
    rng = np.random.default_rng(0)
    config = SearchConfig(shard_rows=500, query_bytes=4_000, block_rows=4)
    matrix = np.repeat(rng.integers(-200, 200, (40, 16)), 100, axis=0) + rng.integers(
        -5, 5, (4000, 16)
    )
    index_df = stage(
        build_index(make_vectors_df(spark, enumerate(matrix.tolist())), config)
    )
    assert sorted(
        vec_id for row in index_df.collect() for vec_id in unpack(row.ids)
    ) == list(range(4000))
    result = search_index(
        index_df,
        make_vectors_df(spark, enumerate(matrix[::100].tolist(), -40)),
        3,
        config,
    )
    scores = [row.score for row in result.rows.orderBy("query_id", "rank").collect()]
    assert scores == np.sort(matrix[::100] @ matrix.T)[:, :-4:-1].ravel().tolist()
    assert 0 < result.share_scored < 0.25


def test_score_threshold_from_other_shards_prunes_entire_shard():
    shard = Shard.of(
        np.arange(64), np.random.default_rng(1).integers(-9, 10, (64, 4)), block_rows=8
    )
    buffer = TopKBuffer(
        np.array([-1]),
        np.ones((1, 4), int),
        2,
        scores=np.array([37]),
        ids=np.array([99]),
    )
    buffer.search(shard)
    assert (buffer.blocks_bounded, buffer.blocks_scored, len(buffer.offers())) == (
        8,
        0,
        0,
    )


def test_top_k_handles_edge_case_rows_few_candidates_and_large_values(spark):
    vectors = [
        (1, [2**31, 1]),
        (1, [0, 0]),
        (2, [2**31 + 1]),
        (2, [2**31 + 1]),
        (3, []),
        (4, [-(2**62), 0]),
    ]
    vectors = make_vectors_df(
        spark, [*vectors, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    expected = [(1, 1, 2, 2**62 + 2**31), (1, 2, 3, 0), (1, 3, 4, -(2**63))]
    assert_same_rows(top_k(vectors.where("vec_id IN (1, 5, 6)"), vectors, 5), expected)
    single_id_df = vectors.where("vec_id = 1")
    for input_dfs in [
        (vectors, vectors.limit(0)),
        (vectors.limit(0), vectors),
        (single_id_df, single_id_df),
    ]:
        assert top_k(*input_dfs, 5).count() == 0


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.001, 0.999], [math.nan], [-math.inf], [None], None]
    embeddings_df = create_small_table(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    quantized = collect_sorted_by_id(
        embeddings_df.select("vec_id", quantize(F.col("embedding"), 256))
    )
    assert [row[1] for row in quantized] == [[128, -1, 255], None, None, None, None]
