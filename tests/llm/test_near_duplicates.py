"""Test near-duplicate detection against a brute-force reference, using synthetic texts and edited copies."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plantshift.llm import grouped_links, queries, queries_sql
from plantshift.llm.batches import align_batches_by_key
from plantshift.llm.components import connected_components
from plantshift.llm.grouped_links import find_spanning_edges
from plantshift.llm.near_duplicates import (
    MinHashJoin,
    drop_near_duplicates,
    find_duplicate_groups,
)
from plantshift.sources.scratch import stage
from plantshift.sources.tables import create_small_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_extra_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.randrange(3)}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_near_duplicate_groups_match_sql(spark, sample):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample),
        sample,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 85)])
def test_groups_spanning_multiple_blocks_match_brute_force(
    spark, without_broadcasts, width, percent
):
    rng = random.Random(1)
    original, revision, shared_prefix = (
        generate_random_words(rng, 120),
        generate_random_words(rng, 80),
        generate_random_words(rng, 60),
    )
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(5)))
        for _ in range(150)
    ]
    texts += [
        " ".join(revision := apply_random_edits(rng, revision, 1)) for _ in range(40)
    ]
    texts += [
        " ".join(shared_prefix + generate_random_words(rng, rng.randrange(5, 25)))
        for _ in range(60)
    ]
    texts += [
        " ".join(original[rng.randrange(30) : -rng.randrange(1, 30)]) for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "two words two",
        " ".join(generate_random_words(rng, 50_000)),
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    labels = reference_connected_components(len(texts), edges)

    join = MinHashJoin(
        width, percent, signatures_per_block=30, shingles_per_block=3_000
    )
    groups_df = find_duplicate_groups(
        with_extra_columns(make_documents_df(spark, texts), "kept", "digest"), join
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
            for doc_id, label in enumerate(labels)
        ],
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(102)]
    texts = pa.array([" ".join(words), " ".join(words[:87]), " ".join(words[16:])])
    assert MinHashJoin(3, 85).similar(texts)(0, np.array([1, 2])).tolist() == [
        True,
        False,
    ]


def test_sketch_filter_retains_all_similar_pairs_and_prunes_most_below_80_percent():
    rng, join = random.Random(4), MinHashJoin(3, 85)
    original = generate_random_words(rng, 270)
    texts = pa.array(
        [
            " ".join(
                apply_random_edits(
                    rng, original[rng.randrange(30) :], rng.randrange(14)
                )
            )
            for _ in range(200)
        ]
    )
    sizes, _, _, coordinates, bitmaps = join.sign(texts)
    sketches = pa.StructArray.from_arrays(
        [sizes, coordinates, bitmaps], ["n_shingles", "coordinates", "bitmap"]
    )
    predicates = (
        join.retains(sketches),
        join.similar(texts),
        MinHashJoin(3, 80).similar(texts),
    )
    retained, similar, loosely_similar = (
        np.array([predicate(i, np.arange(200)) for i in range(200)])
        for predicate in predicates
    )
    assert (
        similar.sum() > 1_000
        and retained[similar].all()
        and retained[~loosely_similar].mean() < 0.01
    )


def test_rows_compared_scale_linearly_for_templated_pages(spark, monkeypatch):
    row_counts = Counter()
    original_link_cells = grouped_links._link_cells

    def link_cells_spy(cells, matcher):
        row_counts[
            cells.schema["payload"].dataType.typeName(), num_pages
        ] += cells.count()
        return original_link_cells(cells, matcher)

    monkeypatch.setattr(grouped_links, "_link_cells", link_cells_spy)
    rng = random.Random(5)
    template = generate_random_words(rng, 200)
    for num_pages in (1_500, 3_000):
        pages = [template + generate_random_words(rng, 40) for _ in range(num_pages)]
        pages += [[*page, "more"] for page in pages[::50]]
        join = MinHashJoin(3, 85, signatures_per_block=100, shingles_per_block=25_000)
        assert (
            find_duplicate_groups(make_documents_df(spark, map(" ".join, pages)), join)
            .where("kept")
            .count()
            == num_pages
        )
        assert row_counts["string", num_pages] == 2 * num_pages / 50
    assert row_counts["struct", 3_000] < 2 * 3_000


def test_minhash_collisions_follow_binomial_distribution():
    rng = random.Random(2)
    join = MinHashJoin(1, 80)
    collisions = []
    for _ in range(400):
        words = [str(rng.random()) for _ in range(50)]
        left_signature, right_signature = join.sign(
            pa.array([" ".join(words[:45]), " ".join(words[5:])])
        )[2].to_pylist()
        collisions.append(np.equal(left_signature, right_signature).sum())
    assert np.mean(collisions) == pytest.approx(64 * 0.8, abs=0.6) and np.std(
        collisions
    ) == pytest.approx(3.2, abs=0.4)
    assert min(collisions) >= join.match_threshold


@pytest.mark.parametrize(
    "originals, most_links", [(range(3000), 4_000), ([1234], 8_000)]
)
def test_spanning_edge_count_is_linear_for_complete_and_star_graphs(
    spark, originals, most_links
):
    def make_matcher(ids):
        is_original = np.isin(ids.to_numpy(), originals)
        return lambda index, candidates: is_original[index] | is_original[candidates]

    members_df = stage(spark.range(3000).selectExpr("0L AS group", "id", "1 AS weight"))
    payloads_df = spark.range(3000).selectExpr("id", "id AS payload")
    edges_df = find_spanning_edges(members_df, payloads_df, make_matcher, 100, stage)
    assert edges_df.count() < most_links
    assert_same_rows(
        connected_components(edges_df, stage), [(node, 0) for node in range(1, 3000)]
    )


def test_connected_components_match_reference_on_long_chains_and_random_edges(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(100, 300), 200)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(500, edges))
        if node != label
    ]
    assert_same_rows(
        connected_components(create_small_table(spark, edges, "a long, b long"), stage),
        expected,
    )


def test_aligned_batches_never_split_a_key():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 3], [3])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_by_key(iter(batches), "key")
    ] == [[1], [2, 2, 2], [3, 3, 3]]


def test_deduplication_handles_duplicate_and_null_ids_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "old"),
        (3, "the greater"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs_df = with_extra_columns(
        create_small_table(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "a b"), (3, "the greater"), (None, "a b"), (4, None), (5, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups_and_too_low_threshold_raises(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="too few"):
        MinHashJoin(percent=10)
