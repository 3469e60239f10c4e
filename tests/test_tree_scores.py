"""Tests for scoring packed trees with lookup tables of the leaves reachable by each run of rows."""

import numpy as np
import pytest

from plantshift.operators import tree_scores
from plantshift.operators.tree_nodes import NODE_DTYPE, means
from plantshift.operators.tree_scores import (
    sum_leaf_values,
    coalesce_batches,
    build_lookup_tables,
)

BIN_OFFSETS = [0, 4, 12, 32]
BINS = np.random.default_rng(0).integers(BIN_OFFSETS[:-1], BIN_OFFSETS[1:], (500, 3)).T


def make_random_tree(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    tree = np.zeros(255, NODE_DTYPE)
    tree["depth"], tree["weight"], tree["total"] = (
        np.log2(np.arange(1, 256)),
        3,
        rng.normal(size=255),
    )
    tree["left"][:127], tree["cut"][:127] = np.arange(1, 255, 2), rng.integers(
        BIN_OFFSETS[-1], size=127
    )
    tree["input"] = np.searchsorted(BIN_OFFSETS, tree["cut"], "right") - 1
    return tree


def reference_leaf_value(tree: np.ndarray, row: np.ndarray) -> float:
    node = 0
    while tree["left"][node]:
        node = tree["left"][node] + (row[tree["input"][node]] > tree["cut"][node])
    return means(tree)[node]


@pytest.mark.parametrize("leading", [[], [1], [1, 0]])
def test_lookup_scoring_of_deep_trees_matches_traversal_exactly(monkeypatch, leading):
    trees = [make_random_tree(seed) for seed in range(5)]
    traversal_scores = sum_leaf_values(
        build_lookup_tables(trees, [0.5] * 5, BIN_OFFSETS, leading) | {"room": 0}, BINS
    )
    np.testing.assert_allclose(
        traversal_scores,
        [sum(reference_leaf_value(tree, row) for tree in trees) / 2 for row in BINS.T],
        atol=1e-12,
    )
    monkeypatch.delattr(tree_scores, "_walk")
    np.testing.assert_array_equal(
        sum_leaf_values(
            build_lookup_tables(trees, [0.5] * 5, BIN_OFFSETS, leading), BINS
        ),
        traversal_scores,
    )


def test_coalesce_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(tree_scores, "ROWS_PER_BATCH", 200)
    coalesced = list(coalesce_batches(iter(np.split(BINS, 5, axis=1))))
    assert [batch.shape[1] for batch in coalesced] == [200, 200, 100]
    np.testing.assert_array_equal(np.hstack(coalesced), BINS)


def test_long_runs_evict_cached_leaf_lists_instead_of_traversing(monkeypatch):
    trees = [make_random_tree(seed) for seed in range(5)]
    traversal_scores = sum_leaf_values(
        build_lookup_tables(trees, [0.5] * 5, BIN_OFFSETS, [0]) | {"room": 0}, BINS
    )
    monkeypatch.delattr(tree_scores, "_walk")
    small_cache_tables = build_lookup_tables(trees, [0.5] * 5, BIN_OFFSETS, [0]) | {
        "room": 1
    }
    np.testing.assert_array_equal(
        sum_leaf_values(small_cache_tables, BINS), traversal_scores
    )
    assert len(small_cache_tables["listed"]) == 1
