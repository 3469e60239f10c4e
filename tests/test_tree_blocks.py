"""Tests for computing random forest histograms from a block of rows."""

import numpy as np

from plantshift.operators import tree_blocks
from plantshift.operators.tree_blocks import (
    BlockLayout,
    compute_forest_histograms,
    pack_block,
    compute_run_histograms,
    unpack_block,
)
from plantshift.operators.tree_nodes import NODE_DTYPE, concat_trees


def test_cached_histograms_for_long_runs_give_same_result_without_resampling(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    layout = BlockLayout([0, 2, 7], [0])
    runs = np.repeat([0, 1], 300)
    fields = {
        "ticket": rng.integers(2**63, size=600),
        "total": rng.integers(9, size=600) * 1000**runs,
        "weight": rng.integers(1, 5, 600),
    }
    block = unpack_block(
        pack_block(layout, runs, np.array([runs, rng.integers(5, size=600)]), fields)
    )
    bootstrap_args = (
        np.random.PCG64(1).random_raw(3) | np.uint64(1),
        tree_blocks.compute_poisson_quantiles(),
    )
    roots = concat_trees([np.zeros(1, NODE_DTYPE)] * 3), np.zeros(3, np.int32)
    expected = list(
        compute_forest_histograms(
            layout, block | {"tables": [b"", b""]}, *roots, *bootstrap_args
        )
    )
    run_histograms = compute_run_histograms(layout, block, *bootstrap_args)
    monkeypatch.delattr(tree_blocks, "_draws")
    assert (
        list(
            compute_forest_histograms(
                layout, block | {"tables": run_histograms}, *roots, *bootstrap_args
            )
        )
        == expected
    )
    assert len(expected) == 3
