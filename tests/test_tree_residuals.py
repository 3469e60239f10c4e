"""Tests for subtracting fitted trees' predictions from gradient boosting residuals."""

import numpy as np

from plantshift.operators.tree_blocks import BlockLayout
from plantshift.operators.tree_nodes import means, make_root_box
from plantshift.operators.tree_residuals import (
    tree_to_residual_update,
    join_blocks,
    merge_residual_updates,
    take_steps,
)
from tests.test_tree_scores import (
    BINS,
    BIN_OFFSETS,
    reference_leaf_value,
    make_random_tree,
)


def test_merged_residual_updates_match_per_row_leaf_values():
    layout = BlockLayout(BIN_OFFSETS, [0])
    bins = BINS[:, BINS[0].argsort()]
    run_boxes = np.tile(make_root_box(BIN_OFFSETS), (4, 1, 1))
    run_boxes[:, 0] = np.arange(4)[:, None]
    block = {
        "runs": np.arange(4),
        "bounds": bins[0].searchsorted(np.arange(5)),
        "bins": (bins[1:] - np.array(BIN_OFFSETS[1:3])[:, None]).astype(np.uint8),
        "weights": np.full(500, 2, np.uint8),
        "totals": np.zeros(500),
    }
    (merged_block,) = join_blocks(iter([block, block]))
    trees = [make_random_tree(seed) for seed in range(3)]
    updates = merge_residual_updates(
        [
            tree_to_residual_update(layout, run_boxes, tree, means(tree))
            for tree in trees
        ]
    )
    expected = [
        -2 * sum(reference_leaf_value(tree, row) for tree in trees) for row in bins.T
    ]
    np.testing.assert_allclose(
        take_steps(updates, merged_block)["totals"], expected * 2, atol=1e-12
    )
