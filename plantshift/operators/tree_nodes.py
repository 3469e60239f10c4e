"""Traversal and split finding for histogram-based regression trees.

A tree is an array of ``NODE_DTYPE`` in level order; a right child follows its ``left`` sibling. Bins are indexed
globally, with feature ``i`` covering ``[starts[i], starts[i + 1])``. A ``bins`` array has shape (features, rows).
A box holds the minimum and maximum bin of each feature. A weight and its weighted label are packed into one complex
number, so a single addition sums both.
"""

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_DTYPE = np.dtype(
    [
        ("input", "i2"),
        ("depth", "i2"),
        ("cut", "i4"),
        ("left", "i4"),
        ("weight", "f8"),
        ("total", "f8"),
    ]
)
# Differences between child means below this tolerance are treated as rounding error.
MIN_STEP = 1e-7
_NODE_BATCH_SIZE = 32


def get_smaller_siblings(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the lower-weight node of each sibling pair at a depth. The other is derived by histogram subtraction."""
    if not depth:
        return np.zeros(1, np.intp)
    left = np.flatnonzero(tree["depth"] == depth)[::2]
    return left + (tree["weight"][left + 1] < tree["weight"][left])


def make_root_box(starts: Sequence[int]) -> np.ndarray:
    return np.array([(start, end - 1) for start, end in pairwise(starts)], np.int32)


def concat_trees(trees: Sequence[np.ndarray]) -> tuple:
    """Flatten trees into arrays of roots, split features, thresholds and left children, with global node indices."""
    roots = np.cumsum([0, *map(len, trees[:-1])], dtype=np.int32)
    left_children = np.concatenate(
        [
            np.where(tree["left"], tree["left"] + root, 0)
            for tree, root in zip(trees, roots)
        ]
    )
    return (
        roots,
        *(np.concatenate([tree[name] for tree in trees]) for name in ("input", "cut")),
        left_children,
    )


def reach(forest: tuple, boxes: np.ndarray) -> list[np.ndarray]:
    """Return the leaf index, box index and intersection for every overlap between a leaf and one of ``boxes``."""
    roots, features, thresholds, left_children = forest
    nodes = np.repeat(roots, len(boxes))
    box_ids = np.tile(np.arange(len(boxes)), len(roots))
    boxes, results = boxes.take(box_ids, axis=0), []
    while len(nodes):
        feature = features[nodes]
        threshold = thresholds[nodes]
        left = left_children[nodes]
        at_leaf = np.flatnonzero(left == 0)
        results.append((nodes[at_leaf], box_ids[at_leaf], boxes.take(at_leaf, axis=0)))
        low, high = boxes[np.arange(len(nodes)), feature].T
        to_left = np.flatnonzero((left > 0) & (low <= threshold))
        to_right = np.flatnonzero((left > 0) & (high > threshold))
        active = np.concatenate([to_left, to_right])
        nodes = np.concatenate([left[to_left], left[to_right] + 1])
        box_ids = box_ids[active]
        boxes = boxes.take(active, axis=0)
        boxes[np.arange(len(to_left)), feature[to_left], 1] = np.minimum(
            high, threshold
        )[to_left]
        boxes[np.arange(len(to_left), len(active)), feature[to_right], 0] = np.maximum(
            low, threshold + 1
        )[to_right]
    return [np.concatenate(arrays) for arrays in zip(*results)]


def find_best_splits(hists: np.ndarray, starts: Sequence[int]) -> list[np.ndarray]:
    """Find the split that most reduces squared error in each histogram; ties go to the first feature and lowest bin.

    Returns each histogram's total, the indices of those with positive gain, their thresholds, and their child sums.
    """
    results = []
    for batch_start in range(0, len(hists), _NODE_BATCH_SIZE):
        batch = hists[batch_start : batch_start + _NODE_BATCH_SIZE]
        left_sums = np.hstack(
            [batch[:, start:end].cumsum(axis=1) for start, end in pairwise(starts)]
        )
        right_sums = left_sums[:, -1:] - left_sums
        mean_diffs = left_sums.imag / np.maximum(
            left_sums.real, 1
        ) - right_sums.imag / np.maximum(right_sums.real, 1)
        gains = (
            left_sums.real
            * right_sums.real
            * mean_diffs**2
            * (np.abs(mean_diffs) > MIN_STEP)
        )
        split_indices = np.flatnonzero(gains.max(axis=1) > 0)
        thresholds = gains.argmax(axis=1)[split_indices]
        child_sums = np.column_stack(
            [
                left_sums[split_indices, thresholds],
                right_sums[split_indices, thresholds],
            ]
        )
        results.append(
            (
                left_sums[:, -1].copy(),
                batch_start + split_indices,
                thresholds,
                child_sums,
            )
        )
    return [np.concatenate(arrays) for arrays in zip(*results)]


def grow_tree_level(
    tree: np.ndarray,
    depth: int,
    sibling_hists: np.ndarray,
    parent_hists: np.ndarray,
    starts: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Split the nodes at a depth using ``find_best_splits``.

    ``sibling_hists`` and ``parent_hists`` are the histograms of the ``get_smaller_siblings`` nodes and their parents.
    Returns the updated tree and the histograms of the nodes that were split.
    """
    tree, level_nodes, hists = (
        tree.copy(),
        np.flatnonzero(tree["depth"] == depth),
        sibling_hists,
    )
    if not len(level_nodes):
        return tree, hists
    if depth:
        hists = np.repeat(parent_hists - sibling_hists, 2, axis=0)
        hists[get_smaller_siblings(tree, depth) - level_nodes[0]] = sibling_hists
    node_sums, split_indices, thresholds, child_sums = find_best_splits(hists, starts)
    tree["weight"][level_nodes], tree["total"][level_nodes] = (
        node_sums.real,
        node_sums.imag,
    )
    (
        tree["input"][level_nodes[split_indices]],
        tree["cut"][level_nodes[split_indices]],
    ) = (np.searchsorted(starts, thresholds, "right") - 1, thresholds)
    tree["left"][level_nodes[split_indices]] = len(tree) + 2 * np.arange(
        len(split_indices)
    )
    child_sums = child_sums.ravel()
    children = np.zeros(len(child_sums), NODE_DTYPE)
    children["depth"], children["weight"], children["total"] = (
        depth + 1,
        child_sums.real,
        child_sums.imag,
    )
    return np.concatenate([tree, children]), hists[split_indices]


def means(tree: np.ndarray) -> np.ndarray:
    return tree["total"] / np.maximum(tree["weight"], 1)


def compute_feature_gains(tree: np.ndarray, num_features: int) -> np.ndarray:
    """Return the total reduction in squared error from the splits on each feature."""
    split_nodes = tree[tree["left"] > 0]
    left = tree[split_nodes["left"]]
    right = tree[split_nodes["left"] + 1]
    gains = (
        left["weight"]
        * right["weight"]
        / split_nodes["weight"]
        * (means(left) - means(right)) ** 2
    )
    return np.bincount(split_nodes["input"], gains, num_features)
