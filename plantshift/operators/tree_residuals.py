"""Executor-side residual updates and histograms for gradient boosting.

A residual block has ``runs`` and ``bounds`` like a packed block, but stores its rows in columnar form: the trailing
``bins``, the ``weights``, and the residual ``totals``. Each entry in ``steps`` is a pending residual update, holding
tree predictions still to be subtracted from those totals: a base value per run, plus corrections for the few rows in
the lower-weight child of a trailing-feature split. A selection filters rows by run ID and trailing-bin predicates.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from plantshift.operators.tree_blocks import (
    BlockLayout,
    to_sparse_cells,
    freeze_worker_gc,
    unpack_block,
)
from plantshift.operators.tree_nodes import make_root_box

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Merge a task's blocks to about this many rows, since every selection has a fixed overhead per block.
MERGED_BLOCK_ROWS = 1_000_000

_COLUMNS = ("bins", "weights", "totals")


def as_residuals(layout: BlockLayout, packed: dict) -> dict:
    """Initialize residuals from a packed block's labels, merging rows with equal bins (lossless under squared loss)."""
    block = unpack_block(packed)
    rows = layout.records(block.pop("words"))
    order = np.lexsort(
        [*rows["bins"].T, block["runs"].repeat(np.diff(block["bounds"]))]
    )
    bins = rows["bins"][order]
    row_weights = rows["weight"][order].astype(np.int64)
    group_starts = np.union1d(
        block["bounds"][:-1], np.flatnonzero((bins[1:] != bins[:-1]).any(axis=1)) + 1
    )
    group_weights = np.add.reduceat(row_weights, group_starts)
    return {
        "runs": block["runs"],
        "bounds": group_starts.searchsorted(block["bounds"]),
        "bins": bins[group_starts].T.copy(),
        "weights": group_weights.astype(np.min_scalar_type(group_weights.max())),
        "totals": np.add.reduceat(row_weights * rows["total"][order], group_starts),
    }


def join_blocks(blocks: Iterator[dict]) -> Iterator[dict]:
    """Merge residual blocks to about ``MERGED_BLOCK_ROWS`` rows each. A run may appear several times in one block."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(buffered["totals"]) for buffered in buffer) >= MERGED_BLOCK_ROWS:
            yield _concat_blocks(buffer)
            buffer = []
    if buffer:
        yield _concat_blocks(buffer)


def box_to_selection(
    layout: BlockLayout, box: np.ndarray, runs: np.ndarray
) -> tuple[list, np.ndarray]:
    """Build a selection for the rows of ``runs`` in a box. Predicates are ``(trailing feature index, is_upper, bin)``."""
    predicates, bin_ranges = [], box.tolist()
    for trailing_index, feature in enumerate(layout.trailing):
        (low, high), (start, end) = (
            bin_ranges[feature],
            layout.starts[feature : feature + 2],
        )
        predicates += [(trailing_index, False, low - start)] * (low > start) + [
            (trailing_index, True, high - start)
        ] * (high < end - 1)
    return predicates, runs


def tree_to_residual_update(
    layout: BlockLayout,
    run_boxes: np.ndarray,
    tree: np.ndarray,
    node_values: np.ndarray,
) -> tuple[np.ndarray, list]:
    """Convert a tree to a base prediction per run and a list of corrections.

    The base prediction follows the higher-weight child of each trailing-feature split. Each correction holds the
    per-run difference to add for rows in the lower-weight child.
    """
    corrections = []

    def visit_node(node: int, box: np.ndarray, runs: np.ndarray) -> np.ndarray:
        feature, threshold, left = (
            int(tree[name][node]) for name in ("input", "cut", "left")
        )
        if not left or not len(runs):
            return np.full(len(runs), node_values[node])
        child_boxes = np.array([box, box])
        child_boxes[0, feature, 1], child_boxes[1, feature, 0] = min(
            box[feature, 1], threshold
        ), max(box[feature, 0], threshold + 1)
        if feature in layout.leading:
            base_values = np.empty(len(runs))
            goes_right = run_boxes[runs, feature, 0] > threshold
            for side, mask in enumerate([~goes_right, goes_right]):
                base_values[mask] = visit_node(
                    left + side, child_boxes[side], runs[mask]
                )
            return base_values
        smaller_side = int(tree["weight"][left + 1] < tree["weight"][left])
        smaller_side_values, base_values = (
            visit_node(left + side, child_boxes[side], runs)
            for side in (smaller_side, 1 - smaller_side)
        )
        corrections.append(
            (
                box_to_selection(layout, child_boxes[smaller_side], runs),
                smaller_side_values - base_values,
            )
        )
        return base_values

    return (
        visit_node(
            0, make_root_box(layout.starts), np.arange(len(run_boxes), dtype=np.int32)
        ),
        corrections,
    )


def merge_residual_updates(steps: Sequence[tuple]) -> list[tuple]:
    """Merge residual updates into a list with one equivalent update, or an empty list if there are none."""
    return (
        [
            (
                sum(base_values for base_values, _ in steps),
                [correction for _, corrections in steps for correction in corrections],
            )
        ]
        if steps
        else []
    )


def take_steps(steps: Sequence[tuple], block: dict) -> dict:
    """Return the block with each update's weighted predictions subtracted from its residual totals."""
    for base_values, corrections in steps:
        predictions = base_values.take(block["runs"]).repeat(np.diff(block["bounds"]))
        for selection, deltas in corrections:
            if matches := _select_rows(block, *selection):
                row_indices, run_indices, row_counts = matches
                np.add.at(
                    predictions, row_indices, deltas[run_indices].repeat(row_counts)
                )
        predictions *= block["weights"]
        block = {
            **block,
            "totals": np.subtract(block["totals"], predictions, out=predictions),
        }
    return block


def box_histograms(
    layout: BlockLayout, steps: Sequence[tuple], wanted: Sequence[tuple], block: dict
) -> tuple[bytes, bytes]:
    """Return the block's trailing-bin histograms after applying ``steps``, in ``to_sparse_cells`` format.

    There is one histogram per run of each ``wanted`` selection, in order. Updates are applied only to selected rows.
    """
    freeze_worker_gc()
    selected, hist_offset = [], 0
    for predicates, runs in wanted:
        if matches := _select_rows(block, predicates, runs):
            row_indices, hist_indices, row_counts = matches
            selected.append(
                (
                    row_indices,
                    runs[hist_indices],
                    row_counts,
                    hist_offset + hist_indices,
                )
            )
        hist_offset += len(runs)
    if not selected:
        return b"", b""
    row_indices, runs, row_counts, hist_indices = map(np.concatenate, zip(*selected))
    subset = {name: block[name].take(row_indices, axis=-1) for name in _COLUMNS}
    subset = take_steps(
        steps, {**subset, "runs": runs, "bounds": np.append(0, row_counts.cumsum())}
    )
    hists = np.zeros(len(hist_indices) * layout.width, complex)
    sums = np.empty(len(row_indices), complex)
    sums.real, sums.imag = subset["weights"], subset["totals"]
    cell_offsets = np.repeat(np.arange(len(hist_indices)) * layout.width, row_counts)
    for offset, feature_bins in zip(layout.offsets, subset["bins"]):
        np.add.at(hists[offset:], cell_offsets + feature_bins, sums)
    return to_sparse_cells(hists.reshape(len(hist_indices), -1), hist_indices)


def _concat_blocks(blocks: Sequence[dict]) -> dict:
    blocks = sorted(blocks, key=lambda block: block["runs"][0])
    run_lengths = np.concatenate([np.diff(block["bounds"]) for block in blocks])
    columns = {
        name: np.hstack([block[name] for block in blocks])
        for name in ("runs", *_COLUMNS)
    }
    return {**columns, "bounds": np.append(0, run_lengths.cumsum())}


def _select_rows(
    block: dict, predicates: Sequence[tuple], runs: np.ndarray
) -> tuple | None:
    """Return the matching row indices and each matching run's index in ``runs`` and row count, or None if none match."""
    run_indices = runs.searchsorted(block["runs"])
    is_selected = runs.take(run_indices, mode="clip") == block["runs"]
    if not len(selected := is_selected.nonzero()[0]):
        return None
    bounds = block["bounds"][selected[0] : selected[-1] + 2]
    mask = is_selected[selected[0] : selected[-1] + 1].repeat(bounds[1:] - bounds[:-1])
    for trailing_index, is_upper, limit in predicates:
        feature_bins = block["bins"][trailing_index, bounds[0] : bounds[-1]]
        mask &= feature_bins <= limit if is_upper else feature_bins >= limit
    row_indices = mask.nonzero()[0]
    row_indices += bounds[0]
    match_bounds = row_indices.searchsorted(bounds)
    row_counts = match_bounds[1:] - match_bounds[:-1]
    non_empty = row_counts.nonzero()[0]
    return (
        (row_indices, run_indices[selected[0] + non_empty], row_counts[non_empty])
        if len(row_indices)
        else None
    )
