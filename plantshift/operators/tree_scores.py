"""How one task adds up the leaves that its rows reach.

Rows that agree in the leading inputs form a run, and can reach only a few leaves of each tree. Those are listed once,
with a bit for every bin that allows them. A row then takes a few lookups instead of a walk down every tree.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

from plantshift.operators.tree_nodes import concat_trees, means, reach, make_root_box

# Tasks carry this code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A worker keeps this much in lists of leaves. The rows of further runs walk down the trees.
LISTED_BYTES = 64 << 20
# Listing a run takes about as long as this many walks, so a longer one displaces the oldest lists.
WORTH_LISTING = 64
# Small batches are joined to this size, so that many rows share a run.
ROWS_PER_BATCH = 400_000

_BYTES_AT_ONCE = 1 << 15
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(float)


def build_lookup_tables(
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    starts: Sequence[int],
    leading: Sequence[int],
) -> dict:
    """Weighted trees as ``add_leaves`` reads them.

    Values are whole multiples of the last bit of the largest possible sum, so sums are the same in any order.
    """
    values = [weight * means(tree) for tree, weight in zip(trees, weights, strict=True)]
    unit = np.spacing(2 * sum(np.abs(own).max() for own in values) or 1.0)
    return {
        "joined": concat_trees(trees),
        "depths": [int(tree["depth"][-1]) for tree in trees],
        "values": np.rint(np.concatenate(values) / unit) * unit,
        "starts": list(starts),
        "leading": list(leading),
        "trailing": [
            column for column in range(len(starts) - 1) if column not in leading
        ],
        "listed": {},
        "room": LISTED_BYTES,
    }


def coalesce_batches(batches: Iterator[Sequence]) -> Iterator[np.ndarray]:
    """Join batches that have one array per input, into tables of about ``ROWS_PER_BATCH`` columns."""
    held, rows = [], 0
    for columns in batches:
        held.append(np.array([np.asarray(column) for column in columns], float))
        if (rows := rows + held[-1].shape[1]) >= ROWS_PER_BATCH:
            yield np.hstack(held)
            held, rows = [], 0
    if rows:
        yield np.hstack(held)


def coalesce_grouped_batches(batches: Iterator[tuple]) -> Iterator[tuple]:
    """Like ``large_batches``, for ``bins`` that come after the lengths of the groups that their rows form."""
    held, rows = [], 0
    for lengths, bins in batches:
        held.append((lengths, bins))
        if (rows := rows + bins.shape[1]) >= ROWS_PER_BATCH:
            yield tuple(map(np.hstack, zip(*held)))
            held, rows = [], 0
    if held:
        yield tuple(map(np.hstack, zip(*held)))


def sum_leaf_values(tables: dict, bins: np.ndarray) -> np.ndarray:
    """For each row, the sum of the leaves that it reaches. Rows with equal bins are looked up once."""
    if not bins.size:
        return np.zeros(0)
    leading = tables["leading"]
    trailing = tables["trailing"]
    bins, kinds = _deduplicate_rows(bins, [*leading, *trailing])
    changes = np.flatnonzero(np.diff(bins[leading]).any(axis=0)) + 1
    totals = np.full(bins.shape[1], np.nan)
    others = bins[trailing] - np.take(tables["starts"], trailing)[:, None]
    runs = map(tuple, bins[leading][:, [0, *changes]].T.tolist())
    for run, (first, end) in zip(runs, pairwise([0, *changes.tolist(), len(totals)])):
        if end - first >= WORTH_LISTING and run not in tables["listed"]:
            _evict_cache_entries(tables)
        if listed := _get_leaf_masks(tables, run):
            totals[first:end] = _score_with_leaf_masks(others[:, first:end], *listed)
    if len(unlisted := np.flatnonzero(np.isnan(totals))):
        totals[unlisted] = _walk(tables, bins.take(unlisted, axis=1))
    return totals[kinds]


def _deduplicate_rows(
    bins: np.ndarray, order: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, sorted by the inputs in ``order``, and each row's place among them."""
    keys, span = np.zeros(bins.shape[1], np.int64), 1
    for column in (bins[number] for number in order):
        size = int(np.ptp(column)) + 1
        if span * size >= 2**63:
            keys, span = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * size + (column - column.min())
        span = span * size
    distinct, kinds = np.unique(keys, return_inverse=True)
    examples = np.empty(len(distinct), np.intp)
    examples[kinds] = np.arange(len(kinds))
    return bins.take(examples, axis=1), kinds


def _evict_cache_entries(tables: dict) -> None:
    listed = tables["listed"]
    while listed and tables["room"] <= 0:
        if oldest := listed.pop(next(iter(listed))):
            masks, values = oldest
            tables["room"] += sum(part.nbytes for part in (*masks, values))


def _get_leaf_masks(tables: dict, run: tuple) -> tuple | None:
    """Per trailing bin, a mask of the run's leaves that it allows, and their values; none if walking is cheaper."""
    if run not in tables["listed"] and tables["room"] > 0:
        starts = tables["starts"]
        box = make_root_box(tables["starts"])
        box[tables["leading"]] = np.array(run, int)[:, None]
        leaves, _, boxes = reach(tables["joined"], box[None])
        size, tables["listed"][run] = -(-len(leaves) // 8), None
        if size <= sum(tables["depths"]) + len(tables["depths"]):
            masks, values = [], np.zeros(8 * size)
            for column in tables["trailing"]:
                own = np.arange(starts[column], starts[column + 1], dtype=np.int32)[
                    :, None
                ]
                low, high = boxes[:, column].T.copy()
                masks.append(np.packbits((low <= own) & (own <= high), axis=1))
            values[: len(leaves)] = tables["values"][leaves]
            tables["listed"][run] = masks, values.reshape(size, 8)
            tables["room"] -= sum(part.nbytes for part in (*masks, values))
    return tables["listed"].get(run)


def _score_with_leaf_masks(
    bins: np.ndarray, masks: Sequence[np.ndarray], values: np.ndarray
) -> np.ndarray:
    # What each of the 256 states of each byte of a mask adds.
    sums = (values @ _BITS).ravel()
    byte_starts = np.arange(len(values)) * 256
    totals = np.empty(bins.shape[1])
    step = max(1, _BYTES_AT_ONCE // len(values))
    for start in range(0, len(totals), step):
        first, *others = bins[:, start : start + step]
        allowed = masks[0].take(first, axis=0)
        for own, column in zip(masks[1:], others):
            allowed &= own.take(column, axis=0)
        totals[start : start + step] = sums.take(allowed + byte_starts).sum(axis=1)
    return totals


def _walk(tables: dict, bins: np.ndarray) -> np.ndarray:
    roots, inputs, cuts, lefts = tables["joined"]
    # A leaf leads back to itself, so all rows can take the same number of steps.
    cuts = np.where(lefts, cuts, tables["starts"][-1])
    lefts = np.where(lefts, lefts, np.arange(len(lefts)))
    flat = bins.T.astype(np.int32).ravel()
    row_starts = np.arange(bins.shape[1]) * len(bins)
    totals = np.zeros(len(row_starts))
    for root, depth in zip(roots, tables["depths"]):
        nodes = np.full(len(row_starts), root, np.intp)
        for _ in range(depth):
            nodes = lefts.take(nodes) + (
                flat.take(row_starts + inputs.take(nodes)) > cuts.take(nodes)
            )
        totals += tables["values"].take(nodes)
    return totals
