"""Executor-side packing and histogram computation for blocks of training rows.

A run is a group of rows with the same leading feature bins. A split on a leading feature moves whole runs, so only
the trailing features are stored and aggregated per row. A block holds run IDs (``runs``), their bounding ``boxes``,
their row offsets (``bounds``), and the rows as 64-bit ``words``, which are faster to copy than structured records.
A piece is the subset of a run that falls within a box.
"""

import gc
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

from plantshift.operators.tree_nodes import reach

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of duplicates that one weighted row can represent in bootstrap sampling.
MOST_COPIES = 16

_DRAW_BITS = 16
# Keyed by the size in bytes of one (weight, weighted label) pair.
_SUM_TYPES = {4: np.int16, 8: np.float32, 16: np.float64}
# Batch sizes for rows and histogram cells, chosen to fit in the CPU cache.
_ROWS_AT_ONCE = 16_384
_CELLS_AT_ONCE = 1 << 16
# Minimum rows per bin at which a run's histograms are worth precomputing for all trees and levels.
_SHARED_FROM = 8
# Threshold on unfrozen objects, which are cheap to count; counting frozen objects traverses all of them.
_LOOSE_OBJECTS = 20_000


class BlockLayout:
    """Defines the leading features and the layout of trailing features in row records and piece histograms."""

    def __init__(self, starts: Sequence[int], leading: Sequence[int]):
        bin_counts = np.diff(starts)
        self.starts = list(starts)
        self.leading = list(leading)
        self.trailing = [
            feature for feature in range(len(bin_counts)) if feature not in leading
        ]
        self.offsets = np.cumsum([0, *bin_counts[self.trailing]]).tolist()
        self.width = self.offsets[-1]
        fields = [
            ("ticket", "u8"),
            ("total", "f8"),
            ("weight", np.min_scalar_type(MOST_COPIES)),
        ]
        bins_field = (
            "bins",
            np.min_scalar_type(bin_counts[self.trailing].max()),
            (len(self.trailing),),
        )
        self.record = np.dtype([*fields, bins_field], align=True)

    def records(self, words: np.ndarray) -> np.ndarray:
        return np.frombuffer(words, self.record)

    def histograms(
        self, piece_hists: np.ndarray, boxes: np.ndarray, group_starts: np.ndarray
    ) -> np.ndarray:
        """Sum each group of pieces, delimited by ``group_starts``, into a histogram over the bins of all features."""
        group_ids = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(piece_hists))
        )
        group_hists = piece_hists[group_starts]
        for group_id, (group_start, end) in enumerate(
            pairwise([*group_starts.tolist(), len(piece_hists)])
        ):
            if end - group_start > 1:
                group_hists[group_id] = piece_hists[group_start:end].sum(axis=0)
        full_hists = np.zeros((len(group_starts), self.starts[-1]), complex)
        for feature, (start, end) in zip(self.trailing, pairwise(self.offsets)):
            full_hists[:, self.starts[feature] : self.starts[feature + 1]] = (
                group_hists[:, start:end]
            )
        piece_totals = piece_hists[:, : self.offsets[1]].sum(axis=1)
        for feature in self.leading:
            np.add.at(
                full_hists.reshape(-1),
                group_ids * self.starts[-1] + boxes[:, feature, 0],
                piece_totals,
            )
        return full_hists


def pack_block(
    layout: BlockLayout,
    runs: np.ndarray,
    bins: np.ndarray,
    fields: dict[str, np.ndarray],
) -> dict[str, bytes]:
    """Serialize rows into a block. Rows must be sorted by run, and ``bins`` must be zero-based per feature."""
    run_ids, run_starts = np.unique(runs, return_index=True)
    bin_limits = [
        ufunc.reduceat(bins, run_starts, axis=1).T + layout.starts[:-1]
        for ufunc in (np.minimum, np.maximum)
    ]
    records = np.zeros(len(runs), layout.record)
    for name, values in {**fields, "bins": bins[layout.trailing].T}.items():
        records[name] = values
    index = {
        "runs": run_ids,
        "bounds": np.append(run_starts, len(runs)),
        "boxes": np.stack(bin_limits, axis=2),
    }
    return {
        **{name: values.astype(np.int32).tobytes() for name, values in index.items()},
        "words": records.tobytes(),
    }


def unpack_block(packed: dict) -> dict:
    runs, bounds, boxes = (
        np.frombuffer(packed[name], np.int32) for name in ("runs", "bounds", "boxes")
    )
    words = np.frombuffer(packed["words"], np.uint64).reshape(bounds[-1], -1)
    boxes = boxes.reshape(len(runs), -1, 2)
    return {"runs": runs, "bounds": bounds, "boxes": boxes, "words": words}


def compute_poisson_quantiles() -> np.ndarray:
    """Return evenly spaced quantiles of the Poisson bootstrap count for each row weight from 1 to ``MOST_COPIES``."""
    probabilities = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    pmfs = (
        np.cumprod([np.exp(-mean), *(mean / np.arange(1, 128))])
        for mean in range(1, MOST_COPIES + 1)
    )
    return np.concatenate(
        [np.searchsorted(pmf.cumsum(), probabilities).astype(np.uint8) for pmf in pmfs]
    )


def compute_run_histograms(
    layout: BlockLayout, block: dict, multipliers: np.ndarray, quantiles: np.ndarray
) -> list[bytes]:
    """Return each long run's serialized histograms for every tree's bootstrap sample, and empty bytes for short runs."""
    run_words = (block["words"][start:end] for start, end in pairwise(block["bounds"]))
    min_rows = _SHARED_FROM * layout.width
    return [
        (
            _downcast_sums(
                _compute_bootstrap_histograms(layout, words, multipliers, quantiles)
            )
            if len(words) >= min_rows
            else b""
        )
        for words in run_words
    ]


def compute_forest_histograms(
    layout: BlockLayout,
    block: dict,
    joined: tuple,
    hist_indices: np.ndarray,
    multipliers: np.ndarray,
    quantiles: np.ndarray,
) -> Iterator[tuple]:
    """Yield sparse node-by-bin histograms of each tree's bootstrap sample, as ``(tree ID, cells, sums)``.

    ``hist_indices`` maps each node to its histogram row, or -1 to skip it. Each tree's odd multiplier hashes a row's
    ``ticket`` to its sample count. ``block["tables"]`` holds the output of ``compute_run_histograms``, which is reused
    when a long run falls entirely within a node.
    """
    leaves, runs, boxes = reach(joined, block["boxes"])
    selected = np.flatnonzero(hist_indices[leaves] >= 0)
    selected = selected[leaves[selected].argsort(kind="stable")]
    leaves, runs, boxes = leaves[selected], runs[selected], boxes[selected]
    tree_ids = joined[0].searchsorted(leaves, "right") - 1
    is_cached = np.array([bool(serialized) for serialized in block["tables"]])
    can_use_cache = (boxes == block["boxes"][runs]).all(axis=(1, 2)) & is_cached[runs]
    shape = len(multipliers), layout.width
    cache = {
        run: _unpack_sum_pairs(block["tables"][run], *shape)
        for run in np.flatnonzero(is_cached).tolist()
    }

    def compute_weights(
        piece_multipliers: np.ndarray, rows: np.ndarray, expand_to_rows: Callable
    ) -> tuple:
        sample_counts = _draws(
            rows, expand_to_rows(piece_multipliers), quantiles
        ).astype(float)
        return sample_counts, sample_counts * rows["total"]

    batch_size = max(1, _CELLS_AT_ONCE // layout.starts[-1])
    for batch in (
        np.arange(start, min(start + batch_size, len(leaves)))
        for start in range(0, len(leaves), batch_size)
    ):
        is_cache_hit = can_use_cache[batch]
        hists = np.empty((len(batch), layout.width), complex)
        cache_misses = batch[~is_cache_hit]
        hists[~is_cache_hit] = _compute_histograms(
            layout,
            block,
            runs[cache_misses],
            boxes[cache_misses],
            partial(compute_weights, multipliers[tree_ids[cache_misses]]),
        )
        if cached_hists := [
            cache[run][tree_id]
            for run, tree_id in zip(
                runs[batch[is_cache_hit]].tolist(), tree_ids[batch[is_cache_hit]]
            )
        ]:
            hists.view(float)[is_cache_hit] = np.array(cached_hists)
        nodes, node_starts = np.unique(leaves[batch], return_index=True)
        hists = layout.histograms(hists, boxes[batch], node_starts)
        node_tree_ids = tree_ids[batch][node_starts]
        for tree_start, tree_end in pairwise(
            [*np.unique(node_tree_ids, return_index=True)[1], len(node_tree_ids)]
        ):
            yield int(node_tree_ids[tree_start]), *to_sparse_cells(
                hists[tree_start:tree_end], hist_indices[nodes[tree_start:tree_end]]
            )


def to_sparse_cells(hists: np.ndarray, hist_indices: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize the flat indices and sums of cells with positive weight, mapping row ``i`` to ``hist_indices[i]``."""
    cells = np.flatnonzero(hists.real > 0)
    width = hists.shape[1]
    offsets = ((hist_indices - np.arange(len(hist_indices))) * width).take(
        cells // width
    )
    return (cells + offsets).astype(np.uint32).tobytes(), _downcast_sums(
        hists.take(cells)
    )


def add_sparse_cells(hists: np.ndarray, cells: bytes, sums: bytes) -> None:
    """Add the output of ``to_sparse_cells`` to dense histograms in place."""
    if len(indices := np.frombuffer(cells, np.uint32)):
        np.add.at(
            hists.reshape(-1),
            indices,
            _unpack_sum_pairs(sums, 1, len(indices))[0].astype(float).view(complex),
        )


def freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection after each task, which can take longer than a short task."""
    if len(gc.get_objects()) > _LOOSE_OBJECTS:
        gc.collect()
        gc.freeze()


def _downcast_sums(sums: np.ndarray) -> bytes:
    """Serialize sums using the smallest dtype that represents them exactly."""
    components = sums.ravel().view(float)
    with np.errstate(invalid="ignore", over="ignore"):
        lossless = next(
            (
                downcast
                for downcast in map(components.astype, _SUM_TYPES.values())
                if (downcast == components).all()
            ),
            components,
        )
    return lossless.tobytes()


def _unpack_sum_pairs(serialized: bytes, num_rows: int, width: int) -> np.ndarray:
    """Deserialize ``_downcast_sums`` output into a 2-D array of interleaved weights and weighted labels."""
    return np.frombuffer(
        serialized, _SUM_TYPES[len(serialized) // (num_rows * width)]
    ).reshape(num_rows, -1)


def _iter_pieces(
    layout: BlockLayout, block: dict, runs: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(index, run slice, row mask)`` for each piece that may contain rows. The mask is None if all match."""
    run_boxes = block["boxes"][runs][:, layout.trailing]
    bounds = block["bounds"].tolist()
    boxes = boxes[:, layout.trailing]
    bin_starts = np.take(layout.starts, layout.trailing)
    overlaps = (
        (boxes[..., 0] <= run_boxes[..., 1]) & (boxes[..., 1] >= run_boxes[..., 0])
    ).all(axis=1)
    tighter_limits = np.nonzero(
        ((boxes - run_boxes) * [1, -1] > 0) & overlaps[:, None, None]
    )
    predicates_by_piece = {piece: [] for piece in np.flatnonzero(overlaps).tolist()}
    for piece, *predicate in np.column_stack(
        [*tighter_limits, boxes[tighter_limits] - bin_starts[tighter_limits[1]]]
    ).tolist():
        predicates_by_piece[piece].append(predicate)
    bins = layout.records(block["words"])["bins"]
    column_cache = {}
    runs = runs.tolist()
    for piece, predicates in predicates_by_piece.items():
        run, mask = runs[piece], None
        run_slice = slice(bounds[run], bounds[run + 1])
        for feature, is_upper, limit in predicates:
            if (run, feature) not in column_cache:
                column_cache[run, feature] = bins[run_slice, feature].copy()
            matches = (
                column_cache[run, feature] <= limit
                if is_upper
                else column_cache[run, feature] >= limit
            )
            mask = matches if mask is None else mask & matches
        yield piece, run_slice, mask


def _compute_histograms(
    layout: BlockLayout,
    block: dict,
    runs: np.ndarray,
    boxes: np.ndarray,
    weight_fn: Callable,
) -> np.ndarray:
    """Compute a trailing-bin histogram per piece. ``weight_fn`` returns the rows' weights and weighted labels."""
    hists = np.zeros(len(runs) * layout.width, complex)
    piece_offsets = np.arange(len(runs)) * layout.width
    for pieces, chunks in _batches(layout, block, runs, boxes):

        def expand_to_rows(
            values: np.ndarray, pieces: list = pieces, chunks: list = chunks
        ) -> np.ndarray:
            return (
                values[pieces[0]]
                if len(pieces) == 1
                else np.repeat(values[pieces], list(map(len, chunks)))
            )

        rows = layout.records(np.concatenate(chunks) if len(chunks) > 1 else chunks[0])
        hist_offsets = expand_to_rows(piece_offsets)
        sums = np.empty(len(rows), complex)
        sums.real, sums.imag = weight_fn(rows, expand_to_rows)
        for offset, feature_bins in zip(layout.offsets, rows["bins"].T):
            cells = feature_bins.astype(np.intp)
            cells += hist_offsets
            np.add.at(hists[offset:], cells, sums)
    return hists.reshape(len(runs), layout.width)


def _compute_bootstrap_histograms(
    layout: BlockLayout,
    words: np.ndarray,
    multipliers: np.ndarray,
    quantiles: np.ndarray,
) -> np.ndarray:
    """Compute a trailing-bin histogram per bootstrap sample for the rows of one run."""
    hists = np.zeros((layout.width, 2, len(multipliers)))
    chunk_size = max(1, _ROWS_AT_ONCE // len(multipliers))
    for rows in np.array_split(layout.records(words), -(-len(words) // _ROWS_AT_ONCE)):
        chunks = (
            rows[start : start + chunk_size, None]
            for start in range(0, len(rows), chunk_size)
        )
        sample_counts = np.concatenate(
            [_draws(chunk, multipliers, quantiles) for chunk in chunks]
        )
        for offset, feature_bins in zip(layout.offsets, rows["bins"].T):
            order = feature_bins.argsort(kind="stable")
            sums = np.stack([np.ones(len(rows)), rows["total"][order]])
            for cell, (start, end) in enumerate(
                pairwise([0, *np.bincount(feature_bins).cumsum().tolist()]), offset
            ):
                if start < end:
                    hists[cell] += sums[:, start:end] @ sample_counts.take(
                        order[start:end], axis=0
                    ).astype(float)
    return (hists[:, 0] + 1j * hists[:, 1]).T


def _draws(
    rows: np.ndarray, multipliers: np.ndarray, quantiles: np.ndarray
) -> np.ndarray:
    indices = rows["ticket"] * multipliers
    indices >>= np.uint64(64 - _DRAW_BITS)
    indices = indices.view(np.int64)
    indices += (rows["weight"].astype(np.int64) - 1) << _DRAW_BITS
    return quantiles.take(indices)


def _batches(
    layout: BlockLayout, block: dict, runs: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple[list, list]]:
    """Yield batches of piece indices and their packed rows, combining small pieces and splitting large ones."""
    pieces, chunks, row_count = [], [], 0
    for piece, run_slice, mask in _iter_pieces(layout, block, runs, boxes):
        words = (
            block["words"][run_slice]
            if mask is None
            else block["words"][run_slice].compress(mask, axis=0)
        )
        if len(words) >= _ROWS_AT_ONCE // 4:
            yield from (
                ([piece], [chunk])
                for chunk in np.array_split(words, -(-len(words) // _ROWS_AT_ONCE))
            )
        elif len(words):
            pieces.append(piece)
            chunks.append(words)
            if (row_count := row_count + len(words)) >= _ROWS_AT_ONCE // 2:
                yield pieces, chunks
                pieces, chunks, row_count = [], [], 0
    if pieces:
        yield pieces, chunks
