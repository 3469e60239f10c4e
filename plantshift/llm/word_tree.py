"""A compact hierarchical softmax tree with one leaf per word, for a vocabulary of any size.

The root selects a class of words with similar frequencies. Each node below it splits its range of words evenly among
its children, down to one word per leaf. High-frequency classes are small, so frequent words have short paths.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plantshift.llm.batches import lengths_to_offsets

BRANCHING_FACTOR = 16


class TreeLevel(NamedTuple):
    """The node row and branch index of each word that reaches a given tree level.

    The first ``len(widths)`` paths end at this level; ``widths`` holds the branch counts of their final nodes.
    """

    rows: np.ndarray
    branches: np.ndarray
    widths: np.ndarray


class WordTree:
    """A tree over word IDs ordered by class. ``sizes`` must be non-decreasing; ``totals`` is the token count per class.

    Words, and the nodes of each level, map to rows of the embedding tables. About ``rows`` rows are allocated in
    proportion to class frequency. If a class has more words or nodes than rows, adjacent ones share a row.
    """

    def __init__(self, sizes: np.ndarray, totals: np.ndarray, rows: int):
        self.sizes = sizes
        self.totals = totals
        self.starts = lengths_to_offsets(sizes)
        row_quotas = np.ceil(rows * totals / totals.sum()).astype(np.int64)
        word_row_counts = np.minimum(sizes, row_quotas)
        self._word_starts = lengths_to_offsets(word_row_counts)
        self.n_word_rows = int(word_row_counts.sum())

        # These arrays are indexed by (level below the root, class). The top node of a class needs no embedding row.
        self._nodes = [
            BRANCHING_FACTOR**level
            for level in range(16)
            if level == 0 or BRANCHING_FACTOR**level < sizes[-1]
        ]
        node_counts = np.array(self._nodes)[:, None]
        node_row_counts = (
            np.minimum(node_counts, row_quotas)
            * (node_counts < sizes)
            * (node_counts > 1)
        )
        self._node_starts = lengths_to_offsets(node_row_counts.ravel())[:-1].reshape(
            node_row_counts.shape
        )
        self._rows_per_node = node_row_counts / node_counts
        self.n_node_rows = int(node_row_counts.sum())

    def word_rows(self, word_ids: np.ndarray) -> np.ndarray:
        return np.interp(word_ids + 0.5, self.starts, self._word_starts).astype(
            np.int64
        )

    def class_bounds(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the start offset of each class in the sorted ``word_ids``, followed by the end offset."""
        return np.searchsorted(word_ids, self.starts)

    def paths(self, word_ids: np.ndarray) -> Iterator[TreeLevel]:
        """Yield the paths of sorted ``word_ids`` by level, from each class's top node. The last paths are longest."""
        counts = np.diff(self.class_bounds(word_ids))
        sizes = self.sizes.repeat(counts)
        nodes = np.zeros(len(word_ids), np.int64)
        # Node index = the word's index within its class * nodes at this level // class size.
        remainders = word_ids - self.starts[:-1].repeat(counts)
        for n_nodes, starts, rows_per_node in zip(
            self._nodes, self._node_starts, self._rows_per_node
        ):
            rows = starts.repeat(counts) + (
                nodes * rows_per_node.repeat(counts)
            ).astype(np.int64)
            counts = counts * (self.sizes > n_nodes * BRANCHING_FACTOR)
            n_leaves = len(nodes) - counts.sum()
            leaf_branches, first_remainders = np.divmod(remainders[:n_leaves], n_nodes)
            widths = (sizes[:n_leaves] - 1 - first_remainders) // n_nodes + 1
            sizes = sizes[n_leaves:]
            branches, remainders = np.divmod(
                remainders[n_leaves:] * BRANCHING_FACTOR, sizes
            )
            nodes = nodes[n_leaves:] * BRANCHING_FACTOR + branches
            yield TreeLevel(rows, np.concatenate([leaf_branches, branches]), widths)
