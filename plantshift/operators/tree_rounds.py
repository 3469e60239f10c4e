"""Gradient boosting rounds, organized to minimize the number of Spark jobs.

A histogram table holds a residual histogram over the trailing feature bins for each run of rows. It is enough to
evaluate any split on a leading feature, and a fitted tree's predictions can be subtracted from it, so the full dataset
is aggregated only once. A split on a trailing feature needs the table of its smaller child. Until a job has computed
that table, an estimate is used, so that the same job can speculatively aggregate what the next splits are likely to
need. Estimates only guide which tables are computed: a tree is final once none of its splits depends on an estimate.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from plantshift.operators.tree_blocks import BlockLayout
from plantshift.operators.tree_nodes import (
    NODE_DTYPE,
    find_best_splits,
    means,
    make_root_box,
)

# Residuals are quantized to multiples of this unit, so their sums are exact and independent of summation order.
RESIDUAL_UNIT = 2.0**-24


def boost(
    layout: BlockLayout,
    run_boxes: np.ndarray,
    aggregate: Callable,
    weights: Sequence[float],
    max_depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fit one tree per weight, and yield it with its weighted node values.

    ``aggregate`` takes pairs of a bounding box and the runs that intersect it, and returns their histogram tables
    for the residuals of all trees yielded so far.
    """
    box = make_root_box(layout.starts)
    runs = np.arange(len(run_boxes), dtype=np.int32)
    # ``pending`` holds the (leaf, value) updates that have not yet been subtracted from the table.
    (table,), pending = aggregate([(box, runs)]), []

    def build_root(residuals: np.ndarray) -> _Node:
        histogram = layout.histograms(residuals, run_boxes, np.zeros(1, int))
        return _Node(
            layout, run_boxes, max_depth, box, runs, residuals, runs, histogram
        )

    for weight in weights:
        estimated_table = table.copy() if pending else table
        for child, value in pending:
            estimated_table.imag[child.runs] -= value * child.table.real
        root = build_root(estimated_table)
        unresolved = list(root.grow({}))
        while pending or any(node.levels > 1 for node in unresolved):
            smaller_children = [child for child, _ in pending] + [
                node.lighter for node in unresolved
            ]
            requests = {
                child.key: (child.box, child.runs) for child in smaller_children
            }
            exact_tables = dict(zip(requests, aggregate(list(requests.values()))))
            for child, value in pending:
                table.imag[child.runs] -= value * exact_tables[child.key].real
            root, pending = build_root(table) if pending else root, []
            unresolved = list(root.grow(exact_tables))
        tree, nodes = root.as_tree()
        values = np.rint(weight * means(tree) / RESIDUAL_UNIT) * RESIDUAL_UNIT
        for index, node in nodes:
            if not node.children:
                left = tree["left"][index]
                pending += node.take_off(
                    table, values[[left, left + 1] if left else [index, index]]
                )
        yield tree, values


@dataclass
class _SmallerChild:
    """The child with the lower total weight in a split on a trailing feature."""

    box: np.ndarray
    runs: np.ndarray
    is_right: bool
    table: np.ndarray | None = None
    is_counted: bool = False

    @property
    def key(self) -> bytes:
        return self.box.tobytes()


@dataclass
class _Node:
    """A tree node with up to ``levels`` levels below it. ``lines`` indexes its ``runs`` in a possibly shared table."""

    layout: BlockLayout
    run_boxes: np.ndarray
    levels: int
    box: np.ndarray
    runs: np.ndarray
    table: np.ndarray
    lines: np.ndarray
    histogram: np.ndarray

    def __post_init__(self):
        (self.total,), _, cuts, sums = find_best_splits(
            self.histogram, self.layout.starts
        )
        self.column, self.cut, self.sums, self.lighter, self.children = (
            0,
            0,
            [],
            None,
            [],
        )
        if len(cuts) and self.levels:
            self.column, self.cut, self.sums = (
                bisect_right(self.layout.starts, cuts[0]) - 1,
                cuts[0],
                list(sums[0]),
            )
            self.boxes = np.array([self.box, self.box])
            self.boxes[0, self.column, 1], self.boxes[1, self.column, 0] = (
                self.cut,
                self.cut + 1,
            )
            if self.column in self.layout.trailing:
                is_right = bool(self.sums[1].real < self.sums[0].real)
                self.lighter = _SmallerChild(
                    self.boxes[int(is_right)], self.runs, is_right
                )

    def grow(self, exact_tables: dict[bytes, np.ndarray]) -> Iterator["_Node"]:
        """Split recursively to the maximum depth, yielding nodes whose smaller child still needs an exact table."""
        if (smaller := self.lighter) and not smaller.is_counted:
            if smaller.key in exact_tables:
                smaller.table, smaller.is_counted, self.children = (
                    exact_tables[smaller.key],
                    True,
                    [],
                )
            else:
                yield self
        if self.sums and self.levels > 1 and not self.children:
            self.children = self._split_rows() if smaller else self._split_runs()
        # Estimates are unreliable for the smaller child, and their rounding errors can produce a child with no runs.
        for child in self.children:
            if len(child.runs) and (
                not smaller
                or smaller.is_counted
                or child is self.children[not smaller.is_right]
            ):
                yield from child.grow(exact_tables)

    def as_tree(self) -> tuple[np.ndarray, list[tuple[int, "_Node"]]]:
        """Return this subtree as an array, with (index, node) pairs for the nodes above the last level."""
        queue, rows = [(self, self.total, 0)], []
        for node, total, depth in queue:
            split = (
                (node.column, depth, node.cut, len(queue))
                if node and node.sums
                else (0, depth, 0, 0)
            )
            rows.append((*split, total.real, total.imag))
            if node:
                queue += [
                    (child, sums, depth + 1)
                    for child, sums in zip(node.children or [None, None], node.sums)
                ]
        return np.array(rows, NODE_DTYPE), [
            (index, node) for index, (node, _, _) in enumerate(queue) if node
        ]

    def take_off(
        self, table: np.ndarray, leaf_values: np.ndarray
    ) -> list[tuple[_SmallerChild, float]]:
        """Subtract the left and right leaf values from the root table. Return updates that need an exact table."""
        smaller = self.lighter
        goes_right = (
            np.full(len(self.runs), not smaller.is_right)
            if smaller
            else self._goes_right()
        )
        table.imag[self.runs] -= (
            leaf_values[goes_right.astype(int), None] * self.table.real[self.lines]
        )
        if not smaller:
            return []
        delta = (
            leaf_values[int(smaller.is_right)] - leaf_values[int(not smaller.is_right)]
        )
        if smaller.is_counted:
            table.imag[self.runs] -= delta * smaller.table.real
            return []
        smaller.table = self._estimate(self.table[self.lines])
        return [(smaller, delta)]

    def _goes_right(self) -> np.ndarray:
        return self.run_boxes[self.runs, self.column, 0] > self.cut

    def _split_runs(self) -> list["_Node"]:
        goes_right = self._goes_right()
        is_right = 2 * goes_right.sum() < len(goes_right)
        in_smaller = goes_right == is_right
        parts = [
            (self.runs[mask], self.table, self.lines[mask])
            for mask in (in_smaller, ~in_smaller)
        ]
        return self._split(parts, self.table[self.lines[in_smaller]], is_right)

    def _split_rows(self) -> list["_Node"]:
        remainder = self.table[self.lines]
        smaller_table = (
            self.lighter.table if self.lighter.is_counted else self._estimate(remainder)
        )
        remainder -= smaller_table
        parts = [
            (self.runs, table, np.arange(len(table)))
            for table in (smaller_table, remainder)
        ]
        return self._split(parts, smaller_table, self.lighter.is_right)

    def _split(
        self, parts: list[tuple], table: np.ndarray, is_right: bool
    ) -> list["_Node"]:
        """Build both children. Sum ``table`` for the first part's histogram, and derive the other by subtraction."""
        histogram = (
            self.layout.histograms(table, self.run_boxes[parts[0][0]], np.zeros(1, int))
            if len(table)
            else 0
        )
        remainder = self.histogram - histogram
        sides = [(*parts[0], self.histogram - remainder), (*parts[1], remainder)][
            :: -1 if is_right else 1
        ]
        return [
            _Node(self.layout, self.run_boxes, self.levels - 1, box, *args)
            for box, args in zip(self.boxes, sides)
        ]

    def _estimate(self, parent_table: np.ndarray) -> np.ndarray:
        """Estimate the smaller child's table, assuming other features are independent of the split within each run."""
        layout = self.layout
        index = self.layout.trailing.index(self.column)
        bins = slice(*layout.offsets[index : index + 2])
        in_child = (
            np.arange(*layout.starts[self.column : self.column + 2]) > self.cut
        ) == self.lighter.is_right
        masked = parent_table[:, bins] * in_child
        child_sums = masked.sum(axis=1, keepdims=True)
        parent_sums = parent_table[:, bins].sum(axis=1, keepdims=True)
        weights = np.maximum(parent_sums.real, RESIDUAL_UNIT)
        estimate = parent_table * (child_sums.real / weights)
        estimate.imag += parent_table.real * (
            (child_sums.imag - parent_sums.imag * child_sums.real / weights) / weights
        )
        estimate[:, bins] = masked
        return estimate
