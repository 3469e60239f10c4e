"""A neural network that predicts a masked word from the context window around it.

The context embeddings feed one hidden layer. The output is a hierarchical softmax over a ``WordTree``, so the network
directly produces a normalized probability distribution over the vocabulary. As in an adaptive softmax, the root and
the top node of each class have full output layers. Each class also projects the hidden layer down to a few units,
which every deeper node multiplies by its own gates to score its branches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from plantshift.llm.batches import lengths_to_offsets, concat_ranges, run_offsets
from plantshift.llm.word_tree import BRANCHING_FACTOR, TreeLevel, WordTree

_BRANCH_INDICES = np.arange(BRANCHING_FACTOR, dtype=np.int8)[:, None]
# Mask value and epsilon that keep logits and log-probabilities finite.
_NO_BRANCH = np.float32(-1e30)
_LEAST_CHANCE = np.float32(1e-37)


@dataclass(frozen=True)
class NetworkShape:
    """Hyperparameters. ``reach`` is the number of context words per side. ``rows`` is passed to the ``WordTree``."""

    reach: int = 2
    embedding_size: int = 12
    hidden_size: int = 32
    gate_size: int = 8
    rows: int = 32_768
    batch_size: int = 4_096

    def __post_init__(self):
        if self.embedding_size % 2 or self.gate_size % 2:
            raise ValueError("embedding_size and gate_size must be even.")


class _Layers(NamedTuple):
    # One row per word row of the tree, plus a final padding row for positions beyond either end of a text.
    embeddings: np.ndarray
    # The last hidden unit is fixed at 1 and provides the bias for later layers.
    hidden: np.ndarray
    root: np.ndarray
    # The next two layers have one block of rows per class.
    tops: np.ndarray
    projections: np.ndarray
    gates: np.ndarray
    branches: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Masked-word model. Weights are stored separately as one flat vector so that replicas can be averaged."""

    shape: NetworkShape
    tree: WordTree

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights, with the root biases set so that classes are predicted by their frequency."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(math.prod, self._shapes())))
            .astype(np.float32)
        )
        self._layers(weights).root[:, -1] = np.log(
            self.tree.totals / self.tree.totals.sum()
        )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, words: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each word given its context, for concatenated texts of the given lengths."""
        layers = self._layers(weights)
        result = np.empty(len(words))
        for batch, context in self._batches(words, lengths, np.arange(len(words))):
            log_probs = np.zeros(len(batch), np.float32)
            for exp_logits, branches in _ForwardPass(
                self.tree, layers, context, words[batch]
            ).choices():
                probs = exp_logits.take(
                    _flat_branch_indices(branches)
                ) / exp_logits.sum(axis=0)
                log_probs[len(batch) - len(branches) :] += np.log(probs + _LEAST_CHANCE)
            result[batch] = log_probs
        return result

    def train(
        self,
        weights: np.ndarray,
        words: np.ndarray,
        lengths: np.ndarray,
        rate: float,
        seed: int,
    ) -> np.ndarray:
        """Run one shuffled epoch of row-wise Adagrad, masking each word once, and return the updated weights."""
        layers = self._layers(weights := weights.copy())
        accumulators = [np.ones(len(layer), np.float32) for layer in layers]
        for batch, context in self._batches(
            words, lengths, np.random.default_rng(seed).permutation(len(words))
        ):
            gradients = _ForwardPass(
                self.tree, layers, context, words[batch]
            ).gradient()
            for layer, acc, (rows, grad) in zip(layers, accumulators, gradients):
                width = grad.shape[1]
                acc[rows] = sum_squares = acc.take(rows) + np.square(grad) @ np.full(
                    width, 1 / width, np.float32
                )
                grad *= (-rate / np.sqrt(sum_squares)).repeat(width).reshape(-1, width)
                grad += layer.take(rows, axis=0)
                layer.view(f"V{4 * width}").put(rows, grad.view(f"V{4 * width}"))
        return weights

    def _batches(
        self, words: np.ndarray, lengths: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of positions from ``order``, each sorted by word, with the embedding rows of their context."""
        radius = self.shape.reach
        pad_idx = self.tree.n_word_rows
        starts = lengths_to_offsets(lengths + radius) + radius
        positions = concat_ranges(starts[:-1], lengths)
        padded = np.full(starts[-1], pad_idx, np.min_scalar_type(pad_idx))
        padded[positions] = self.tree.word_rows(words)
        context = np.stack(
            [
                padded.take(positions + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ],
            axis=1,
        )
        for start in range(0, len(order), self.shape.batch_size):
            batch = order[start : start + self.shape.batch_size]
            batch = batch.take(
                np.sort(words.take(batch) * len(batch) + np.arange(len(batch)))
                % len(batch)
            )
            yield batch, context.take(batch, axis=0)

    def _shapes(self) -> list[tuple[int, int]]:
        shape = self.shape
        n_classes = len(self.tree.sizes)
        return [
            (self.tree.n_word_rows + 1, shape.embedding_size),
            (2 * shape.reach * shape.embedding_size, shape.hidden_size),
            *(
                (n_classes * n_rows, shape.hidden_size)
                for n_rows in (1, BRANCHING_FACTOR, shape.gate_size)
            ),
            (self.tree.n_node_rows, shape.gate_size),
            (BRANCHING_FACTOR, shape.gate_size),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return _Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


class _ForwardPass:
    """The network's activations for a batch of sorted words."""

    def __init__(
        self, tree: WordTree, layers: _Layers, context: np.ndarray, words: np.ndarray
    ):
        self._layers = layers
        self._neighbours = context
        bounds = tree.class_bounds(words)
        self._classes = np.arange(len(tree.sizes)).repeat(np.diff(bounds))
        self._members = [slice(*endpoints) for endpoints in pairwise(bounds.tolist())]
        self._top, *self._deeper = tree.paths(words)
        self._inputs = layers.embeddings.take(context, axis=0).reshape(len(words), -1)
        self._hidden = self._inputs @ layers.hidden
        np.maximum(self._hidden, np.zeros_like(self._hidden), out=self._hidden)
        self._hidden[:, -1] = 1
        self._projected = np.vstack(
            [
                self._hidden[span] @ block.T
                for span, block in self._by_class(layers.projections)
            ]
        )
        self._gates = [layers.gates.take(level.rows, axis=0) for level in self._deeper]
        self._gated = [
            _tail_rows(self._projected, gates) * gates for gates in self._gates
        ]

    def choices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's exponentiated logits (one column per word reaching it) and target branches, root first."""
        yield _exp_scores(self._layers.root @ self._hidden.T), self._classes
        logits = np.hstack(
            [
                block @ self._hidden[span].T
                for span, block in self._by_class(self._layers.tops)
            ]
        )
        yield _exp_scores(logits, self._top), self._top.branches
        for level, gated in zip(self._deeper, self._gated):
            yield _exp_scores(self._layers.branches @ gated.T, level), level.branches

    def gradient(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's sparse gradient of the batch's negative log-likelihood, as row indices and values."""
        layers = self._layers
        hidden = self._hidden
        errors = (_softmax_errors(*output) for output in self.choices())
        grad_root_logits = next(errors)
        grad_top_logits = next(errors)
        grad_projected = np.zeros_like(self._projected)
        grad_branches = np.zeros_like(layers.branches)
        gate_rows = [self._top.rows[:0]]
        grad_gates = [layers.gates[:0]]
        for level, gates, gated, grad_logits in zip(
            self._deeper, self._gates, self._gated, errors
        ):
            grad_branches += grad_logits @ gated
            grad_gated = grad_logits.T @ layers.branches
            _tail_rows(grad_projected, gates)[:] += grad_gated * gates
            gate_rows.append(level.rows)
            grad_gates.append(grad_gated * _tail_rows(self._projected, gates))

        grad_hidden = grad_root_logits.T @ layers.root
        for (span, top), (_, projection) in zip(
            self._by_class(layers.tops), self._by_class(layers.projections)
        ):
            grad_hidden[span] += (
                grad_top_logits[:, span].T @ top + grad_projected[span] @ projection
            )
        grad_hidden *= hidden > 0
        grad_hidden[:, -1] = 0
        grad_inputs = (grad_hidden @ layers.hidden.T).reshape(self._neighbours.size, -1)
        row_order = np.argsort(self._neighbours, axis=None, kind="stable")
        return [
            _sum_by_key_run(
                self._neighbours.take(row_order), grad_inputs.take(row_order, axis=0)
            ),
            _with_row_indices(self._inputs.T @ grad_hidden),
            _with_row_indices(grad_root_logits @ hidden),
            _with_row_indices(
                np.vstack(
                    [grad_top_logits[:, span] @ hidden[span] for span in self._members]
                )
            ),
            _with_row_indices(
                np.vstack(
                    [grad_projected[span].T @ hidden[span] for span in self._members]
                )
            ),
            _sum_by_key_run(np.concatenate(gate_rows), np.vstack(grad_gates)),
            _with_row_indices(grad_branches),
        ]

    def _by_class(self, layer: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        return zip(self._members, layer.reshape(len(self._members), -1, layer.shape[1]))


def _exp_scores(logits: np.ndarray, level: TreeLevel | None = None) -> np.ndarray:
    if level:
        np.copyto(
            logits[:, : len(level.widths)],
            _NO_BRANCH,
            where=_BRANCH_INDICES >= level.widths.astype(np.int8),
        )
    logits -= logits.max(axis=0)
    return np.exp(logits, out=logits)


def _softmax_errors(exp_logits: np.ndarray, branches: np.ndarray) -> np.ndarray:
    exp_logits *= 1 / exp_logits.sum(axis=0)
    exp_logits.ravel()[_flat_branch_indices(branches)] -= 1
    return exp_logits


def _flat_branch_indices(branches: np.ndarray) -> np.ndarray:
    return branches * len(branches) + np.arange(len(branches))


def _tail_rows(matrix: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return matrix[len(matrix) - len(reference) :]


def _with_row_indices(grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(grad)), grad


def _sum_by_key_run(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and the sum of the rows for each run of consecutive equal keys."""
    starts = run_offsets(keys)[:-1]
    # NumPy has overhead per run and per column, so columns are summed in pairs by viewing them as complex numbers.
    return keys[starts].astype(np.intp), np.add.reduceat(
        rows.view(np.complex64), starts
    ).view(np.float32)
