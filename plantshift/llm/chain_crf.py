"""A linear-chain conditional random field with binary labels and named features."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantshift.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from plantshift.llm.logistic import sigmoid
from plantshift.llm.words import distinct_pairs

# Labelled chains packed into one row: the feature vocabulary, the flattened feature ids of all positions, the feature
# count and label of each position, and the length of each chain.
PACKED_CHAINS_SCHEMA = "names array<string>, features array<int>, counts array<int>, labels array<boolean>, lengths array<int>"


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: ``weights`` holds each feature's score for label 1, and ``transitions[a][b]`` scores a -> b."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def score(self, features: Iterable[str]) -> float:
        return sum(map(self.weights.get, features, repeat(0.0)))

    def decode(self, chain: Iterable[Sequence[str]]) -> list[bool]:
        """Return the most probable label sequence using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        backpointers, score_0, score_1 = [], 0.0, 0.0
        for features in chain:
            if backpointers:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            else:
                backpointers.append((False, False))
            score_1 += self.score(features)
        labels, label = [], score_1 > score_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def pack_chains(
    chains: Iterable[tuple[Iterable[Sequence[str]], Sequence[bool]]],
) -> pa.RecordBatch:
    """Pack the features and labels of the chains into a single ``PACKED_CHAINS_SCHEMA`` row."""
    names, counts, labels, lengths = [], [], [], []
    for chain_features, chain_labels in chains:
        for features in chain_features:
            names += features
            counts.append(len(features))
        labels += chain_labels
        lengths.append(len(chain_labels))
    encoded = pa.array(names, pa.string()).dictionary_encode()
    columns = [
        encoded.dictionary,
        encoded.indices,
        *map(pa.array, (counts, labels, lengths), ("int32", "bool", "int32")),
    ]
    row = [pa.ListArray.from_arrays([0, len(column)], column) for column in columns]
    return pa.record_batch(row, ["names", "features", "counts", "labels", "lengths"])


def fit_crf(
    packed: pa.Table,
    l2_penalty: Callable[[str], float],
    margin: float,
    num_steps: int,
    min_chains: int,
) -> ChainCrf:
    """Fit a CRF to ``PACKED_CHAINS_SCHEMA`` rows by maximising the L2-regularised conditional likelihood with Rprop.

    Training adds ``margin`` to the score of every incorrect label (softmax-margin), so the model keeps learning from
    other features when one alone would suffice. Only features that occur in at least ``min_chains`` chains get a
    weight. ``l2_penalty`` maps a feature name to its regularisation strength.
    """
    counts, labels, lengths = (
        flatten_lists(packed[name])[0] for name in ("counts", "labels", "lengths")
    )
    if not len(labels):
        return ChainCrf({}, [[0.0, 0.0], [0.0, 0.0]])
    names, feature_ids, positions = _select_frequent_features(
        packed,
        lengths_to_segment_ids(counts),
        lengths_to_segment_ids(lengths),
        min_chains,
    )
    next_positions = np.delete(np.arange(len(labels)), lengths_to_offsets(lengths)[:-1])
    observed_transitions = np.bincount(
        2 * labels[next_positions - 1] + labels[next_positions], minlength=4
    )

    weights = np.zeros(len(names) + 4)
    penalties = np.array([l2_penalty(name) for name in [*names, *["transition"] * 4]])
    step_sizes = np.full(len(weights), 0.02)
    prev_gradient = np.zeros(len(weights))
    for _ in range(num_steps):
        scores = np.bincount(positions, weights[feature_ids], len(labels)) + np.where(
            labels, -margin, margin
        )
        marginals, expected_transitions = compute_marginals(
            scores, lengths, weights[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            feature_ids, (marginals - labels)[positions], len(names)
        )
        gradient = (
            np.concatenate(
                [feature_gradient, expected_transitions.ravel() - observed_transitions]
            )
            + penalties * weights
        )
        sign_changed = gradient * prev_gradient < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, gradient * prev_gradient > 0], [0.5, 1.2], 1),
            0.1,
        )
        prev_gradient = np.where(sign_changed, 0, gradient)
        weights -= step_sizes * np.sign(prev_gradient)
    return ChainCrf(
        dict(zip(names, weights.tolist())), weights[-4:].reshape(2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated chains; return P(label 1) per position and the expected transition counts.

    With binary labels, each message is a scalar: the log-odds of label 1. Each step is vectorised across all chains.
    """

    def pass_message(log_odds: np.ndarray, trans: np.ndarray) -> np.ndarray:
        return np.logaddexp(trans[0, 1], log_odds + trans[1, 1]) - np.logaddexp(
            trans[0, 0], log_odds + trans[1, 0]
        )

    starts = lengths_to_offsets(lengths)[:-1]
    positions_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    forward, backward = scores.copy(), scores.copy()
    for positions in positions_by_step:
        forward[positions] += pass_message(forward[positions - 1], transitions)
    for positions in reversed(positions_by_step):
        backward[positions - 1] += pass_message(backward[positions], transitions.T)

    positions = np.concatenate([starts[:0], *positions_by_step])
    alpha = forward[positions - 1]
    beta = backward[positions]
    pair_scores = transitions.reshape(4, 1) + [
        np.zeros(len(positions)),
        beta,
        alpha,
        alpha + beta,
    ]
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    return sigmoid(forward + backward - scores), (
        pair_scores / pair_scores.sum(axis=0)
    ).sum(axis=1).reshape(2, 2)


def _select_frequent_features(
    packed: pa.Table, positions: np.ndarray, chain_ids: np.ndarray, min_chains: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the names of features in at least ``min_chains`` chains, and each occurrence's feature id and position."""
    encoded = pc.list_flatten(packed["names"]).combine_chunks().dictionary_encode()
    feature_ids, features_per_row = flatten_lists(packed["features"])
    vocab_offsets = lengths_to_offsets(
        pc.list_value_length(packed["names"]).to_numpy()
    )[:-1]
    feature_ids = encoded.indices.to_numpy()[
        feature_ids + np.repeat(vocab_offsets, features_per_row)
    ]
    is_frequent = (
        np.bincount(distinct_pairs(chain_ids[positions], feature_ids)[1]) >= min_chains
    )
    keep_mask = is_frequent[feature_ids]
    return (
        encoded.dictionary.filter(is_frequent).to_pylist(),
        (np.cumsum(is_frequent) - 1)[feature_ids[keep_mask]],
        positions[keep_mask],
    )
