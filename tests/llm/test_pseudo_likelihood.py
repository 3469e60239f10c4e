"""Test masked language model scoring. The example sentences are synthetic."""

import random

import numpy as np
import pytest
import xxhash

from plantshift.llm import pseudo_likelihood, queries
from plantshift.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_corpus,
    score_documents,
)
from plantshift.llm.tables import read_corpus_table
from plantshift.llm.window_network import NetworkShape, WindowNetwork
from plantshift.llm.word_tree import WordTree
from plantshift.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_random_words,
    with_extra_columns,
)

TINY_NETWORK = WindowNetwork(
    NetworkShape(embedding_size=2, hidden_size=4),
    WordTree(np.array([1, 300]), np.array([5, 9]), 30),
)
FAST_TRAINING_PLAN = TrainingConfig(
    NetworkShape(batch_size=64), phases=2, bytes_per_shard=16_000
)


def make_cyclic_tokens(start: int) -> list[str]:
    return [f"n{i % 20}" for i in range(start, start + 40)]


def random_weights(network: WindowNetwork, seed: int) -> np.ndarray:
    weights = network.initial_weights(seed)
    return weights + np.random.default_rng(seed).normal(0, 0.5, len(weights)).astype(
        np.float32
    )


def reference_log_probability(
    network: WindowNetwork, weights: np.ndarray, tokens: list[int], position: int
) -> float:
    """Compute the log probability of a single masked token in double precision."""
    layers = network._layers(weights.astype(float))
    embedding_rows = [-1, -1, *network.tree.word_rows(np.array(tokens)), -1, -1]
    context = layers.embeddings[
        embedding_rows[position : position + 2]
        + embedding_rows[position + 3 : position + 5]
    ]
    hidden = np.append(np.maximum(context.ravel() @ layers.hidden, 0)[:-1], 1)
    token_class = int((network.tree.starts <= tokens[position]).sum()) - 1
    num_classes = len(network.tree.sizes)
    top_logits, projected = (
        np.split(layer, num_classes)[token_class] @ hidden
        for layer in (layers.tops, layers.projections)
    )
    decisions = [(layers.root @ hidden, token_class)]
    for level, step in enumerate(network.tree.paths(np.array([tokens[position]]))):
        for row, branch in zip(step.rows, step.branches):
            logits = (
                layers.branches @ (projected * layers.gates[row])
                if level
                else top_logits
            )
            decisions.append((logits[: min(step.widths, default=16)], branch))
    return sum(
        logits[branch] - np.logaddexp.reduce(logits) for logits, branch in decisions
    )


def test_pseudo_perplexity_job_scores_every_word_of_every_document(spark, sample):
    rows = collect_sorted_by_id(queries.pseudo_perplexities(spark, sample))
    docs = collect_sorted_by_id(read_corpus_table(spark, sample, "documents"))
    assert [row.n_words for row in rows] == [
        len(doc.text.encode().split()) for doc in docs
    ]
    assert all(
        row.pseudo_perplexity
        == pytest.approx(np.exp(-row.log_likelihood / row.n_words))
        for row in rows
    )


def test_model_learns_word_order_regardless_of_partitioning(spark):
    train_df = make_documents_df(
        spark, [" ".join(make_cyclic_tokens(start)) for start in range(600)]
    )
    held_out_df = make_documents_df(
        spark,
        [
            " ".join(make_cyclic_tokens(3)[:30]),
            " ".join(random.Random(0).sample(make_cyclic_tokens(3), 30)),
        ],
    )
    model = fit_masked_model(train_df, FAST_TRAINING_PLAN)
    ordered, shuffled = collect_sorted_by_id(score_documents(held_out_df, model))
    assert ordered.pseudo_perplexity < 2 and shuffled.pseudo_perplexity > 20
    np.testing.assert_allclose(
        fit_masked_model(train_df.repartition(3), FAST_TRAINING_PLAN).weights,
        model.weights,
        atol=1e-4,
    )


def test_token_ids_are_unique_and_document_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "COMMON_WORDS", 300)
    rng = random.Random(1)
    texts = [
        generate_random_words(rng, rng.randrange(1, 200), rng.choice([9, 3_000]))
        for _ in range(200)
    ]
    model = fit_masked_model(
        make_documents_df(spark, map(" ".join, texts)),
        TrainingConfig(phases=1, bytes_per_shard=5_000),
    )
    token_by_hash = {
        word_hash % 2**64: token
        for word_hash, token in model.vocabulary.tokens.collect()
    }
    words = sorted({word for text in texts for word in text})
    assert sorted(token_by_hash.values()) == list(range(len(words) + 1))

    eval_texts = [
        *texts[:20],
        [*texts[0], "unheard"],
        *([word] for word in [*words, "unheard"]),
    ]
    scores = [
        row.log_likelihood
        for row in collect_sorted_by_id(
            score_documents(make_documents_df(spark, map(" ".join, eval_texts)), model)
        )
    ]
    for text, score in zip(eval_texts[:21], scores):
        tokens = [
            token_by_hash.get(
                xxhash.xxh3_64_intdigest(word.encode()), model.vocabulary.unknown
            )
            for word in text
        ]
        log_probs = [
            reference_log_probability(model.network, model.weights, tokens, position)
            for position in range(len(text))
        ]
        assert score == pytest.approx(sum(log_probs), rel=1e-5)
    assert np.exp(scores[21:]).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    "sizes, rows",
    [([1], 9), ([1, 2, 16, 17, 256, 257], 9_999), ([3, 40, 4_097, 70_001], 50)],
)
def test_masked_token_probabilities_sum_to_one(sizes, rows):
    network = WindowNetwork(
        TINY_NETWORK.shape, WordTree(np.array(sizes), np.ones(len(sizes)), rows)
    )
    log_probs = network.log_probabilities(
        random_weights(network, 0), np.arange(sum(sizes)), np.ones(sum(sizes), int)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_rare_words_are_predicted_from_context():
    network = WindowNetwork(
        NetworkShape(batch_size=64), WordTree(np.array([3_000]), np.array([1]), 9_999)
    )
    pairs = np.random.default_rng(0).permutation(3_000)
    lengths = np.full(1_500, 2)
    trained_weights = network.train(
        network.initial_weights(0),
        np.tile(pairs, 30),
        np.tile(lengths, 30),
        0.2,
        seed=0,
    )
    assert (
        np.exp(-network.log_probabilities(trained_weights, pairs, lengths).mean()) < 30
    )


def test_context_window_is_bidirectional_and_respects_document_boundaries():
    weights = abs(random_weights(TINY_NETWORK, 0)) % 1
    tokens = np.arange(9)
    lengths = np.array([7, 2])
    perturbed_log_probs = TINY_NETWORK.log_probabilities(
        weights, np.where(tokens == 5, 0, tokens), lengths
    )
    is_affected = ~np.isclose(
        perturbed_log_probs, TINY_NETWORK.log_probabilities(weights, tokens, lengths)
    )
    assert np.flatnonzero(is_affected).tolist() == [3, 4, 5, 6]


def test_training_step_follows_numerical_gradient():
    weights = random_weights(TINY_NETWORK, 1)
    tokens = np.random.default_rng(1).integers(301, size=12)

    def compute_log_likelihood(delta: np.ndarray) -> float:
        return sum(
            reference_log_probability(
                TINY_NETWORK, weights + delta, list(tokens), position
            )
            for position in range(12)
        )

    gradients = TINY_NETWORK._layers(
        np.array(
            [
                (compute_log_likelihood(delta) - compute_log_likelihood(-delta)) / 2e-6
                for delta in 1e-6 * np.eye(len(weights))
            ]
        )
    )
    updates = TINY_NETWORK._layers(
        TINY_NETWORK.train(weights, tokens, np.array([12]), rate=1.0, seed=0) - weights
    )
    for update, gradient in zip(updates, gradients):
        np.testing.assert_allclose(
            update,
            gradient / np.sqrt(1 + (gradient**2).mean(axis=1, keepdims=True)),
            atol=2e-4,
        )


def test_scoring_handles_edge_case_rows_and_empty_corpus(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "a"),
        (5, "A  B"),
        (6, "é " * 200_000),
    ]
    docs_df = with_extra_columns(
        create_small_table(spark, rows, "doc_id long, text string"),
        "n_words",
        "tokens",
        "rare",
    )
    scored_rows = collect_sorted_by_id(score_corpus(docs_df, TrainingConfig(phases=1)))
    assert [tuple(row) for row in scored_rows[:3]] == [
        (doc_id, 0, 0.0, None) for doc_id in (1, 2, 3)
    ]
    assert [row.n_words for row in scored_rows[3:]] == [2, 2, 200_000]
    assert scored_rows[3].log_likelihood == pytest.approx(scored_rows[4].log_likelihood)
    untrained_model = fit_masked_model(make_documents_df(spark, []))
    assert_same_rows(score_documents(make_documents_df(spark, []), untrained_model), [])
    assert np.isfinite(
        score_documents(make_documents_df(spark, ["new"]), untrained_model)
        .first()
        .log_likelihood
    )
