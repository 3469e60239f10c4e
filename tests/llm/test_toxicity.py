"""Test toxicity classifier chains. The toxic and non-toxic example texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantshift.llm import queries
from plantshift.llm.selection import bounded_sample
from plantshift.llm.tables import read_corpus_table
from plantshift.llm.toxicity import (
    ChainSettings,
    fit_classifier_chain,
    sample_labelled_documents,
    score_toxicity,
)
from plantshift.sources.tables import create_small_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_random_words,
    with_extra_columns,
)

CATEGORIES = ["insult", "threat", "spam", "toxic"]
LABELLED_SCHEMA = "text string, insult int, threat int, spam int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(None, 0, 0, 0, 0), ("dolt", None, None, None, None)]
    for _ in range(400):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words = (
            generate_random_words(rng, 30, 300)
            + [rng.choice(["dolt", "oaf"])] * is_insult
            + ["thump"] * is_threat
        )
        rows.append(
            (
                " ".join(words),
                int(is_insult),
                int(is_threat),
                0,
                int(is_insult or is_threat),
            )
        )
    return with_extra_columns(
        create_small_table(spark, rows + rows[:50], LABELLED_SCHEMA), "terms", "labels"
    )


def test_held_out_documents_are_classified_with_high_precision_and_recall(
    spark, corpus, tmp_path
):
    larger_corpus = corpus.replace("sf0.01", "sf0.1")
    labels_df = with_extra_columns(
        read_corpus_table(spark, larger_corpus, "labels", all_columns=True), "text"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_corpus}/documents.parquet")
    labels_df.where("doc_id % 4 > 0").withColumn("threat", F.lit(0)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    held_out_df = labels_df.where("doc_id % 4 = 0").select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    result_pdf = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert (
        result_pdf.truth[result_pdf.toxic].mean() > 0.9
        and result_pdf.toxic[result_pdf.truth].mean() > 0.8
    )
    assert list(result_pdf.filter(like="probability")) == [
        "low_quality_probability",
        "toxic_probability",
    ]
    assert result_pdf.low_quality_probability.max() > 0.9


def test_chain_uses_earlier_predictions_and_is_robust_to_padding(spark, labelled):
    chain = fit_classifier_chain(labelled, CATEGORIES)
    assert list(chain.links) == ["insult", "threat", "toxic"] and set(
        chain.held_out.values()
    ) == {(1, 1)}
    assert (
        len(chain.links["toxic"].terms) == 0
        and min(chain.links["toxic"].weights[1:3]) > 3
    )
    padding = " ".join(generate_random_words(random.Random(1), 300_000, 300))
    texts = ["You OAF!", "You OAF!", "a thump", f"{padding} dolt", padding, "", None]
    rows = collect_sorted_by_id(
        score_toxicity(
            with_extra_columns(make_documents_df(spark, texts), "toxic_probability"),
            chain,
        )
    )
    predicted_categories = [
        [category for category in chain.links if row[f"{category}_probability"] > 0.5]
        for row in rows
    ]
    assert predicted_categories == [
        ["insult", "toxic"],
        ["insult", "toxic"],
        ["threat", "toxic"],
        ["insult", "toxic"],
        [],
        [],
        [],
    ]


def reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ np.diag(probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights -= (
            np.linalg.solve(hessian, features.T @ (probs - labels) + ridge * weights)
            / 2
        )
    return weights


def test_chain_matches_reference_trained_on_out_of_fold_probabilities(spark):
    rng = random.Random(2)
    rows = []
    ridge = ChainSettings.ridge
    for _ in range(450):
        is_insult, is_threat = rng.random() < 0.25, rng.random() < 0.25
        words = [
            *generate_random_words(rng, 3, 10**6),
            *["oaf"] * is_insult,
            *generate_random_words(rng, 3, 10**6),
            *["hit"] * is_threat,
        ]
        insult_label, toxic_label = (
            int(true_label != (rng.random() < 0.05))
            for true_label in (is_insult, is_insult or is_threat)
        )
        rows.append((" ".join(words), insult_label, None, None, toxic_label))
    texts = [row[0] for row in rows]
    intercept = np.ones(len(rows))
    folds = np.array([zlib.crc32(text.encode()) % 3 for text in texts])
    has_oaf, has_hit = (
        np.array([word in text.split() for text in texts]) for word in ("oaf", "hit")
    )
    insult_labels, toxic_labels = np.array([(row[1], row[4]) for row in rows]).T

    def fit_predict_insult(train_mask: np.ndarray) -> np.ndarray:
        features = np.column_stack([intercept, has_oaf])
        return 1 / (
            1
            + np.exp(
                -features
                @ reference_logistic_regression(
                    features[train_mask], insult_labels[train_mask], ridge
                )
            )
        )

    out_of_fold_probs = np.choose(
        folds, [fit_predict_insult(folds != fold) for fold in range(3)]
    )
    weights = reference_logistic_regression(
        np.column_stack([intercept, out_of_fold_probs, has_hit]), toxic_labels, ridge
    )
    insult_probs = fit_predict_insult(folds >= 0)
    toxic_probs = 1 / (
        1 + np.exp(-np.column_stack([intercept, insult_probs, has_hit]) @ weights)
    )

    chain = fit_classifier_chain(
        create_small_table(spark, rows, LABELLED_SCHEMA), ["insult", "toxic"]
    )
    assert [classifier.terms for classifier in chain.links.values()] == [
        ["1 oaf "],
        ["1 hit "],
    ]
    np.testing.assert_allclose(
        chain.predict(pa.array(texts)), [insult_probs, toxic_probs], atol=1e-5
    )


def test_chain_learns_bigrams_repeated_terms_and_stems(spark):
    rng, rows = random.Random(3), []
    phrase_labels = {
        "drop dead": 1,
        "dead drop": 0,
        "drop it": 0,
        "dead end": 0,
        "nitwit{}": 1,
        "nag": 0,
        "nag {} nag": 1,
    }
    for i, phrase in enumerate(list(phrase_labels) * 60):
        rows.append(
            (
                " ".join(
                    [
                        *generate_random_words(rng, 5),
                        phrase.format(i),
                        *generate_random_words(rng, 5),
                    ]
                ),
                0,
                0,
                0,
                phrase_labels[phrase],
            )
        )
    chain = fit_classifier_chain(
        create_small_table(spark, rows, LABELLED_SCHEMA), ["toxic"]
    )
    (probs,) = chain.predict(
        pa.array(
            [
                "Just DROP\ndead.",
                "nitwittery",
                "nag, nag",
                "a dead drop",
                "unnitwit nag",
            ]
        )
    )
    assert (probs > 0.5).tolist() == [True, True, True, False, False]


def test_conflicting_labels_for_same_text_are_weighted_equally(spark):
    rng = random.Random(4)
    rows = [(" ".join(generate_random_words(rng, 5)), 0, 0, 0, 0) for _ in range(400)]
    rows += [
        (f"w{i} meh", 0, 0, 0, toxic_label)
        for i in range(40)
        for toxic_label in (0, 1, 1)
    ]
    (probs,) = fit_classifier_chain(
        create_small_table(spark, rows, LABELLED_SCHEMA), ["toxic"]
    ).predict(pa.array(["meh"]))
    assert probs[0] == pytest.approx(0.5, abs=0.02)


def test_empty_labels_add_no_columns_and_empty_input_returns_no_rows(spark, labelled):
    chain = fit_classifier_chain(
        create_small_table(spark, [], LABELLED_SCHEMA), CATEGORIES
    )
    assert score_toxicity(make_documents_df(spark, ["dolt"]), chain).columns == [
        "doc_id",
        "text",
    ]
    assert (
        score_toxicity(
            make_documents_df(spark, []),
            fit_classifier_chain(labelled.limit(9), CATEGORIES),
        ).count()
        == 0
    )


def test_sampling_respects_size_limits_and_skips_unmatched_labels(spark):
    labels_df = create_small_table(
        spark,
        [(None, 1), *((doc_id, 0) for doc_id in range(1000))],
        "doc_id long, toxic int",
    )
    assert (
        sample_labelled_documents(
            make_documents_df(spark, ["text"] * 30),
            with_extra_columns(labels_df, "text"),
            max_rows=20,
        ).count()
        == 20
    )
    texts_df = make_documents_df(
        spark, [f"{i:04}" for i in range(50)] * 2 + ["long" * 99]
    ).select("text")
    assert [
        bounded_sample(texts_df, "text", max_rows, 122).count() for max_rows in (99, 0)
    ] == [30, 0]
