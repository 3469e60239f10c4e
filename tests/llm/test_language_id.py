"""Tests for language identification. The short sentences are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.llm import language_id, queries
from plantshift.llm.language_id import (
    KernelSettings,
    fit_language_model,
    identify_languages,
    count_hashed_ngrams,
)
from plantshift.llm.tables import read_corpus_table
from plantshift.sources.scratch import stage
from plantshift.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, with_extra_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SENTENCES = [
    (1, "the weather is fine and the birds are singing", "en"),
    (2, "where is the other thing", "en"),
    (3, "das Wetter ist schön und die Vögel singen", "de"),
    (4, "wo ist das andere Ding", "de"),
    (5, "погода хорошая и птицы поют", "ru"),
]


def test_identifies_held_out_documents_regardless_of_label(spark, corpus, tmp_path):
    docs_df = read_corpus_table(spark, corpus, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id", "full")
        .toPandas()
    )
    assert predictions.score.between(0, 1).all() and "xx" not in set(
        predictions.lang_pred
    )
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and (predictions.lang == predictions.lang_pred)[predictions.held_out].mean()
        > 0.98
    )


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    def kernel(text_a: str, text_b: str) -> float:
        a = count_hashed_ngrams(text_a)[0]
        b = count_hashed_ngrams(text_b)[0]
        return len(np.intersect1d(a, b)) / np.sqrt(len(a) * len(b))

    text = "the Wetter is anders"
    ridge = KernelSettings().ridge
    gram_matrix = np.array(
        [[kernel(a, b) for _, b, _ in SENTENCES] for _, a, _ in SENTENCES]
    )
    one_hot_labels = np.array(
        [[lang == label for label in ("de", "en", "ru")] for *_, lang in SENTENCES],
        float,
    )
    scores = np.array([kernel(text, b) for _, b, _ in SENTENCES]) @ np.linalg.solve(
        gram_matrix + ridge * np.eye(5), one_hot_labels
    )
    model = fit_language_model(create_small_table(spark, SENTENCES, LABELLED_SCHEMA))
    row = identify_languages(make_documents_df(spark, [text]), model).first()
    assert row.lang_pred == ("de", "en", "ru")[scores.argmax()]
    assert row.score == pytest.approx(scores.max() / scores.clip(0).sum(), abs=1e-3)


def test_hashed_ngrams_cover_all_lengths_and_are_deduplicated():
    padded = " abab é "
    ngrams = {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }
    assert len(count_hashed_ngrams("ABab, 12 É")[0]) == len(ngrams)


def test_training_and_prediction_handle_edge_case_rows(spark):
    edge_cases = [
        SENTENCES[0],
        (None, "und noch ein Satz", "de"),
        (6, None, "fr"),
        (7, "42", "fr"),
        (8, "unlabelled", None),
    ]
    model = fit_language_model(
        with_extra_columns(
            create_small_table(spark, SENTENCES + edge_cases, LABELLED_SCHEMA),
            "n",
            "place",
        )
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        "птицы",
        "птицы",
        "1 " * 1_500_000 + "schön und die Vögel",
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            with_extra_columns(make_documents_df(spark, texts), "score", "lang_pred"),
            model,
        )
    )
    assert model.languages == ["de", "en", "ru"]
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "ru", "ru", "de"]
    assert [row.score for row in rows[:3]] == [0, 0, 0]


def test_predicts_undetermined_without_labels_and_breaks_ties_alphabetically(spark):
    def fit_and_predict(training_rows, texts):
        model = fit_language_model(
            create_small_table(spark, training_rows, LABELLED_SCHEMA)
        )
        return identify_languages(make_documents_df(spark, texts), model).select(
            "lang_pred", F.round("score", 3)
        )

    assert_same_rows(fit_and_predict([], ["words"]), [("und", 0.0)])
    assert_same_rows(
        fit_and_predict([(1, "same", "b"), (2, "same", "a")], ["same"]), [("a", 0.5)]
    )
    assert_same_rows(fit_and_predict([], []), [])


def test_language_excluded_from_training_has_low_familiarity(spark, corpus):
    docs_df = read_corpus_table(spark, corpus, "documents")
    predictions = identify_languages(
        docs_df, fit_language_model(docs_df.where("lang != 'es' AND doc_id % 2 = 0"))
    ).toPandas()
    held_out = predictions[predictions.doc_id % 2 == 1]
    is_familiar = predictions.familiarity >= 0.25
    assert (
        is_familiar[held_out.index[held_out.lang != "es"]].mean() >= 0.99
        and is_familiar[predictions.lang == "es"].mean() < 0.1
    )


def test_supports_more_languages_than_landmarks(spark):
    rng = random.Random(0)
    vocabularies = {
        f"l{n}": ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(3)]
        for n in range(501)
    }
    model = fit_language_model(
        create_small_table(
            spark,
            [(1, " ".join(words), lang) for lang, words in vocabularies.items()],
            LABELLED_SCHEMA,
        )
    )
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_df(
                spark, [" ".join(words[::-2]) for words in vocabularies.values()]
            ),
            model,
        )
    )
    assert [row.lang_pred for row in rows] == list(vocabularies)


def test_sample_respects_size_limit_with_null_ids_and_duplicates(spark):
    stack_args = "'text ' || id, 'many'", "'the same', 'copies'"
    docs_df = spark.range(5_000).selectExpr(
        "NULL AS doc_id", f"stack(2, {', '.join(stack_args)}) AS (text, lang)"
    )
    assert_same_rows(
        language_id._sample_by_language(docs_df, 200, stage).groupBy("lang").count(),
        [("many", 200), ("copies", 1)],
    )
