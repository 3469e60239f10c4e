"""Test document quality rules. The high- and low-quality example texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.llm import queries, queries_sql
from plantshift.llm.quality import (
    estimate_accuracies,
    fit_rule_model,
    classify_quality,
    score_quality,
)
from plantshift.llm.quality_rules import QUALITY_RULES, add_text_counts
from plantshift.sources.tables import create_small_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_extra_columns,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentences(rng: random.Random, count: int = 10) -> list[str]:
    def random_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8)))

    return [
        " ".join(random_word() for _ in range(rng.randint(6, 14))).capitalize() + "."
        for _ in range(count)
    ]


def test_quality_counts_match_sql(spark, sample):
    counts_df = queries.document_quality(spark, sample).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert_matches_sql(counts_df, sample, queries_sql.QUALITY_COUNTS)


def test_predictions_agree_with_held_out_labels(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    result_pdf = (
        queries.document_quality(spark, corpus).join(labels_df, "doc_id").toPandas()
    )
    assert (
        not result_pdf.kept[result_pdf.base_failed].any()
        and result_pdf.quality_probability.between(0, 1).all()
    )
    passed_pdf = result_pdf[~result_pdf.base_failed]
    assert (
        passed_pdf.kept[passed_pdf.quality == 1].mean() > 0.97
        and (passed_pdf.kept == (passed_pdf.quality == 1)).mean() > 0.95
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        "\xa0",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "x y z\n" * 60_000,
        "A" * 300_000,
        "\n" * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = collect_sorted_by_id(
        add_text_counts(with_extra_columns(make_documents_df(spark, texts), "counts"))
    )
    assert [
        tuple(row.counts[name] for name in BASE_COUNT_COLUMNS) for row in rows
    ] == list(map(plain_counts, texts))


def test_rule_accuracies_are_recovered_from_unlabelled_votes():
    rng = np.random.default_rng(1)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.7, 0.97]
    accuracy_on_bad = [0.6, 0.8, 0.5, 0.4, 0.3]
    is_good = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = estimate_accuracies(
        QUALITY_RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.75, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_rejects_low_quality_documents_but_keeps_those_failing_one_unreliable_rule(
    spark,
):
    rng = random.Random(2)
    styles = {
        "prose": (300, "\n".join),
        "listed": (60, lambda lines: "\n".join(f"- {line}" for line in lines)),
        "shouted": (15, lambda lines: "!! ".join(" ".join(lines).upper().split())),
        "spam": (15, lambda lines: "$$$ ".join(" ".join(lines).split())),
        "menu": (
            15,
            lambda lines: " | ".join(
                word for word in " ".join(lines).split() if len(word) > 4
            ),
        ),
        "numbers": (
            2,
            lambda lines: " ".join(str(rng.randrange(10**5)) for _ in range(90)),
        ),
    }
    doc_styles = [style for style, (count, _) in styles.items() for _ in range(count)]
    rows = collect_sorted_by_id(
        score_quality(
            make_documents_df(
                spark,
                [styles[style][1](generate_sentences(rng)) for style in doc_styles],
            )
        )
    )
    assert not any(row.base_failed for row in rows)
    assert {(style, row.kept) for style, row in zip(doc_styles, rows)} == {
        (style, style in "prose listed") for style in styles
    }
    assert all(
        row.objections == ["list_lines"]
        for style, row in zip(doc_styles, rows)
        if style == "listed"
    )


def test_base_rule_thresholds_are_inclusive(spark):
    words = " ".join(generate_sentences(random.Random(3), 20)).split()
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:15]]
    rows = collect_sorted_by_id(
        score_quality(make_documents_df(spark, map(" ".join, texts)))
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_handles_edge_case_rows_and_empty_input_without_python_udfs_or_shuffles(spark):
    text = " ".join(generate_sentences(random.Random(4)))
    docs_df = create_small_table(
        spark,
        [(1, text), (1, text), (None, text), (2, None), (3, "")],
        "doc_id long, text string",
    )
    counts_df = add_text_counts(
        with_extra_columns(docs_df, "kept", "votes", "objections").coalesce(2)
    )
    classified_df = classify_quality(counts_df, fit_rule_model(counts_df))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert [row.kept for row in collect_sorted_by_id(classified_df)] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert score_quality(docs_df.where(F.lit(False))).count() == 0
