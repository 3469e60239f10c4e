"""Tests for contamination detection against a brute-force reference. The benchmark items and documents are synthetic."""

import random
import re

import pytest

from plantshift.llm import queries, queries_sql
from plantshift.llm.decontamination import ContaminationRule, find_contamination
from plantshift.sources.tables import create_small_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_random_words,
    with_extra_columns,
)


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text: str | None, items, ngram_size: int) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def test_contamination_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.contamination_report(spark, sample),
        sample,
        queries_sql.CONTAMINATION_REPORT,
    )


@pytest.mark.parametrize(
    "vocabulary, rule",
    [
        (2, ContaminationRule()),
        (3, ContaminationRule(window=6, chars_per_automaton=250, automata_per_pass=2)),
    ],
)
def test_hits_in_highly_repetitive_texts_match_brute_force(spark, vocabulary, rule):
    rng = random.Random(vocabulary)
    items = [
        (
            item_id,
            " ".join(generate_random_words(rng, rng.randrange(5, 30), vocabulary)),
        )
        for item_id in range(20)
    ]
    items += [
        items[0],
        (3, "Été İß"),
        (None, "x"),
        (50, None),
        (51, "?!"),
        (52, items[1][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ", ".join(
                generate_random_words(rng, rng.randrange(600), vocabulary)
            ).upper()
            for _ in range(40)
        ),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "n_hit", "hit_words", "clean_text"
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            find_contamination(docs_df, make_benchmark_df(spark, items), rule)
        ),
        strict=True,
    ):
        assert (row.n_words, row.hit_words, row.item_ids) == reference_contamination(
            text, items, rule.window
        )
        assert (
            len(tokenize(row.clean_text)) == row.n_words - row.n_hit
            and row["a.b"] == "clutter"
        )


def test_flags_documents_at_five_percent_overlap_and_removes_matched_spans(spark):
    texts = [
        "ünï " * 38 + "Secret, ANSWER!",
        "ünï " * 39 + "(secret answer)",
        "secret",
        "answer",
        None,
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark, [(1, "secret answer")]),
    )
    assert [
        (row.contaminated, row.clean_text) for row in collect_sorted_by_id(result_df)
    ] == [
        (True, "ünï " * 38 + "!"),
        (False, "ünï " * 39 + "()"),
        (False, "secret"),
        (False, "answer"),
        (False, None),
    ]


def test_handles_empty_tables_duplicate_rows_and_match_at_end_of_long_text(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "the end")])
    docs_df = create_small_table(
        spark, [(None, "the " * 800_000 + "end")] * 2, "doc_id long, text string"
    )
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("hit_words"),
        [([799_999, 800_000],)] * 2,
    )
    assert_same_rows(
        find_contamination(docs_df, make_benchmark_df(spark, [])).select(
            "n_hit", "contaminated"
        ),
        [(0, False)] * 2,
    )
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
