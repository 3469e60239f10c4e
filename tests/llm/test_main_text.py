"""Tests for main-text extraction. The hand-written pages are synthetic."""

import html
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from plantshift.llm import queries
from plantshift.llm.chain_crf import ChainCrf, compute_marginals
from plantshift.llm.html_blocks import parse_page
from plantshift.llm.html_layouts import generate_synthetic_page
from plantshift.llm.main_text import (
    extract_main_text,
    fit_extractor,
    label_pages,
    build_training_chains,
    extract_main_blocks,
)
from plantshift.llm.site_words import PART_NAMES
from plantshift.llm.tables import read_corpus_table
from plantshift.sources.tables import create_small_table
from tests.llm import hard_pages, held_out_pages
from tests.llm.corpus import collect_sorted_by_id, with_extra_columns
from tests.llm.hard_pages import ARTICLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH

MAIN_TEXT = f"High water {FIRST_PARAGRAPH} On the farms {SECOND_PARAGRAPH}"


@pytest.fixture(scope="module")
def extractor(spark, sample):
    return fit_extractor(label_pages(read_corpus_table(spark, sample, "pages")))


def extract_texts(spark, model, html_pages) -> list[str]:
    pages_df = with_extra_columns(
        create_small_table(spark, enumerate(html_pages), "page_id long, html string"),
        "text",
    )
    return [
        row.text for row in collect_sorted_by_id(extract_main_text(pages_df, model))
    ]


def test_job_extracts_article_text_from_corpus_pages(spark, corpus):
    pages = collect_sorted_by_id(read_corpus_table(spark, corpus, "pages"))
    for page, row in zip(
        pages, collect_sorted_by_id(queries.page_texts(spark, corpus)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row == (page.page_id, page.url, text, len(text))


@pytest.mark.parametrize(
    "pages",
    [
        hard_pages.LAYOUTS,
        hard_pages.MISLEADING_NAME_PAGES,
        hard_pages.BOILERPLATE_PAGES,
    ],
)
def test_extracts_main_text_from_layouts_not_in_corpus(spark, extractor, pages):
    assert dict(zip(pages, extract_texts(spark, extractor, pages))) == pages


def block_f1(model: ChainCrf, labelled_pages: list[tuple[str, list[str]]]) -> float:
    pairs = [
        (Counter(extract_main_blocks(page, model)), Counter(expected))
        for page, expected in labelled_pages
    ]
    return sum(
        2 * (predicted & expected).total() for predicted, expected in pairs
    ) / sum((a + b).total() for a, b in pairs)


def test_block_f1_meets_threshold_on_held_out_layouts(extractor):
    pages = [
        held_out_pages.render_page(layout, seed)
        for layout in held_out_pages.LAYOUTS
        for seed in range(5)
    ]
    assert block_f1(extractor, pages) >= 0.95


def test_block_f1_meets_threshold_with_known_and_unseen_part_names(extractor):
    unseen_names = {part: names[::-1] for part, names in PART_NAMES.items()}
    for names, min_f1 in ((PART_NAMES, 0.96), (unseen_names, 0.95)):
        assert (
            block_f1(
                extractor,
                [
                    generate_synthetic_page(held_out_pages.WORDS, seed, names)
                    for seed in range(300)
                ],
            )
            > min_f1
        )


def test_tied_blocks_are_excluded_and_long_page_is_one_training_chain(spark):
    assert extract_texts(spark, ChainCrf({}, [[0.0, 0.0], [0.0, 0.0]]), [ARTICLE]) == [
        ""
    ]
    assert [
        labels for _, labels in build_training_chains("<p>a" * 500, ["a"] * 499)
    ] == [[True] * 499 + [False]]


def test_handles_null_empty_malformed_deeply_nested_long_and_duplicate_pages(
    spark, extractor
):
    empty_pages = [
        None,
        "",
        "<script>alert('<p>no</p>')</script>",
        "<![bogus <!-- open",
    ]
    nested_page = "<div>" * 5_000 + f"<article>{ARTICLE}"
    long_page = "<article>" + f"<p>{SECOND_PARAGRAPH}" * 20_000
    expected = [*[""] * 4, MAIN_TEXT, MAIN_TEXT, " ".join([SECOND_PARAGRAPH] * 20_000)]
    assert (
        extract_texts(
            spark, extractor, [*empty_pages, nested_page, nested_page, long_page]
        )
        == expected
    )


def test_keeps_article_with_repetitive_or_boilerplate_like_text(spark, extractor):
    texts = [
        ("la " * 20, "la " * 900),
        ("Terms", "All rights reserved."),
        ("Comments", "© 2024 | Home | Share this"),
    ]
    pages = [
        f"<nav>{hard_pages.NAV_LINKS}</nav><article><h1>{title}</h1><p>{body}</article>"
        for title, body in texts
    ]
    assert extract_texts(spark, extractor, pages) == [
        " ".join(f"{title} {body}".split()) for title, body in texts
    ]


def test_fit_extractor_handles_empty_input_and_null_html(spark):
    for rows in ([], [(None, None)] * 2):
        pages_df = create_small_table(spark, rows, "page_id long, html string")
        model = fit_extractor(label_pages(pages_df, restyled_pages=20))
        assert [row.text for row in extract_main_text(pages_df, model).collect()] == [
            ""
        ] * len(rows)


def test_parse_page_decodes_html_entities_and_merges_inline_markup():
    page = f"<p>un<b>broken</b>&nbsp;&amp;lt;\n&#233;<br>x<svg><g>y</g></svg>z<li>a<li>b</p></b><p>&#{'9' * 5000};"
    blocks = parse_page(f"{page}&#{'0' * 5000}65;<p>un<x-y>bro</x-y>ken").blocks
    assert [block.text for block in blocks] == [
        "unbroken &lt; é xz",
        "a",
        "b",
        "\ufffdA",
        "unbroken",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        [
            path @ scores + sum(transitions[step] for step in pairwise(path))
            for path in paths
        ]
    )
    model = ChainCrf(
        {str(position): score for position, score in enumerate(scores.tolist())},
        transitions.tolist(),
    )
    assert (
        model.decode([[str(position)] for position in range(6)])
        == paths[weights.argmax()].tolist()
    )
    marginals, transition_counts = compute_marginals(
        np.pad(scores, 1), np.array([1, 6, 1]), transitions
    )
    np.testing.assert_allclose(marginals[1:7], weights @ paths / weights.sum())
    assert transition_counts[1, 1] == pytest.approx(
        weights @ (paths[:, 1:] * paths[:, :-1]).sum(axis=1) / weights.sum()
    )
