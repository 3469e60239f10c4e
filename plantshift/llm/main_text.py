"""Main text extraction for web pages: a conditional random field labels each leaf block as article or boilerplate."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import append_arrow_columns
from plantshift.llm.block_features import (
    LANDMARK_TAGS,
    TEXT_FEATURE_PREFIXES,
    PageOutline,
    extract_inline_features,
)
from plantshift.llm.chain_crf import (
    PACKED_CHAINS_SCHEMA,
    ChainCrf,
    fit_crf,
    pack_chains,
)
from plantshift.llm.html_blocks import Page, parse_page
from plantshift.llm.html_layouts import generate_synthetic_page
from plantshift.llm.selection import bounded_sample
from plantshift.sources.scratch import stage

_LABELLED_PAGES_SCHEMA = (
    "labelled array<struct<html: string, main_blocks: array<string>>>"
)
# Labelled pages are few but slow to generate and parse, so they are repartitioned across this many tasks.
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class ExtractorSettings:
    """Training settings. At most ``max_pages`` whole pages, with up to ``max_chars`` of HTML in total, are hash-sampled.

    A feature must occur in at least ``min_pages`` of them to be learned. Word features are numerous and mostly noise,
    so they are regularised more strongly than the others.
    """

    max_pages: int = 4_000
    max_chars: int = 25_000_000
    min_pages: int = 3
    ridge: float = 0.3
    wording_ridge: float = 4.0
    margin: float = 4.0
    steps: int = 100

    def ridge_of(self, feature: str) -> float:
        return (
            self.wording_ridge
            if feature.startswith(TEXT_FEATURE_PREFIXES)
            else self.ridge
        )


def label_pages(
    pages_df: DataFrame, sample_size: int = 300, restyled_pages: int = 3_000
) -> DataFrame:
    """Generate ``html, main_blocks`` training rows from an unlabelled crawl.

    About ``sample_size`` pages, and never more, are sampled by ``page_id``. Pages with a single unambiguous
    ``<article>`` are labelled from it. The words of all sampled pages are also used to generate about
    ``restyled_pages`` synthetic pages.
    """
    page_count = max(pages_df.count(), 1)
    variants_per_page = math.ceil(restyled_pages / min(page_count, sample_size))

    def label_batch(documents: pa.Array, seeds: pa.Array) -> tuple[list]:
        examples = []
        for html, seed in zip(documents.to_pylist(), seeds.to_pylist()):
            page = parse_page(html)
            words, article_blocks = [
                word for block in page.blocks for word in block.text.split()
            ], _extract_plain_article(page)
            examples.append(
                [(html, article_blocks)] * bool(article_blocks)
                + [
                    generate_synthetic_page(words, seed + n)
                    for n in range(variants_per_page)
                ]
            )
        return (examples,)

    seeded_df = pages_df.select("html", F.xxhash64("page_id").alias("seed"))
    sample_df = (
        seeded_df.where(F.pmod("seed", F.lit(page_count)) < sample_size)
        .orderBy("seed", "html")
        .limit(sample_size)
    )
    labelled_df = append_arrow_columns(
        sample_df.repartition(_TRAINING_TASKS),
        ["html", "seed"],
        label_batch,
        _LABELLED_PAGES_SCHEMA,
    )
    return stage(labelled_df.select(F.inline("labelled")))


def fit_extractor(
    labelled_df: DataFrame, settings: ExtractorSettings = ExtractorSettings()
) -> ChainCrf:
    """Fit the CRF on pages whose ``main_blocks`` column lists their article block texts in order.

    A null list means that the page has no main text, and duplicate rows count once. A model fitted on empty input
    extracts nothing.
    """

    def to_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack_chains(
                chain
                for page in batch.to_pylist()
                for chain in build_training_chains(**page)
            )

    sample_df = bounded_sample(
        labelled_df.select("html", "main_blocks"),
        "html",
        settings.max_pages,
        settings.max_chars,
    )
    packed_chains = (
        sample_df.repartition(_TRAINING_TASKS)
        .mapInArrow(to_chains, PACKED_CHAINS_SCHEMA)
        .toArrow()
    )
    return fit_crf(
        packed_chains,
        settings.ridge_of,
        settings.margin,
        settings.steps,
        settings.min_pages,
    )


def extract_main_text(pages_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, in page order and joined by one space.

    Character references are decoded, and whitespace within a block is collapsed. A page that is null, empty or has
    no article gives an empty string, and blocks with tied label scores are excluded. Malformed HTML is parsed
    leniently, at any length or depth. Duplicate rows get identical results, empty input gives empty output, and an
    existing ``text`` column is replaced.
    """

    def extract_batch(documents: pa.Array) -> tuple[list[str]]:
        return (
            [
                " ".join(extract_main_blocks(html, model))
                for html in documents.to_pylist()
            ],
        )

    return append_arrow_columns(pages_df, ["html"], extract_batch, "text string")


def extract_main_blocks(html: str | None, model: ChainCrf) -> list[str]:
    """Return a page's article block texts, decoding a second time if the first pass changes the anchor."""
    page = parse_page(html)
    if not page.blocks:
        return []
    outline, main_indices, anchor = PageOutline(page), range(len(page.blocks)), None
    for _ in range(2):
        previous_anchor, anchor = anchor, (
            outline.anchor(main_indices) if main_indices else anchor
        )
        if anchor != previous_anchor:
            main_indices = [
                index
                for index, is_main in enumerate(model.decode(outline.features(anchor)))
                if is_main
            ]
    texts = []
    for index in main_indices:
        block = page.blocks[index]
        excluded = {
            element
            for element in block.insets()
            if model.score(extract_inline_features(element)) < 0
        }
        texts.append(block.text_without(excluded) if excluded else block.text)
    return list(filter(None, texts))


def build_training_chains(
    html: str | None, main_blocks: list[str] | None
) -> Iterator[tuple]:
    """Yield a length-one chain for each named inline element in a main block, then the chain of the page's blocks."""
    page = parse_page(html)
    labels = []
    expected_texts = iter(main_blocks or [])
    expected_text = next(expected_texts, None)
    for block in page.blocks:
        # Removing one element preserves either the first or the last word of the text.
        words = (expected_text or "").split(" ")
        may_match = expected_text and (
            block.text.startswith(words[0]) or block.text.endswith(words[-1])
        )
        inline_elements = block.insets()
        candidates = (
            [set(), *({element} for element in inline_elements)] if may_match else []
        )
        excluded = next(
            (
                candidate
                for candidate in candidates
                if block.text_without(candidate) == expected_text
            ),
            None,
        )
        labels.append(excluded is not None)
        if excluded is not None:
            yield from (
                ([extract_inline_features(element)], [element not in excluded])
                for element in inline_elements
            )
            expected_text = next(expected_texts, None)
    if labels:
        outline = PageOutline(page)
        yield outline.features(outline.anchor(range(len(labels)))), labels


def _extract_plain_article(page: Page) -> list[str]:
    """Return the block texts of the page's only ``<article>``, unless a descendant has a class, id or landmark tag."""
    article_nodes = {node for node in page.nodes if node.tag == "article"}
    if len(article_nodes) != 1:
        return []
    for node in page.nodes:
        if node.parent in article_nodes:
            if node.classes or node.id or node.tag in LANDMARK_TAGS:
                return []
            article_nodes.add(node)
    return [block.text for block in page.blocks if block.node in article_nodes]
