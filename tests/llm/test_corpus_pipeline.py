"""Tests for the pipeline on a supplied corpus with synthetic documents injected."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantshift.llm.sentence_pieces import decode, load_model
from plantshift.llm.tables import read_corpus_table
from tests.llm.corpus import with_extra_columns

UNKNOWN_LANGUAGE_TEXTS = [
    "Сегодня утром река вышла из берегов и затопила нижние луга.",
    "今朝、川があふれて、下の牧草地が水につかりました。",
    "Tänä aamuna joki tulvi yli äyräidensä ja peitti alavat niityt, kahluupaikan sekä suurimman osan kujasta.",
    "qzx kkjh wwpq vvzx jjqk xxwp zzkq pqwx",
]


def test_each_stage_filters_or_cleans_its_injected_documents(spark, sample, tmp_path):
    docs, benchmark = (
        pq.read_table(f"{sample}/{name}.parquet") for name in ("documents", "benchmark")
    )
    english_words = [
        word
        for row in docs.to_pylist()
        if row["lang"] == "en"
        for word in row["text"].split()
    ]
    rng = random.Random(0)
    vocabulary = [word for word in english_words if word.isalpha() and word.islower()]

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    original = generate_text(200)
    long_text = generate_text(150_000)
    plain_text = generate_text(50)
    item_text = benchmark["text"][0].as_py()
    texts = [
        None,
        "1234 5678",
        original,
        original,
        f"{original} more",
        f"{generate_text(60)} {item_text}",
        f"{long_text} {item_text}",
    ]
    texts += [f"{plain_text} someone@example.org", *UNKNOWN_LANGUAGE_TEXTS]
    injected_docs = [
        {"doc_id": 10**6 + n, "text": text, "n_chars": len(text or "")}
        for n, text in enumerate(texts)
    ]
    pq.write_table(
        pa.concat_tables([docs, pa.Table.from_pylist(injected_docs, docs.schema)]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    rows = decode(
        corpus_pipeline.run(spark, str(tmp_path)), load_model(spark)
    ).collect()
    retained_docs = {
        row.doc_id - 10**6: (row.text.rstrip(" ."), row.lang)
        for row in rows
        if row.doc_id >= 10**6
    }
    assert retained_docs == {
        2: (original, "en"),
        6: (long_text, "en"),
        7: (f"{plain_text} [EMAIL]", "en"),
    }
    assert len(rows) > 0.8 * len(docs)
    assert all(
        row.decoded_text == row.text and row.n_chars == len(row.text) for row in rows
    )


def test_drops_unknown_languages_regardless_of_label_and_keeps_known_or_mixed(
    spark, corpus
):
    docs_df = read_corpus_table(spark, corpus, "documents")
    injected_docs = [
        (-1, text, lang, None, None)
        for text in UNKNOWN_LANGUAGE_TEXTS
        for lang in (None, "es")
    ]
    longest_per_lang = (
        docs_df.groupBy("lang")
        .agg(F.max_by("text", "n_chars"))
        .orderBy("lang")
        .collect()
    )
    injected_docs.append(
        (
            -2,
            f"{longest_per_lang[0][1][:2_000]} {longest_per_lang[1][1][:2_000]}",
            None,
            None,
            None,
        )
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        docs_df.union(spark.createDataFrame(injected_docs, docs_df.schema)),
        corpus,
    )
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert -1 not in ids and -2 in ids and len(ids) >= 0.99 * docs_df.count()


def test_missing_tokenizer_fails_before_any_stage_runs(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", pytest.fail)])
    with pytest.raises(FileNotFoundError, match="absent.model"):
        corpus_pipeline.run(spark, sample, str(tmp_path / "absent.model"))


def test_stages_handle_empty_input_and_unlabelled_rows_with_extra_columns(
    spark, sample
):
    empty_df = read_corpus_table(spark, sample, "documents").limit(0)
    unlabelled_df = spark.createDataFrame(
        [(1, "some words", None, None, None)] * 2 + [(None,) * 5], empty_df.schema
    )
    for docs_df, expected_count in ((empty_df, 0), (unlabelled_df, 1)):
        for _, run_stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == empty_df.dtypes
            result_df = run_stage(
                spark,
                with_extra_columns(docs_df, "score", "new_text", "contaminated"),
                sample,
            )
            docs_df = spark.createDataFrame(result_df.toArrow())
        assert docs_df.count() == expected_count
