"""Corpus jobs: each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.llm import (
    chat,
    clustering,
    decontamination,
    language_id,
    main_text,
    near_duplicates,
    personal_data,
    pseudo_likelihood,
    quality,
    sentence_pieces,
    top_k,
    toxicity,
    whitening,
)
from plantshift.llm.labelers import PII_DETECTORS
from plantshift.llm.tables import read_corpus_table
from plantshift.llm.vectors import quantize
from plantshift.operators.joins import join_dimension


def pseudo_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-perplexity under a masked language model fitted on the whole corpus."""
    return pseudo_likelihood.score_corpus(
        read_corpus_table(spark, data_dir, "documents")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        docs, near_duplicates.MinHashJoin(shingle_words, percent)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and all spans as ``kind:start:end``."""
    pii_df = personal_data.list_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_spans = F.filter("personal_spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    counts = [count_spans(detector.kind) for detector in PII_DETECTORS if detector.base]
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans(F.col("personal_spans")).alias("spans")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.label_pages(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with SentencePiece and check that the ids decode to the original text."""
    model = sentence_pieces.load_model(spark, model_path)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = sentence_pieces.encode(docs, model, verify=True)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of them out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~is_held_out))
    return language_id.identify_languages(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For each embedding whose id is a multiple of ``query_every``, find the top ``k`` others by inner product."""
    vectors = _load_quantized_vectors(spark, data_dir, 256)
    return top_k.top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on every toxicity category and flag those whose ``toxic`` probability exceeds 0.5.

    The categories are the 0/1 columns of ``labels`` that have a positive row, with ``toxic`` last in the classifier
    chain. The ``quality`` label is inverted to ``low_quality``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels", all_columns=True)
    label_cols = {
        name: F.col(f"`{name}`").cast("int")
        for name in toxicity.find_label_columns(labels.drop("text"))
    }
    if "quality" in label_cols:
        label_cols = {"low_quality": 1 - label_cols.pop("quality"), **label_cols}
    sample = toxicity.sample_labelled_documents(
        docs, labels.select("doc_id", *label_cols.values()).toDF("doc_id", *label_cols)
    )
    chain = toxicity.fit_classifier_chain(
        sample, sorted(label_cols, key=lambda name: name == "toxic")
    )
    is_toxic = (
        F.col("toxic_probability") > 0.5 if "toxic" in chain.links else F.lit(False)
    )
    return (
        toxicity.score_toxicity(docs, chain).drop("text").withColumn("toxic", is_toxic)
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
) -> DataFrame:
    """Return each embedding's k-means cluster and squared distance to its centroid, with cluster and total inertia."""
    result = clustering.cluster_vectors(
        _load_quantized_vectors(spark, data_dir, 64),
        clustering.KMeansConfig(clusters, dimensions, rounds),
    )
    cluster_stats = result.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(result.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return join_dimension(result.members, cluster_stats, "cluster").select(
        *result.members.columns, *cluster_stats.columns[1:]
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's quality probability, the rules it fails, and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs, quality.QualityThresholds(min_probability=min_probability)
    )
    count_cols = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    failed_rules = F.array_join("objections", ",").alias("objections")
    return scored_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        failed_rules,
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Return one row per embedding and whitened principal component, with its explained variance ratio."""
    result = whitening.whiten_vectors(
        _load_quantized_vectors(spark, data_dir, 64, offset=1_000_000), components
    )
    return result.rows.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(result.model.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(result.model.explained)
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, branches: int = 1
) -> DataFrame:
    """Format every conversation as one training text, with the spans on which the loss is computed.

    If the table links each turn to a ``parent_turn``, the top ``branches`` by mean ``score`` are selected.
    """
    turns = read_corpus_table(spark, data_dir, "conversations", all_columns=True)
    if "parent_turn" not in turns.columns:
        return chat.format_turns(turns)
    score = F.col("score") if "score" in turns.columns else F.lit(None)
    tree_cols = {
        "message_id": F.col("turn"),
        "parent_id": F.col("parent_turn"),
        "score": score,
    }
    return chat.format_reply_trees(turns.withColumns(tree_cols), branches)


def chat_format_audit(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and loss-span text."""
    formatted_df = chat.format_turns(turns, template)
    parsed_df = formatted_df.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.trained_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _load_quantized_vectors(
    spark: SparkSession, data_dir: str, scale: int, offset: int = 0
) -> DataFrame:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale, offset).alias("vector")
    )
