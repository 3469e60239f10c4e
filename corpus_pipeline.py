"""From raw documents to token ids: language filter, near-duplicate removal, decontamination, masking and encoding.

Every stage takes the session, the previous stage's output and the data directory. All but the last return the
``documents`` schema, with ``n_chars`` recomputed where the text changes. In every stage, texts are processed without
truncation, extra input columns are dropped, and empty input gives empty output. Only near-duplicate removal compares
rows; the other stages treat duplicate rows identically, keeping or dropping all of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantshift.llm import (
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
    sentence_pieces,
)
from plantshift.llm.tables import TABLE_COLUMNS, read_corpus_table
from plantshift.sources.scratch import stage, successive_tables

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]
MIN_FAMILIARITY = 0.25


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is clearly not in one of the corpus's languages.

    Familiarity is about 0 for an unseen language and 1 for a known one; documents at or above ``min_familiarity`` are
    kept. The model is trained on the documents' own ``lang`` labels, and null labels are filled with the prediction.
    If no document is labelled, no language can be ruled out, so every document containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions_df = language_id.identify_languages(docs, model)
    filtered_df = predictions_df.where(
        (F.col("score") > 0) & (F.col("familiarity") >= min_familiarity)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the smallest ``doc_id``.

    Rows that share an id are collapsed into one. Documents with no words or a null id never match and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, and strip such text from the rest. Null texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )
    return _replace_text(flagged_df.where(~F.col("contaminated")), F.col("clean_text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    annotated_df = personal_data.find_personal_data(
        docs, personal_data.fit_span_model(docs)
    )
    return _replace_text(
        annotated_df, personal_data.mask_spans(F.col("text"), F.col("personal_spans"))
    )


def encode_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Add each row's SentencePiece token ids, a round-trip check and the token count. Null text has no tokens."""
    model = sentence_pieces.load_model(spark, model_path)
    encoded_df = sentence_pieces.encode(
        docs.select(*DOCUMENT_COLUMNS), model, verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Fails fast if the tokenizer or the benchmark table is missing.
    """
    sentence_pieces.load_model(spark, model_path)
    read_corpus_table(spark, sf_dir, "benchmark")
    stage_kwargs = {
        keep_known_languages: {"min_familiarity": min_familiarity},
        encode_pieces: {"model_path": model_path},
    }
    docs = read_corpus_table(spark, sf_dir, "documents")
    with successive_tables(spark) as materialize_intermediate:
        for stage_number, (_, stage_fn) in enumerate(STAGES, 1):
            materialize = (
                stage if stage_number == len(STAGES) else materialize_intermediate
            )
            docs = materialize(
                stage_fn(spark, docs, sf_dir, **stage_kwargs.get(stage_fn, {}))
            )
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumn("new_text", text)
    n_chars = F.when(
        F.col("new_text") != F.col("text"), F.length("new_text")
    ).otherwise(F.col("n_chars"))
    return updated_df.withColumns(
        {"text": F.col("new_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)
