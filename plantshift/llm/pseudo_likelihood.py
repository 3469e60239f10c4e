"""Document scoring by masked pseudo-likelihood: the summed log-probability of each word given its context.

Text is split on whitespace, with A-Z lowercased. Every distinct word in the corpus is a token and a leaf of the
``WindowNetwork``'s hierarchical softmax. The vocabulary is a Spark table, ordered by frequency class and then by
suffix, so that similar words share branches. Counting and training cover every word in the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantshift.llm.batches import (
    build_list_array,
    flatten_lists,
    lengths_to_segment_ids,
)
from plantshift.llm.selection import deduplicate_documents
from plantshift.llm.vectors import pack, unpack
from plantshift.llm.window_network import NetworkShape, WindowNetwork
from plantshift.llm.word_tree import BRANCHING_FACTOR, WordTree
from plantshift.llm.words import NON_SPACE_MASK, split_words, texts_to_bytes
from plantshift.operators.ranking import add_row_numbers
from plantshift.sources.scratch import (
    Materializer,
    interim_tables,
    stage,
    successive_tables,
)

# Maximum number of words whose tokens are broadcast. All other tokens are looked up with a join.
COMMON_WORDS = 400_000
# Number of partial weight sums combined at each node of the tree aggregation.
_FAN_IN = 16
# Sentinel key for out-of-vocabulary words.
_UNKNOWN_KEY = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch reads all documents once, in ``phases`` that successively double in size.

    Within a phase, shards of about ``bytes_per_shard`` of text are trained in parallel from the same weights, and the
    results are averaged. Sharding depends only on the documents, so cluster size does not affect the model.
    """

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    phases: int = 3
    bytes_per_shard: int = 7_000_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """``tokens`` maps each word's hashed ``key`` to its ``token``. Small, high-frequency classes come first."""

    tokens: DataFrame
    tree: WordTree
    unknown: int


@dataclass(frozen=True)
class MaskedLanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray


def score_corpus(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model on ``docs`` and score them as in ``score_documents``, tokenizing only once."""
    with interim_tables(docs.sparkSession) as materialize, successive_tables(
        docs.sparkSession
    ) as materialize_shards:
        return _score_shards(
            *_encode_and_fit(docs, config, materialize, materialize_shards)
        )


def fit_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Build a vocabulary and train on each document's full ``text``. A corpus with no words yields an untrained model."""
    with successive_tables(docs.sparkSession) as materialize_shards:
        return _encode_and_fit(docs, config, stage, materialize_shards)[1]


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id, n_words, log_likelihood, pseudo_perplexity`` per document. Low perplexity means typical text.

    Texts are not truncated, and out-of-vocabulary words are treated as having a count of one. Null or blank texts
    have 0 words, a log-likelihood of 0 and a null perplexity. Rows are deduplicated by id, keeping the maximum text;
    rows with a null id are dropped. Other columns are ignored, and empty input produces empty output.
    """
    with successive_tables(docs.sparkSession) as materialize_shards:
        return _score_shards(
            materialize_shards(
                _encode_shards(
                    materialize_shards(_build_shards(docs, TrainingConfig())),
                    model.vocabulary,
                )
            ),
            model,
        )


def _encode_and_fit(
    docs: DataFrame,
    config: TrainingConfig,
    materialize_vocab: Materializer,
    materialize_shards: Materializer,
) -> tuple[DataFrame, MaskedLanguageModel]:
    shards = materialize_shards(_build_shards(docs, config))
    vocabulary = _vocabulary(shards, config.shape, materialize_vocab)
    encoded = materialize_shards(_encode_shards(shards, vocabulary))
    network = WindowNetwork(config.shape, vocabulary.tree)
    weights = network.initial_weights(config.seed)
    bucket = F.col("shard") % (2**config.phases - 1) + 1
    for step in range(config.epochs * config.phases):
        phase_shards = encoded.where(F.shiftright(bucket, step % config.phases) == 1)
        weights = _train_on_shards(
            phase_shards,
            network,
            weights,
            config.learning_rate / math.sqrt(1 + step),
            seed=step,
        )
    return encoded, MaskedLanguageModel(vocabulary, network, weights)


def _build_shards(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return one row per shard with its document ids, lengths, packed word codes and shard-local vocabulary."""

    def tokenize_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id").combine_chunks()
        words = split_words(shard["text"].chunk(0), NON_SPACE_MASK)
        data, offsets = texts_to_bytes(words.vocabulary)
        column_values = {
            "doc_ids": shard["doc_id"].chunk(0),
            "lengths": words.counts,
            "keys": words.vocabulary_hashes().view(np.int64),
            "endings": data[
                np.maximum(offsets[1:, None] - [4, 3, 2, 1], offsets[:-1, None])
            ]
            .view("<i4")
            .ravel(),
            "counts": np.bincount(words.codes),
        }
        list_columns = {
            name: build_list_array([0, len(values)], values)
            for name, values in column_values.items()
        }
        return pa.table(
            {"shard": shard["shard"][:1], "codes": [pack(words.codes)], **list_columns}
        )

    docs = deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 1
    )
    n_buckets = 2**config.phases - 1
    n_shards = n_buckets * math.ceil(total_bytes / n_buckets / config.bytes_per_shard)
    sharded_docs = docs.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(n_shards)).cast("int"),
    )
    list_schema = "doc_ids array<long>, lengths array<long>, keys array<long>, endings array<int>, counts array<long>"
    return sharded_docs.groupBy("shard").applyInArrow(
        tokenize_shard, f"shard int, codes binary, {list_schema}"
    )


def _vocabulary(
    shards: DataFrame, shape: NetworkShape, materialize_vocab: Materializer
) -> Vocabulary:
    partial_counts = shards.select(
        F.inline(F.arrays_zip("keys", "endings", "counts"))
    ).toDF("key", "ending", "n")
    unknown_row = shards.sparkSession.range(1).select(
        F.lit(_UNKNOWN_KEY), F.lit(0), F.lit(1)
    )
    with interim_tables(shards.sparkSession) as materialize:
        counts = materialize(
            partial_counts.union(unknown_row)
            .groupBy("key", "ending")
            .agg(F.sum("n").alias("n"))
        )
        freq_class = F.floor(
            BRANCHING_FACTOR
            * F.log("n")
            / math.log(counts.agg(F.max("n")).first()[0] + 1)
        )
        class_stats = counts.groupBy(freq_class.alias("grade")).agg(
            F.count("*").alias("size"), F.sum("n").alias("total")
        )
        sizes, freq_classes, totals = zip(
            *sorted(class_stats.select("size", "grade", "total").collect())
        )
        classified = counts.select(
            F.array_position(F.lit(list(freq_classes)), freq_class).alias("class"),
            "ending",
            "key",
        )
        numbered = add_row_numbers(classified, classified.columns, "number")
        tokens = materialize_vocab(
            numbered.select("key", (F.col("number") - 1).alias("token"))
        )
    tree = WordTree(np.array(sizes), np.array(totals), shape.rows)
    return Vocabulary(
        tokens, tree, tokens.where(F.col("key") == _UNKNOWN_KEY).first().token
    )


def _encode_shards(shards: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode shards as packed ``tokens``. Each shard looks up its distinct rare words once, which avoids hot keys."""
    common_tokens = (
        vocabulary.tokens.where(F.col("token") < COMMON_WORDS)
        .toArrow()
        .sort_by("token")
    )
    common_keys = shards.sparkSession.sparkContext.broadcast(
        pd.Index(common_tokens["key"].to_numpy())
    )
    unknown_token = vocabulary.unknown

    def extract_rare_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, keys in _iter_rows(batches):
            rare_keys = keys[common_keys.value.get_indexer(keys) < 0]
            yield pa.record_batch(
                {"shard": np.full(len(rare_keys), shard, np.int32), "key": rare_keys}
            )

    def encode_shard(shard: pa.Table, rare_tokens: pa.Table) -> pa.Table:
        keys = flatten_lists(shard["keys"])[0]
        tokens = common_keys.value.get_indexer(keys)
        tokens[tokens < 0] = unknown_token
        tokens[pd.Index(keys).get_indexer(rare_tokens["key"].to_numpy())] = rare_tokens[
            "token"
        ].to_numpy()
        packed = pack(tokens.take(unpack(shard["codes"][0].as_py())))
        return shard.select(["shard", "doc_ids", "lengths"]).append_column(
            "tokens", pa.array([packed])
        )

    rare_keys = shards.select("shard", "keys").mapInArrow(
        extract_rare_keys, "shard int, key long"
    )
    rare_tokens = rare_keys.join(vocabulary.tokens.hint("merge"), "key")
    by_shard = (
        shards.drop("endings", "counts")
        .groupBy("shard")
        .cogroup(rare_tokens.groupBy("shard"))
    )
    return by_shard.applyInArrow(
        encode_shard,
        "shard int, doc_ids array<long>, lengths array<long>, tokens binary",
    )


def _train_on_shards(
    shards: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
    rate: float,
    seed: int,
) -> np.ndarray:
    """Train a copy of the weights on each shard and average the updates, weighted by shard word count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 1)
        for shard, lengths, tokens in _iter_rows(batches):
            trained_weights = network.train(
                weights, unpack(tokens).astype(np.int64), lengths, rate, seed + shard
            )
            sums += (
                np.append((trained_weights - weights).astype(float), 1) * lengths.sum()
            )
        if sums[-1]:
            yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = sum(map(np.frombuffer, partials["sums"].to_pylist()))
        return pa.table({"sums": [sums.tobytes()], "part": partials["part"][:1]})

    sums = shards.select("shard", "lengths", "tokens").mapInArrow(
        train_partition, "sums binary"
    )
    sums, n_partitions = (
        sums.withColumn("part", F.spark_partition_id()),
        shards.rdd.getNumPartitions(),
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        grouped = sums.withColumn("part", F.col("part") % n_partitions).groupBy("part")
        sums = grouped.applyInArrow(merge_partial_sums, "sums binary, part int")
    total = sum(np.frombuffer(row.sums) for row in sums.collect())
    return (
        (weights + total[:-1] / total[-1]).astype(np.float32)
        if np.ndim(total)
        else weights
    )


def _score_shards(shards: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    network, weights = model.network, model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, tokens in _iter_rows(batches):
            log_probs = network.log_probabilities(
                weights, unpack(tokens).astype(np.int64), lengths
            )
            log_likelihoods = np.bincount(
                lengths_to_segment_ids(lengths), log_probs, len(doc_ids)
            ).astype(float)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_words": lengths,
                    "log_likelihood": log_likelihoods,
                }
            )

    schema = "doc_id long, n_words long, log_likelihood double"
    scored = stage(
        shards.select("doc_ids", "lengths", "tokens").mapInArrow(
            score_partition, schema
        )
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the values of each row, converting list columns to NumPy arrays."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [
                (
                    value.values.to_numpy()
                    if isinstance(value, pa.ListScalar)
                    else value.as_py()
                )
                for value in row
            ]
