"""Test encoding and decoding against the SentencePiece library. The fuzzed texts are synthetic."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from plantshift.llm import queries
from plantshift.llm.sentence_pieces import decode, encode, load_model
from plantshift.llm.tables import read_corpus_table
from plantshift.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return load_model(spark)


def assert_matches_sentencepiece(spark, model, texts):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "token_ids", "decoded_text"
    ).coalesce(2)
    for text, row in zip(
        texts, collect_sorted_by_id(decode(encode(docs_df, model), model)), strict=True
    ):
        assert row.token_ids == reference.encode(text or ""), text
        assert row.decoded_text == reference.decode(row.token_ids), text


def test_tokenization_job_matches_sentencepiece_and_round_trips(spark, sample, model):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus_table(spark, sample, "documents"))
    ]
    rows = collect_sorted_by_id(queries.token_round_trips(spark, sample))
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_proto=model.serialized
    ).encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_matches_sentencepiece_on_random_pieces_whitespace_and_control_tokens(
    spark, model
):
    rng = random.Random(1)
    pieces = list(model.ids)
    special_fragments = [
        " ",
        "   ",
        " " * 19,
        "\n",
        "\t",
        "▁",
        "</s>",
        "<0x41>",
        "🫠",
        "12",
        "=" * 9,
    ]
    fuzzed_texts = [
        "".join(
            rng.choice(rng.choice([pieces, pieces, special_fragments]))
            for _ in range(30)
        )
        for _ in range(500)
    ]
    assert_matches_sentencepiece(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(" " * n for n in range(40)),
            *fuzzed_texts,
        ],
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    # Use a synthetic vocabulary whose scores are exactly representable in float32.
    rng, proto = random.Random(2), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    random_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    for piece in sorted(random_pieces | set("▁abc")):
        proto.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        "".join(rng.choices("aaabbcc  é?", k=rng.randrange(40))) for _ in range(300)
    ]
    assert_matches_sentencepiece(
        spark, load_model(spark, str(tmp_path / "unigram.model")), texts
    )


def test_decodes_edge_case_ids_and_encodes_empty_input(spark, model):
    hello_id = model.ids[" Hello"]
    invalid_byte_id = model.byte_ids[0xFF]
    token_id_lists = [
        None,
        [],
        [1, hello_id, hello_id, 2],
        [None, -1, 10**6],
        [invalid_byte_id],
        [1],
    ]
    tokens_df = create_small_table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded_text for row in collect_sorted_by_id(decode(tokens_df, model))
    ] == ["", "", "Hello Hello", " ⁇ " * 3, "\ufffd", ""]
    assert encode(make_documents_df(spark, []), model).count() == 0


def test_verify_flags_round_trip_failures(spark, model):
    rows = collect_sorted_by_id(
        encode(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "a literal ▁"]),
            model,
            verify=True,
        )
    )
    assert [row.round_trip for row in rows] == [True] * len(EDGE_CASE_TEXTS) + [False]
