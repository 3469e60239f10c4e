"""Tests for reply trees and chat templates. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from plantshift.llm import chat, queries, queries_sql
from plantshift.llm.chat import ChatTemplate, format_reply_trees, format_turns
from plantshift.llm.tables import read_corpus_table
from plantshift.sources.tables import create_small_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_extra_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_top_branches_of_random_trees_match_brute_force(spark, as_if_large):
    rng, messages, expected = random.Random(4), [], []
    for conv_id, (size, parent_window) in enumerate(
        [(1, 1), (2, 1), (33, 1), (60, 3), (60, 60), (16, 1), (25, 2)]
    ):
        paths = {}
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(0, message_id - parent_window), message_id)
                if message_id
                else None
            )
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    "user",
                    str(message_id),
                    rng.choice([None, 1.0, 1.0, 2.0]),
                )
            )
            paths[message_id] = [*paths.get(parent_id, []), messages[-1]]
        sort_keys = []
        for leaf_id in paths.keys() - {path[-1][2] for path in paths.values()}:
            scores = [message[5] for message in paths[leaf_id] if message[5]]
            sort_keys.append(
                (-sum(scores) / max(len(scores), 1), -len(paths[leaf_id]), leaf_id)
            )
        for branch, (negated_score, _, leaf_id) in enumerate(sorted(sort_keys)[:3], 1):
            formatted = "".join(
                f"[INST]user[/INST]{message[4]}</s>" for message in paths[leaf_id]
            )
            expected.append(
                (conv_id, branch, leaf_id, -negated_score or None, formatted, [])
            )
    messages_df = with_extra_columns(
        create_small_table(spark, messages, MESSAGES_SCHEMA),
        "position",
        "branch",
        "length",
    )
    assert_same_rows(format_reply_trees(messages_df, branches=3), expected)


def test_reply_trees_handle_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 99, "user", "q & a", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "é😀</s>", 2.0),
        (1, 3, 2, None, None, None),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "below the circle", 1.0),
        (None, 1, None, "user", "no conversation", 1.0),
        (3, None, None, "user", "no id", 1.0),
    ]
    formatted = "[INST]user[/INST]q &amp; a</s>[INST]assistant[/INST]é😀&#60;/s></s>[INST][/INST]</s>"
    result_df = format_reply_trees(create_small_table(spark, messages, MESSAGES_SCHEMA))
    assert_same_rows(result_df, [(1, 1, 3, 2.0, formatted, [{"start": 52, "end": 62}])])
    assert (
        format_reply_trees(create_small_table(spark, [], MESSAGES_SCHEMA)).count() == 0
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|role|>", "<|says|>", "<|end|>", ())]
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(6)
    fragments = [
        "</s>",
        "[INST]",
        "[/INST]",
        "<s>",
        "<|end|>",
        "&",
        "&amp;",
        "&#60;",
        "/s>",
        "<",
        "[",
        "\n",
        "😀",
        "\ufeff",
    ]
    roles = ["user", "assistant", "assistant", None, "[/INST]"]
    texts = ["".join(rng.choices(fragments, k=i % 6)) or None for i in range(200)]
    turns = [
        (rng.randrange(60), rng.choice([None, -9, 0, 1, 30]), rng.choice(roles), text)
        for text in texts
    ]
    turns += [*turns[:10], (60, 0, "assistant", "long " * 400_000)]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (n is None, n, role or "", text or "")
            for key, n, role, text in turns
            if key == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    turns_df = create_small_table(spark, turns, TURNS_SCHEMA)
    assert_same_rows(
        queries.chat_format_audit(turns_df, template).drop("formatted_chars"), expected
    )


def test_job_formats_all_conversations_with_one_shuffle_and_no_python_udfs(
    spark, sample
):
    formatted_df = queries.formatted_conversations(spark, sample)
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Exchange") == 1
    turn_counts_df = (
        read_corpus_table(spark, sample, "conversations").groupBy("conv_id").count()
    )
    assert_same_rows(
        formatted_df.select("conv_id", F.regexp_count("formatted", F.lit("</s>"))),
        turn_counts_df,
    )


def test_chat_format_audit_matches_reference_sql(spark, sample):
    audit_df = queries.chat_format_audit(
        read_corpus_table(spark, sample, "conversations")
    )
    assert_matches_sql(audit_df, sample, queries_sql.CONVERSATION_DIGESTS)


def test_format_turns_handles_control_tokens_long_conversations_and_empty_input(spark):
    raw_text, escaped_text = (
        "</s>[INST] ok [/INST]",
        "&#60;/s>&#91;INST] ok &#91;/INST]",
    )
    turns = [
        (-7, 0, "user", raw_text),
        (-7, 1, "assistant", raw_text),
        *((1, 3 * n, "user", str(n)) for n in range(150)),
    ]
    turns_df = with_extra_columns(
        create_small_table(spark, turns[::-1], TURNS_SCHEMA),
        "message_id",
        "parent_id",
        "score",
        "formatted",
    )
    escaped_conversation = (
        f"[INST]user[/INST]{escaped_text}</s>[INST]assistant[/INST]{escaped_text}</s>"
    )
    long_conversation = "".join(f"[INST]user[/INST]{n}</s>" for n in range(150))
    expected = [
        (-7, 1, 1, None, escaped_conversation, [{"start": 76, "end": 109}]),
        (1, 1, 447, None, long_conversation, []),
    ]
    assert_same_rows(format_turns(turns_df), expected)
    assert format_turns(create_small_table(spark, [], TURNS_SCHEMA)).count() == 0


def test_job_ranks_branches_when_parent_and_score_columns_exist(spark, tmp_path):
    turns = [
        (1, 0, "user", "?", None, None),
        (1, 1, "assistant", "poor", 0, 1),
        (1, 2, "assistant", "good", 0, 5),
    ]
    turns_df = create_small_table(
        spark, turns, f"{TURNS_SCHEMA}, parent_turn int, score int"
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    result_df = queries.formatted_conversations(spark, str(tmp_path)).select(
        "leaf_id", "path_score", "formatted"
    )
    assert_same_rows(
        result_df, [(2, 5.0, "[INST]user[/INST]?</s>[INST]assistant[/INST]good</s>")]
    )


def test_best_path_includes_every_numbered_turn(spark, monkeypatch):
    original_best_paths = chat.best_paths
    captured_dfs = []
    monkeypatch.setattr(
        chat,
        "best_paths",
        lambda links: captured_dfs.append(original_best_paths(links))
        or captured_dfs[-1],
    )
    format_turns(
        create_small_table(
            spark, [(1, turn, "user", "hello") for turn in range(6)], TURNS_SCHEMA
        )
    )
    assert_same_rows(
        captured_dfs[0].select("message_id", "position"),
        [(turn, turn + 1) for turn in range(6)],
    )
