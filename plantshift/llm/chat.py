"""Format reply trees as training conversations using only built-in Spark functions.

Paths are enumerated and ranked using ids and scores. Message text is joined in afterwards and is never written to
intermediate tables.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantshift.llm.spans import cut, let, prefix_scan
from plantshift.sources.scratch import Materializer, interim_tables, stage

MESSAGE_KEY = ["conv_id", "message_id"]
PATH_COLUMNS = ["branch", "path_score"]
LAST_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    Within roles and texts, ``&`` and the first character of each delimiter or ``reserved`` string are escaped as
    character references, so message content cannot be mistaken for a control token.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    trained_role: str = "assistant"

    def __post_init__(self):
        forbidden_chars = "&#;amp0123456789" + "".join(
            token[1:] for token in self._controls
        )
        if not all(self._controls) or any(
            token[0] in forbidden_chars for token in self._controls
        ):
            raise ValueError(
                "Control strings must start with a character, such as < or [, that is not inside any."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((token, f"&#{ord(token[0])};{token[1:]}") for token in self._controls),
        ]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._escapes:
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._escapes):
            text = F.replace(text, F.lit(escaped), F.lit(raw))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role, text`` structs, one per turn."""

        def parse_turn(parts: Column) -> Column:
            role = F.substring_index(parts[0], self.role_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            turns, lambda turn: let(F.split(turn, re.escape(self.role_end)), parse_turn)
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return F.transform(cut(formatted, loss_spans), lambda text: self.unescape(text))


def format_reply_trees(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``; other columns are ignored. Paths are ranked
    by the mean of their non-null scores, with unscored paths last. Ties are broken by longer path, then by smaller
    leaf id. The result has ``conv_id, branch`` (1-based), ``leaf_id, path_score, formatted`` and ``loss_spans``, the
    ``start, end`` offsets in ``formatted`` of each text from the trained role.

    A null role or text is treated as empty, and texts and paths are never truncated. A message whose parent is null
    or missing is a root. Rows are deduplicated on both ids, keeping the highest score. Rows missing either id are
    dropped, as are messages in a reply cycle and their descendants. Empty input produces an empty result.
    """
    messages = messages.dropna(subset=MESSAGE_KEY).withColumn(
        "score", F.col("score").cast("double")
    )

    def deduplicate_messages(*columns: str) -> DataFrame:
        best_row = F.max(F.struct("score", "parent_id", *columns)).alias("best")
        return (
            messages.groupBy(*MESSAGE_KEY).agg(best_row).select(*MESSAGE_KEY, "best.*")
        )

    paths = best_paths(deduplicate_messages(), branches)
    texts = deduplicate_messages("role", "text").join(paths, MESSAGE_KEY, "semi")
    return _format_paths(paths, texts.withColumn("turn", F.col("message_id")), template)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as linear reply trees, where each turn replies to the previous one.

    The output matches ``format_reply_trees``, with the last turn as ``leaf_id``. Every row with a ``conv_id`` is kept,
    including duplicates. Null turns sort last, as ``LAST_TURN``; ties are broken by role, then by text.
    Other columns are ignored, and empty input produces an empty result.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(LAST_TURN)).alias("turn")
    texts = turns.select("conv_id", turn, "role", "text").dropna(subset="conv_id")
    texts = texts.withColumn("message_id", F.col("turn"))
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    links = texts.select(*MESSAGE_KEY).distinct().withColumn("parent_id", previous_id)
    return _format_paths(
        best_paths(links.withColumn("score", F.lit(None).cast("double"))),
        texts,
        template,
    )


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each top-ranked path, with ``PATH_COLUMNS`` and its ``position`` from the root.

    ``links`` has one row of ``conv_id, message_id, parent_id, score`` per message.
    """
    with interim_tables(links.sparkSession) as materialize:
        links = materialize(links)
        root_paths, jump_tables = _compute_root_paths(links, materialize)
        parents = links.select(
            "conv_id", F.col("parent_id").alias("message_id")
        ).distinct()
        leaves = root_paths.join(parents, MESSAGE_KEY, "anti").withColumn(
            "path_score", F.try_divide("total", "scored")
        )
        rank_window = Window.partitionBy("conv_id").orderBy(
            F.desc_nulls_last("path_score"), F.desc("length"), "message_id"
        )
        top_leaves = leaves.withColumn(
            "branch", F.row_number().over(rank_window)
        ).where(F.col("branch") <= branches + 1)
        top_leaves = top_leaves.withColumn(
            "forks", F.count("*").over(Window.partitionBy("conv_id")) > 1
        )
        selected_leaves = materialize(top_leaves.where(F.col("branch") <= branches))

        # A conversation with a single leaf has all its messages on that leaf's path.
        linear_paths = selected_leaves.where(~F.col("forks")).select(
            "conv_id", *PATH_COLUMNS
        )
        linear_messages = root_paths.join(linear_paths, "conv_id").select(
            *linear_paths.columns, "message_id", "length"
        )
        return stage(
            _expand_paths(
                selected_leaves.where("forks"), jump_tables, materialize
            ).union(linear_messages)
        )


def _format_paths(
    paths: DataFrame, texts: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render each path with the chat template and compute its loss spans.

    ``texts`` contains only messages on these paths, so a task receives no more text than it outputs. A single shuffle
    by conversation serves both to match texts to their path positions and to aggregate the paths.
    """
    positions = paths.select(
        *MESSAGE_KEY, F.struct(*PATH_COLUMNS, "position").alias("place")
    )
    contents = texts.fillna("", ["role", "text"]).select(
        *MESSAGE_KEY, F.struct("turn", "role", "text").alias("said")
    )
    by_message = (
        positions.unionByName(contents, allowMissingColumns=True)
        .repartition("conv_id")
        .groupBy(*MESSAGE_KEY)
    )
    matched = by_message.agg(
        F.collect_list("place").alias("places"), F.collect_list("said").alias("said")
    )
    path_messages = matched.select("conv_id", "said", F.inline("places")).select(
        "*", F.inline("said")
    )

    def build_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(template.role_start),
            template.escape(message["role"]),
            F.lit(template.role_end),
        )
        is_trained = message["role"] == template.trained_role
        return F.struct(
            header.alias("header"),
            template.escape(message["text"]).alias("body"),
            is_trained.alias("trained"),
        )

    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "turn", "role", "text"))
    )
    leaf_id = F.max_by("turn", F.struct("position", "turn")).alias("leaf_id")
    conversations = path_messages.groupBy("conv_id", *PATH_COLUMNS).agg(
        leaf_id, F.transform(sorted_messages, build_turn).alias("turns")
    )
    rendered_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.turn_end)),
    )

    def compute_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return F.when(
            turn["trained"],
            F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
        )

    turn_ends = prefix_scan(
        F.transform(rendered_turns, lambda turn: F.length(turn)), operator.add
    )
    loss_spans = F.array_compact(F.zip_with("turns", turn_ends, compute_loss_span))
    output_columns = F.array_join(rendered_turns, "").alias(
        "formatted"
    ), loss_spans.alias("loss_spans")
    return conversations.select(
        "conv_id", "branch", "leaf_id", "path_score", *output_columns
    )


def _expand_paths(
    leaves: DataFrame, jump_tables: list[DataFrame], materialize: Materializer
) -> DataFrame:
    """Expand each selected leaf into one row per message on its path."""
    path_columns = ["conv_id", *PATH_COLUMNS]
    path_messages = leaves.select(
        *path_columns, "message_id", F.col("length").alias("position")
    )
    max_length = path_messages.agg(F.max("position")).first()[0] or 1
    # Apply the longest jumps first: each join adds the messages halfway between those already on the path.
    for level, jump_table in reversed(
        list(enumerate(jump_tables[: (max_length - 1).bit_length()]))
    ):
        current = F.struct("message_id", "position")
        ancestor = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        joined = path_messages.join(
            jump_table.select(*MESSAGE_KEY, "ancestor"), MESSAGE_KEY, "left"
        )
        path_messages = materialize(
            joined.select(*path_columns, F.inline(F.array(current, ancestor))).where(
                F.col("position") > 0
            )
        )
    return path_messages


def _compute_root_paths(
    links: DataFrame, materialize: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the length and total score of each message's path to its root, along with the jump tables.

    Uses pointer jumping. Each row is a path segment of ``length`` messages up to, but excluding, its ``ancestor``.
    Each self-join appends the ancestor's segment and doubles the length, so jump table ``k`` holds the ancestors
    ``2**k`` levels up. No text is shuffled, and a conversation drops out once all its messages have reached a root.
    """
    segments = links.select(
        *MESSAGE_KEY,
        F.col("parent_id").alias("ancestor"),
        F.lit(1).cast("long").alias("length"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    sum_columns = ["length", "total", "scored"]
    root_paths = []
    jump_tables = []
    previous_count = None
    segments = segments.withColumn("is_new", F.lit(True))
    while True:
        root_paths.append(
            segments.where(F.col("ancestor").isNull() & F.col("is_new")).select(
                *MESSAGE_KEY, *sum_columns
            )
        )
        unresolved = segments.where(F.col("ancestor").isNotNull())
        unresolved_count = unresolved.count()
        # Each iteration resolves at least one message per unfinished tree, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return materialize(reduce(DataFrame.union, root_paths)), jump_tables
        jump_tables.append(unresolved)
        ancestors = segments.select(
            *MESSAGE_KEY, F.struct("ancestor", *sum_columns)
        ).toDF("conv_id", "ancestor", "above")
        updated_sums = [
            (F.col(name) + F.coalesce(f"above.{name}", F.lit(0))).alias(name)
            for name in sum_columns
        ]
        joined = unresolved.join(
            ancestors.hint("merge"), ["conv_id", "ancestor"], "left"
        )
        doubled = joined.select(*MESSAGE_KEY, "above.ancestor", *updated_sums, "is_new")
        active_conv_ids = unresolved.select("conv_id").distinct().hint("merge")
        resolved = segments.where(F.col("ancestor").isNull()).join(
            active_conv_ids, "conv_id", "semi"
        )
        segments = materialize(
            doubled.union(resolved.withColumn("is_new", F.lit(False)))
        )
        previous_count = unresolved_count
