"""Text statistics and the quality rules that vote on them, implemented entirely as column expressions.

The rules follow the published Gopher and C4 filters, but none acts as a hard filter. Each votes GOOD in one range and
BAD in another, and abstains between the two or when the text is too short to evaluate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantshift.llm.spans import let

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 3

# Regex-based counts. Whitespace is ASCII only. Possessive quantifiers keep matching time linear on long words.
PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_letterless_words": r"(?s)[^\s\p{L}](?<!\S.)[^\s\p{L}]*+(?!\S)",
    "n_short_words": r"(?<!\S)\p{L}{1,3}+(?!\p{L})",
    "n_shouted_words": r"\p{Lu}(?<!\p{L}.)\p{Lu}++(?!\p{L})",
    "n_symbol_runs": r"[!?#*$%&|<>=_~^]{2,}+",
    "n_sentence_ends": r"[.!?…。](?:(?<=。)|(?<![.!?].)[\"'”’»)]?(?!\S))",
}
BULLET_PATTERN = r"^\h*+[-*•‣◦]\h"


@dataclass(frozen=True)
class QualityRule:
    """Votes on the ratio ``count / per``: GOOD at or beyond the ``good`` threshold, BAD at or beyond ``bad``.

    Abstains between the thresholds, or when the denominator ``per`` is below ``least``.
    """

    name: str
    count: str
    per: str
    good: float
    bad: float
    least: int = 10

    def vote(self, counts: Column) -> Column:
        scaled_ratio = (
            F.try_divide(counts[self.count], counts[self.per]) - self.good
        ) / (self.bad - self.good)
        vote_expr = F.when(counts[self.per] < self.least, ABSTAIN).when(
            scaled_ratio <= 0, GOOD
        )
        return vote_expr.when(scaled_ratio >= 1, BAD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=0.03, bad=0.1),
    QualityRule(
        "letterless_words", "n_letterless_words", "n_words", good=0.08, bad=0.2
    ),
    QualityRule("shouting", "n_shouted_words", "n_words", good=0.08, bad=0.3),
    QualityRule("symbol_runs", "n_symbol_runs", "n_words", good=0.02, bad=0.1),
    QualityRule(
        "no_function_words", "n_short_words", "n_words", good=0.15, bad=0.07, least=25
    ),
    QualityRule(
        "no_sentences", "n_sentence_ends", "n_words", good=0.025, bad=0.01, least=40
    ),
    QualityRule("long_words", "word_chars", "n_words", good=7.5, bad=10),
    QualityRule("tiny_words", "word_chars", "n_words", good=3.5, bad=2.5),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3, least=4),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", good=0.25, bad=0.5),
    QualityRule("list_lines", "n_list_lines", "n_lines", good=0.3, bad=0.8, least=4),
)


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add or overwrite ``counts``, a struct of longs computed over the full ``text``.

    Words are split on ASCII whitespace and lines on line feeds. In addition to the ``PATTERNS`` counts, the fields are
    ``n_words``, ``word_chars`` (code points in words), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of
    an earlier line), ``n_list_lines`` (lines with a bullet or trailing ellipsis) and ``n_repeat_words`` (words covered
    by a trigram that occurs more than once). All counts are 0 for null text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def is_list_line(line: Column) -> Column:
        return line.endswith("...") | line.endswith("…") | line.rlike(BULLET_PATTERN)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_list_lines": F.size(F.filter(lines, is_list_line)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return docs.withColumn(
        "counts",
        let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, which avoids both a shuffle and quadratic time on long texts. All n-grams
    are first sorted by hash, which is fast. Only those with a duplicate hash are then sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_duplicate_entries(
        entries, lambda entry: F.shiftright(entry, 32)
    )
    repeated_ngrams = _filter_duplicate_entries(
        F.transform(candidates, decode_ngram), lambda entry: entry["phrase"]
    )
    return let(F.sort_array(repeated_ngrams["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
