"""Test PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantshift.llm import queries
from plantshift.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    list_personal_data,
    mask_spans,
)
from plantshift.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_extra_columns,
)


def passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_span_model(make_documents_df(spark, []))


def mask_documents(docs_df, model) -> list[str | None]:
    spans_df = find_personal_data(docs_df, model)
    return [
        row[1]
        for row in collect_sorted_by_id(
            spans_df.select(
                "doc_id", mask_spans(F.col("text"), F.col("personal_spans"))
            )
        )
    ]


def test_report_counts_and_hashes_base_spans_without_python_udfs_or_shuffles(
    spark, sample
):
    report_df = queries.personal_data_report(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    for doc, row in zip(
        collect_sorted_by_id(read_corpus_table(spark, sample, "documents")),
        collect_sorted_by_id(report_df),
        strict=True,
    ):
        spans = find_base_spans(doc.text)
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, untaught):
    rng = random.Random(5)
    fragments = [
        *"a@.-+_ 0(\n😀é",
        "a@b.c",
        "1.2.3.4",
        "256",
        "007",
        "4111111111111111",
        "+1 (555) 555-0100",
        "@x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)),
    ]
    spans_df = find_personal_data(
        with_extra_columns(make_documents_df(spark, texts), "personal_spans"), untaught
    )
    for text, row in zip(texts, collect_sorted_by_id(spans_df), strict=True):
        assert [
            span[:3] for span in row.personal_spans if span.base
        ] == find_base_spans(text), text


def test_span_model_masks_additional_pii_without_false_positives(spark):
    cases = {
        "Dear Zofia Wrona, ask 😀 John Smith.": "Dear [PERSON], ask 😀 [PERSON].",
        "call (415) 555-0134 or +1 (415) 555-0134": "call [PHONE] or [PHONE]",
        "ssn: 123-45-6789, iban GB82 WEST 1234 5698 7654 32.": "ssn: [SSN], iban [IBAN].",
        'token = "3f9a1c77b2e04d56a8c1f0e9d3b7a642"': 'token = "[SECRET]"',
        "password = hunter2!x": "password = [SECRET]",
        "use pQ7vLm2/Xk9RtYb4Nw+Zc8HdJs3FgA6e/Ku5TyBn now": "use [SECRET] now",
        "password: required, token = os.environ[NAME], see src/main/java/org/example/OrderServiceTest": None,
        "she lives at 12 Maple Grove Road now": "she lives at [ADDRESS] now",
        "\ufeff4111111111111111@example.org\ufeff": "\ufeff[EMAIL]\ufeff",
        "the Great Plains and John Hopkins University": None,
        "commit 3f9a1c77b2e04d56a8c1f0e9d3b7a642, order 415-555-0134, part 000-12-3456": None,
        "4111111111111112 and 1.2.3.999": None,
    }
    docs_df = make_documents_df(spark, [*cases, *cases, None, ""])
    assert mask_documents(docs_df, fit_span_model(docs_df)) == [
        *[expected or text for text, expected in cases.items()] * 2,
        None,
        "",
    ]


def test_masking_handles_long_texts_many_spans_and_empty_input(spark, untaught):
    non_pii_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + "(" * 100_000,
    ]
    texts = [*non_pii_texts, "é a@b.co" * 20_000, "x@y" + ".z" * 100_000]
    assert mask_documents(make_documents_df(spark, texts), untaught) == [
        *non_pii_texts,
        "é [EMAIL]" * 20_000,
        "[EMAIL]",
    ]
    assert mask_documents(make_documents_df(spark, []), untaught) == []


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.65, 0.95, 0.9, 0.6, 0.8, 0.7])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 6)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 6)) < 0.7
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.015)


def generate_pii_samples(rng: random.Random) -> list[tuple[str | None, str, str]]:
    """Return (PII type, context cue, value) samples for each non-base type, plus hard negatives with type None."""

    def random_digits(template: str) -> str:
        return re.sub("#", lambda _: rng.choice("23456789"), template)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    account, surname = random_digits("#" * 18), random_string("aeiklmnorst", 6).title()
    given_name = rng.choice(["Maria", "John", "Wei", "Sarah", "Ahmed", "Zofia"])
    return [
        (
            "phone",
            "call",
            random_digits(
                rng.choice(["(4##) ###-####", "2##-###-####", "6##.###.####"])
            ),
        ),
        ("ssn", "ssn:", random_digits("1##-##-####")),
        ("iban", "account", f"DE{98 - int(f'{account}131400') % 97:02}{account}"),
        (
            "secret",
            "token",
            rng.choice(["", "ghp_", "sk-"]) + random_string("0123456789abcdef", 32),
        ),
        (
            "secret",
            "key",
            "/".join(
                random_string(string.ascii_letters + string.digits, 13)
                for _ in range(3)
            ),
        ),
        (
            "address",
            "lives at",
            f"{random_digits('##')} {surname} {rng.choice(['Road', 'Street', 'Avenue'])}",
        ),
        ("person", "dear", f"{given_name} {surname}"),
        (None, "commit", random_string("0123456789abcdef", 40)),
        (None, "order", random_digits("4##-###-####")),
        (None, "near", f"{surname} Valley"),
        (None, "in", f"docs/guides/{surname}/getting/started/overview"),
    ]


def precision_and_recall(
    spark, cue_probability: float
) -> dict[str, tuple[float, float]]:
    rng, texts, expected_spans = random.Random(7), [], set()
    for pii_type, cue, value in (
        entry for _ in range(100) for entry in generate_pii_samples(rng)
    ):
        prefix = (
            f"and then {cue} "
            if not pii_type or rng.random() < cue_probability
            else "and then "
        )
        expected_spans |= (
            {(len(texts), pii_type, len(prefix), len(prefix + value))}
            if pii_type
            else set()
        )
        texts.append(f"{prefix}{value} as before")
    rows = list_personal_data(make_documents_df(spark, texts)).collect()
    predicted_spans = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.personal_spans
        if not span.base
    }
    true_positives, predicted_counts, expected_counts = (
        Counter(span[1] for span in spans)
        for spans in (predicted_spans & expected_spans, predicted_spans, expected_spans)
    )
    return {
        pii_type: (
            true_positives[pii_type] / predicted_counts[pii_type],
            true_positives[pii_type] / expected_counts[pii_type],
        )
        for pii_type in expected_counts
    }


# Without a context cue, an unprefixed hex secret looks like a hash and an unlisted given name looks like a place name.
@pytest.mark.parametrize("cue_share, least_recall", [(1, 0.95), (0.5, 0.8)])
def test_non_base_pii_types_are_detected_with_and_without_context_cues(
    spark, cue_share, least_recall
):
    precisions, recalls = zip(*precision_and_recall(spark, cue_share).values())
    assert len(recalls) == 6 and min(precisions) > 0.95 and min(recalls) > least_recall
