"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from seasongap.llm.pii import (
    find_personal_data,
    find_threshold_for_precision,
    redact_personal_data,
    train_detector,
)
from seasongap.llm.pii_examples import generate_examples
from seasongap.llm.queries import personal_data_spans
from tests.llm.corpus import make_df, get_executed_plan
from tests.support import bag


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn_check(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, tmp_path, sample_rows):
    rng = random.Random(6)
    fragments = [
        *"@.- +()_é😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "0" * 30,
        "1.2.3",
        "+49 30",
    ]
    fragments += ["4111 1111 1111 1111", "123456"]
    fuzzed_rows = [
        (-n, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for n in range(2, 1500)
    ]
    texts_by_id = dict([*sample_rows, *fuzzed_rows, (-1, None)])
    make_df(spark, list(texts_by_id.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = personal_data_spans(spark, str(tmp_path))

    actual = result_df.collect()
    assert len(actual) == len(texts_by_id) and not re.search(
        "Python|Arrow|RDD|Exchange", get_executed_plan(result_df)
    )
    for row in actual:
        spans = reference_spans(texts_by_id[row.doc_id])
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert row.spans.split(",")[: len(spans)] == spans


def test_redacts_ambiguous_candidates_based_on_context(spark, detector):
    hex_digits = "0123456789abcdef" * 2
    expected_redactions = {
        "Please call 2025550143 soon": "Please call [LOOSE_PHONE] soon",
        "It is (202) 555-0143.": "It is [LOOSE_PHONE].",
        f'and token = "{hex_digits}" too': 'and token = "[SECRET]" too',
        "her SSN is 900-12-3456": "her SSN is [NATIONAL_ID]",
        "ask jo [at] example [dot] org now": "ask [SPELLED_EMAIL] now",
        "😀 zoë.k@example.org 😀 10.0.0.1": "😀 [LOOSE_EMAIL] 😀 [IP]",
        "use MADEUP7KEY4TESTS2XQZ here": "use [SECRET] here",
        "password: hunter22 ok": "password: [PASSWORD] ok",
        "+1 (202) 555-0143 or 4111 1111 1111 1111": "[PHONE] or [CARD]",
        "+1 202 555 0143@example.org!": "[PHONE][EMAIL]!",
    }
    non_pii_texts = [
        "Your order 2025550143 is late",
        f"see commit {hex_digits} for it",
        "on 2021-03-14 at 12:30:45, about 1 250 000 people",
        "Note: nothing here, Version 2.0",
        "they tell of 2025550143 stars",
        "mail me about 1234567812345678",
    ]

    redacted_df = redact_personal_data(
        make_df(spark, [*expected_redactions, *non_pii_texts]), detector
    )

    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples = (
        generate_examples(spark, 8000).subtract(generate_examples(spark)).collect()
    )

    rows = find_personal_data(
        make_df(spark, [row.text for row in examples]), detector
    ).collect()

    predicted = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.certain
    }
    expected = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(predicted & expected) >= 0.97 * len(predicted) and len(
        predicted & expected
    ) >= 0.93 * len(expected)


def test_selects_lowest_threshold_meeting_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 0, 1, 0, 1])

    assert find_threshold_for_precision(probabilities, labels, 0.5) == 0.5
    assert 0.6 < find_threshold_for_precision(probabilities, labels, 0.6) < 0.61
    assert 0.8 < find_threshold_for_precision(probabilities, labels, 0.9) < 0.81


def test_handles_long_runs_and_many_spans_without_truncation(spark, detector):
    long_runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "1." * 3 + "9" * 999,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é 10.0.0.1, " * 10_000]

    redacted_df = redact_personal_data(make_df(spark, texts), detector)

    assert [row.text for row in sorted(redacted_df.collect())] == [
        *long_runs,
        "[EMAIL]",
        "é [IP], " * 10_000,
    ]


def test_edge_case_and_empty_tables(detector, odd_docs, no_docs):
    redacted_df = redact_personal_data(odd_docs, detector)

    assert redacted_df.columns == odd_docs.columns
    assert bag(redacted_df.collect()) == bag(odd_docs.collect())
    assert find_personal_data(no_docs, detector).collect() == []
