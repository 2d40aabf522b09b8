"""Tests for PII detection. All addresses, numbers and keys here are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.pii.detector import default_detector, replace_spans
from roadledger.llm.pii.examples import generate_synthetic_examples
from roadledger.llm.pii.spans import BASE_KINDS, CANDIDATE_FINDERS, Span
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, write_tables

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_sum = sum(
                2 * digit - 9 * (digit > 4) if index % 2 else digit
                for index, digit in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def detect_spans(text: str) -> list[Span]:
    return default_detector().find(pa.array([text]))[0]


FRAGMENTS = [
    *"a_@.. -+()é😀0",
    "b.c",
    "x@y.z",
    "1.2",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "+1 555",
    "0001",
]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span for span in detect_spans(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "😀 ann@example.org, 10.0.0.255 or 10.0.0.256",
            "😀 <EMAIL>, <IP> or 10.0.0.256",
        ),
        (
            "use 4111-1111-1111-1111 or call +1 (202) 555-0143.",
            "use <CARD> or call <PHONE>.",
        ),
        ("root@10.1.2.3 logged in", "<EMAIL> logged in"),
        ("Reach jane.roe [at] example [dot] org today", "Reach <SPELLED_EMAIL> today"),
        ("Our office: (202) 555-0143, weekdays", "Our office: <LOCAL_PHONE>, weekdays"),
        ("Her phone is 2025550143 now", "Her phone is <LOCAL_PHONE> now"),
        ("Amex 3782 822463 10005 expired", "Amex <OTHER_CARD> expired"),
        ("SSN 078-05-1120 is void", "SSN <NATIONAL_ID> is void"),
        ("Pay DE89 3704 0044 0532 0130 00 soon", "Pay <IBAN> soon"),
        ("seen from 2001:db8::8a2e:370:7334 twice", "seen from <IPV6> twice"),
        (
            'set api_key = "0f3a9c1be27d48a6b5c4d3e2f1a09b87" first',
            'set api_key = "<SECRET>" first',
        ),
    ],
)
def test_redacts_pii(text, redacted):
    assert replace_spans(text, detect_spans(text)) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Her order is 2025550143 now",
        "It ran from 1914-1918, and again on 2021-03-15 at 12:30:45.",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8, version 2.0.",
        "The number 4111111111111112 has a wrong check digit.",
        "Look at example.com for ISBN 9780306406157.",
        "Population 83.240.525, pi 3.1415926, DONAUDAMPFSCHIFFFAHRT",
    ],
)
def test_rejects_false_positive_candidates(text):
    assert any(span for finder in CANDIDATE_FINDERS for span in finder.find(text))
    assert detect_spans(text) == []


def test_held_out_precision_and_recall():
    texts, ground_truth = zip(*generate_synthetic_examples(2000, seed=1))
    predictions = default_detector().find(pa.array(texts))
    is_true_positive = [
        span in true_spans
        for spans, true_spans in zip(predictions, ground_truth)
        for span in spans
        if span.kind not in BASE_KINDS
    ]
    is_detected = [
        any(
            span.start <= true_span.start and true_span.end <= span.end
            for span in spans
        )
        for spans, true_spans in zip(predictions, ground_truth)
        for true_span in true_spans
    ]
    assert (
        sum(is_true_positive) / len(is_true_positive) > 0.98
        and sum(is_detected) / len(is_detected) > 0.95
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "+1", "a@", "a at ", "a.", "A1", ":", "key="]
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    assert (
        detect_spans(f"{unit * (100_000 // len(unit))} ; x@y.z 1.2.3.4")[0].kind
        == "email"
    )
    assert time.process_time() - start_time < 10


def test_query_matches_reference_on_sample_corpus(spark, folders, given_texts):
    actual = index_by_id(queries.personal_data_spans(spark, folders["given"]))
    for doc_id, text in given_texts.items():
        base_spans, row = find_reference_spans(text), actual[doc_id]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert all(
            row[f"n_{kind}"] == sum(span.kind == kind for span in base_spans)
            for kind in BASE_KINDS
        )
        assert not row.spans or re.search("[0-9@]|AKIA", text)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "é a@b.c"), (None, "é a@b.c")]
    actual = queries.personal_data_spans(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    assert [row.spans for row in actual] == [""] * len(EDGE_CASE_TEXTS) + [
        "email:2:7"
    ] * 2
    assert (
        queries.personal_data_spans(
            spark, write_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
