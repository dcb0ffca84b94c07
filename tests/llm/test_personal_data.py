"""Tests for anchor-based PII detection against reference regexes. All PII is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    mask_personal_data,
)
from tallymill.llm.queries import personal_data_report
from tests.llm.support import make_documents
from tests.support import in_order, get_executed_plan, collect_sorted_rows

SCANNER = PiiScanner()
CARD = "4111111111111111"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    doubled = [(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in reversed_digits[1::2]]
    return (
        16 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + doubled) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+- ()aZ_é😀İ٣\n019",
    "256",
    "x@y.z",
    "1.2.3.4",
    "+49 30",
    CARD,
    "4111 ",
    "::",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_basic_pii_spans_equal_leftmost_regex_matches(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in PATTERNS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "IBAN: DE89 3704 0044 0532 0130 00 is mine",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("their SSN is 219-09-9999.", "ssn", "219-09-9999"),
        ("Account no. 0012-345678, thanks", "account", "0012-345678"),
        ("see ftp://bo:pw@host/file", "login", "bo:pw"),
        ("Telephone: (030) 555-0199.", "local_phone", "(030) 555-0199"),
        ("from 2001:DB8::8a2e:7334: hello", "ipv6", "2001:DB8::8a2e:7334"),
        (
            "to bo.ek [at] example [dot] org.",
            "disguised_email",
            "bo.ek [at] example [dot] org",
        ),
        (f"in 2024 {CARD} paid", "adjoined_card", CARD),
    ],
)
def test_detects_extended_pii_types_from_context(text, kind, value):
    assert [(name, text[start:end]) for name, start, end in SCANNER.spans(text)] == [
        (kind, value)
    ]


def test_near_matches_are_not_flagged():
    text = (
        "IBAN DE00 3704 0044 0532 0130 00, ssn 000-12-3456, account 12, at 12:30:45, a@b, "
        "https://example.org/a@b, 1.2.3.256, add::face, headphone 12345678, 4111111111111112"
    )
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "a", "@", ":", "1.", "+1", "a@", "://", "iban ", "0 "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + ", bo@example.org"
    assert ("email", len(text) - 14, len(text)) in SCANNER.spans(text)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None), (2, ""), (None, "😀 a@b.c"), (4, "x " * 900_000 + "10.0.0.1")]
    docs = make_documents(spark, rows + rows[2:3], "spans", "a.b")
    scanned_df = find_personal_data(docs)
    assert scanned_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        scanned_df
    )

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report = personal_data_report(spark, {"documents": docs})
    assert collect_sorted_rows(report) == in_order(
        build_expected_row(*row) for row in rows + rows[2:3]
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [(1, None), (2, "clean"), (3, f"é bo@10.0.0.1 pays {CARD}!")]
    masked_df = mask_personal_data(make_documents(spark, rows, "spans"))
    expected = [(1, None), (2, "clean"), (3, "é [EMAIL] pays [CARD]!")]
    assert collect_sorted_rows(masked_df) == [(*row, "extra") for row in expected]


def test_masking_handles_invalid_utf8(spark):
    # 0xFF is a synthetic invalid UTF-8 byte.
    docs = spark.sql("SELECT concat(string(X'FF'), ' a@b.c') AS text")
    assert collect_sorted_rows(mask_personal_data(docs)) == [("\ufffd [EMAIL]",)]
