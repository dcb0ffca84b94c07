"""Tests for secret scanning against reference regexes and held-out data. Secrets are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallymill.llm.queries import secret_report
from tallymill.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    mask_secrets,
    train_model,
)
from tallymill.sources.tables import open_tables
from tests.llm.support import make_documents, table
from tests.support import in_order, get_executed_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


@pytest.fixture(scope="module")
def model(spark, samples):
    return train_model(
        generate_training_samples(open_tables(spark, samples / "sf0.01")["documents"])
    )


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_known_format_spans_equal_leftmost_regex_matches_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        *" =:\"'é😀\n.",
        "token=",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "AKIA",
        "0123abcd",
        "X9Y8Z7W",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(600)]
    rows += [
        (None, "f" * 16),
        (-1, None),
        (-2, ""),
        rows[0],
        (-3, ("😀" + "e" * 16) * 20_000),
    ]
    report = secret_report(
        spark, {"documents": make_documents(spark, rows, "spans", "value")}
    )
    expected = in_order(reference_report(*row) for row in rows)
    assert all(sum(row[column] for row in expected) for column in (1, 2, 3))
    assert collect_sorted_rows(report.drop("spans")) == expected


def test_model_distinguishes_held_out_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 150]
    words = "quarterly sales forecast window manager unknown region lookup partial rhythm".split()
    styles = ["_".join, "/".join, "".join, lambda w: "".join(map(str.title, w))]
    identifiers = [style(rng.sample(words, 4)) for style in styles * 60]
    identifiers += [name.upper() for name in identifiers[::4]]
    rows = [(1, f"see {key}.") for key in keys] + [
        (0, f"see {name}.") for name in identifiers
    ]
    scanned_df = find_secrets(make_documents(spark, rows), model)
    detection_rates = dict(
        collect_sorted_rows(
            scanned_df.groupBy("doc_id").agg(F.avg(F.sign(F.size("spans"))))
        )
    )
    assert detection_rates[1] > 0.93 and detection_rates[0] < 0.01


def test_ordinary_prose_has_no_random_tokens(spark, samples, model):
    scanned_df = find_secrets(
        open_tables(spark, samples / "sf0.001")["documents"], model
    )
    assert set(collect_sorted_rows(scanned_df.select(F.explode("spans.kind")))) <= {
        ("assign",),
        ("hex",),
    }


def test_spans_are_sorted_and_scored_without_python_udfs_or_shuffle(spark, model):
    text = "Zk3Qx9LmP2vB8nRt5YwH7cJd token=9f86d081884c7d659a2feaa0c55ad015"
    scanned_df = find_secrets(make_documents(spark, [(1, text)], "spans"), model)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    spans = scanned_df.first().spans
    expected = [("random", 0, 24, 0), ("assign", 25, 63, 31), ("hex", 31, 63, 31)]
    assert [span[:4] for span in spans] == expected
    assert min(span.score for span in spans) > 10


def test_masking_merges_overlapping_spans_and_preserves_key_names_and_clean_text(
    spark, model
):
    key = "9f86d081884c7d65"
    cases = {
        None: None,
        "": "",
        "a token of thanks": "a token of thanks",
        key: "[SECRET]",
        f'é token = "x.{key}.{key}.y" 😀 {key}!': 'é token = "[SECRET]" 😀 [SECRET]!',
        f"😀{key}" * 20_000: "😀[SECRET]" * 20_000,
    }
    masked_df = mask_secrets(make_documents(spark, enumerate(cases), "spans"), model)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(masked_df))
    assert collect_sorted_rows(masked_df) == [
        (n, text, "extra") for n, text in enumerate(cases.values())
    ]


def test_training_accepts_custom_samples_with_edge_case_rows(spark):
    rows = [
        ("abababab", False),
        ("a1a1a1a1", True),
        (None, True),
        ("", False),
        ("é😀", None),
    ] * 5
    trained_model = train_model(table(spark, rows, "value string, is_random boolean"))
    scores = spark.range(1).select(
        *(trained_model.score(F.lit(text)) for text in ("abab", "", "a1a1"))
    )
    ordinary_score, empty_score, random_score = scores.first()
    assert ordinary_score < empty_score == 0 < random_score
