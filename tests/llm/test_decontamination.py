"""Tests for benchmark decontamination against a brute-force n-gram reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import decontamination
from tallymill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallymill.llm.words import NON_ALPHANUMERIC, TokenizedBatch
from tests.llm.support import make_documents, random_words, table
from tests.support import in_order, get_executed_plan, collect_sorted_rows

QUOTE = " ".join(random_words(1, 13))


def make_benchmark(spark, *items):
    return table(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(doc_id, text, items, ngram_size):
    doc_tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        }
        for start in (
            i
            for i in range(len(doc_tokens))
            if tuple(doc_tokens[i : i + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        doc_tokens
    )
    return (
        doc_id,
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("broadcast_bytes", [400, 10**6], ids=["in_parts", "at_once"])
def test_contamination_matches_sliding_window_reference(spark, broadcast_bytes):
    rng = random.Random(2)

    def random_text(word_count):
        words = rng.choices(["a", "A", "b", "c", "é", "É", "7", "😀"], k=word_count)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, random_text(rng.choice([2, 3, 4, 5, 9]))) for n in range(25)]
    items += [
        (None, random_text(3)),
        (30, None),
        (31, "?!"),
        items[0],
        (2, random_text(4)),
        (100, items[1][1]),
    ]
    rows = [(n, random_text(rng.randrange(90))) for n in range(200)]
    rows += [
        (None, items[3][1]),
        (-1, None),
        (-2, ""),
        rows[7],
        (-3, "x " * 30_000 + items[4][1]),
    ]
    docs_df = make_documents(spark, rows, "n_hit", "spans", "item_id")
    result_df = find_contamination(
        docs_df, make_benchmark(spark, *items), 4, broadcast_bytes=broadcast_bytes
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result_df, *columns) == in_order(
        reference_contamination(*row, items, 4) for row in rows
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    retained_rows = [(1, QUOTE + " x" * 248), (2, None), (3, QUOTE.partition(" ")[2])]
    docs_df = make_documents(
        spark,
        [*retained_rows, (4, QUOTE.title().replace("É", "é") + " x" * 247)],
        "n_hit",
    )
    result_df = drop_contaminated(
        docs_df, make_benchmark(spark, (1, QUOTE + " and more"))
    )
    assert collect_sorted_rows(result_df) == [(*row, "extra") for row in retained_rows]


def test_removes_spans_by_code_point_offset(spark):
    docs_df = make_documents(
        spark, [(1, f"😀 é <{QUOTE}> ü ({QUOTE})"), (2, None), (3, "clean")]
    )
    result_df = remove_contaminated_spans(docs_df, make_benchmark(spark, (1, QUOTE)))
    assert collect_sorted_rows(result_df) == [
        (1, "😀 é <> ü ()"),
        (2, None),
        (3, "clean"),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, [(1, QUOTE)]), make_benchmark(spark)
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (13, 0, False)
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_window_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    items = pa.array(["one two", "three four"])
    tables = decontamination._build_window_tables(
        TokenizedBatch(items, NON_ALPHANUMERIC), 2
    )
    index = decontamination._WindowIndex(tables, items, ["a", "b"])
    findings = index.findings(
        TokenizedBatch(pa.array(["two one", "so three four"]), NON_ALPHANUMERIC)
    )
    assert list(findings) == [(2, [], []), (3, ["b"], [(1, 3, 3, 13)])]
