"""Tests for language identification on held-out documents and edge cases."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm.language import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tallymill.llm.queries import language_report
from tallymill.sources.tables import open_tables
from tests.llm.support import make_documents, table
from tests.support import collect_sorted_rows

ENGLISH = (
    "the weather was rather warm and everyone went down to the river to watch the boats"
)
GERMAN = "das wetter war ziemlich warm und alle gingen hinunter zum fluss um die schiffe zu sehen"
DICTIONARIES = {"en": ENGLISH.encode(), "de": GERMAN.encode()}


@pytest.fixture(scope="module")
def report(spark, samples):
    return language_report(spark, samples / "sf0.01").toArrow()


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(samples, report):
    docs_pdf = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pandas()
    merged_pdf = docs_pdf.merge(report.to_pandas())
    assert list(merged_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in merged_pdf.doc_id
    ]
    assert merged_pdf.score.between(0, 1).all()
    assert (merged_pdf.lang == merged_pdf.lang_pred)[merged_pdf.held_out].mean() > 0.98
    assert merged_pdf.rejected.mean() < 0.01


def test_held_out_labels_do_not_leak(spark, samples, report):
    docs_df = open_tables(spark, samples / "sf0.01")["documents"].repartition(3)
    relabelled_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    assert collect_sorted_rows(
        language_report(spark, {"documents": relabelled_df})
    ) == collect_sorted_rows(report)


def test_handles_edge_case_texts(spark):
    mostly_german = f"{ENGLISH} " * 30 + f"{GERMAN} " * 20_000
    russian = "совсем другой язык"
    texts = [
        None,
        "",
        "12 + 3 ²",
        GERMAN[:40].upper(),
        mostly_german,
        russian,
        ENGLISH,
        ENGLISH,
    ]
    docs_df = make_documents(spark, enumerate(texts), "score", "rejected")
    predictions = collect_sorted_rows(
        identify_language(docs_df, DICTIONARIES), "doc_id", "lang_pred", "rejected"
    )
    assert [row[1] for row in predictions] == ["und"] * 3 + ["de"] * 3 + ["en"] * 2
    assert [row[0] for row in predictions if not row[2]] == [3, 4, 6, 7]
    retained_rows = collect_sorted_rows(drop_unidentified(docs_df, DICTIONARIES))
    assert retained_rows == [(n, texts[n], "extra", "extra") for n in (3, 4, 6, 7)]


@pytest.mark.parametrize("languages, guess", [((), "und"), (("fy", "en"), "en")])
def test_rejects_prediction_on_tie_or_missing_model(spark, languages, guess):
    dictionaries = dict.fromkeys(languages, ENGLISH.encode())
    result_df = identify_language(
        make_documents(spark, [(None, ENGLISH)]), dictionaries
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score", "rejected") == [
        (guess, 0, True)
    ]


def test_training_caps_sample_size_and_skips_duplicate_and_invalid_rows(spark):
    rows = [("en", ENGLISH)] * 500 + [("de", f"{GERMAN} {n}") for n in range(500)]
    rows += [(None, "unlabelled"), ("fr", None), ("es", "123")]
    dictionaries = train_dictionaries(
        table(spark, rows, "lang string, text string"), sample_rows=10
    )
    assert {lang: text.count(b"warm") for lang, text in dictionaries.items()} == {
        "de": 10,
        "en": 1,
    }
