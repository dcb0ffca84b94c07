"""Tests for corpus queries (reference SQL, empty tables) and the end-to-end pipeline."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.definitions import load_sql_definition
from tallymill.jobs.job import run_concurrently
from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.llm.chat import parse_and_digest_turns
from tallymill.llm.tokens import load_tokenizer_definition
from tallymill.scratch import materialize
from tallymill.sources.tables import open_tables
from tests.support import assert_dataframes_equal, collect_sorted_rows

TABLES = "documents", "benchmark", "embeddings", "pages", "conversations"
QUERIES_WITH_SQL = [
    queries.near_duplicate_report,
    queries.contamination_report,
    queries.nearest_vectors,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, samples, query):
    folder = samples / "sf0.01"
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    assert_dataframes_equal(
        query(spark, folder),
        connection.sql(load_sql_definition(query)).to_arrow_table(),
    )


def test_cli_writes_token_matrices_and_manifest(spark, samples, tmp_path):
    main(
        [
            "token_matrix_manifest",
            "--input",
            str(samples / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    folders = "token_matrices", "token_matrix_manifest"
    matrices, manifest = (pq.read_table(tmp_path / folder) for folder in folders)
    assert (
        set(collect_sorted_rows(manifest, "sequence_id"))
        == set(collect_sorted_rows(matrices, "sequence_id"))
        != set()
    )


def test_cli_writes_every_turn_as_segments(spark, samples, tmp_path):
    main(
        [
            "formatted_turns",
            "--input",
            str(samples / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    input_table = pq.read_table(samples / "sf0.001" / "conversations.parquet")
    output_table = pq.read_table(tmp_path / "formatted_turns")
    assert output_table.column_names == ["conv_id", "position", "segments", "in_order"]
    assert collect_sorted_rows(output_table, "conv_id") == collect_sorted_rows(
        input_table, "conv_id"
    )


def test_empty_tables_produce_empty_results(spark, samples, tmp_path):
    for file in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(samples / "sf0.001" / file).empty_table(), tmp_path / file
        )
    all_queries = [
        *QUERIES_WITH_SQL,
        queries.personal_data_report,
        queries.secret_report,
        queries.language_report,
        queries.page_texts,
        queries.token_matrix_manifest,
        queries.ordered_packing_manifest,
        lambda spark, source: parse_and_digest_turns(
            queries.formatted_turns(spark, source)
        ),
        corpus_pipeline.run,
    ]
    results = run_concurrently(
        spark,
        lambda query: collect_sorted_rows(query(spark, str(tmp_path))),
        all_queries,
    )
    assert results == [[]] * 11


def test_pipeline_applies_every_stage(spark, samples, tmp_path):
    sample = pq.read_table(samples / "sf0.001" / "documents.parquet")
    english_texts = [
        text
        for text, lang in collect_sorted_rows(sample, "text", "lang")
        if lang == "en"
    ]
    clean_texts = [
        text
        for text in english_texts
        if len(text) > 1500 and not any(map(str.isdigit, text))
    ]
    first, second, third, fourth = clean_texts[::10][:4]
    # The email address and the non-English text are synthetic.
    texts = [
        first,
        first + " The end.",
        second,
        third + " Ask bo@example.org.",
        fourth,
        fourth,
    ]
    texts += [None, "", "совсем другой язык"]
    labels = ["en"] * 8 + [None]
    rows = [{"doc_id": n, "text": texts[n], "lang": labels[n]} for n in [*range(9), 0]]
    pq.write_table(
        pa.Table.from_pylist(rows, sample.schema), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [second]}), tmp_path / "benchmark.parquet"
    )

    docs = open_tables(spark, tmp_path)["documents"].selectExpr(
        "*", "1 score", "2 spans", "3 kept"
    )
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append(
            sorted({doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")})
        )
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
    ]
    packed_ids = b"".join(
        ids for *_, ids in collect_sorted_rows(docs, "sequence_id", "offset", "ids")
    )
    decoded_text = Tokenizer.from_str(load_tokenizer_definition()).decode(
        np.frombuffer(packed_ids, "<u4")
    )
    assert decoded_text == f"{first}!{third} Ask [EMAIL].!{fourth}!"
