"""Queries that run each operator on a full table and return compact results for comparison.

Every query takes a Spark session and a source that provides the tables it reads.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.best_fit import pack_best_fit, write_sequence_shards
from tallymill.llm.chat import format_turns
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.language import identify_language, train_dictionaries
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.ordered_packing import pack_in_order
from tallymill.llm.personal_data import find_personal_data
from tallymill.llm.secret_scan import (
    SECRET_PATTERNS,
    generate_training_samples,
    find_secrets,
    train_model,
)
from tallymill.llm.shingles import SimilarityConfig
from tallymill.llm.tokens import unpack_pieces
from tallymill.llm.vector_search import build_index, quantise_vectors, search_top_k
from tallymill.operators.sizing import repartition_small_scan
from tallymill.scratch import scratch_folder
from tallymill.sources.tables import Source, open_tables

BASIC_PERSONAL_DATA = ("email", "ip", "card", "phone")


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-document counts and a digest for the four basic PII kinds, plus all spans."""
    return _build_span_report(
        find_personal_data(_load_texts(spark, source)), BASIC_PERSONAL_DATA
    )


def secret_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-document counts and a digest for known secret patterns, plus all spans."""
    docs = _load_texts(spark, source)
    return _build_span_report(
        find_secrets(docs, train_model(generate_training_samples(docs))),
        SECRET_PATTERNS,
    )


def near_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity on four-word shingles."""
    return near_duplicate_groups(
        _load_texts(spark, source), SimilarityConfig(shingle_words=4)
    )


def contamination_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    contamination = find_contamination(
        _load_texts(spark, source), open_tables(spark, source)["benchmark"]
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_report(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    dictionaries = train_dictionaries(
        open_tables(spark, source)["documents"].filter(~held_out)
    )
    predictions = identify_language(_load_texts(spark, source), dictionaries)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each page and its length."""
    pages = repartition_small_scan(
        open_tables(spark, source)["pages"].select("page_id", "url", "html")
    )
    length = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", length)


def formatted_turns(spark: SparkSession, source: Source) -> DataFrame:
    """Format each conversation turn as segments with loss flags, and flag whether it is in order."""
    return format_turns(open_tables(spark, source)["conversations"])


def token_matrix_manifest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the documents as best-fit token matrices and return a manifest of the written pieces."""
    sequences = pack_best_fit(_load_texts(spark, source))
    return _manifest(
        write_sequence_shards(sequences, output or scratch_folder(spark, "matrices"))
    )


def ordered_packing_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Pack the documents in order with end-of-text id 0 and return the location of each piece."""
    return _manifest(
        pack_in_order(open_tables(spark, source)["documents"], 1024, end_id=0)
    )


def nearest_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 20 vectors by inner product for each embedding whose id is a multiple of 20."""
    vectors = quantise_vectors(open_tables(spark, source)["embeddings"])
    return search_top_k(build_index(vectors), vectors.filter("id % 20 = 0"), 20)


def _load_texts(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_small_scan(
        open_tables(spark, source)["documents"].select("doc_id", "text")
    )


def _build_span_report(annotated_docs: DataFrame, kinds: Collection[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return annotated_docs.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _manifest(sequences: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return unpack_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
