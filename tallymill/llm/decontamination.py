"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-gram hashes are broadcast. Each task looks up every n-gram in its documents
and verifies hash matches against the actual words, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm.batches import annotate, sanitize_text, temp_column_name
from tallymill.llm.words import NON_ALPHANUMERIC, TokenizedBatch, window_hashes
from tallymill.operators.ordered import running_totals
from tallymill.scratch import materialize

WINDOW_WORDS = 13
# Maximum benchmark text per broadcast. Its index is about ten times this size.
BROADCAST_TEXT_BYTES = 16 << 20
_ITEM_OVERHEAD_BYTES = 16
# At most one in this many n-grams of an unrelated text passes the prefilter to a binary search.
_FILTER_SPARSITY = 16

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_match_ratio: float = 0.05,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``benchmark`` has ``item_id`` and ``text``. Text is tokenized on non-alphanumeric ASCII
    characters, with A to Z lowercased. Each item yields n-grams of ``window_words`` words, or one
    n-gram of all its words if it is shorter. A document word matches if it is part of a matching
    n-gram. A document is contaminated if at least one word matches and the fraction of matched
    words is at least ``min_match_ratio``.

    ``item_ids`` are distinct and sorted as strings; an item with a null id can match but is not
    listed. Null and empty texts have no words in either input. Existing columns with the output
    names are overwritten. A benchmark larger than ``broadcast_bytes`` is split into chunks, each
    requiring one pass over the corpus.
    """
    result_col = temp_column_name()
    scanned = _scan_for_benchmark(
        docs, benchmark, window_words, text, broadcast_bytes, result_col
    )
    spans = F.transform(
        F.col(result_col)["spans"], lambda x: x.dropFields("first_word", "end_word")
    )
    output_columns = {
        "n_words": F.col(result_col)["n_words"],
        "n_hit": _count_matched_words(result_col),
        "item_ids": F.col(result_col)["item_ids"],
        "spans": spans,
        "contaminated": _is_contaminated(result_col, min_match_ratio),
    }
    return scanned.withColumns(output_columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_match_ratio: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, unchanged."""
    result_col = temp_column_name()
    scanned = _scan_for_benchmark(
        docs, benchmark, window_words, text, BROADCAST_TEXT_BYTES, result_col
    )
    return scanned.filter(~_is_contaminated(result_col, min_match_ratio)).drop(
        result_col
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Remove matched spans from the text, keeping all rows. Texts with no match are unchanged."""
    result_col = temp_column_name()
    scanned = _scan_for_benchmark(
        docs, benchmark, window_words, text, BROADCAST_TEXT_BYTES, result_col
    )

    def remove_spans(doc: str | None, spans: list[dict]) -> str | None:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            None,
        ]
        return doc and "".join(
            doc[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def clean_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    spans = F.col(result_col)["spans"]
    cleaned = F.arrow_udf(clean_batch, "string")(
        F.when(F.size(spans) > 0, sanitize_text(text)), spans
    )
    return scanned.withColumn(text, F.coalesce(cleaned, named(text))).drop(result_col)


def _count_matched_words(result_col: str) -> Column:
    lengths = F.transform(
        F.col(result_col)["spans"], lambda x: x["end_word"] - x["first_word"]
    )
    return F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )


def _is_contaminated(result_col: str, min_match_ratio: float) -> Column:
    numerator, denominator = (
        Fraction(min_match_ratio).limit_denominator(10**6).as_integer_ratio()
    )
    return _count_matched_words(result_col) * denominator >= F.greatest(
        F.col(result_col)["n_words"] * numerator, F.lit(1)
    )


def _scan_for_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    text: str,
    max_bytes: int,
    result_col: str,
) -> DataFrame:
    """Add ``result_col``, a struct of ``n_words``, ``item_ids`` and ``spans``."""
    first_part, *remaining_parts = _parts(benchmark, max_bytes)
    scanned = _scan_for_benchmark_chunk(
        docs, first_part, window_words, text, result_col
    )
    for part in remaining_parts:
        partial_col = temp_column_name()
        scanned = _scan_for_benchmark_chunk(
            materialize(scanned), part, window_words, text, partial_col
        )
        scanned = scanned.withColumn(
            result_col, _merge_scan_results(F.col(result_col), F.col(partial_col))
        ).drop(partial_col)
    return scanned


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks of at most ``max_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return [items]
    with_totals = running_totals(
        items.distinct(), ["item_id", "text"], {"bytes": item_bytes}
    )
    part = F.expr(f"(running_bytes - 1) DIV {max_bytes}").alias("part")
    chunked = materialize(with_totals.select("item_id", "text", part))
    part_ids = [row.part for row in chunked.select("part").distinct().collect()]
    return [
        chunked.filter(F.col("part") == part_id).drop("part") for part_id in part_ids
    ]


def _scan_for_benchmark_chunk(
    docs: DataFrame, part: DataFrame, window_words: int, text: str, result_col: str
) -> DataFrame:
    items = part.toArrow()
    item_texts = items["text"].combine_chunks()
    tables = _build_window_tables(
        TokenizedBatch(item_texts, NON_ALPHANUMERIC), window_words
    )
    sc = docs.sparkSession.sparkContext
    broadcast_index = sc.broadcast((tables, item_texts, items["item_id"].to_pylist()))

    def scan(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        index = _WindowIndex(*broadcast_index.value)
        for texts in batches:
            yield [
                (result,)
                for result in index.findings(TokenizedBatch(texts, NON_ALPHANUMERIC))
            ]

    schema = f"{result_col} struct<n_words: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"
    return annotate(docs, text, schema, scan)


def _build_window_tables(items: TokenizedBatch, window_words: int) -> dict[int, tuple]:
    """Map each n-gram length to a hash-prefix filter, sorted hashes and starting word offsets."""
    counts = np.diff(items.bounds)
    lengths = np.repeat(np.minimum(counts, window_words), counts)
    in_bounds = np.arange(len(lengths)) + lengths <= np.repeat(items.bounds[1:], counts)
    tables = {}
    for length in np.unique(lengths).tolist():
        starts = np.flatnonzero(in_bounds & (lengths == length))
        hashes = window_hashes(items.hashes, length)[starts]
        prefilter = np.zeros(1 << (len(hashes) * _FILTER_SPARSITY).bit_length(), bool)
        prefilter[_filter_slot_indices(hashes, prefilter)] = True
        order = np.argsort(hashes)
        tables[length] = prefilter, hashes[order], starts[order]
    return tables


def _filter_slot_indices(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(prefilter).bit_length())).view(np.int64)


class _WindowIndex:
    """A per-task lookup index over the broadcast benchmark n-grams."""

    def __init__(
        self, tables: dict[int, tuple], texts: pa.Array, ids: list[str | None]
    ):
        self._tables, self._ids = tables, ids
        self._items = TokenizedBatch(texts, NON_ALPHANUMERIC)

    def findings(self, words: TokenizedBatch) -> Iterator[tuple]:
        """Yield the word count, matched item ids and matched spans for each document."""
        match_mask = np.zeros(len(words.hashes), bool)
        phrases_by_doc = defaultdict(set)
        ids_by_phrase = {}
        for doc_index, start, length, candidates in self._matching_hashes(words):
            phrase = words.phrase(start, length)
            if phrase not in ids_by_phrase:
                ids_by_phrase[phrase] = self._items_with(phrase, length, candidates)
            if ids_by_phrase[phrase]:
                match_mask[start : start + length] = True
                phrases_by_doc[doc_index].add(phrase)
        for doc_index, count in enumerate(np.diff(words.bounds).tolist()):
            ids = {
                item_id
                for phrase in phrases_by_doc.get(doc_index, ())
                for item_id in ids_by_phrase[phrase]
            }
            yield count, sorted(ids - {None}), (
                _find_matched_spans(words, doc_index, match_mask) if ids else []
            )

    def _matching_hashes(self, words: TokenizedBatch) -> Iterator[tuple]:
        for length, (prefilter, item_hashes, item_starts) in self._tables.items():
            hashes = window_hashes(words.hashes, length)
            starts = np.flatnonzero(prefilter[_filter_slot_indices(hashes, prefilter)])
            doc_indices = words.owners(starts)
            lows, highs = (
                item_hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            is_match = (lows < highs) & (
                starts + length <= words.bounds[doc_indices + 1]
            )
            matches = np.column_stack([doc_indices, starts, lows, highs])[is_match]
            for doc_index, start, low, high in matches.tolist():
                yield doc_index, start, length, item_starts[low:high]

    def _items_with(
        self, phrase: bytes, length: int, candidates: np.ndarray
    ) -> set[str | None]:
        verified = [
            start for start in candidates if self._items.phrase(start, length) == phrase
        ]
        return {self._ids[item_index] for item_index in self._items.owners(verified)}


def _find_matched_spans(
    words: TokenizedBatch, doc_index: int, match_mask: np.ndarray
) -> list[tuple]:
    doc_mask = match_mask[words.bounds[doc_index] : words.bounds[doc_index + 1]]
    span_bounds = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False))
    starts = span_bounds[0::2]
    ends = span_bounds[1::2]
    word_starts, word_ends = words.places(doc_index)
    columns = starts, ends, word_starts[starts], word_ends[ends - 1]
    return list(zip(*(column.tolist() for column in columns)))


def _merge_scan_results(left: Column, right: Column) -> Column:
    """Combine the results of two scans, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
        F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_span).alias("spans"),
    )
