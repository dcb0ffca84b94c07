"""Order-preserving packing of documents into training sequences.

Documents are concatenated into one token stream. Dynamic programming chooses the split points that
minimize padding plus penalties: splitting between documents is free, splitting between sentences
has a small penalty, and splitting inside a long sentence has a large one.

A single shuffle range-partitions the stream by key into equally sized sections. Each task packs a
section one document pool at a time. Sections and pools depend only on the data, so the result is
deterministic across clusters and retries.
"""

import math
import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.functions.columns import named
from tallymill.llm import tokens
from tallymill.llm.batches import sanitize_text
from tallymill.operators.ordered import running_totals
from tallymill.scratch import materialize

# Caps the broadcast section boundaries at 24 MB. Larger corpora get larger sections.
MAX_SECTIONS = 1 << 20
_SEQUENCE_BITS = 40
_TASK_BYTES = 128 << 20
_ID_BYTES = 4

# Matched against a decoded token to detect a sentence boundary after or before it.
_SENTENCE_END = re.compile(r"[\n。！？]\s*$")
_POSSIBLE_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*$")
_POSSIBLE_SENTENCE_START = re.compile(r"^[ \t]")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, measured in padding tokens.

    A sentence can be split after every ``long_sentence`` tokens.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 128


def pack_in_order(
    docs: DataFrame,
    length: int = 1024,
    tokenizer: str | os.PathLike | None = None,
    end_id: int | None = None,
    penalties: SplitPenalties = SplitPenalties(),
    key: str = "doc_id",
    text: str = "text",
    pool_bytes: int = tokens.POOL_BYTES,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id`` order following key order.

    ``input_ids`` holds little-endian unsigned 32-bit token ids. ``end_id`` defaults to the
    tokenizer's end-of-text id. It terminates each document and pads each sequence to ``length``,
    unless the unpadded length is a power of two. ``pieces`` lists each piece's ``doc_id``,
    ``start`` in the document, ``length`` and ``offset``. Sequence ids are not consecutive.

    A null or empty text produces only the end id. Rows with a null key are ordered by the hash of
    their text. Rows with duplicate keys are all packed, ordered by text. If they fill several
    sections, they are distributed across them by text and input partition. Other columns are
    ignored.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    definition = tokens.load_tokenizer_definition(tokenizer)
    end_id = tokens.end_of_text_id(definition) if end_id is None else end_id
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (definition, _sentence_boundary_flags(definition))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for section, section_rows in groupby(rows, key=lambda row: row[0]):
            encoder = encoder or tokens.Encoder(
                tokenizer_bc.value[0], end_id, f"<u{_ID_BYTES}"
            )
            next_id = section << _SEQUENCE_BITS
            for pool in tokens.iter_document_pools(
                (row[1:] for row in section_rows), pool_bytes
            ):
                stream = encoder.encode(pool)
                positions, costs = _find_split_candidates(
                    stream, tokenizer_bc.value[1], length, penalties
                )
                splits = find_optimal_splits(positions.tolist(), costs.tolist(), length)
                yield _build_sequence_batch(
                    stream, np.array(splits), next_id, length, end_id
                )
                next_id += len(splits) - 1

    texts = docs.select(
        named(key).cast("long"), sanitize_text(text).cast("binary")
    ).toDF("id", "text")
    schema = f"sequence_id long, input_ids binary, pieces {tokens.PIECES_TYPE}"
    packed = _partition_by_section(texts, pool_bytes).mapInArrow(pack_partition, schema)
    return packed.withColumn("id_bytes", F.lit(_ID_BYTES))


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the minimum-cost split points, including the first and last of ``positions``.

    Positions must be ascending and at most ``length`` apart. Total padding is ``length`` per
    sequence minus the fixed token count, so a position's best predecessor is the cheapest one
    within ``length`` tokens. A monotonic queue tracks this sliding-window minimum, so the search
    runs in linear time.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for current in range(1, len(positions)):
        window_start = positions[current] - length
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors.append(queue[0])
        cost = costs[queue[0]] + length + penalties[current]
        costs.append(cost)
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(current)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _partition_by_section(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Return sorted ``section``, ``id`` and ``text``, evenly range-partitioned by section.

    With so few sections per task, hash partitioning would cause severe skew.
    """
    keyed = texts.withColumn("place", F.coalesce("id", F.xxhash64("text")))
    size_bytes = F.sum(F.octet_length("text") + tokens.DOCUMENT_OVERHEAD_BYTES).alias(
        "bytes"
    )
    key_sizes = materialize(
        keyed.groupBy("place").agg(size_bytes, F.count("*").alias("rows"))
    )
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
    section_bytes = pool_bytes * (total_bytes // (pool_bytes * MAX_SECTIONS) + 1)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_sections = max(total_bytes - 1, 0) // section_bytes + 1
    num_partitions = min(
        num_sections, max(2 * parallelism, math.ceil(total_bytes / _TASK_BYTES))
    )
    return (
        keyed.withColumn("section", _section_id(key_sizes, section_bytes, total_bytes))
        .repartitionById(
            num_partitions,
            F.expr(f"int(section * {num_partitions} DIV {num_sections})"),
        )
        .sortWithinPartitions("section", "place", "id", "text")
        .select("section", "id", "text")
    )


def _section_id(key_sizes: DataFrame, section_bytes: int, total_bytes: int) -> Column:
    """Return an expression for the id of the section that each row belongs to."""
    cumulative = running_totals(key_sizes, ["place"], {"bytes": "bytes"})
    first_section = F.expr(f"(running_bytes - bytes) DIV {section_bytes}")
    section_count = F.least(
        F.expr(f"running_bytes DIV {section_bytes}") - first_section, "rows"
    )
    boundary_table = (
        cumulative.filter(section_count > 0)
        .select("place", first_section, section_count)
        .toArrow()
        .sort_by("place")
    )
    sentinel = np.iinfo(np.int64).max, total_bytes // section_bytes, 1
    boundaries = [
        np.append(column.to_numpy(), value)
        for column, value in zip(boundary_table, sentinel)
    ]
    boundaries_bc = key_sizes.sparkSession.sparkContext.broadcast(boundaries)

    def assign_sections(keys: pa.Array, salts: pa.Array) -> pa.Array:
        (upper_bounds, first_sections, counts), keys = (
            boundaries_bc.value,
            keys.to_numpy(),
        )
        idx = np.searchsorted(upper_bounds, keys)
        return pa.array(
            first_sections[idx]
            + (keys == upper_bounds[idx]) * (salts.to_numpy() % counts[idx])
        )

    return F.arrow_udf(assign_sections, "long")(
        "place", F.hash("text", F.spark_partition_id())
    )


def _sentence_boundary_flags(definition: str) -> np.ndarray:
    """Return flags per token id for sentence end, possible end and possible start."""
    tokenizer = Tokenizer.from_str(definition)
    ids = range(max(tokenizer.get_vocab().values()) + 1)
    decoded = [tokenizer.decode([token_id]) for token_id in ids]
    patterns = _SENTENCE_END, _POSSIBLE_SENTENCE_END, _POSSIBLE_SENTENCE_START
    return np.array(
        [[bool(pattern.search(token)) for token in decoded] for pattern in patterns]
    )


def _find_split_candidates(
    stream: tokens.TokenStream,
    boundary_flags: np.ndarray,
    length: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in the stream and their penalties."""
    is_end, may_end, may_start = (
        flags.take(stream.ids, mode="clip") for flags in boundary_flags
    )
    costs = np.full(len(stream.ids) + 1, -1, np.int32)
    costs[1:-1][
        is_end[:-1] | (may_end[:-1] & may_start[1:])
    ] = penalties.between_sentences
    # Keep each end id with the preceding sentence.
    costs[stream.bounds[1:] - 1] = -1
    costs[stream.bounds] = 0
    boundaries = np.flatnonzero(costs >= 0)
    stride = min(penalties.long_sentence, length)
    for gap in np.flatnonzero(np.diff(boundaries) > stride):
        costs[boundaries[gap] + stride : boundaries[gap + 1] : stride] = (
            penalties.inside_sentence
        )
    positions = np.flatnonzero(costs >= 0)
    return positions, costs[positions]


def _build_sequence_batch(
    stream: tokens.TokenStream,
    splits: np.ndarray,
    first_id: int,
    length: int,
    pad_id: int,
) -> pa.RecordBatch:
    piece_bounds = np.union1d(splits, stream.bounds)
    row_indices = np.searchsorted(splits, piece_bounds[:-1], side="right") - 1
    matrix, pieces = stream.arranged(
        piece_bounds[:-1], np.diff(piece_bounds), row_indices, length, pad_id
    )
    token_counts = np.diff(splits)
    widths = np.where(token_counts & (token_counts - 1), length, token_counts)
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(matrix)),
            "input_ids": pa.array(
                [row[:width].tobytes() for row, width in zip(matrix, widths)]
            ),
            "pieces": pieces,
        }
    )
