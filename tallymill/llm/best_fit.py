"""Best-fit-decreasing sequence packing of tokens into training matrices.

A document is split only if it exceeds the sequence length. Pieces are placed longest first, each
into the fullest sequence with enough remaining capacity (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Each task packs its partition one pool at a time, without a shuffle.
"""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.functions.columns import named
from tallymill.llm import tokens
from tallymill.llm.batches import flatten_to_bytes, sanitize_text

_SEQUENCE_SCHEMA = f"input_ids binary, position_ids binary, cu_seqlens array<int>, pieces {tokens.PIECES_TYPE}"


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence: int, capacity: int) -> None:
        self._open[capacity].append(sequence)
        self._update(capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and return it with its capacity, or None if none fits."""
        if self._greatest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence = self._open[capacity].pop()
        self._update(capacity)
        return sequence, capacity

    def _update(self, capacity: int) -> None:
        max_capacity = self._greatest
        node = self._leaves + capacity
        max_capacity[node] = capacity if self._open[capacity] else 0
        while node := node // 2:
            max_capacity[node] = max(max_capacity[2 * node], max_capacity[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return the sequence index assigned to each piece. Equal sizes are placed in input order."""
    tree, num_sequences = CapacityTree(length), 0
    assignments = np.empty(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        sequence, capacity = tree.take(size) or (num_sequences, length)
        num_sequences = max(num_sequences, sequence + 1)
        assignments[piece] = sequence
        if capacity > size:
            tree.add(sequence, capacity - size)
    return assignments


def pack_best_fit(
    docs_df: DataFrame,
    length: int = 2048,
    tokenizer: str | os.PathLike | None = None,
    eos_id: int | None = None,
    key_column: str = "doc_id",
    text_column: str = "text",
    pool_bytes: int = tokens.POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of exactly ``length`` tokens, one per row, dropping no tokens.

    * ``input_ids``: little-endian unsigned integers of ``id_bytes`` bytes each (2 if sufficient).
      ``eos_id``, by default the tokenizer's own, terminates each document and pads the sequence.
    * ``position_ids``: same encoding, restarting at 0 for each piece, and 0 in the padding.
    * ``cu_seqlens``: 0 followed by each piece's end offset, for variable-length attention.
    * ``pieces``: each piece's ``doc_id``, ``start`` in the document, ``length`` and ``offset``.

    Null or empty text produces only the EOS token. Rows with null or duplicate keys are treated
    as ordinary documents, and other columns are ignored. Which pieces share a sequence depends on
    how the input is partitioned.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    definition = tokens.load_tokenizer_definition(tokenizer)
    eos_id = tokens.end_of_text_id(definition) if eos_id is None else eos_id
    max_id = max(
        *Tokenizer.from_str(definition).get_vocab().values(), eos_id, length - 1
    )
    id_bytes = 2 if max_id < 1 << 16 else 4
    get_encoder = tokens.cached_encoder_factory(
        docs_df.sparkSession, definition, eos_id, f"<u{id_bytes}"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns)
        )
        for pool in tokens.iter_document_pools(rows, pool_bytes):
            yield _pack_token_stream(get_encoder().encode(pool), length, eos_id)

    texts_df = docs_df.select(
        named(key_column).cast("long"), sanitize_text(text_column).cast("binary")
    ).toDF("id", "text")
    return texts_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(id_bytes).alias("id_bytes"),
        "*",
    )


def write_sequence_shards(sequences_df: DataFrame, folder: str) -> DataFrame:
    """Write packed sequences to a new folder of Parquet shards and read them back.

    Spark commits each shard once, so task retries do not create duplicates.
    """
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    sequences_df.write.options(**options).parquet(folder)
    return sequences_df.sparkSession.read.schema(sequences_df.schema).parquet(folder)


def as_matrix(shard: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Return a shard's ``input_ids`` or ``position_ids`` as a matrix with one sequence per row."""
    if not shard.num_rows:
        return np.empty((0, 0), "<u2")
    data, _ = flatten_to_bytes(shard[column].combine_chunks())
    return data.view(f"<u{shard['id_bytes'][0]}").reshape(shard.num_rows, -1)


def _pack_token_stream(
    stream: tokens.TokenStream, length: int, pad_id: int
) -> pa.RecordBatch:
    starts = np.array(
        [
            pos
            for start, end in pairwise(stream.bounds)
            for pos in range(start, end, length)
        ]
    )
    sizes = np.diff(starts, append=len(stream.ids))
    rows = best_fit_decreasing(sizes, length)
    order = np.argsort(rows, kind="stable")
    starts = starts[order]
    sizes = sizes[order]
    rows = rows[order]
    input_ids, pieces = stream.arranged(starts, sizes, rows, length, pad_id)

    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(length, dtype=input_ids.dtype)
    cu_seqlens = [[0] for _ in input_ids]
    for row, size in zip(rows.tolist(), sizes.tolist()):
        offset = cu_seqlens[row][-1]
        position_ids[row, offset : offset + size] = position_range[:size]
        cu_seqlens[row].append(offset + size)
    return pa.record_batch(
        {
            "input_ids": pa.array([row.tobytes() for row in input_ids]),
            "position_ids": pa.array([row.tobytes() for row in position_ids]),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "pieces": pieces,
        }
    )
