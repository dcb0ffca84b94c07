"""Compute per-conversation digests from parsed turns.

SHA-256 must consume its input in order, so each conversation streams through a single task. To
avoid per-turn overhead, that task hashes and aggregates the conversation one batch at a time.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.batches import flatten_to_bytes

PARSED_TURN_SCHEMA = "spelled string, learned string, n_turns long, loss_chars long, formatted_chars long"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)
_COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars", "faults"
_ROWS_PER_BATCH = 1_000


class _ConversationChunk(NamedTuple):
    """The concatenated bytes and summed counts of consecutive turns in one conversation."""

    conv_id: int | None
    spelled: np.ndarray
    learned: np.ndarray
    counts: np.ndarray


def digest_conversations(parsed_turns: DataFrame) -> DataFrame:
    """Aggregate parsed turns into one digest row per ``conv_id``.

    The input also needs ``position``, ``in_order`` and the ``PARSED_TURN_SCHEMA`` columns.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _iter_conversation_chunks(batch)
        )
        rows = (
            _digest_conversation(*group)
            for group in groupby(chunks, key=lambda x: x.conv_id)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, arrow_type))

    sorted_turns = parsed_turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    with_faults = sorted_turns.selectExpr("*", "bigint(NOT in_order) AS faults")
    return with_faults.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _iter_conversation_chunks(batch: pa.RecordBatch) -> Iterator[_ConversationChunk]:
    runs = pc.run_end_encode(batch["conv_id"])
    bounds = np.append(0, runs.run_ends.to_numpy())

    def split_column(name: str) -> Iterator[np.ndarray]:
        data, offsets = flatten_to_bytes(batch[name])
        return (data[start:end] for start, end in pairwise(offsets[bounds].tolist()))

    counts = np.add.reduceat(
        np.column_stack([batch[name] for name in _COUNT_COLUMNS]), bounds[:-1]
    )
    return map(
        _ConversationChunk,
        runs.values.to_pylist(),
        split_column("spelled"),
        split_column("learned"),
        counts,
    )


def _digest_conversation(
    conv_id: int | None, chunks: Iterable[_ConversationChunk]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = np.zeros(len(_COUNT_COLUMNS), np.int64)
    for chunk in chunks:
        turns_hash.update(chunk.spelled)
        loss_hash.update(chunk.learned)
        counts += chunk.counts
    n_turns, loss_chars, formatted_chars, faults = counts.tolist()
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        not faults,
    )
