"""Helpers for passing text to Python UDFs in size-bounded chunks."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.functions.columns import named

# A task's intermediate arrays for one chunk can use up to 30 times this much memory.
CHUNK_BYTES = 1 << 20

Annotator = Callable[[Iterator[pa.Array]], Iterator[list[tuple]]]


def sanitize_text(column_name: str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(named(column_name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def annotate(
    df: DataFrame, text_column: str, schema_ddl: str, annotator: Annotator
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed from ``text_column`` without a shuffle.

    ``annotator`` runs once per task. For each chunk of whole texts it yields one tuple per text.
    The other columns never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in annotator(
            chunk for texts in batches for chunk in iter_text_chunks(texts)
        ):
            yield pa.array(values, arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on the new columns.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    temp_column = temp_column_name()
    new_columns = {name: F.col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, annotate_udf(sanitize_text(text_column)))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``CHUNK_BYTES`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_parts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], pa.Array]:
    """Split ``data`` at ``offsets`` and return the distinct values and their dictionary indices."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), encoded.indices
