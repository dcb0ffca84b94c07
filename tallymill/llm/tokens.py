"""Text tokenization and the packed-sequence table format shared by both packers."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymill.llm.batches import dictionary_encode_parts, flatten_to_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text packed together as one pool. Each pool wastes half a sequence on average.
POOL_BYTES = 2 << 20
DOCUMENT_OVERHEAD_BYTES = 32
_MEMORY_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 120
# A full cache is cleared above this miss rate, as it was populated from a different kind of text.
_STALE_FRACTION = 0.75
_WORDS_PER_CALL = 200

PIECES_TYPE = "array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"

Document = tuple[int | None, bytes]


def load_tokenizer_definition(path: str | os.PathLike | None = None) -> str:
    """Read a ``tokenizers`` file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def end_of_text_id(definition: str) -> int:
    """Return the id of the tokenizer's end-of-text token."""
    end_id = Tokenizer.from_str(definition).token_to_id("<|endoftext|>")
    if end_id is None:
        raise ValueError("this tokenizer has no <|endoftext|>; pass end_id")
    return end_id


def iter_document_pools(
    documents: Iterable[Document], pool_bytes: int
) -> Iterator[list[Document]]:
    """Group consecutive documents into pools, yielding each once it holds at least ``pool_bytes``."""
    pool, size = [], 0
    for document in documents:
        pool.append(document)
        size += len(document[1]) + DOCUMENT_OVERHEAD_BYTES
        if size >= pool_bytes:
            yield pool
            pool, size = [], 0
    if pool:
        yield pool


@dataclass(frozen=True)
class TokenStream:
    """Concatenated token ids, where document ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def arranged(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        sequence_length: int,
        pad_id: int,
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Pack pieces into a padded matrix with per-row metadata. ``rows`` must be ascending."""
        row_bounds = np.searchsorted(rows, np.arange(rows[-1] + 2))
        global_offsets = np.cumsum(lengths) - lengths
        offsets = global_offsets - global_offsets[row_bounds[rows]]
        matrix = np.full((rows[-1] + 1, sequence_length), pad_id, self.ids.dtype)
        for row, offset, start, length in np.column_stack(
            [rows, offsets, starts, lengths]
        ).tolist():
            matrix[row, offset : offset + length] = self.ids[start : start + length]
        doc_indices = np.searchsorted(self.bounds, starts, side="right") - 1
        fields = {
            "doc_id": self.doc_ids.take(doc_indices),
            "start": starts - self.bounds[doc_indices],
            "length": lengths,
            "doc_tokens": np.diff(self.bounds)[doc_indices],
            "offset": offsets,
        }
        pieces = pa.record_batch(fields).to_struct_array()
        return matrix, pa.ListArray.from_arrays(row_bounds.astype(np.int32), pieces)


class Encoder:
    """Encode text exactly like ``Tokenizer.encode`` without special tokens, then append ``end_id``.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once and
    cached, which is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int, dtype: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._dtype = np.dtype(dtype)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._memory = 0

    def encode(self, documents: Sequence[Document]) -> TokenStream:
        doc_ids, texts = zip(*documents)
        ids, bounds = (
            self._whole(texts) if self._token_bytes is None else self._by_word(texts)
        )
        terminated_ids = np.insert(ids, bounds[1:], self._end_id)
        return TokenStream(
            pa.array(doc_ids, pa.int64()),
            terminated_ids,
            bounds + np.arange(len(bounds)),
        )

    def _whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids(text.decode()) for text in texts]
        return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])

    def _by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(pa.array(texts, pa.large_binary()))
        word_offsets = _word_bounds(data, offsets)
        words, indices = dictionary_encode_parts(data, word_offsets)
        encoded_words = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        if self._memory >= _MEMORY_BYTES and len(cache_misses) > _STALE_FRACTION * len(
            words
        ):
            self._known, self._memory = {}, 0
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._learn([words[i] for i in batch_indices])
            ):
                encoded_words[i] = ids
        ids, id_offsets = flatten_to_bytes(
            pa.array(encoded_words, pa.large_binary()).take(indices)
        )
        return (
            ids.view(self._dtype),
            id_offsets[np.searchsorted(word_offsets, offsets)] // self._dtype.itemsize,
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode words, caching them only until the cache is full, as common words appear early."""
        ids = self._ids([word.decode() for word in words])
        cumulative_bytes = np.cumsum(self._token_bytes[ids])
        bounds = np.searchsorted(
            cumulative_bytes, np.cumsum([0, *map(len, words)]), side="right"
        )
        id_buffer = ids.tobytes()
        byte_offsets = (bounds * self._dtype.itemsize).tolist()
        encoded_words = [id_buffer[start:end] for start, end in pairwise(byte_offsets)]
        if self._memory < _MEMORY_BYTES:
            self._known.update(zip(words, encoded_words))
            self._memory += (
                cumulative_bytes[-1] + len(id_buffer) + _CACHE_ENTRY_BYTES * len(words)
            )
        return encoded_words

    def _ids(self, text: str | list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, self._dtype)


def cached_encoder_factory(
    spark: SparkSession, definition: str, end_id: int, dtype: str
) -> Callable[[], Encoder]:
    """Return a factory for one encoder per Python worker, so tasks reuse its word cache."""
    # Each worker deserializes its own copy of a broadcast once, so the list is worker-local.
    broadcast_state = spark.sparkContext.broadcast((definition, []))

    def get_encoder() -> Encoder:
        tokenizer_json, encoder_cache = broadcast_state.value
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, end_id, dtype))
        return encoder_cache[0]

    return get_encoder


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall at the edges of each text, at a space or newline after a visible character,
    and at a period or comma after an ASCII letter.
    """
    # Characters known to be visible: ASCII "!" to "~", and two-byte characters from U+00C0 up.
    ends_visible = (data > ord(" ")) & (data <= ord("~"))
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if words cannot be encoded independently."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    can_encode_by_word = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
        and not any(
            re.search(r"[\s.,]", token.content) for token in added_tokens.values()
        )
    )
    if not can_encode_by_word:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in added_tokens.items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, slicing ``ids`` from ``input_ids``."""
    pieces = sequences.select(
        "sequence_id", "input_ids", "id_bytes", F.inline("pieces")
    )
    ids = F.expr("substring(input_ids, offset * id_bytes + 1, length * id_bytes)")
    return pieces.withColumn("ids", ids).drop("input_ids", "id_bytes")
