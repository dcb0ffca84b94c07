"""Vectorized word tokenization of text batches into arrays of offsets and hashes."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.batches import dictionary_encode_parts, flatten_to_bytes

# Two alternative sets of word separators. Non-ASCII characters are always part of a word.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """A batch of texts split into words, with A-Z lowercased and words indexed across the batch.

    Text ``i`` covers the word indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        raw_bytes, offsets = flatten_to_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        # Insert a space before each text and after the last so that words cannot span texts.
        self._data = (
            np.insert(raw_bytes, offsets, _SPACE)
            .tobytes()
            .translate(translation_table.lower())
        )
        self._origins = offsets + np.arange(1, len(offsets) + 1)
        data = np.frombuffer(self._data, np.uint8)
        is_word_byte = data != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._origins)

        word_offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts)])
        vocabulary, indices = dictionary_encode_parts(data[is_word_byte], word_offsets)
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        self.hashes = digests[indices.to_numpy()]

    def phrase(self, start: int, count: int) -> bytes:
        """Return ``count`` words from word index ``start``, joined by single spaces."""
        return b" ".join(
            self._data[self._starts[start] : self._ends[start + count - 1]].split()
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def places(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word in one text, in code points."""
        text_start = self._origins[text_index]
        word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        data = np.frombuffer(self._data, np.uint8)[
            text_start : self._origins[text_index + 1]
        ]
        char_offsets = np.cumsum(data & 0xC0 != 0x80) - 1
        return (
            char_offsets[self._starts[word_slice] - text_start],
            char_offsets[self._ends[word_slice] - text_start],
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` words."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return combined
