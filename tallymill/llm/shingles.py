"""Sketch documents as sets of word shingles and compare candidate pairs.

Task closures capture plain values only. Capturing a :class:`SimilarityConfig` would pull in its
plan-building methods, and with them imports that may be unavailable on executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import setsketch
from tallymill.llm.batches import annotate, flatten_to_bytes
from tallymill.llm.words import WHITE_SPACE, TokenizedBatch, window_hashes

# A pair right at the similarity threshold exceeds this log-likelihood ratio once in five million.
_CONCLUSIVE_THRESHOLD = 13.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A text is represented by its distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text is a single shingle. A pair with similarity ``s``
    shares no band with probability ``(1 - s ** band_registers) ** bands``, which for the defaults
    is 3e-6 at 0.8 and 4e-13 at 0.9. Lower thresholds need more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 5

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_registers) < 1:
            raise ValueError("shingles and bands must not be empty")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_enough(
        self, intersection_size: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Check the Jaccard threshold in exact arithmetic; ``total_size`` sums both set sizes."""
        return _meets_jaccard_threshold(intersection_size, total_size, self.threshold)

    def sketched(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and ``registers``."""
        num_registers = self.bands * self.band_registers
        shingle_words = self.shingle_words

        def sketch_shingles(shingles: np.ndarray) -> tuple:
            registers = setsketch.compute_sketch(shingles, num_registers)
            return len(shingles), xxhash.xxh3_128_digest(shingles), registers.tobytes()

        def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
            return (
                [
                    sketch_shingles(hashes)
                    for hashes in _hash_shingles(batch, shingle_words)
                ]
                for batch in batches
            )

        schema = "size long, digest binary, registers binary"
        return annotate(texts, "text", schema, sketch_batches).drop("text")

    def shingled(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``shingles``, an array of its shingle hashes."""
        shingle_words = self.shingle_words

        def shingle_batches(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
            for batch in batches:
                yield [
                    (hashes.view(np.int64),)
                    for hashes in _hash_shingles(batch, shingle_words)
                ]

        return annotate(texts, "text", "shingles array<long>", shingle_batches).drop(
            "text"
        )

    def band_keys(self, registers_col: str) -> Column:
        """Return one hash per LSH band of register values."""
        band_bytes = self.band_registers * setsketch.REGISTER_DTYPE.itemsize
        starts = range(1, self.bands * band_bytes, band_bytes)
        return F.array(
            *(
                F.xxhash64(F.lit(start), F.substring(registers_col, start, band_bytes))
                for start in starts
            )
        )

    def estimate(self, *registers_and_sizes: str) -> Column:
        """Estimate Jaccard similarity from two sketches; null if conclusively below the threshold."""
        num_registers = self.bands * self.band_registers
        threshold = self.threshold

        def estimate_batch(
            a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
        ) -> pa.Array:
            sketches = (
                flatten_to_bytes(x)[0]
                .view(setsketch.REGISTER_DTYPE)
                .reshape(-1, num_registers)
                for x in (a, b)
            )
            estimator = setsketch.JointEstimate(
                *sketches, size_a.to_numpy(), size_b.to_numpy()
            )
            return pa.array(
                estimator.similarity(),
                mask=estimator.evidence_below(threshold) > _CONCLUSIVE_THRESHOLD,
            )

        return F.arrow_udf(estimate_batch, "double").asNondeterministic()(
            *registers_and_sizes
        )

    def confirms(self, text_a: str, text_b: str) -> Column:
        """Check whether two texts meet the threshold using their full, unhashed shingle sets."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def is_similar(a: pa.Scalar, b: pa.Scalar) -> bool:
            set_a = _extract_shingles(a.as_py(), shingle_words)
            set_b = _extract_shingles(b.as_py(), shingle_words)
            return _meets_jaccard_threshold(
                len(set_a & set_b), len(set_a) + len(set_b), threshold
            )

        def verify_batch(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(map(is_similar, a, b), pa.bool_())

        return F.arrow_udf(verify_batch, "boolean").asNondeterministic()(text_a, text_b)


def _meets_jaccard_threshold(
    intersection_size: Column | int, total_size: Column | int, threshold: float
) -> Column | bool:
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return (
        intersection_size * denominator >= (total_size - intersection_size) * numerator
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    words = TokenizedBatch(texts, WHITE_SPACE)
    for start, end in pairwise(words.bounds.tolist()):
        width = min(shingle_words, max(end - start, 1))
        hashes = np.sort(window_hashes(words.hashes[start:end], width))
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _extract_shingles(text: str, shingle_words: int) -> set[tuple]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))))
