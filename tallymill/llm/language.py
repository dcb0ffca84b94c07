"""Compression-based language identification.

Each language is represented by a sample of its text, used as a raw-content Zstandard dictionary.
The predicted language is the one whose dictionary compresses the text best. Short, low-confidence
texts get a more precise second pass, because their few whole words may not be in any dictionary.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm.batches import annotate, sanitize_text, temp_column_name

Dictionaries = Mapping[str, bytes]

UNDETERMINED = "und"
MIN_MARGIN = 0.02
# Caps the total size of the broadcast dictionaries. With many languages, each gets fewer excerpts.
MAX_MODEL_CHARS = 32 << 20
EXCERPT_CHARS = 256
# Compress in blocks so that a long text does not act as its own dictionary.
_COMPRESSION_BLOCK_BYTES = 2048
# Without this compressible prefix, Zstandard stores tiny blocks raw regardless of matches.
_PREFIX_PADDING = bytes(32)
# (compression level, byte repeats). Doubling bytes makes 2- or 3-letter matches worth encoding.
_QUICK, _CLOSE = (5, 1), (16, 2)
# The second pass's search tables are forty times the size of their dictionary.
_CLOSE_DICTIONARY_BYTES = 120_000
_CONFIDENT_MARGIN = 0.1
_SHORT_TEXT_BYTES = 512

# ASCII digits, symbols and the type of whitespace carry little signal about the language.
_STRIPPED_BYTES = bytes(
    code for code in range(128) if not (chr(code).isalpha() or chr(code).isspace())
)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def train_dictionaries(
    labelled: DataFrame,
    label: str = "lang",
    text: str = "text",
    sample_rows: int = 1024,
) -> dict[str, bytes]:
    """Build one dictionary per language from at most ``sample_rows`` rows, one excerpt per row.

    Rows and excerpts are sampled by text hash, so the model is independent of partitioning and
    duplicate texts count only once. Rows with a null label or no letters in their excerpt are
    skipped.
    """
    rows = labelled.select(
        named(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    rows = rows.filter("label IS NOT NULL")
    n_languages = rows.select("label").distinct().count()
    n_buckets = min(
        sample_rows, MAX_MODEL_CHARS // EXCERPT_CHARS // max(n_languages, 1)
    )
    if not n_buckets:
        raise ValueError(
            f"{label} has {n_languages} different values, too many for languages"
        )

    text_hash = F.xxhash64("text")
    n_offsets = F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring("text", F.pmod(F.hash("text"), n_offsets) + 1, EXCERPT_CHARS)
    sampled_df = (
        rows.select(
            "label",
            text_hash.alias("lot"),
            F.explode(F.array(excerpt)).alias("excerpt"),
        )
        .filter(F.col("excerpt").rlike(r"\p{L}"))
        .groupBy("label", F.pmod("lot", n_buckets).alias("slot"))
        .agg(F.min_by("excerpt", "lot").alias("excerpt"))
    )
    sample = sampled_df.toArrow().sort_by(
        [("label", "ascending"), ("slot", "ascending")]
    )
    excerpts = defaultdict(list)
    for language, normalised in zip(
        sample["label"].to_pylist(), _normalise_texts(sample["excerpt"])
    ):
        excerpts[language].append(normalised)
    return {language: b"".join(parts) for language, parts in excerpts.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Dictionaries,
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based solely on each row's full text.

    The score is the margin: the best language's relative reduction in compressed size over the
    runner-up. A no-dictionary baseline can also be the runner-up, which catches unknown scripts.
    Predictions with a margin below ``min_margin`` are rejected but still reported; ties are broken
    alphabetically. Null texts and texts without letters are labelled ``und``, score 0 and are
    rejected, as are all texts if ``dictionaries`` is empty. Existing columns with the output names
    are overwritten.
    """
    result_col = temp_column_name()
    output_columns = {
        name: F.col(result_col)[name] for name in ("lang_pred", "score", "rejected")
    }
    return (
        _classify_documents(docs, dictionaries, text, min_margin, result_col)
        .withColumns(output_columns)
        .drop(result_col)
    )


def drop_unidentified(
    docs: DataFrame,
    dictionaries: Dictionaries,
    text: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the rows that :func:`identify_language` does not reject, unchanged."""
    result_col = temp_column_name()
    classified = _classify_documents(docs, dictionaries, text, min_margin, result_col)
    return classified.filter(~F.col(result_col)["rejected"]).drop(result_col)


def _classify_documents(
    docs: DataFrame,
    dictionaries: Dictionaries,
    text: str,
    min_margin: float,
    result_col: str,
) -> DataFrame:
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        truncated_dicts = {
            name: content[:_CLOSE_DICTIONARY_BYTES]
            for name, content in broadcast_dicts.value.items()
        }
        fast = _CompressionClassifier(broadcast_dicts.value, *_QUICK)
        precise = _CompressionClassifier(truncated_dicts, *_CLOSE)

        def predict(normalised: bytes) -> tuple:
            language, margin = fast.winner(normalised)
            if margin < _CONFIDENT_MARGIN and len(normalised) <= _SHORT_TEXT_BYTES:
                language, margin = precise.winner(normalised)
            return language, margin, margin < min_margin

        for texts in batches:
            letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            yield [
                (
                    (
                        predict(normalised)
                        if has_letter and broadcast_dicts.value
                        else (UNDETERMINED, 0.0, True)
                    ),
                )
                for normalised, has_letter in zip(_normalise_texts(texts), letter_mask)
            ]

    schema = f"{result_col} struct<lang_pred: string, score: double, rejected: boolean>"
    return annotate(docs, text, schema, classify)


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        yield b" " + text.translate(_WHITESPACE_TO_SPACE, _STRIPPED_BYTES) + b" "


class _CompressionClassifier:
    """A classifier with one compressor per language and a no-dictionary baseline."""

    def __init__(self, dictionaries: Dictionaries, level: int, byte_repeats: int):
        self._level, self._stretch = level, byte_repeats
        self._coders = {
            name: self._coder(content) for name, content in dictionaries.items()
        }
        self._unaided = self._coder(b"")

    def winner(self, normalised: bytes) -> tuple[str, float]:
        """Return the language that compresses best and its relative margin over the runner-up."""
        data = self._stretched(normalised)
        starts = range(0, len(data), _COMPRESSION_BLOCK_BYTES)
        blocks = [
            _PREFIX_PADDING + data[start : start + _COMPRESSION_BLOCK_BYTES]
            for start in starts
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(block)) for block in blocks)

        (best_size, language), *others = sorted(
            (compressed_size(x), name) for name, x in self._coders.items()
        )
        runner_up_size, _ = min(
            [*others, (compressed_size(self._unaided), UNDETERMINED)]
        )
        return language, max(1 - best_size / runner_up_size, 0.0)

    def _stretched(self, data: bytes) -> bytes:
        if self._stretch == 1:
            return data
        return np.frombuffer(data, np.uint8).repeat(self._stretch).tobytes()

    def _coder(self, content: bytes) -> zstandard.ZstdCompressor:
        expanded = self._stretched(content)
        dictionary = zstandard.ZstdCompressionDict(
            expanded, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            self._level,
            source_size=_COMPRESSION_BLOCK_BYTES,
            dict_size=len(dictionary),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
