"""Fuzzy matching of strings within edit distance 1, without pairwise comparison.

Two strings are one insertion, deletion or substitution apart exactly when they match a common
pattern ``prefix?suffix``, where the wildcard matches zero or one character. Grouping by pattern
therefore finds all matches, and all strings in a group are within one edit of each other.

A string has two patterns per character, so a coarse blocking step runs first: patterns are only
generated for a segment if the rest of the string matches some other string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.operators.joins import lookup_join

# Length of a SHA-256 hex digest. Longer patterns are replaced by their digest before the shuffle.
_DIGEST_LENGTH = 64


def one_edit_neighbours(
    df: DataFrame, scope_cols: Sequence[str], text_col: str, label_col: ColumnOrName
) -> DataFrame:
    """Return each row of ``df`` once per group of one-edit matches that it belongs to.

    The new ``neighbour`` column is the group's minimum ``label_col``, including the row's own.
    These edges connect all strings that are one edit apart within a scope, and a string's minimum
    neighbour is the minimum label within one edit of it. Strings with no match are omitted.

    ``df`` must be cheap to read and have one row per scope and non-null string. The strings in a
    group then differ by a single character, so group size is bounded by the alphabet size.
    """
    length = F.length(text_col)
    wildcard_pos = F.col("_gap")
    wildcard_len = F.col("_covers")
    pattern = F.concat(
        F.left(text_col, wildcard_pos),
        F.substr(text_col, wildcard_pos + wildcard_len + 1),
    )
    pattern_key = F.when(length - wildcard_len < _DIGEST_LENGTH, pattern).otherwise(
        F.sha2(pattern, 256)
    )
    pattern_window = Window.partitionBy(*scope_cols, "_outside", "_gap", "_rest")
    return (
        _find_candidate_segments(df, scope_cols, text_col)
        .withColumn("_gap", F.explode(F.sequence("_start", "_end")))
        .withColumn("_covers", F.explode(F.lit([0, 1])))
        .filter(wildcard_pos + wildcard_len <= length)
        .withColumn("_rest", pattern_key)
        .select(
            *df.columns,
            F.min(label_col).over(pattern_window).alias("neighbour"),
            F.count("*").over(pattern_window).alias("_members"),
        )
        .filter("_members > 1")
        .drop("_members")
    )


def _find_candidate_segments(
    df: DataFrame, scope_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return each string with the ``_start`` and ``_end`` of each segment that may contain an edit.

    Segment bounds are based on the shorter string of a pair, so each string is processed twice: as
    the shorter and as the longer one. The segment count is the square root of the length, which
    balances the cost of this step and the next. ``_outside`` hashes everything outside the segment.
    """
    base_length = F.col("_size")
    segment_index = F.col("_segment")
    num_segments = F.ceil(F.sqrt(F.greatest(base_length, F.lit(1))))
    prefix = F.left(text_col, "_start")
    suffix = F.right(text_col, base_length - F.col("_end"))
    segments = (
        df.withColumn(
            "_size", F.explode(F.array(F.length(text_col), F.length(text_col) - 1))
        )
        .withColumn("_segment", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .withColumn("_start", (base_length * segment_index / num_segments).cast("int"))
        .withColumn(
            "_end", (base_length * (segment_index + 1) / num_segments).cast("int")
        )
        .withColumn(
            "_outside",
            F.xxhash64(*scope_cols, base_length, segment_index, prefix, suffix),
        )
    )
    shared_hashes = (
        segments.groupBy("_outside").count().filter("count > 1").select("_outside")
    )
    return lookup_join(segments, shared_hashes, "_outside", "inner")
