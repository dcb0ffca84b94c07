"""Find and replace text spans using only built-in Spark functions, without a shuffle."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element when it is used inside a lambda.
    """
    return F.transform(F.array(value), body)[0]


def find_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(start, end, value)`` for each leftmost non-overlapping regex match.

    The offsets cover the full match, and ``value`` is the text captured by ``group``. The pattern
    must not match the empty string. Spark only reports the first match's position, so offsets are
    computed as a cumulative sum of match and gap lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda x: F.length(x))

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def with_value(span: Column, value: Column) -> Column:
        return span.withField("value", value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(get_lengths(gaps), get_lengths(matches), lambda a, b: a + b)
        spans = F.zip_with(matches, prefix_scan(deltas, operator.add), build_span)
        if group:
            spans = F.zip_with(
                spans, F.regexp_extract_all(text, F.lit(pattern), group), with_value
            )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each of ``spans (start, end)`` with ``placeholder``; return null if there are none.

    Spans may be in any order, and overlapping spans share one placeholder.
    """

    def replace_spans(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder))
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        # Spark's substring scans from the start of the text, whereas arrays allow random access.
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        characters = F.split(text, "")
        masked = let(
            max_ends,
            lambda ends: let(
                characters, lambda x: replace_spans(sorted_spans, ends, x)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked)

    return let(F.sort_array(spans), mask_sorted_spans)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of a non-empty array of non-negative numbers.

    Appending copies the array, so a sequential scan would take quadratic time. This uses a
    Hillis-Steele scan instead, combining the array with itself shifted by 1, 2, 4 and so on.
    """

    def combine_shifted(acc: Column, level: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(F.lit(2), level).cast("int"))
        shifted = F.slice(F.concat(zeros, acc), 1, F.size(acc))
        return F.zip_with(acc, shifted, lambda a, b: combine(a, b))

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
        return F.aggregate(levels, values, combine_shifted)

    return let(numbers, scan)
