"""Parallel readers for numbered text lines and multiline delimited records."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import running_totals
from tallymill.scratch import materialize
from tallymill.sources.delimited import Dialect

_BLOCK_KEYS = ["file", "block_start"]
_LINE_KEYS = ["file", "line_no"]


def decoded_path(uri_col: str) -> Column:
    """Decode a URL-encoded file path reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``file``, 1-based ``line_no`` and ``raw_line`` without its line feed.

    Large files are read in parallel blocks. Each task numbers its own lines, and the line counts
    of preceding blocks supply the offset within the file, which avoids sorting the text.
    """
    lines = materialize(
        spark.read.text(paths, lineSep="\n").select(
            decoded_path("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(_BLOCK_KEYS)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*_BLOCK_KEYS, (cumulative_lines - F.col("last_serial")).alias("shift"))
    )
    return lookup_join(lines, offsets, _BLOCK_KEYS).selectExpr(
        "file", "serial + shift AS line_no", "raw_line"
    )


def may_have_open_quote(line: Column, dialect: Dialect) -> Column:
    """Check whether the line may end inside a quoted value. Ambiguous quoting counts as open."""
    separator = re.escape(dialect.separator)
    escape = re.escape(dialect.escape)
    content_pattern = (
        '[^"]++|""' if dialect.escape == '"' else f'[^"{escape}]++|{escape}.'
    )
    field_pattern = f'(?>"(?:{content_pattern})*+"|[^"{separator}]*+)'
    return line.contains('"') & ~line.rlike(
        rf"(?s)\A\ufeff?{field_pattern}(?:{separator}{field_pattern})*+\r?\z"
    )


def read_multiline_records(
    spark: SparkSession, paths: list[str], dialect: Dialect
) -> DataFrame | None:
    """Return materialized ``record`` strings, excluding headers and keeping embedded line breaks.

    Lines with an odd quote count alternately open and close a multiline record. Only those lines
    are sorted, and only multiline records are shuffled. Returns None if malformed quoting makes
    the count unreliable, in which case the files must be read sequentially.
    """
    lines = read_numbered_lines(spark, paths)
    multiline_index = _find_multiline_record_lines(lines, dialect)
    if multiline_index is None:
        return None
    tagged_lines = lookup_join(lines, multiline_index, _LINE_KEYS)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "raw_line")))[
        "raw_line"
    ]
    multiline_records = (
        tagged_lines.filter("first > 0")
        .groupBy("file", "first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    all_records = (
        tagged_lines.filter("first IS NULL")
        .select(*_LINE_KEYS, "raw_line")
        .union(multiline_records)
    )
    record = F.regexp_replace("raw_line", r"\r\z", "").alias("record")
    records = materialize(all_records.select("line_no", record))
    is_blank_header = F.expr("line_no = 1 AND trim(record) = ''")
    if not records.filter(
        is_blank_header | may_have_open_quote(F.col("record"), dialect)
    ).isEmpty():
        return None
    return records.filter("line_no > 1 AND trim(record) != ''").select("record")


def _find_multiline_record_lines(
    lines: DataFrame, dialect: Dialect
) -> DataFrame | None:
    """Map each multiline record's lines to its ``first`` line number. Return None if ambiguous."""
    line, quote = F.col("raw_line"), F.lit('"')
    stripped_line = (
        line
        if dialect.escape == '"'
        else F.regexp_replace(line, rf"\{dialect.escape}.", "")
    )
    odd_quote_lines = lines.filter(F.regexp_count(stripped_line, quote) % 2 == 1)
    boundaries = materialize(
        running_totals(odd_quote_lines, ["line_no"], {"turn": F.lit(1)}, "file")
    )
    is_record_start = F.col("running_turn") % 2 == 1
    balanced_line = F.when(is_record_start, F.concat(line, quote)).otherwise(
        F.concat(quote, line)
    )
    is_ambiguous = F.expr("overall_turn % 2 = 1 OR line_no = 1") | may_have_open_quote(
        balanced_line, dialect
    )
    if not boundaries.filter(is_ambiguous).isEmpty():
        return None
    spans = boundaries.groupBy("file", F.expr("(running_turn + 1) DIV 2")).agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    return materialize(
        spans.selectExpr("file", "explode(sequence(first, last)) line_no", "first")
    )
