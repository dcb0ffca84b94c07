"""Text normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def simplified(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only letters and digits; null if the result is empty."""
    return null_if_empty(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", ""))


def distinct_words(text: ColumnOrName) -> Column:
    """Tokenize the text into an array of distinct letter sequences and digit sequences."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)
    )
