"""Splitting of delimited lines and strict field parsing.

Spark's CSV reader and casts are permissive: they trim, parse ``2024-1`` as a date and repair broken
quotes. To detect malformed lines, each field here must match a pattern before it is cast.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import null_if_empty

# Possessive quantifiers avoid recursion in the JVM regex engine, regardless of line length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_QUOTED_SEGMENT = r'"[^"]*+(?:"|\z)'

_INTEGER = r"-?[0-9]++"
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UP_TO_14_DIGITS = (
    r"[0-9]{1,14}|[0-9]{1,3}(?:,[0-9]{3}){1,3}|[0-9]{1,2}(?:,[0-9]{3}){4}"
)
_AMOUNT = rf"\$?(?:{_UP_TO_14_DIGITS})(?:\.[0-9]{{1,4}})?"
_MONEY = rf"-?{_AMOUNT}|\({_AMOUNT}\)"


def split_plain(line: Column, separator: str) -> Column:
    """Split the line on every separator, treating quotes as ordinary characters."""
    return F.split(line, re.escape(separator))


def split_record(line: Column, separator: str = ",") -> Column:
    """Split an RFC 4180 record into unquoted fields, or return null if it is malformed."""
    sep = re.escape(separator)
    field = rf'(?>{_QUOTED_FIELD}|[^"{sep}]*+)'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){sep}")
    )
    return F.when(~line.contains('"'), split_plain(line, separator)).when(
        _is_full_match(line, f"{field}(?:{sep}{field})*+"),
        F.transform(fields, _unquote),
    )


def split_outside_quotes(line: Column, separator: str = ",") -> Column:
    """Split a possibly malformed line on separators that follow an even number of quotes.

    Quoted segments collapse to one quote character, so the result is only suitable for counting
    fields and comparing them with unquoted names.
    """
    return split_plain(F.regexp_replace(line, _QUOTED_SEGMENT, '"'), separator)


def parse_money(text: Column) -> Column:
    """Parse an amount like ``$1,200.50``, ``-$3.10``, ``($3.10)`` or ``45.00``; null if invalid."""
    normalized = F.translate(text, "($,)", "-")
    return F.when(_is_full_match(text, _MONEY), normalized.try_cast("decimal(18,4)"))


def _make_parser(pattern: str, data_type: str) -> Callable[[Column], Column]:
    return lambda text: F.when(_is_full_match(text, pattern), text.try_cast(data_type))


# Field parsers by type name. Each returns null for empty or invalid input.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": _make_parser(_INTEGER, "int"),
    "bigint": _make_parser(_INTEGER, "bigint"),
    "double": _make_parser(_NUMBER, "double"),
    "date": _make_parser(_DATE, "date"),
    "money": parse_money,
    "string": null_if_empty,
}


def infer_narrowest_type(text: Column) -> Column:
    """Infer the first matching type of int, bigint, double, date and string; null if empty."""
    numeric_type = (
        F.when(text.contains("."), "double")
        .when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(_is_full_match(text, _NUMBER), numeric_type)
        .when(PARSERS["date"](text).isNotNull(), "date")
        .when(text != "", "string")
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
