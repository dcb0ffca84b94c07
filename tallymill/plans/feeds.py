"""Parse lines from landed files into typed rows, with a rejection reason for each invalid line.

The input has one row per line: ``file_name``, ``line_no`` (1-based), ``feed`` and ``raw_line``.
Each file's header is joined to its lines, so even a single large file is parsed in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import PARSERS, split_plain, split_record
from tallymill.functions.labels import all_matches, first_match
from tallymill.functions.text import null_if_empty
from tallymill.operators.joins import lookup_join

LOCATION_COLUMNS = ("file_name", "line_no")

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Feed:
    """The expected schema and format of a feed's files.

    ``columns`` maps header names to types. If ``by_name`` is true, columns may be in any order and
    extra columns are allowed; otherwise the header must match exactly. If ``quoted`` is false,
    quotes are treated as literal characters.
    """

    name: str
    columns: Mapping[str, str]
    separator: str = ","
    quoted: bool = True
    by_name: bool = False


SALES_FEED = Feed(
    "fact_sales",
    {
        "SalesOrderNumber": "string",
        "OrderDate": "date",
        "ProductKey": "bigint",
        "ResellerKey": "bigint",
        "EmployeeKey": "bigint",
        "SalesTerritoryKey": "bigint",
        "Quantity": "int",
        "Sales": "double",
        "Cost": "double",
    },
    by_name=True,
)
ORDERS_FEED = Feed(
    "customer_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "category": "string",
        "order_amount": "double",
        "status": "string",
        "country": "string",
        "order_date": "date",
    },
)
MONEY_TEXT_FEED = Feed(
    "sales_csv",
    {
        "salesordernumber": "string",
        "productkey": "bigint",
        "employeekey": "bigint",
        "quantity": "int",
        "unitprice": "money",
        "sales": "money",
        "cost": "money",
    },
)
SALESPERSON_FEED = Feed(
    "salesperson",
    {
        "EmployeeKey": "bigint",
        "EmployeeID": "bigint",
        "Salesperson": "string",
        "Title": "string",
        "UPN": "string",
    },
    separator="\t",
    quoted=False,
)
FEEDS = (SALES_FEED, ORDERS_FEED, MONEY_TEXT_FEED, SALESPERSON_FEED)


def line_text() -> Column:
    """Return the raw line with one trailing carriage return removed, if present."""
    raw_line = F.col("raw_line")
    return F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``feed``, ``file_name`` and ``header`` (first line, BOM removed)."""
    header = F.regexp_replace(line_text(), rf"\A{_BYTE_ORDER_MARK}", "")
    return lines.filter("line_no = 1").select(
        "feed", "file_name", header.alias("header")
    )


def bind_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Join each of the feed's lines to the column layout of its file.

    ``positions`` holds the positions of the feed's columns among the file's ``field_count`` fields.
    Both are null if the header is missing or invalid. Valid header lines are dropped.
    """
    feed_lines = lines.filter(F.col("feed") == feed.name)
    expected = list(feed.columns)
    actual = split_plain(F.col("header"), feed.separator)
    if feed.by_name:
        matched = F.filter(actual, lambda name: name.isin(expected))
        is_valid_header = F.sort_array(matched) == F.lit(sorted(expected))
    else:
        is_valid_header = F.col("header") == feed.separator.join(expected)
    positions = F.array(*(F.array_position(actual, name) for name in expected)).cast(
        "array<int>"
    )
    layouts = (
        file_headers(feed_lines)
        .filter(is_valid_header)
        .select(
            "file_name",
            F.size(actual).alias("field_count"),
            positions.alias("positions"),
        )
    )
    return lookup_join(feed_lines, layouts, "file_name").filter(
        "line_no > 1 OR field_count IS NULL"
    )


def skipped_files(lines_with_layout: DataFrame) -> DataFrame:
    """Count the lines of each file without a valid header, given :func:`bind_headers` output."""
    skipped_lines = lines_with_layout.filter("field_count IS NULL")
    return skipped_lines.groupBy("file_name").agg(F.count("*").alias("line_count"))


def parse_lines(lines_with_layout: DataFrame, feed: Feed) -> DataFrame:
    """Parse :func:`bind_headers` output into the feed's typed columns and a rejection ``reason``.

    The reason is null for valid lines. A field that fails type conversion is null, as are all
    fields of a line that cannot be split. Only rejected lines keep their ``raw_line``.
    """
    line, fields = F.col("_line"), F.col("_fields")
    split_fields = split_record if feed.quoted else split_plain
    field_count_matches = F.size(fields) == F.col("field_count")
    raw_values = {
        name: F.when(
            field_count_matches, F.element_at(fields, F.col("positions")[index])
        )
        for index, name in enumerate(feed.columns)
    }
    parsed_values = {
        name: PARSERS[dtype](F.col(f"_{name}")) for name, dtype in feed.columns.items()
    }
    type_errors = {
        f"invalid_{name}": F.expr(f"_{name} != '' AND {name} IS NULL")
        for name in parsed_values
    }
    line_errors = [
        (F.isnull("field_count"), "unusable_header"),
        (line == "", "empty_line"),
        (line == feed.separator.join(feed.columns), "repeated_header"),
        (F.isnull(fields), "broken_quotes"),
        (~field_count_matches, "wrong_field_count"),
    ]
    return (
        lines_with_layout.withColumn("_line", line_text())
        .withColumn("_fields", split_fields(line, feed.separator))
        .withColumns({f"_{name}": raw_value for name, raw_value in raw_values.items()})
        .withColumns(parsed_values)
        .withColumn(
            "reason", first_match(line_errors, null_if_empty(all_matches(type_errors)))
        )
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("raw_line")))
        .select(*LOCATION_COLUMNS, *feed.columns, "reason", "raw_line")
    )
