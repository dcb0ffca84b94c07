"""Ingest landed files, which may contain malformed headers, lines and fields."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans import feeds
from tallymill.plans.feeds import LOCATION_COLUMNS, Feed
from tallymill.plans.orders import ORDER_COLUMNS, clean_orders
from tallymill.plans.summaries import product_summary
from tallymill.scratch import materialize
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import Source, open_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A feed's accepted rows and the write result for its quarantined rows."""

    accepted: DataFrame
    accepted_count: int
    rejected: WriteResult


def load_feed(lines: DataFrame, feed: Feed, lake: Lake) -> LoadResult:
    """Parse a feed once and overwrite ``quarantine/landed_<feed>`` with the rejected lines.

    Each quarantined row records its file, line number, reason and raw text. If a file has no valid
    header, all its lines are quarantined, including the first, since it may be data.
    """
    metrics = Observation()
    parsed = feeds.parse_lines(feeds.bind_headers(lines, feed), feed)
    parsed = materialize(
        parsed.observe(metrics, F.count_if(F.isnull("reason")).alias("accepted"))
    )
    rejected = parsed.filter("reason IS NOT NULL").select(
        *LOCATION_COLUMNS, "reason", "raw_line"
    )
    quarantine_result = lake.write_parquet(rejected, f"quarantine/landed_{feed.name}")
    accepted_count = metrics.get["accepted"]
    log.info(
        "%s: accepted %d lines, rejected %d",
        feed.name,
        accepted_count,
        quarantine_result.row_count,
    )
    return LoadResult(
        parsed.filter("reason IS NULL").drop("reason", "raw_line"),
        accepted_count,
        quarantine_result,
    )


def landed_orders_to_silver(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load landed order files: publish valid lines as cleaned orders and quarantine the rest."""
    lake = Lake(spark, output)
    result = load_feed(
        open_tables(spark, source)["landed_lines"], feeds.ORDERS_FEED, lake
    )
    cleaned = clean_orders(result.accepted, keep=LOCATION_COLUMNS)
    silver_orders = cleaned.select(
        *LOCATION_COLUMNS, *ORDER_COLUMNS, "customer_segment"
    )
    parquet_result, _ = lake.write_both(silver_orders, "silver/landed_customer_orders")
    return parquet_result.read()


def money_text_product_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the product summary from landed sales files with amounts like ``$1,200.50``.

    Lines with unparseable amounts are quarantined rather than silently omitted from the sums.
    """
    lake = Lake(spark, output)
    result = load_feed(
        open_tables(spark, source)["landed_lines"], feeds.MONEY_TEXT_FEED, lake
    )
    summary = lake.write_csv(
        product_summary(result.accepted), "transformed/landed_product_summary"
    )
    return cast_decimals_to_double(summary.read())


def salesperson_tsv_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    separator: str = "\t",
) -> DataFrame:
    """Read landed salesperson files, which are tab-separated despite their file names.

    Rejected lines are quarantined, and skipped files are listed in the quarantine area.
    """
    lake = Lake(spark, output)
    lines = open_tables(spark, source)["landed_lines"]
    feed = replace(feeds.SALESPERSON_FEED, separator=separator)
    _report_skipped_files(feeds.bind_headers(lines, feed), feed, lake)
    return load_feed(lines, feed, lake).accepted


def landed_sales_csv_scan(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Read landed sales files by header name, flagging malformed lines instead of dropping them.

    Files missing a required column are skipped and listed in the quarantine area.
    """
    feed = feeds.SALES_FEED
    lines_with_headers = feeds.bind_headers(
        open_tables(spark, source)["landed_lines"], feed
    )
    _report_skipped_files(lines_with_headers, feed, Lake(spark, output))
    readable = lines_with_headers.filter(
        F.isnotnull("field_count") & (feeds.line_text() != "")
    )
    parsed = feeds.parse_lines(readable, feed)
    return parsed.select(
        *LOCATION_COLUMNS, *feed.columns, F.isnotnull("reason").alias("malformed")
    )


def _report_skipped_files(
    lines_with_headers: DataFrame, feed: Feed, lake: Lake
) -> None:
    report = lake.write_csv(
        feeds.skipped_files(lines_with_headers), f"quarantine/skipped_{feed.name}_files"
    )
    if report.row_count:
        log.info("%s: skipped %d files for their header", feed.name, report.row_count)
