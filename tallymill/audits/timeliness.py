"""Audits of late-arriving sales lines and nightly load volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import is_real_date, load_date, month_start
from tallymill.functions.labels import first_match
from tallymill.functions.money import sum_or_zero
from tallymill.operators.columns import union_by_name
from tallymill.plans.star import FACT_COLUMNS
from tallymill.sources.tables import Source, open_tables

DELAY_THRESHOLDS_DAYS = (1, 7, 30, 90)


def sales_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of lines loaded within 1, 7, 30 and 90 days for each order month.

    This shows how long late-arriving data keeps changing a month's figures, and therefore when
    the month can safely be closed.
    """
    sales_df = open_tables(spark, source)["fact_sales"].filter(
        is_real_date("orderdate")
    )
    lag_days = F.datediff(load_date(), "orderdate")
    share_columns = (
        (F.count_if(lag_days <= threshold) / F.count("*")).alias(
            f"share_within_{threshold}d"
        )
        for threshold in DELAY_THRESHOLDS_DAYS
    )
    return sales_df.groupBy(month_start("orderdate").alias("month_start")).agg(
        F.count("*").alias("line_count"),
        *share_columns,
        F.max(lag_days).alias("longest_lag_days"),
    )


def nightly_load_monitor(
    spark: SparkSession, source: Source, weeks: int = 8, factor: float = 2
) -> DataFrame:
    """Flag dates whose sales load is missing or over ``factor`` times above or below the baseline.

    The baseline is the median line count for the same weekday over the preceding ``weeks`` weeks.
    ``resent_lines`` counts lines already loaded on an earlier date. The result has one row per
    date from the first load to the last, and later loads never change earlier rows.
    """
    sales_df = open_tables(spark, source)["fact_sales"].filter(
        all_not_null("loaded_at")
    )
    daily_counts_df = _daily_load_counts(
        sales_df.select(*FACT_COLUMNS, load_date().alias("load_date"))
    )
    weekday_window = Window.partitionBy(F.dayofweek("load_date")).orderBy("load_date")
    rolling_median = F.percentile("line_count", 0.5).over(
        weekday_window.rowsBetween(-weeks, -1)
    )
    line_count = F.col("line_count")
    baseline = F.col("usual_lines")
    status_cases = [
        (line_count == 0, "missing"),
        (baseline.isNull() | (baseline == 0), "no_baseline"),
        (line_count * factor < baseline, "low"),
        (line_count > baseline * factor, "high"),
    ]
    with_baseline_df = daily_counts_df.withColumn("usual_lines", rolling_median)
    return with_baseline_df.withColumn("load_status", first_match(status_cases, "ok"))


def _daily_load_counts(sales_df: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``resent_lines`` per calendar date.

    A line counts as new on its first load date and as resent on later dates. Using two
    aggregations instead of a join collapses heavily duplicated lines before the shuffle.
    """
    counts_df = sales_df.groupBy(*FACT_COLUMNS, "load_date").count()
    first_seen_df = counts_df.groupBy(*FACT_COLUMNS).agg(
        F.min(F.struct("load_date", "count")).alias("first")
    )
    date_range_df = sales_df.agg(
        F.sequence(F.min("load_date"), F.max("load_date")).alias("dates")
    )
    combined_df = union_by_name(
        [
            date_range_df.selectExpr("explode(dates) AS load_date"),
            sales_df.selectExpr("load_date", "1 AS lines"),
            first_seen_df.selectExpr("first.load_date", "first.count AS new_lines"),
        ]
    )
    line_count = sum_or_zero("lines")
    return combined_df.groupBy("load_date").agg(
        line_count.alias("line_count"),
        (line_count - sum_or_zero("new_lines")).alias("resent_lines"),
    )
