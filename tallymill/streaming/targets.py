"""Streaming job that tracks month-to-date sales against monthly targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_label, month_start
from tallymill.functions.money import sum_or_zero
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.increments import merge_totals
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import TOTAL
from tallymill.sources.state import VersionedTable
from tallymill.sources.tables import Source, open_tables
from tallymill.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_foreach_batch,
)

_EMPLOYEE_MONTH_KEYS = ["employeekey", "month_start"]
_EMPLOYEE_DAY_KEYS = ["employeekey", "orderdate"]
_DAILY_TYPES = {"employeekey": "bigint", "orderdate": "date", "sales": TOTAL}
_PROGRESS_TYPES = {
    "employeekey": "bigint",
    "month_start": "date",
    "target": TOTAL,
    "actual_sales": TOTAL,
    "reached_on": "date",
}


def positive_targets(targets_df: DataFrame) -> DataFrame:
    """Sum targets by employee and month, keeping only positive totals."""
    return (
        targets_df.filter(all_not_null("employeekey", "targetmonth"))
        .groupBy("employeekey", month_start("targetmonth").alias("month_start"))
        .agg(F.sum("target").alias("target"))
        .filter("target > 0")
    )


def target_progress(targets_df: DataFrame, daily_sales_df: DataFrame) -> DataFrame:
    """Return each monthly target with total sales and the first date cumulative sales met it."""
    month_to_date_window = Window.partitionBy(_EMPLOYEE_MONTH_KEYS).orderBy("orderdate")
    daily_df = daily_sales_df.withColumn("month_start", month_start("orderdate"))
    cumulative_df = daily_df.withColumn(
        "to_date", F.sum("sales").over(month_to_date_window)
    )
    reached_date = F.when(F.col("to_date") >= F.col("target"), F.col("orderdate"))
    return (
        targets_df.join(cumulative_df, _EMPLOYEE_MONTH_KEYS, "left")
        .groupBy(*_EMPLOYEE_MONTH_KEYS, "target")
        .agg(
            sum_or_zero("sales").alias("actual_sales"),
            F.min(reached_date).alias("reached_on"),
        )
    )


def stream_target_reached(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream sales and record the date on which each employee reached each monthly target.

    State is stored per employee and day, so a late-arriving record counts toward its order date and
    can change or clear ``reached_on``. Each micro-batch recomputes only the affected months.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    targets_df = positive_targets(tables["targets_csv"])
    target_month = month_label("month_start")
    daily_table = VersionedTable(
        spark,
        lake.path("state/employee_daily_sales"),
        _DAILY_TYPES,
        month_label("orderdate"),
    )
    progress_table = VersionedTable(
        spark, lake.path("gold/target_progress"), _PROGRESS_TYPES, target_month
    )
    # Version 0 holds every target before any sales arrive, so batch N commits version N + 1.
    if not progress_table.versions():
        progress_table.commit(target_progress(targets_df, daily_table.read(parts=())))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = batch_df.groupBy(_EMPLOYEE_DAY_KEYS).agg(
            F.sum("sales").alias("sales")
        )
        daily_table.commit(
            merge_totals(
                daily_table.read_parts_of(batch_df), batch_totals_df, _EMPLOYEE_DAY_KEYS
            ),
            batch_id,
        )
        affected_months = daily_table.parts_in(batch_id)
        affected_targets_df = targets_df.filter(target_month.isin(*affected_months))
        progress_table.commit(
            target_progress(affected_targets_df, daily_table.read(affected_months)),
            batch_id + 1,
        )

    sales_stream = read_table_stream(
        tables, "sales_csv", list(_DAILY_TYPES), pace
    ).dropna()
    run_foreach_batch(sales_stream, process_batch, lake, "target_progress", pace)
    return cast_decimals_to_double(progress_table.read())
