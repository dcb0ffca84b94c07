"""Monthly sales per territory, with closed months restated for late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_label, month_start
from tallymill.functions.money import sum_or_zero
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.scratch import materialize
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import TOTAL
from tallymill.sources.state import VersionedTable
from tallymill.sources.tables import Source, open_tables

_GRAIN_SCHEMA = {"month_start": "date", "salesterritorykey": "bigint"}
_LOAD_KEYS = ["month_start", "loaded_at"]
_DELIVERY_SCHEMA = {
    "loaded_at": "timestamp_ntz",
    "file": "string",
    "content": "decimal(38,0)",
}
_MEASURE_SCHEMA = {
    "closed_lines": "bigint",
    "closed_sales": TOTAL,
    "late_lines": "bigint",
    "late_sales": TOTAL,
}


def is_late() -> Column:
    """Return whether a line was loaded at or after month close (00:00 on day 2 of the next month)."""
    return F.col("loaded_at").cast("date") >= F.date_add(F.last_day("orderdate"), 2)


def delivery_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by load, file, month and territory, excluding lines with no order date.

    ``content`` is a checksum of all the file's lines for that load and month.
    """
    late, sales = is_late(), F.col("sales")
    metadata_columns = {
        "file": F.input_file_name(),
        "content": F.xxhash64(*sorted(sales_df.columns)),
    }
    return (
        sales_df.filter(all_not_null("orderdate"))
        .withColumns({**metadata_columns, "month_start": month_start("orderdate")})
        .groupBy(*_LOAD_KEYS, "file", "salesterritorykey")
        .agg(
            F.sum(F.col("content").cast("decimal(19,0)")).alias("content"),
            F.count_if(~late).alias("closed_lines"),
            sum_or_zero(F.when(~late, sales)).alias("closed_sales"),
            F.count_if(late).alias("late_lines"),
            sum_or_zero(F.when(late, sales)).alias("late_sales"),
        )
        .withColumn(
            "content", F.sum("content").over(Window.partitionBy(*_LOAD_KEYS, "file"))
        )
    )


class MonthlySalesTable:
    """Gold table of line counts and sales per month and territory, partitioned by month.

    A ledger tracks each delivery's totals, so the files of a load can be posted together or
    individually, in any order, and safely replayed.
    """

    def __init__(self, lake: Lake):
        self.gold = VersionedTable(
            lake.spark,
            lake.path("gold/monthly_territory_sales"),
            {**_GRAIN_SCHEMA, **_MEASURE_SCHEMA},
            part=month_label("month_start"),
        )
        self.ledger = VersionedTable(
            lake.spark,
            lake.path("state/monthly_territory_loads"),
            {**_GRAIN_SCHEMA, **_DELIVERY_SCHEMA, **_MEASURE_SCHEMA},
            part=month_label("month_start"),
        )

    def post(self, sales_df: DataFrame) -> None:
        """Merge sales lines into the totals, rewriting only the affected month partitions.

        A delivery is one file's lines for a load and month, and must be posted in a single call.
        If its content matches an existing delivery, it is skipped as a replay regardless of file
        name. Otherwise it replaces any earlier delivery of the same file, or is inserted as new.
        """
        incoming_df = materialize(delivery_totals(sales_df))
        months = self.ledger.parts_of(incoming_df)
        stored_df = self.ledger.read(months)
        new_df = _anti_join_entries(incoming_df, stored_df, "content")
        self.ledger.commit(
            new_df.unionByName(
                _anti_join_entries(stored_df, new_df.filter("file != ''"), "file")
            )
        )
        totals = (F.sum(measure).alias(measure) for measure in _MEASURE_SCHEMA)
        self.gold.commit(self.ledger.read(months).groupBy(*_GRAIN_SCHEMA).agg(*totals))

    def restatements(self) -> DataFrame:
        """Return original and restated sales for each month and territory with late lines."""
        changed_df = self.gold.read().filter("late_lines > 0")
        return changed_df.withColumn(
            "restated_sales", F.col("closed_sales") + F.col("late_sales")
        )


def late_sales_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build monthly totals from on-time lines, apply late lines, and report the restatements."""
    sales_df = open_tables(spark, source)["fact_sales"]
    table = MonthlySalesTable(Lake(spark, output))
    table.post(sales_df.filter(~is_late()))
    table.post(sales_df.filter(is_late()))
    return cast_decimals_to_double(table.restatements())


def _anti_join_entries(
    left_df: DataFrame, right_df: DataFrame, key_column: str
) -> DataFrame:
    """Return rows of ``left_df`` with no match in ``right_df`` on load, month and ``key_column``."""
    join_key = F.struct(*_LOAD_KEYS, key_column).alias("delivery")
    right_keys_df = right_df.select(join_key).distinct()
    return (
        left_df.select("*", join_key)
        .join(right_keys_df, "delivery", "left_anti")
        .drop("delivery")
    )
