"""FIFO matching of returned units to their original purchases.

Purchased units are numbered sequentially per account (reseller and product). Each purchase covers
a range of those numbers, as does the matched part of each return. Splitting at every range boundary
gives segments that each belong to one purchase and one return, which avoids joining the two.

Lines are pre-aggregated by day, so window partition size is bounded by the number of days rather
than the number of lines. The parallelism of both the aggregation and the windows scales with the
input row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import is_real_date
from tallymill.functions.money import safe_divide, sum_or_zero
from tallymill.operators.portions import aggregate_small_groups, portioned
from tallymill.sources.tables import Source, open_tables

_ACCOUNT_KEYS = ("resellerkey", "productkey")


def sales_return_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each day's returns to the reseller's oldest open purchases of the same product.

    A return only matches purchases on or before its date. Unmatched units get a row with a null
    ``purchase_date`` and are never matched to later purchases. Refunds are prorated by units. Lines
    without a reseller, product, valid date or non-zero quantity are excluded.
    """
    lines = open_tables(spark, source)["fact_sales"]
    segments = _match_unit_ranges(
        _build_unit_ranges(
            portioned(_aggregate_daily_units(lines), _ACCOUNT_KEYS, lines.count())
        )
    )
    prorated_refund = F.col("refund.sales").cast("double") * safe_divide(
        "units", "refund.units"
    )
    return segments.filter("refund IS NOT NULL AND units > 0").select(
        *_ACCOUNT_KEYS,
        F.col("refund.orderdate").alias("return_date"),
        "purchase_date",
        F.col("units").alias("returned_units"),
        prorated_refund.alias("returned_sales"),
    )


def _aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum units ``bought``, units ``returned`` and refunded ``sales`` per account and day."""
    units = F.col("quantity").cast("long")
    valid_lines = lines.filter(
        all_not_null(*_ACCOUNT_KEYS) & is_real_date("orderdate") & (units != 0)
    )
    return aggregate_small_groups(
        valid_lines,
        [*_ACCOUNT_KEYS, "orderdate"],
        sum_or_zero(F.when(units > 0, units)).alias("bought"),
        sum_or_zero(F.when(units < 0, -units)).alias("returned"),
        sum_or_zero(F.when(units < 0, F.col("sales"))).alias("sales"),
    )


def _build_unit_ranges(daily: DataFrame) -> DataFrame:
    """Compute the ``last_unit`` of each purchase and return, using 0 for ``unmatched`` units.

    The cumulative unmatched count is the running maximum of cumulative returns minus purchases.
    """
    date_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("orderdate")
    totals = daily.withColumns(
        {
            f"all_{name}": F.sum(name).over(date_window)
            for name in ("bought", "returned")
        }
    )
    excess_returns = F.greatest(F.col("all_returned") - F.col("all_bought"), F.lit(0))
    totals = totals.withColumn("all_unmatched", F.max(excess_returns).over(date_window))
    unmatched_delta = F.col("all_unmatched") - F.lag("all_unmatched", default=0).over(
        date_window
    )

    def build_range(
        last_unit: str, purchase_date=None, refund=None, unmatched=None
    ) -> Column:
        fields = {
            "purchase_date": purchase_date,
            "refund": refund,
            "unmatched": unmatched,
        }
        field_cols = (F.lit(value).alias(name) for name, value in fields.items())
        return F.struct(F.expr(last_unit).alias("last_unit"), *field_cols)

    refund = F.struct("orderdate", F.col("returned").alias("units"), "sales")
    unmatched = F.col("unmatched")
    cumulative_matched = "all_returned - all_unmatched"
    ranges = F.array(
        F.when(
            F.col("bought") > 0,
            build_range("all_bought", purchase_date=F.col("orderdate")),
        ),
        F.when(
            F.col("returned") > unmatched,
            build_range(cumulative_matched, refund=refund),
        ),
        F.when(unmatched > 0, build_range("0L", refund=refund, unmatched=unmatched)),
    )
    return totals.withColumn("unmatched", unmatched_delta).select(
        *_ACCOUNT_KEYS, F.inline(F.array_compact(ranges))
    )


def _match_unit_ranges(ranges: DataFrame) -> DataFrame:
    """Return each segment's ``units`` with the earliest purchase and return that cover it."""
    descending_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy(F.desc("last_unit"))
    is_matched = F.isnull("unmatched")
    segment_length = F.col("last_unit") - F.lead("last_unit", default=0).over(
        descending_window
    )
    refund = F.when(is_matched, F.min("refund").over(descending_window)).otherwise(
        F.col("refund")
    )
    return ranges.select(
        *_ACCOUNT_KEYS,
        F.when(is_matched, F.min("purchase_date").over(descending_window)).alias(
            "purchase_date"
        ),
        refund.alias("refund"),
        F.coalesce("unmatched", segment_length).alias("units"),
    )
