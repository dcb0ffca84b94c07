"""Approximate dashboard metrics with small, bounded error, using one scan and no large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_start
from tallymill.functions.money import finite
from tallymill.operators import sketches
from tallymill.plans.orders import clean_orders
from tallymill.plans.star import DIMENSIONS
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
ACTIVITY_DAYS = {"active_30d": 30, "active_365d": 365}


def approx_distinct_by_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders, resellers and products per territory and month, with subtotals.

    Only monthly sketches are built from sales lines. Territory and grand totals merge them.
    """
    distinct_columns = {
        "approx_orders": "salesordernumber",
        "approx_resellers": "resellerkey",
        "approx_products": "productkey",
    }
    monthly_sketches = (
        open_tables(spark, source)["fact_sales"]
        .groupBy("salesterritorykey", month_start("orderdate").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                sketches.distinct_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )
    grain = F.get(F.lit(["month", "territory", "all"]), F.bit_count(F.grouping_id()))
    rolled_up = monthly_sketches.rollup("salesterritorykey", "month_start").agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        *(sketches.merged_estimate(name).alias(name) for name in distinct_columns),
    )
    return rolled_up.select("grain", *monthly_sketches.columns)


def approx_order_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order amount percentiles per country and category, to validate tier thresholds."""
    orders = clean_orders(open_tables(spark, source)["customer_orders"])
    valid_orders = orders.filter(finite("order_amount").isNotNull())
    estimates = sketches.quantiles(
        valid_orders, ["country", "category"], "order_amount", PERCENTILES
    )
    return estimates.withColumnRenamed("value_count", "amount_count")


def approx_dominant_sales_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: dimension keys estimated to cover at least ``share`` of sales lines."""
    lines = open_tables(spark, source)["fact_sales"]
    heavy_hitters = sketches.frequent_values(
        lines, [dim.key for dim in DIMENSIONS], share
    )
    return heavy_hitters.toDF("key_column", "key_value", "approx_lines", "total_lines")


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers over the trailing 30 and 365 days for each order date."""
    daily_sketches = materialize(
        open_tables(spark, source)["customer_orders"]
        .filter(all_not_null("order_date", "customer_id"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_rows"),
            sketches.distinct_sketch("customer_id").alias("seen"),
        )
    )
    active_counts = sketches.trailing_distinct(
        daily_sketches, "order_date", "seen", ACTIVITY_DAYS
    )
    return daily_sketches.drop("seen").join(active_counts, "order_date")
