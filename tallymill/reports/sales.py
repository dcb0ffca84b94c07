"""Sales reports by dimension, month and order."""

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_index, month_start
from tallymill.functions.money import zero_if_null, percent_of, profit, rounded_sum
from tallymill.functions.vocabulary import value_tier
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.star import (
    DIMENSIONS,
    enrich,
    deduplicate_dimension,
    weighted_lines,
    weighted_sum,
)
from tallymill.plans.summaries import SUMMARY_GROUPS, subtotals
from tallymill.sources.tables import Source, open_tables


def enriched_sales_without_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return enriched sales with exactly one row per sales line, so totals match the fact table.

    Each dimension is deduplicated by key before the join.
    """
    tables = open_tables(spark, source)
    deduplicated_dims = open_tables(
        spark, {dim.table: deduplicate_dimension(dim, tables) for dim in DIMENSIONS}
    )
    return cast_decimals_to_double(enrich(tables["fact_sales"], deduplicated_dims))


def sales_summary_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube over the three gold summary dimensions, with all subtotals and the grand total.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4 = region, 2 = salesperson,
    1 = category) that distinguishes subtotals from null group values. Lines are pre-aggregated to
    the finest grain, so only those rows are expanded across the eight grouping sets.
    """
    tables = open_tables(spark, source)
    dims = list(SUMMARY_GROUPS.values())
    columns = list(chain(*dims))
    grouping_sets = [
        list(chain(*subset))
        for n in range(len(dims) + 1)
        for subset in combinations(dims, n)
    ]
    rolled_up = sum(
        F.grouping(dim[0]) * 2**bit for bit, dim in enumerate(reversed(dims))
    )
    base_totals = subtotals(
        weighted_lines(tables["fact_sales"], tables, columns), columns
    )
    cube = base_totals.groupingSets(grouping_sets, *columns).agg(
        rolled_up.alias("rolled_up"),
        F.sum("total_orders").alias("total_orders"),
        rounded_sum("total_sales").alias("total_sales"),
        F.sum("total_profit").alias("total_profit"),
    )
    return cast_decimals_to_double(cube.select("rolled_up", *base_totals.columns))


def monthly_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales per country and category with month-on-month and year-on-year growth.

    Growth is null when the comparison month has no lines or its sales total zero.
    """
    tables = open_tables(spark, source)
    group_cols = ["Country", "ProductCategory"]
    monthly = (
        weighted_lines(
            tables["fact_sales"].filter(all_not_null("orderdate")), tables, group_cols
        )
        .groupBy(*group_cols, month_start("orderdate").alias("month_start"))
        .agg(zero_if_null(weighted_sum(F.col("sales"))).alias("total_sales"))
    )
    month_window = Window.partitionBy(group_cols).orderBy(month_index("month_start"))

    def growth_pct(months: int) -> Column:
        prior_sales = F.max("total_sales").over(
            month_window.rangeBetween(-months, -months)
        )
        return percent_of(F.col("total_sales") - prior_sales, F.abs(prior_sales))

    return cast_decimals_to_double(
        monthly.withColumns(
            {"month_growth_pct": growth_pct(1), "year_growth_pct": growth_pct(12)}
        )
    )


def sales_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order number with its date, counts, sales, profit and value tier."""
    orders = (
        open_tables(spark, source)["fact_sales"]
        .filter(all_not_null("salesordernumber"))
        .groupBy("salesordernumber")
        .agg(
            F.min("orderdate").alias("orderdate"),
            F.count("*").alias("line_count"),
            F.count_distinct("productkey").alias("product_count"),
            F.sum("quantity").alias("total_quantity"),
            rounded_sum("sales").alias("total_sales"),
            F.sum(profit()).alias("total_profit"),
        )
    )
    return cast_decimals_to_double(
        orders.withColumn("value_tier", value_tier("total_sales"))
    )
