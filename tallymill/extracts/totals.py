"""Control totals by key, computed directly from the exports so join fan-out cannot inflate them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import mean, profit, rounded_sum
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.employees import all_time_actuals
from tallymill.plans.summaries import summary_sort_order, sales_measures
from tallymill.sources.tables import Source, open_tables


def totals_by_reseller(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per reseller key."""
    return _aggregate_fact_sales(
        spark, source, ["resellerkey"], *sales_measures("sales", profit())
    )


def totals_by_territory_and_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per territory key and employee key."""
    keys = ["salesterritorykey", "employeekey"]
    return _aggregate_fact_sales(
        spark, source, keys, *sales_measures("sales", profit())
    )


def products_by_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per product key, by sales descending with nulls last."""
    totals = _aggregate_fact_sales(
        spark, source, ["productkey"], *sales_measures("sales", profit())
    )
    return totals.orderBy(summary_sort_order(["productkey"]))


def lines_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales lines per order date."""
    return _aggregate_fact_sales(
        spark, source, ["orderdate"], F.count("*").alias("line_count")
    )


def numbered_lines_by_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales lines with a non-null order number per territory key."""
    order_count = F.count("salesordernumber").alias("order_count")
    return _aggregate_fact_sales(spark, source, ["salesterritorykey"], order_count)


def sales_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales per order date, summed exactly and then rounded to cents."""
    return _aggregate_fact_sales(
        spark, source, ["orderdate"], rounded_sum("sales").alias("total_sales")
    )


def amounts_by_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact sums of sales and cost per employee key in ``sales_csv``."""
    return cast_decimals_to_double(
        all_time_actuals(open_tables(spark, source)["sales_csv"])
    )


def mean_price_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean unit price per product key, not weighted by quantity."""
    by_product = open_tables(spark, source)["sales_csv"].groupBy("productkey")
    return by_product.agg(mean("unitprice").alias("avg_unit_price"))


def _aggregate_fact_sales(
    spark: SparkSession, source: Source, keys: list[str], *measures: Column
) -> DataFrame:
    return cast_decimals_to_double(
        open_tables(spark, source)["fact_sales"].groupBy(keys).agg(*measures)
    )
