"""Sales totals per region, salesperson, category and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.money import profit, safe_divide, rounded_sum
from tallymill.plans.star import WEIGHT_COLUMN, weighted_sum

# Enriched columns that each gold summary table groups by.
SUMMARY_GROUPS = {
    "sales_by_region": ("Region", "Country"),
    "sales_by_rep": ("Salesperson",),
    "sales_by_category": ("ProductCategory",),
}

# Sales export columns required for the product summary.
PRODUCT_SUMMARY_COLUMNS = (
    "productkey",
    "salesordernumber",
    "quantity",
    "unitprice",
    "sales",
)


def sales_measures(sales: ColumnOrName, line_profit: ColumnOrName) -> list[Column]:
    """Return the three aggregate expressions shared by all sales summaries.

    ``total_orders`` counts lines, not distinct orders. Profit is rounded per line, and a line
    with a null cost adds to sales only, so total profit is not total sales minus total cost.
    """
    return [
        F.count("*").alias("total_orders"),
        rounded_sum(sales).alias("total_sales"),
        rounded_sum(line_profit).alias("total_profit"),
    ]


def summarize(enriched: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate enriched sales by group. Entities sharing a name are merged; nulls form a group."""
    return enriched.groupBy(*group_columns).agg(*sales_measures("Sales", "Profit"))


def summary_sort_order(group_columns: Sequence[str]) -> list[Column]:
    """Return the sort order for published summaries.

    Grouping columns break ties, making the order deterministic and avoiding skew on common totals.
    """
    return [F.desc_nulls_last("total_sales"), *map(F.asc, group_columns)]


def subtotals(
    weighted_sales: DataFrame, group_columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Compute summary measures from weighted lines, unrounded so they can be re-aggregated."""
    return weighted_sales.groupBy(*group_columns).agg(
        F.sum(WEIGHT_COLUMN).alias("total_orders"),
        weighted_sum(F.col("sales")).alias("total_sales"),
        weighted_sum(profit()).alias("total_profit"),
    )


def product_subtotals(sales: DataFrame) -> DataFrame:
    """Compute sums and counts per product key. The results are additive across batches."""
    return sales.groupBy("productkey").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count("salesordernumber").alias("order_count"),
        F.sum("unitprice").alias("price_sum"),
        F.count("unitprice").alias("price_count"),
    )


def finalize_product_summary(totals: DataFrame) -> DataFrame:
    """Build the published product summary from :func:`product_subtotals` output."""
    with_avg_price = totals.withColumn(
        "avg_unit_price", safe_divide("price_sum", "price_count")
    )
    return with_avg_price.drop("price_sum", "price_count")


def product_summary(sales: DataFrame) -> DataFrame:
    """Return sales, quantity, non-null order number count and unweighted mean price per product."""
    return finalize_product_summary(product_subtotals(sales))
