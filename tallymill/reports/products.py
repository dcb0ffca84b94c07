"""Product reports: order metrics, prices, margins and sales rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.labels import first_match
from tallymill.functions.money import (
    mean,
    zero_if_null,
    percent_of,
    profit,
    safe_divide,
    sum_or_zero,
)
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.ordered import running_totals
from tallymill.operators.ranking import top_per_group
from tallymill.plans.star import WEIGHT_COLUMN, weighted_lines, weighted_sum
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

# A product gets the first class whose threshold exceeds the sales share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def product_order_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct order counts and simple and quantity-weighted average prices per product.

    Returns and lines with a null price are excluded from the weighted average.
    """
    price = F.col("unitprice")
    weight = F.when(price.isNotNull() & (F.col("quantity") > 0), F.col("quantity"))
    min_price = F.min(price).cast("double")
    max_price = F.max(price).cast("double")

    def clamp(average: Column) -> Column:
        """Clamp an average to the price range, which floating-point error can push it outside."""
        return first_match(
            [(average < min_price, min_price), (average > max_price, max_price)],
            average,
        )

    return (
        open_tables(spark, source)["sales_csv"]
        .groupBy("productkey")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("salesordernumber").alias("distinct_orders"),
            F.count_distinct("employeekey").alias("distinct_employees"),
            min_price.alias("min_unit_price"),
            max_price.alias("max_unit_price"),
            clamp(mean(price)).alias("avg_unit_price"),
            clamp(safe_divide(F.sum(price * weight), F.sum(weight))).alias(
                "weighted_unit_price"
            ),
        )
    )


def product_margin_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the margin on costed lines and the total of uncosted sales per product name.

    The gold summaries include uncosted sales in their sales totals but not in their profit.
    """
    tables = open_tables(spark, source)
    product_cols = ["Product", "ProductCategory"]
    sales = F.col("sales")
    weight = F.col(WEIGHT_COLUMN)
    is_uncosted = sales.isNotNull() & F.isnull("cost")
    totals = (
        weighted_lines(tables["fact_sales"], tables, product_cols)
        .groupBy(product_cols)
        .agg(
            F.sum(weight).alias("line_count"),
            sum_or_zero(F.when(is_uncosted, weight)).alias("uncosted_lines"),
            sum_or_zero(F.when(profit() < 0, weight)).alias("loss_lines"),
            zero_if_null(weighted_sum(F.when(~is_uncosted, sales))).alias(
                "costed_sales"
            ),
            zero_if_null(weighted_sum(F.when(is_uncosted, sales))).alias(
                "uncosted_sales"
            ),
            zero_if_null(weighted_sum(profit())).alias("total_profit"),
        )
    )
    return cast_decimals_to_double(
        totals.withColumn("margin_pct", percent_of("total_profit", "costed_sales"))
    )


def top_products_by_country(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top product names by sales per country and category, with their sales share."""
    tables = open_tables(spark, source)
    market_cols = ["Country", "ProductCategory"]
    lines = tables["fact_sales"].filter(all_not_null("sales"))
    product_totals = materialize(
        weighted_lines(lines, tables, [*market_cols, "Product"])
        .filter(all_not_null("Product"))
        .groupBy(*market_cols, "Product")
        .agg(weighted_sum(F.col("sales")).alias("total_sales"))
    )
    top_products = top_per_group(
        product_totals,
        market_cols,
        [F.desc("total_sales"), "Product"],
        count,
        "sales_rank",
    )
    # A struct key makes the join null-safe for country and category.
    join_key = F.struct(market_cols).alias("market")
    market_totals = product_totals.groupBy(join_key).agg(
        F.sum("total_sales").alias("market_sales")
    )
    share = safe_divide("total_sales", "market_sales").alias("sales_share")
    joined = top_products.select("*", join_key).join(market_totals, "market")
    return cast_decimals_to_double(
        joined.select(*market_cols, "sales_rank", "Product", "total_sales", share)
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive sales and classify them as A, B or C by cumulative revenue."""
    product_totals = (
        open_tables(spark, source)["sales_csv"]
        .filter(all_not_null("productkey"))
        .groupBy("productkey")
        .agg(F.sum("sales").alias("total_sales"))
        .filter("total_sales > 0")
    )
    sort_order = [F.desc("total_sales"), "productkey"]
    ranked = running_totals(
        product_totals, sort_order, {"sales": "total_sales", "count": F.lit(1)}
    )
    preceding_sales = F.col("running_sales") - F.col("total_sales")
    class_rules = (
        (preceding_sales * 100 < F.col("overall_sales") * percentage, name)
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return cast_decimals_to_double(
        ranked.select(
            "productkey",
            "total_sales",
            F.col("running_count").alias("sales_rank"),
            safe_divide("running_sales", "overall_sales").alias("cumulative_share"),
            first_match(class_rules, DEFAULT_ABC_CLASS).alias("abc_class"),
        )
    )
