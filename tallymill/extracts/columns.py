"""Extracts that select, rename or derive columns, returning one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import vocabulary
from tallymill.functions.money import percent_of, profit, round_half_up
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.resellers import OUTPUT_COLUMN_NAMES
from tallymill.plans.star import PRODUCT
from tallymill.sources.tables import Source, open_tables

_LINE_KEY_COLUMNS = ("salesordernumber", "productkey")


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales line's quantity, sales and cost, excluding columns that identify people."""
    sales_df = open_tables(spark, source)["fact_sales"]
    return cast_decimals_to_double(
        sales_df.select(*_LINE_KEY_COLUMNS, "orderdate", "quantity", "sales", "cost")
    )


def line_profits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales line's sales, cost and derived profit."""
    sales_df = open_tables(spark, source)["fact_sales"]
    return cast_decimals_to_double(
        sales_df.select(*_LINE_KEY_COLUMNS, "sales", "cost", profit().alias("profit"))
    )


def line_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Add profit and margin (as a percentage of sales) to each line of the ``sales_csv`` export."""
    derived_columns = {"profit": profit(), "margin_pct": percent_of(profit(), "sales")}
    return cast_decimals_to_double(
        open_tables(spark, source)["sales_csv"].withColumns(derived_columns)
    )


def line_costs_in_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales line's cost, both as exported and rounded to the nearest cent."""
    sales_df = open_tables(spark, source)["fact_sales"]
    return cast_decimals_to_double(
        sales_df.select(
            *_LINE_KEY_COLUMNS, "cost", round_half_up("cost").alias("rounded_cost")
        )
    )


def published_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product dimension with the column names used in enriched sales."""
    return PRODUCT.rows(open_tables(spark, source))


def reseller_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reseller's state and country using the export's hyphenated column names."""
    resellers_df = open_tables(spark, source)["reseller_csv"].withColumnsRenamed(
        OUTPUT_COLUMN_NAMES
    )
    return resellers_df.select("resellerkey", *OUTPUT_COLUMN_NAMES.values())


def reseller_group_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each reseller's region group membership. Flags are null if the country is null."""
    flags = (
        F.col("country_region")
        .isin(*countries)
        .alias(f"in_{group.lower().replace(' ', '_')}")
        for group, countries in vocabulary.REGION_GROUPS.items()
    )
    resellers_df = open_tables(spark, source)["reseller_csv"]
    return resellers_df.select("resellerkey", "country_region", *flags)


def reseller_region_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reseller's country and region group."""
    region_group = vocabulary.region_group("country_region").alias("region_group")
    return open_tables(spark, source)["reseller_csv"].select(
        "resellerkey", "country_region", region_group
    )


def order_threshold_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order amount is at least, or exactly equal to, each tier threshold.

    Flags are null if the amount is null.
    """
    amount, flags = F.col("order_amount"), []
    for threshold in vocabulary.TIER_THRESHOLDS.values():
        flags += [
            (amount >= threshold).alias(f"from_{threshold}"),
            (amount == threshold).alias(f"at_{threshold}"),
        ]
    return open_tables(spark, source)["customer_orders"].select("order_id", *flags)


def order_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's category before and after filling missing values."""
    filled_category = vocabulary.filled_category("category").alias("filled_category")
    return open_tables(spark, source)["customer_orders"].select(
        "order_id", "category", filled_category
    )


def order_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's country before and after expanding country codes to full names."""
    country_name = vocabulary.country_name("country").alias("country_name")
    return open_tables(spark, source)["customer_orders"].select(
        "order_id", "country", country_name
    )


def order_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's amount and value tier."""
    tier = vocabulary.value_tier("order_amount").alias("customer_segment")
    return open_tables(spark, source)["customer_orders"].select(
        "order_id", "order_amount", tier
    )
