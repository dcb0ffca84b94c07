"""Reseller reports: geography, sales and duplicate detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.money import zero_if_null, profit, rounded_sum, sum_or_zero
from tallymill.functions.text import simplified, trim_to_null
from tallymill.functions.vocabulary import (
    region_group,
    standard_country,
    standard_region_group,
)
from tallymill.operators.columns import cast_decimals_to_double, union_by_name
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.operators.spelling import one_edit_neighbours
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def reseller_geographic_standardized(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reseller row with a trimmed address, standardized country and region group.

    Territories are aggregated to a count per country before the join to avoid fan-out.
    """
    tables = open_tables(spark, source)
    territory_counts = (
        tables["region_csv"]
        .groupBy(standard_country("country").alias("country"))
        .count()
    )
    resellers = tables["reseller_csv"].withColumn(
        "country", standard_country("country_region")
    )
    return lookup_join(resellers, territory_counts, "country").select(
        "resellerkey",
        "reseller",
        trim_to_null("city").alias("city"),
        trim_to_null("state_province").alias("state_province"),
        "country",
        standard_region_group("country").alias("region_group"),
        zero_if_null("count").alias("territory_count"),
    )


def sales_by_reseller_group(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active resellers, lines, sales and profit by region group and business type.

    Resellers are deduplicated by key, so every line counts exactly once. Lines with no matching
    reseller are grouped under a null region group.
    """
    tables = open_tables(spark, source)
    dedup_order = [F.asc_nulls_last("country_region"), F.asc_nulls_last("businesstype")]
    resellers = first_per_group(
        tables["reseller_csv"], ["resellerkey"], dedup_order
    ).select(
        "resellerkey",
        region_group("country_region").alias("region_group"),
        "businesstype",
    )
    reseller_totals = (
        tables["fact_sales"]
        .groupBy("resellerkey")
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum(profit()).alias("profit"),
        )
    )
    return cast_decimals_to_double(
        reseller_totals.join(resellers, "resellerkey", "left")
        .groupBy("region_group", "businesstype")
        .agg(
            F.count("resellerkey").alias("resellers"),
            F.sum("lines").alias("total_orders"),
            rounded_sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
    )


def reseller_trailing_sales(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Return trailing sales and days since the previous order per reseller and order date.

    Lines are pre-aggregated by day, so even the largest window partition has one row per day.
    """
    daily = (
        open_tables(spark, source)["fact_sales"]
        .filter(all_not_null("resellerkey", "orderdate"))
        .groupBy("resellerkey", "orderdate")
        .agg(sum_or_zero("sales").alias("day_sales"), F.count("*").alias("day_lines"))
        .withColumn("day", F.unix_date("orderdate"))
    )
    reseller_window = Window.partitionBy("resellerkey").orderBy("day")
    expired_window = reseller_window.rangeBetween(Window.unboundedPreceding, -days)

    def trailing_sum(column: str) -> Column:
        """Subtract two running sums, since Spark would recompute a sliding frame for every row."""
        return F.sum(column).over(reseller_window) - zero_if_null(
            F.sum(column).over(expired_window)
        )

    return cast_decimals_to_double(
        daily.select(
            "resellerkey",
            "orderdate",
            "day_sales",
            trailing_sum("day_sales").alias("trailing_sales"),
            trailing_sum("day_lines").alias("trailing_lines"),
            (F.col("day") - F.lag("day").over(reseller_window)).alias(
                "days_since_previous"
            ),
        )
    )


def reseller_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reseller key with its duplicate cluster's minimum key, size and total sales.

    Two keys match if they share a city and their names, normalized to letters and digits, have an
    edit distance of at most one. Clusters are the connected components of these matches.
    """
    tables = open_tables(spark, source)
    resellers = tables["reseller_csv"].filter(all_not_null("resellerkey"))
    components = connected_components(_build_duplicate_edges(resellers))
    sales = (
        tables["fact_sales"].groupBy("resellerkey").agg(F.sum("sales").alias("sales"))
    )
    members = materialize(
        resellers.select("resellerkey")
        .distinct()
        .join(components.toDF("resellerkey", "component"), "resellerkey", "left")
        .join(sales, "resellerkey", "left")
        .withColumn("component", F.coalesce("component", "resellerkey"))
    )
    clusters = members.groupBy("component").agg(
        F.min("resellerkey").alias("master_key"),
        F.count("*").alias("cluster_size"),
        sum_or_zero("sales").alias("cluster_sales"),
    )
    return cast_decimals_to_double(
        lookup_join(members, clusters, "component").drop("component", "sales")
    )


def _build_duplicate_edges(resellers: DataFrame) -> DataFrame:
    """Build edges between duplicate resellers, linking each match group to its minimum key."""
    normalized = resellers.select(
        "resellerkey",
        simplified("city").alias("city"),
        simplified("reseller").alias("name"),
    ).dropna()
    distinct_names = materialize(
        normalized.groupBy("city", "name").agg(F.min("resellerkey").alias("owner"))
    )
    exact_matches = lookup_join(normalized, distinct_names, ["city", "name"]).select(
        "resellerkey", "owner"
    )
    fuzzy_matches = one_edit_neighbours(
        distinct_names, ["city"], "name", "owner"
    ).select("owner", "neighbour")
    return union_by_name(
        edges.toDF("a", "b") for edges in (exact_matches, fuzzy_matches)
    )
