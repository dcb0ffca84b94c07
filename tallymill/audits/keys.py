"""Audits of the join keys between the sales fact table and its dimensions.

Each audit aggregates the fact table to one row per key before any shuffle join to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.money import zero_if_null, sum_or_zero
from tallymill.operators.columns import cast_decimals_to_double, union_by_name
from tallymill.operators.joins import lookup_join, prefilter_by_keys
from tallymill.plans.star import DIMENSIONS, Dimension
from tallymill.sources.tables import Source, Tables, open_tables


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report fact keys with no matching dimension row, with the affected line count and sales."""
    tables = open_tables(spark, source)
    return cast_decimals_to_double(
        union_by_name(_find_orphan_keys(tables, dimension) for dimension in DIMENSIONS)
    )


def dimension_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate dimension keys and the lines and sales their join fan-out adds to silver.

    Each dimension is audited independently. A ``distinct_rows`` of 1 indicates exact duplicates,
    which are safe to drop; a higher value indicates conflicting rows.
    """
    tables = open_tables(spark, source)
    return cast_decimals_to_double(
        union_by_name(_find_fanout_keys(tables, dimension) for dimension in DIMENSIONS)
    )


def territory_offset_audit(
    spark: SparkSession, source: Source, offsets: Sequence[int] = (0, 1)
) -> DataFrame:
    """Count lines whose region and reseller countries match, per territory and key offset.

    Resellers mostly buy in their own country, so the offset with the most country matches is the
    actual offset between the two exports' territory keys.
    """
    tables = open_tables(spark, source)
    regions_df = tables["dim_region"]
    exploded_offsets = F.explode(F.lit(list(offsets)))
    # The country sets collected below are bounded by the fixed list of territories.
    territories_df = (
        regions_df.withColumn("key_offset", exploded_offsets)
        .groupBy(
            F.try_add("salesterritorykey", "key_offset").alias("territory"),
            "key_offset",
        )
        .agg(F.collect_set("country").alias("region_countries"))
    )
    addresses_df = tables["reseller_csv"].selectExpr(
        "resellerkey", "country_region AS country"
    )
    resellers_df = (
        lookup_join(
            addresses_df, regions_df.select("country").distinct(), "country", "inner"
        )
        .groupBy("resellerkey")
        .agg(F.collect_set("country").alias("reseller_countries"))
    )
    candidates_df = (
        tables["fact_sales"]
        .groupBy(F.col("salesterritorykey").alias("territory"), "resellerkey")
        .count()
        .join(resellers_df, "resellerkey", "left")
        .withColumn("key_offset", exploded_offsets)
    )
    line_count = F.col("count")
    countries_match = F.arrays_overlap("region_countries", "reseller_countries")
    return (
        lookup_join(candidates_df, territories_df, ["territory", "key_offset"])
        .groupBy(F.col("territory").alias("salesterritorykey"), "key_offset")
        .agg(
            F.sum(line_count).alias("line_count"),
            sum_or_zero(F.when(F.isnotnull("region_countries"), line_count)).alias(
                "matched_lines"
            ),
            sum_or_zero(F.when(countries_match, line_count)).alias("agreeing_lines"),
        )
    )


def _select_fact_keys(tables: Tables, dimension: Dimension) -> DataFrame:
    return tables["fact_sales"].select(F.col(dimension.key).alias("fact_key"), "sales")


def _aggregate_by_key(sales_df: DataFrame) -> DataFrame:
    aggregations = (
        F.count("*").alias("line_count"),
        F.sum("sales").alias("total_sales"),
    )
    return sales_df.groupBy("fact_key").agg(*aggregations)


def _find_orphan_keys(tables: Tables, dimension: Dimension) -> DataFrame:
    dimension_keys_df = (
        tables[dimension.table]
        .select(dimension.fact_key().alias("fact_key"))
        .distinct()
    )
    orphans_df = _aggregate_by_key(_select_fact_keys(tables, dimension)).join(
        dimension_keys_df, "fact_key", "left_anti"
    )
    return orphans_df.select(F.lit(dimension.table).alias("dimension"), "*")


def _find_fanout_keys(tables: Tables, dimension: Dimension) -> DataFrame:
    dimension_df = tables[dimension.table].filter(all_not_null(dimension.key))
    duplicate_keys_df = (
        dimension_df.groupBy(dimension_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(dimension.key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .withColumn("fact_key", dimension.fact_key())
    )
    fact_totals_df = _aggregate_by_key(
        prefilter_by_keys(
            _select_fact_keys(tables, dimension), duplicate_keys_df, "fact_key"
        )
    )
    line_count = zero_if_null("line_count")
    extra_row_count = F.col("row_count") - 1
    return duplicate_keys_df.join(fact_totals_df, "fact_key", "left").select(
        F.lit(dimension.table).alias("dimension"),
        F.col(dimension.key).alias("dimension_key"),
        "row_count",
        "distinct_rows",
        line_count.alias("fact_lines"),
        (line_count * extra_row_count).alias("extra_lines"),
        (zero_if_null("total_sales") * extra_row_count).alias("extra_sales"),
    )
