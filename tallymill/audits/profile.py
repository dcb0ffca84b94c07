"""Data profiling of the raw inputs: nulls, blanks, cardinality, skew and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import sum_or_zero
from tallymill.functions.vocabulary import country_name, region_group
from tallymill.operators.columns import union_by_name
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import Source, open_tables

# Name of the country column in each table that has one.
COUNTRY_COLUMNS = {
    "customer_orders": "country",
    "reseller_csv": "country_region",
    "dim_region": "country",
    "region_csv": "country",
}


def input_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact row, null, blank and distinct counts for every column of every input table.

    ``top_value_count`` is the number of rows with the most frequent non-null value. It identifies
    skewed keys that would overload a task in a naive aggregation or join.
    """
    tables = open_tables(spark, source)
    frequency = F.col("held")
    non_null_frequency = F.when(~F.col("is_null"), frequency)
    return (
        union_by_name(
            _value_counts(table_name, tables[table_name]) for table_name in SCHEMAS
        )
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(F.when(F.col("is_null"), frequency)).alias("null_count"),
            sum_or_zero(F.when(F.col("is_blank"), non_null_frequency)).alias(
                "blank_count"
            ),
            F.count(non_null_frequency).alias("distinct_count"),
            F.zeroifnull(F.max(non_null_frequency)).alias("top_value_count"),
        )
    )


def country_vocabulary_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List every country spelling in the inputs with the results of both country mappings.

    The mappings conflict when expanding a country code to its full name, as order cleaning does,
    changes its region group in the reseller report.
    """
    tables = open_tables(spark, source)
    raw_countries_df = union_by_name(
        tables[table_name].select(
            F.lit(table_name).alias("source_table"), F.col(column).alias("raw_country")
        )
        for table_name, column in COUNTRY_COLUMNS.items()
    )
    return (
        raw_countries_df.groupBy("source_table", "raw_country")
        .agg(F.count("*").alias("row_count"))
        .withColumn("recoded_country", country_name("raw_country"))
        .withColumn("region_group", region_group("raw_country"))
        .withColumn("recoded_region_group", region_group("recoded_country"))
        .withColumn("mappings_conflict", F.expr("region_group != recoded_region_group"))
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count the rows for each distinct value of each column in a single scan.

    Each column also gets a placeholder row with a null count so that empty tables still appear.
    """
    column_names = df.columns
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in column_names)
    )
    # In each result row, every input column except the grouping column is null.
    counts_df = df.groupingSets([[name] for name in column_names], *column_names).agg(
        grouping_column.alias("column_name"), F.count("*").alias("held")
    )
    flagged_df = counts_df.select(
        "column_name",
        "held",
        F.expr(" AND ".join(f"`{name}` IS NULL" for name in column_names)).alias(
            "is_null"
        ),
        (F.trim(F.coalesce(*string_columns, F.lit(None).cast("string"))) == "").alias(
            "is_blank"
        ),
    )
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(column_names)).alias("column_name")
    )
    return union_by_name([flagged_df, placeholders_df]).withColumn(
        "table_name", F.lit(table_name)
    )
