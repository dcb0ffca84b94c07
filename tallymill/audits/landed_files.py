"""Pre-ingestion checks on landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import (
    infer_narrowest_type,
    split_outside_quotes,
    split_plain,
    split_record,
)
from tallymill.functions.labels import fill_null, first_match
from tallymill.functions.money import zero_if_null
from tallymill.operators.joins import lookup_join
from tallymill.plans.feeds import FEEDS, file_headers, line_text
from tallymill.sources.tables import Source, open_tables

# Candidate column types in inference order, mapped to the value types each can represent.
# A column that matches none of them falls back to string.
COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}


def landed_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the separator, header status and malformed line counts of each landed file.

    The header status is ``ok``, ``reordered``, ``extra`` (additional columns) or ``missing``
    (expected columns are absent). A ragged line has a different field count from the header.
    """
    lines_df = open_tables(spark, source)["landed_lines"]
    header, line = F.col("header"), F.col("line")
    tab_field_count, comma_field_count = (
        F.size(split_plain(header, separator)) for separator in "\t,"
    )
    headers_df = (
        file_headers(lines_df)
        .withColumn(
            "separator",
            F.when(tab_field_count > comma_field_count, "tab").otherwise("comma"),
        )
        .withColumn("names", _split_fields(header))
        .withColumn("header_fields", F.size("names"))
        .withColumn("header_status", _header_status(F.col("names")))
        .drop("names")
    )
    # Treat a file with no first line as having an empty header.
    header_defaults = {
        "separator": "comma",
        "header_fields": 1,
        "header_status": "missing",
    }
    is_data_line = F.col("line_no") > 1
    has_data = is_data_line & (line != "")
    is_ragged = F.size(_split_fields(line)) != F.col("header_fields")
    return (
        lookup_join(lines_df, headers_df, ["feed", "file_name"])
        .withColumns(
            {
                name: fill_null(name, default)
                for name, default in header_defaults.items()
            }
        )
        .withColumn("line", line_text())
        .groupBy("feed", "file_name", *header_defaults)
        .agg(
            F.count_if(is_data_line).alias("data_lines"),
            F.count_if(is_data_line & (line == "")).alias("empty_lines"),
            F.count_if(has_data & (line == header)).alias("repeated_headers"),
            F.count_if(has_data & is_ragged).alias("ragged_lines"),
        )
    )


def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each comma-separated file's schema from all lines that match its header's field count.

    Comparing files from the same feed reveals schema drift before a job reads them.
    """
    non_csv_feeds = [feed.name for feed in FEEDS if feed.separator != ","]
    lines_df = open_tables(spark, source)["landed_lines"].filter(
        ~F.col("feed").isin(non_csv_feeds)
    )
    headers_df = file_headers(lines_df).withColumn(
        "names", split_plain(F.col("header"), ",")
    )
    field_counts_df = headers_df.select("file_name", F.size("names").alias("width"))
    valid_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    records_df = lines_df.filter((F.col("line_no") > 1) & (line_text() != ""))
    values_df = (
        lookup_join(records_df, field_counts_df, "file_name", "inner")
        .withColumn("fields", split_record(line_text()))
        .select("file_name", F.posexplode(valid_fields).alias("position", "text"))
    )
    column_stats_df = (
        values_df.groupBy(
            "file_name", "position", infer_narrowest_type(F.col("text")).alias("type")
        )
        .count()
        .groupBy("file_name", "position")
        .agg(
            F.collect_set("type").alias("types"),
            F.expr("sum(count) FILTER (WHERE type IS NOT NULL)").alias("value_count"),
            F.expr("sum(count) FILTER (WHERE type IS NULL)").alias("null_count"),
        )
    )
    type_cases = (
        (
            F.isnotnull("value_count")
            & (F.size(F.array_except("types", F.lit(value_types))) == 0),
            column_type,
        )
        for column_type, value_types in COMPATIBLE_TYPES.items()
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("names").alias("position", "column_name")
    )
    return columns_df.join(column_stats_df, ["file_name", "position"], "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        first_match(type_cases, "string").alias("inferred_type"),
        zero_if_null("value_count").alias("value_count"),
        zero_if_null("null_count").alias("null_count"),
    )


def _split_fields(line: Column) -> Column:
    is_tab_separated = F.col("separator") == "tab"
    return F.when(is_tab_separated, split_plain(line, "\t")).otherwise(
        split_outside_quotes(line)
    )


def _header_status(column_names: Column) -> Column:
    expected_names = first_match(
        ((F.col("feed") == feed.name, F.lit(list(feed.columns))) for feed in FEEDS),
        None,
    )
    has_all_columns = F.array_size(F.array_except(expected_names, column_names)) == 0
    status_cases = [
        (column_names == expected_names, "ok"),
        (
            has_all_columns & (F.size(column_names) == F.size(expected_names)),
            "reordered",
        ),
        (has_all_columns, "extra"),
    ]
    return first_match(status_cases, "missing")
