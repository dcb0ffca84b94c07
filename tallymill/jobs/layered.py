"""End-to-end pipeline from raw CSV files through silver to the gold summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.gold import SUMMARIZE_SALES
from tallymill.jobs.job import validate_inputs, run_concurrently
from tallymill.jobs.refresh import run_jobs
from tallymill.jobs.silver import ENRICH_SALES, STAR_INPUTS
from tallymill.operators.columns import cast_decimals_to_double, union_by_name
from tallymill.operators.sizing import repartition_small_scan
from tallymill.plans.summaries import SUMMARY_GROUPS
from tallymill.sources.delimited import read_delimited, write_delimited
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import DelimitedTables, Source, Tables, open_tables


def export_raw_files(tables: Tables, raw_root: str) -> Tables:
    """Export the columns used by the star schema to ``raw_root`` as CSV files with headers.

    Returns the tables read back from those files. The data is validated before writing and each
    file fits in one task, so no extra scan is needed to detect the layout or validate values.
    """
    validate_inputs(tables, STAR_INPUTS)
    spark = tables.spark
    raw_tables = DelimitedTables(tables.spark, raw_root, multiline=True)

    def export_table(name: str) -> DataFrame:
        df = repartition_small_scan(tables[name].select(*STAR_INPUTS[name]))
        write_delimited(df, raw_tables.path(name))
        return read_delimited(
            spark, raw_tables.path(name), df.schema, raw_tables.dialect
        )

    return open_tables(
        spark,
        dict(zip(STAR_INPUTS, run_concurrently(spark, export_table, STAR_INPUTS))),
    )


def run_layers(spark: SparkSession, raw_root: str, output_root: str) -> DataFrame:
    """Publish the silver and gold layers from the CSV files under ``raw_root``.

    Returns the union of the three stored gold summaries.
    """
    return _publish(
        DelimitedTables(spark, raw_root, multiline=True), Lake(spark, output_root)
    )


def raw_to_gold_summaries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the star schema to a raw CSV layer, then build silver and gold from those files."""
    lake = Lake(spark, output)
    return _publish(
        export_raw_files(open_tables(spark, source), lake.path("raw")), lake
    )


def _publish(raw_tables: Tables, lake: Lake) -> DataFrame:
    _, gold_result = run_jobs(
        raw_tables, lake, [ENRICH_SALES.name, SUMMARIZE_SALES.name]
    )
    parquet_outputs = (
        output for output in gold_result.outputs if output.format == "parquet"
    )
    return cast_decimals_to_double(
        union_by_name(map(_align_summary_schema, parquet_outputs))
    )


def _align_summary_schema(summary: WriteResult) -> DataFrame:
    group_columns = SUMMARY_GROUPS[summary.dataset]
    country = (
        F.col("Country") if "Country" in group_columns else F.lit(None).cast("string")
    )
    return summary.read().select(
        F.lit(summary.dataset).alias("summary"),
        F.col(group_columns[0]).alias("group_name"),
        country.alias("country"),
        "total_orders",
        "total_sales",
        "total_profit",
    )
