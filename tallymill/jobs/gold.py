"""Gold layer: sales summaries built from the stored silver table, sorted by sales descending."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.job import Job, validate_inputs, run_concurrently
from tallymill.jobs.silver import ENRICHED_SALES_FOLDER, STAR_INPUTS
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.star import enrich
from tallymill.plans.summaries import SUMMARY_GROUPS, summary_sort_order, summarize
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import Source, Tables, open_tables


def summary_folder(name: str) -> str:
    """Return the Parquet folder for a gold summary."""
    return f"gold/{name}"


def publish_summaries(
    lake: Lake, names: Iterable[str] = SUMMARY_GROUPS
) -> list[WriteResult]:
    """Overwrite the named gold summaries (all three by default) as Parquet and CSV.

    With column pruning, each summary scans only three or four columns of the silver table.
    """
    enriched = lake.read_parquet(ENRICHED_SALES_FOLDER)

    def publish(name: str) -> tuple[WriteResult, WriteResult]:
        group_keys = SUMMARY_GROUPS[name]
        totals = summarize(enriched, group_keys)
        return lake.write_both(
            totals, summary_folder(name), order=summary_sort_order(group_keys)
        )

    return [
        result
        for pair in run_concurrently(lake.spark, publish, names)
        for result in pair
    ]


SUMMARIZE_SALES = Job(
    "sales_summaries", {}, lambda _tables, lake: publish_summaries(lake)
)


def store_enriched_sales(tables: Tables, lake: Lake) -> WriteResult:
    """Overwrite the silver Parquet table that the summaries read, without writing its CSV copy."""
    validate_inputs(tables, STAR_INPUTS)
    return lake.write_parquet(
        enrich(tables["fact_sales"], tables), ENRICHED_SALES_FOLDER
    )


def sales_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per region and country, built via silver and gold."""
    return _preview_summary(spark, source, "sales_by_region")


def sales_by_rep(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per salesperson name, built via silver and gold."""
    return _preview_summary(spark, source, "sales_by_rep")


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count, sales and profit per product category, built via silver and gold."""
    return _preview_summary(spark, source, "sales_by_category")


def _preview_summary(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Build one summary in scratch storage, as the jobs would publish it."""
    lake = Lake(spark)
    store_enriched_sales(open_tables(spark, source), lake)
    parquet_result, _ = publish_summaries(lake, [name])
    return cast_decimals_to_double(parquet_result.read()).orderBy(
        summary_sort_order(SUMMARY_GROUPS[name])
    )
