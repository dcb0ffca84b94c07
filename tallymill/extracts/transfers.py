"""Pass-through reads and exports of input tables for downstream teams and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.job import validate_inputs
from tallymill.jobs.silver import CLEAN_ORDERS
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.sources.catalog import catalogued
from tallymill.sources.lake import Lake
from tallymill.sources.tables import Source, open_tables


def raw_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw sales fact table, with decimals cast to double."""
    return cast_decimals_to_double(open_tables(spark, source)["fact_sales"])


def catalogued_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Read the sales targets through the catalog, by database and table name."""
    input_tables = open_tables(spark, source)
    validate_inputs(input_tables, {"targets_csv": ["target"]})
    with catalogued(input_tables, ["targets_csv"]) as tables:
        return cast_decimals_to_double(tables["targets_csv"])


def export_resellers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the resellers as CSV and read them back, preserving quotes and line breaks."""
    resellers = open_tables(spark, source)["reseller_csv"]
    return Lake(spark, output).write_csv(resellers, "exports/resellers").read()


def export_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the web order records as Parquet and read them back."""
    orders = open_tables(spark, source)["customer_orders"]
    return Lake(spark, output).write_parquet(orders, "exports/customer_orders").read()


def export_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the products as Parquet and CSV, and read back the CSV copy."""
    products = open_tables(spark, source)["dim_product"]
    _, csv_result = Lake(spark, output).write_both(products, "exports/products")
    return csv_result.read()


def written_order_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the cleaned orders and return the row counts observed during the writes."""
    results = CLEAN_ORDERS.run(open_tables(spark, source), Lake(spark, output))
    folders = F.lit([result.folder for result in results])
    counts = F.lit([result.row_count for result in results]).cast("array<bigint>")
    folder_counts = F.explode(F.map_from_arrays(folders, counts)).alias(
        "folder", "row_count"
    )
    return spark.range(1, numPartitions=1).select(folder_counts)
