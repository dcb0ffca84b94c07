"""The silver layer: enriched sales lines and cleaned web orders, written as Parquet and CSV."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.job import Job
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.orders import ORDER_COLUMNS, clean_orders
from tallymill.plans.star import DIMENSIONS, FACT_COLUMNS, enrich
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import Source, Tables, open_tables

ENRICHED_SALES_FOLDER = "silver/enriched_sales"
CLEANED_ORDERS_FOLDER = "silver/cleaned_customer_orders"

STAR_INPUTS = {
    "fact_sales": FACT_COLUMNS,
    **{dim.table: (dim.key, *dim.attributes.values()) for dim in DIMENSIONS},
}


def _publish_enriched_sales(
    tables: Tables, lake: Lake
) -> tuple[WriteResult, WriteResult]:
    return lake.write_both(enrich(tables["fact_sales"], tables), ENRICHED_SALES_FOLDER)


def _publish_cleaned_orders(
    tables: Tables, lake: Lake
) -> tuple[WriteResult, WriteResult]:
    return lake.write_both(
        clean_orders(tables["customer_orders"]), CLEANED_ORDERS_FOLDER
    )


ENRICH_SALES = Job("enriched_sales", STAR_INPUTS, _publish_enriched_sales)
CLEAN_ORDERS = Job(
    "cleaned_customer_orders",
    {"customer_orders": ORDER_COLUMNS},
    _publish_cleaned_orders,
)


def enriched_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all sales lines enriched with profit and product, region, reseller and seller names.

    Returns the rows read back from storage.
    """
    parquet_output, _ = ENRICH_SALES.run(
        open_tables(spark, source), Lake(spark, output)
    )
    return cast_decimals_to_double(parquet_output.read())


def cleaned_customer_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all web orders with a category, a full country name and a value tier.

    Returns the rows read back from storage.
    """
    parquet_output, _ = CLEAN_ORDERS.run(
        open_tables(spark, source), Lake(spark, output)
    )
    return parquet_output.read()
