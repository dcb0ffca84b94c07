"""Web order status history as validity intervals."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.orders import status_intervals
from tallymill.sources.lake import Lake
from tallymill.sources.tables import Source, open_tables


def order_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one validity interval for each status in an order's history."""
    history_df = status_intervals(open_tables(spark, source)["customer_orders"])
    return (
        Lake(spark, output)
        .write_parquet(history_df, "silver/order_status_history")
        .read()
    )
