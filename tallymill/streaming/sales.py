"""Streaming jobs for sales lines."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import is_date_in, month_label
from tallymill.functions.money import round_half_up
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.increments import merge_totals, find_new_rows
from tallymill.plans.star import (
    ENRICHED_TYPES,
    FACT_COLUMNS,
    prune_dimensions,
    enrich,
    weighted_lines,
)
from tallymill.plans.summaries import (
    PRODUCT_SUMMARY_COLUMNS,
    finalize_product_summary,
    product_subtotals,
    subtotals,
)
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import SCHEMAS, TOTAL
from tallymill.sources.state import AppendOnlyTable, VersionedTable
from tallymill.sources.tables import Source, open_tables
from tallymill.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_foreach_batch,
)

_DAILY_KEY_TYPES = {"OrderDate": "date", "Region": "string", "Country": "string"}
_DAILY_TYPES = {
    **_DAILY_KEY_TYPES,
    "total_orders": "bigint",
    "total_sales": TOTAL,
    "total_profit": TOTAL,
}
_PRODUCT_TYPES = {
    "productkey": "bigint",
    "total_sales": TOTAL,
    "total_quantity": "bigint",
    "order_count": "bigint",
    "price_sum": TOTAL,
    "price_count": "bigint",
}
# Two sales lines are duplicates if they match on every column except the load timestamp.
_LINE_TYPES = {
    name: dtype for name, dtype in SCHEMAS["fact_sales"].items() if name != "loaded_at"
}


def stream_enriched_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich sales lines as their files arrive and append them to a silver table."""
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    silver = AppendOnlyTable(
        spark, lake.path("silver/streamed_enriched_sales"), ENRICHED_TYPES
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.commit(enrich(batch_df, prune_dimensions(batch_df, tables)), batch_id)

    run_foreach_batch(
        read_table_stream(tables, "fact_sales", FACT_COLUMNS, pace),
        append_batch,
        lake,
        "enriched_sales",
        pace,
    )
    return cast_decimals_to_double(silver.read())


def stream_daily_sales_by_region(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales and profit by region. Late-arriving lines count on their order date.

    Sales totals are stored unrounded so that the returned values are rounded only once.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    gold = VersionedTable(spark, lake.path("gold/daily_sales_by_region"), _DAILY_TYPES)
    group_keys = list(_DAILY_KEY_TYPES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        renamed_df = batch_df.withColumnRenamed("orderdate", "OrderDate")
        weighted_df = weighted_lines(
            renamed_df, prune_dimensions(batch_df, tables), ["Region", "Country"]
        )
        gold.commit(
            merge_totals(gold.read(), subtotals(weighted_df, group_keys), group_keys),
            batch_id,
        )

    run_foreach_batch(
        read_table_stream(tables, "fact_sales", FACT_COLUMNS, pace),
        merge_batch,
        lake,
        "daily_sales",
        pace,
    )
    return cast_decimals_to_double(
        gold.read().withColumn("total_sales", round_half_up("total_sales"))
    )


def stream_sales_deduplication(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and append sales lines, no matter how often or how late they are redelivered.

    Duplicates share an order date, so each batch is compared only with stored rows for its own
    dates, and only the candidate duplicates among those rows are shuffled.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    folder = lake.path("silver/distinct_sales_lines")
    silver = AppendOnlyTable(
        spark, folder, _LINE_TYPES, month_label("orderdate"), "orderdate"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Collects only one row per calendar day.
        month_by_date = dict(
            batch_df.select("orderdate", month_label("orderdate")).distinct().collect()
        )
        existing_df = silver.read(set(month_by_date.values())).filter(
            is_date_in("orderdate", month_by_date)
        )
        silver.commit(find_new_rows(batch_df, existing_df), batch_id)

    sales_df = read_table_stream(tables, "fact_sales", list(_LINE_TYPES), pace)
    run_foreach_batch(sales_df, append_batch, lake, "distinct_sales_lines", pace)
    return cast_decimals_to_double(silver.read())


def update_product_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the stored product summary with sales files added since the last run.

    Only new files are read. Prices are stored as a sum and a count, so the average matches a
    full recomputation.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    totals = VersionedTable(spark, lake.path("gold/product_totals"), _PRODUCT_TYPES)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.commit(
            merge_totals(totals.read(), product_subtotals(batch_df), ["productkey"]),
            batch_id,
        )

    sales_df = read_table_stream(tables, "sales_csv", PRODUCT_SUMMARY_COLUMNS, pace)
    run_foreach_batch(sales_df, merge_batch, lake, "product_totals", pace)
    return cast_decimals_to_double(finalize_product_summary(totals.read()))
