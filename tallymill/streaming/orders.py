"""Streaming jobs for web order exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import decompose_double, finite, finite_sum, zero_if_null
from tallymill.jobs.order_book import STATE_COLUMNS, CurrentOrdersTable
from tallymill.operators.increments import merge_totals
from tallymill.plans.orders import ORDER_COLUMNS, clean_orders, get_latest_orders
from tallymill.scratch import materialize
from tallymill.sources.lake import CSV_SUFFIX, Lake
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import AppendOnlyCsvTable, AppendOnlyTable, VersionedTable
from tallymill.sources.tables import Source, open_tables
from tallymill.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_foreach_batch,
)

_CLEANED_TYPES = {
    **{name: SCHEMAS["customer_orders"][name] for name in ORDER_COLUMNS},
    "customer_segment": "string",
}
_GROUP_TYPES = {"status": "string", "customer_segment": "string"}
_TOTAL_TYPES = {"order_count": "bigint", "total_amount": "double"}
_SUBTOTAL_TYPES = {
    **_GROUP_TYPES,
    "exponent": "int",
    "order_count": "bigint",
    "units": "decimal(38,0)",
}


def cleaned_order_sinks(lake: Lake) -> tuple[AppendOnlyTable, AppendOnlyCsvTable]:
    """The Parquet and the CSV table that :func:`stream_cleaned_customer_orders` appends to."""
    folder = lake.path("silver/streamed_customer_orders")
    return (
        AppendOnlyTable(lake.spark, folder, _CLEANED_TYPES),
        AppendOnlyCsvTable(lake.spark, folder + CSV_SUFFIX, _CLEANED_TYPES),
    )


def stream_cleaned_customer_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming web orders and append each batch to both a Parquet and a CSV table.

    If the job stops between the two writes, a restart performs only the missing write.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    parquet_sink, csv_sink = cleaned_order_sinks(lake)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parquet_sink.commit(batch_df, batch_id)
        csv_sink.commit(batch_df, batch_id)

    cleaned_df = clean_orders(
        read_table_stream(tables, "customer_orders", ORDER_COLUMNS, pace)
    )
    run_foreach_batch(cleaned_df, append_batch, lake, "cleaned_customer_orders", pace)
    return parquet_sink.read()


def stream_order_status_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts and amounts by status and value tier from each order's latest state.

    Each batch looks up its orders' previous states, retracts them from the totals and adds the new
    ones. Amounts are summed as integers per binary exponent to avoid accumulating rounding error.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    current_orders = CurrentOrdersTable(lake, "state/order_states")
    subtotals = VersionedTable(
        spark, lake.path("state/order_status_subtotals"), _SUBTOTAL_TYPES
    )
    gold = VersionedTable(
        spark, lake.path("gold/order_status_totals"), {**_GROUP_TYPES, **_TOTAL_TYPES}
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the subtotals first, since they depend on the order states from before this batch.
        previous_df = materialize(current_orders.known_states(batch_df))
        latest_df = get_latest_orders(previous_df.unionByName(batch_df))
        deltas_df = _subtotal_deltas(latest_df, 1).union(
            _subtotal_deltas(previous_df, -1)
        )
        updated_df = merge_totals(
            subtotals.read(), deltas_df, [*_GROUP_TYPES, "exponent"]
        )
        subtotals.commit(updated_df.filter("order_count > 0"), batch_id)
        current_orders.merge(batch_df, batch_id)
        agg_exprs = F.sum("order_count"), finite_sum(
            F.expr("double(units) * pow(2, exponent)")
        )
        gold.commit(
            subtotals.read().groupBy(*_GROUP_TYPES).agg(*agg_exprs).toDF(*gold.types),
            batch_id,
        )

    states_df = read_table_stream(tables, "customer_orders", STATE_COLUMNS, pace)
    run_foreach_batch(states_df, merge_batch, lake, "order_status_totals", pace)
    return gold.read()


def _subtotal_deltas(states_df: DataFrame, sign: int) -> DataFrame:
    """Return each order state's contribution to the subtotals, negated if ``sign`` is -1."""
    units, exponent = decompose_double(zero_if_null(finite("order_amount")))
    return clean_orders(states_df).select(
        *_GROUP_TYPES,
        exponent.alias("exponent"),
        F.lit(sign).alias("order_count"),
        (units * sign).alias("units"),
    )
