"""Silver table of cleaned web orders, deduplicated to the latest state of each order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.operators.increments import sieved
from tallymill.plans.orders import clean_orders, get_latest_orders
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import AppendOnlyTable
from tallymill.sources.tables import Source, open_tables

QUARANTINE_FOLDER = "quarantine/orders_without_id"

STATE_COLUMNS = tuple(SCHEMAS["customer_orders"])

# Deduplication breaks ties on the raw exported values, so store them alongside the cleaned ones.
_EXPORTED_COLUMN_NAMES = {
    "category": "exported_category",
    "country": "exported_country",
}
_STORED_SCHEMA = {
    **SCHEMAS["customer_orders"],
    "customer_segment": "string",
    **dict.fromkeys(_EXPORTED_COLUMN_NAMES.values(), "string"),
}

# These two constants define the partition layout and must not change once a table exists.
_IDS_PER_RANGE = 50_000_000
_NUM_BUCKETS = 4096


def order_bucket() -> Column:
    """Return the partition bucket for an order.

    Adjacent ids share a bucket. Ids are sequential and only recent orders change, so a batch
    touches few buckets.
    """
    return F.expr(f"pmod(order_id div {_IDS_PER_RANGE}, {_NUM_BUCKETS})")


class CurrentOrdersTable:
    """Incrementally updated table of current orders, stored in ``folder`` of a lake.

    Merges are idempotent, and the result does not depend on batch boundaries or batch order.
    An interrupted merge leaves the table unchanged.

    A merge appends only the latest states within the batch. Orders are deduplicated on read,
    and compaction permanently removes superseded states.
    """

    def __init__(self, lake: Lake, folder: str = "silver/current_customer_orders"):
        self.lake = lake
        self.table = AppendOnlyTable(
            lake.spark,
            lake.path(folder),
            _STORED_SCHEMA,
            part=order_bucket(),
            sorted_by="order_id",
            condense=lambda df: _to_stored_schema(
                get_latest_orders(_to_export_schema(df))
            ),
        )

    def load(self, batch_df: DataFrame) -> None:
        """Quarantine rows with a null order id and merge the rest of the batch."""
        self.quarantine(batch_df)
        self.merge(batch_df)

    def merge(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Upsert the batch, updating existing orders only when it has a later state."""
        self.table.commit(
            _to_stored_schema(get_latest_orders(batch_df.select(*STATE_COLUMNS))),
            version,
        )

    def known_states(self, batch_df: DataFrame) -> DataFrame:
        """Return current states, as exported, for the batch's orders and possibly a few others."""
        orders_df = batch_df.filter(all_not_null("order_id"))
        min_id, max_id = orders_df.agg(F.min("order_id"), F.max("order_id")).first()
        candidates_df = self.table.read_parts_of(orders_df).filter(
            F.col("order_id").between(min_id, max_id)
        )
        return get_latest_orders(
            _to_export_schema(sieved(candidates_df, orders_df, ["order_id"]))
        )

    def quarantine(self, batch_df: DataFrame) -> WriteResult:
        """Write rows with a null order id to a folder named by the batch's row count and checksum.

        A replayed batch therefore overwrites its own rejected rows.
        """
        checksum_expr = F.sum(F.xxhash64(*STATE_COLUMNS).cast("decimal(20,0)"))
        row_count, checksum = batch_df.agg(F.count("*"), checksum_expr).first()
        rejected_df = batch_df.select(*STATE_COLUMNS).filter("order_id IS NULL")
        return self.lake.write_parquet(
            rejected_df, f"{QUARANTINE_FOLDER}/batch={row_count}_{checksum or 0}"
        )

    def read(self) -> DataFrame:
        """Return one cleaned row per order, with ``updated_at`` as the last column."""
        return clean_orders(
            get_latest_orders(_to_export_schema(self.table.read())), keep=["updated_at"]
        )


def merge_customer_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert one export of order states into the current orders table."""
    orders_table = CurrentOrdersTable(Lake(spark, output))
    orders_table.load(open_tables(spark, source)["customer_orders"])
    return orders_table.read()


def _to_export_schema(stored_df: DataFrame) -> DataFrame:
    raw_columns = {
        name: F.col(raw_name) for name, raw_name in _EXPORTED_COLUMN_NAMES.items()
    }
    return stored_df.withColumns(raw_columns).select(*STATE_COLUMNS)


def _to_stored_schema(states_df: DataFrame) -> DataFrame:
    with_raw_df = states_df.withColumns(
        {raw_name: F.col(name) for name, raw_name in _EXPORTED_COLUMN_NAMES.items()}
    )
    return clean_orders(
        with_raw_df, keep=["updated_at", *_EXPORTED_COLUMN_NAMES.values()]
    )
