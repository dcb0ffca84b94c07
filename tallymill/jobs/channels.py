"""Total revenue across sales channels: reseller sales and web orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_start
from tallymill.functions.labels import classify
from tallymill.functions.money import finite_sum, zero_if_null, sum_or_zero
from tallymill.functions.vocabulary import COUNTRY_ALIASES, filled_category
from tallymill.jobs.job import validate_inputs
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import star_join
from tallymill.plans.orders import ORDER_COLUMNS, get_latest_orders
from tallymill.plans.star import PRODUCT, REGION, min_attribute_per_key
from tallymill.sources.lake import Lake
from tallymill.sources.tables import Source, Tables, open_tables

ALL_CHANNELS_FOLDER = "gold/all_channel_sales"
# Web order statuses that are excluded from revenue.
VOID_STATUSES = ("Cancelled", "Returned")

_REQUIRED_COLUMNS = {
    "fact_sales": ("orderdate", "productkey", "salesterritorykey", "sales"),
    "dim_product": ("productkey", "category"),
    "dim_region": ("salesterritorykey", "country"),
    "customer_orders": (*ORDER_COLUMNS, "updated_at"),
}


def channel_totals(tables: Tables) -> DataFrame:
    """Aggregate per-channel counts and sales, plus total sales, by month, country and category.

    Country names are standardized across channels, and null categories become ``Unknown``. A null
    month or country forms its own group. Null and non-finite amounts are excluded from the sums.
    """
    combined = union_by_name(
        [_prepare_reseller_lines(tables), _prepare_web_orders(tables)]
    )
    reseller_sales = sum_or_zero("sales").cast("double")
    web_sales = zero_if_null(finite_sum("order_amount"))
    return combined.groupBy(
        month_start("orderdate").alias("month_start"),
        classify("country", COUNTRY_ALIASES, F.col("country")).alias("country"),
        filled_category("category").alias("category"),
    ).agg(
        F.count_if(F.isnull("order_id")).alias("reseller_lines"),
        F.count("order_id").alias("web_orders"),
        reseller_sales.alias("reseller_sales"),
        web_sales.alias("web_sales"),
        (reseller_sales + web_sales).alias("total_sales"),
    )


def all_channel_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish combined monthly reseller and web revenue per country and category.

    Each sales line counts once, even if a dimension has duplicate keys. Each web order counts once,
    in its latest state, unless that state is cancelled or returned. Returns the written rows.
    """
    tables = open_tables(spark, source)
    validate_inputs(tables, _REQUIRED_COLUMNS)
    parquet_result, _ = Lake(spark, output).write_both(
        channel_totals(tables), ALL_CHANNELS_FOLDER
    )
    return parquet_result.read()


def _prepare_reseller_lines(tables: Tables) -> DataFrame:
    lines = tables["fact_sales"].select(*_REQUIRED_COLUMNS["fact_sales"])
    lookups = (PRODUCT, "category"), (REGION, "country")
    enriched = star_join(
        lines,
        ((min_attribute_per_key(dim, tables, attr), dim.key) for dim, attr in lookups),
    )
    return enriched.select("orderdate", "country", "category", "sales")


def _prepare_web_orders(tables: Tables) -> DataFrame:
    orders = get_latest_orders(tables["customer_orders"])
    non_void_orders = orders.filter(
        F.isnull("status") | ~F.col("status").isin(*VOID_STATUSES)
    )
    return non_void_orders.selectExpr(
        "order_date AS orderdate", "country", "category", "order_id", "order_amount"
    )
