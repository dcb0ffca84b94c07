"""Market basket analysis. Each order is treated as a set of purchased products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.itemsets import Baskets
from tallymill.operators.joins import star_join
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def product_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift.

    A lift above 1 means the products are ordered together more often than expected by chance.
    """
    baskets = _load_order_baskets(spark, source)
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    support = materialize(baskets.item_support())
    lookups = (
        (support.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
        for side in "ab"
    )
    return star_join(pairs, lookups, pairs.count()).selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "pair_orders / orders_a AS confidence_a_to_b",
        "pair_orders / orders_b AS confidence_b_to_a",
        f"double(pair_orders) * {baskets.count()} / (double(orders_a) * orders_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_orders: int = 20
) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_orders`` orders."""
    return (
        _load_order_baskets(spark, source)
        .frequent_sets(min_orders)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_set"
            ),
            F.size("items").alias("set_size"),
            F.col("support").alias("order_count"),
        )
    )


def _load_order_baskets(spark: SparkSession, source: Source) -> Baskets:
    purchases = open_tables(spark, source)["fact_sales"].filter("quantity > 0")
    return Baskets.of(purchases, "salesordernumber", "productkey")
