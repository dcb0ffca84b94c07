"""Year-over-year sales bridges.

Each bridge decomposes the change from ``previous_sales`` to ``current_sales`` into additive
effects. Lines without a valid order date or with a null grouping key are excluded, and a year is
reported only if both it and the previous year have sales lines.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import is_real_date
from tallymill.functions.money import sum_or_zero
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

_MEASURES = ("sales", "quantity")


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose yearly sales growth into volume, price and product range effects.

    For a product sold in both years, the volume effect is its change in quantity times the previous
    year's mean price, and the price effect is the remainder. Other products form the range effect.
    """
    change = F.col("current_sales") - F.col("previous_sales")
    sold_in_both_years = F.expr("previous_quantity > 0 AND current_quantity > 0")
    raw_volume_effect = F.expr(
        "double(previous_sales) * (current_quantity / previous_quantity - 1)"
    )
    # Round to whole cents so the effects sum exactly, regardless of aggregation order.
    volume_effect = F.rint(raw_volume_effect * 100).cast("decimal(30,0)") * Decimal(
        "0.01"
    )
    effects = {
        "volume_effect": F.when(sold_in_both_years, volume_effect),
        "price_effect": F.when(sold_in_both_years, change - volume_effect),
        "range_effect": F.when(~sold_in_both_years, change),
    }
    return _build_yoy_bridge(
        open_tables(spark, source)["fact_sales"], "productkey", effects
    )


def reseller_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose yearly sales growth into reseller acquisition, expansion, contraction and churn.

    A reseller is a customer in a year if its sales, net of returns, are positive.
    """
    change = F.col("current_sales") - F.col("previous_sales")
    was_customer = F.col("previous_sales") > 0
    is_customer = F.col("current_sales") > 0
    effects = {
        "won_sales": F.when(~was_customer, change),
        "grown_sales": F.when(was_customer & (change > 0), change),
        "shrunk_sales": F.when(was_customer & is_customer & (change < 0), change),
        "lost_sales": F.when(was_customer & ~is_customer, change),
    }
    return _build_yoy_bridge(
        open_tables(spark, source)["fact_sales"], "resellerkey", effects
    )


def _build_yoy_bridge(
    lines: DataFrame, key: str, effects: Mapping[str, Column]
) -> DataFrame:
    """Join each key's yearly totals to those of the previous year, then sum the effects by year."""
    yearly = materialize(
        lines.filter(all_not_null(key) & is_real_date("orderdate"))
        .groupBy(key, F.year("orderdate").alias("order_year"))
        .agg(*(sum_or_zero(measure).alias(measure) for measure in _MEASURES))
    )

    def select_period(period: str, year_offset: int) -> DataFrame:
        measure_exprs = (f"{measure} AS {period}_{measure}" for measure in _MEASURES)
        year_expr = f"order_year + {year_offset} AS order_year"
        return yearly.selectExpr(
            key, year_expr, f"true AS has_{period}", *measure_exprs
        )

    joined = (
        select_period("current", 0)
        .join(select_period("previous", 1), [key, "order_year"], "full")
        .fillna(0)
    )
    amounts = {
        "previous_sales": "previous_sales",
        **effects,
        "current_sales": "current_sales",
    }
    bridge = joined.groupBy("order_year").agg(
        *(sum_or_zero(amount).alias(name) for name, amount in amounts.items()),
        (F.bool_or("has_previous") & F.bool_or("has_current")).alias("comparable"),
    )
    return cast_decimals_to_double(bridge.filter("comparable").drop("comparable"))
