"""Estimate the price elasticity of demand.

Log quantity is regressed on log unit price, with product fixed effects and one slope per category.
Only within-product price variation affects the slope, so expensive, low-volume products do not
bias it. The fit needs just three sums per product.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import sum_or_zero
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import exact_medians
from tallymill.plans.star import PRODUCT, min_attribute_per_key
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def category_price_elasticity(
    spark: SparkSession, source: Source, factor: int = 3
) -> DataFrame:
    """Estimate each category's percentage change in quantity for a 1% price increase.

    Below -1, a discount raises revenue. Returns, zero-price lines and prices more than ``factor``
    times above or below the product's median are excluded. The elasticity is null if no product in
    the category has two distinct prices. The standard error is also null if there are no residual
    degrees of freedom.
    """
    tables = open_tables(spark, source)
    log_price = F.ln("unitprice")
    log_quantity = F.ln("quantity")
    # Floating-point error would otherwise give a single-price product a tiny nonzero variance.
    price_varies = F.min("unitprice") < F.max("unitprice")
    product_stats = (
        _filter_price_outliers(tables["sales_csv"], factor)
        .groupBy("productkey")
        .agg(
            F.count("*").alias("lines"),
            F.when(price_varies, F.regr_sxx(log_quantity, log_price)).alias("xx"),
            F.when(price_varies, F.regr_sxy(log_quantity, log_price)).alias("xy"),
            F.regr_syy(log_quantity, log_price).alias("yy"),
        )
    )
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    residual_ss = F.greatest(sum_or_zero("yy") - slope * F.sum("xy"), F.lit(0.0))
    degrees_of_freedom = F.sum("lines") - F.count("*") - 1
    with_category = product_stats.join(
        min_attribute_per_key(PRODUCT, tables, "category"), "productkey", "left"
    )
    return with_category.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("product_count"),
        slope.alias("elasticity"),
        F.sqrt(F.try_divide(residual_ss, F.sum("xx") * degrees_of_freedom)).alias(
            "standard_error"
        ),
    )


def _filter_price_outliers(sales: DataFrame, factor: int) -> DataFrame:
    lines = sales.select("productkey", "unitprice", "quantity")
    valid_lines = lines.filter(
        "productkey IS NOT NULL AND unitprice > 0 AND quantity > 0"
    )
    medians = materialize(
        exact_medians(valid_lines, "productkey", "unitprice").drop("value_count")
    )
    price = F.col("unitprice")
    median = F.col("median")
    is_near_median = (price <= median * factor) & (price * factor >= median)
    return lookup_join(valid_lines, medians, "productkey", "inner").filter(
        is_near_median
    )
