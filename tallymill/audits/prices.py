"""Detection of unit price outliers that distort the product summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.labels import first_match
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import exact_medians
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def unit_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3
) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below their product's median.

    Products with a non-positive median are skipped because the ratio is not meaningful.
    """
    line_columns = ("salesordernumber", "productkey", "orderdate", "unitprice")
    sales_df = open_tables(spark, source)["sales_csv"].select(*line_columns)
    priced_df = sales_df.filter(all_not_null("productkey", "unitprice"))
    medians_df = materialize(
        exact_medians(priced_df, "productkey", "unitprice").filter("median > 0")
    )
    price = F.col("unitprice")
    median = F.col("median")
    direction_cases = [
        (price > median * factor, "high"),
        (price * factor < median, "low"),
    ]
    flagged_df = lookup_join(priced_df, medians_df, "productkey", "inner").select(
        *line_columns,
        median.alias("median_price"),
        F.col("value_count").alias("priced_lines"),
        first_match(direction_cases, None).alias("direction"),
    )
    return cast_decimals_to_double(flagged_df.filter(all_not_null("direction")))
