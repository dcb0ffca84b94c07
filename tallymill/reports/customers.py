"""Customer segmentation, retention and order status reports for the web shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import is_real_date, month_index, month_start
from tallymill.functions.money import (
    finite,
    finite_sum,
    mean,
    safe_divide,
    round_half_up,
)
from tallymill.functions.vocabulary import (
    HIGH_VALUE,
    LOW_VALUE,
    MEDIUM_VALUE,
    value_tier,
)
from tallymill.plans.orders import clean_orders, get_latest_orders, status_intervals
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def customer_value_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer a value tier by mean order amount, using each order's latest version."""
    total_amount = finite_sum("order_amount")
    customers = (
        get_latest_orders(open_tables(spark, source)["customer_orders"])
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            total_amount.alias("total_amount"),
            safe_divide(total_amount, F.count(finite("order_amount"))).alias(
                "mean_amount"
            ),
        )
    )
    # Rounding keeps floating-point error from moving a mean of exactly 100 or 300 down a tier.
    return customers.withColumn(
        "customer_segment", value_tier(round_half_up("mean_amount", 6))
    )


def order_segment_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cleaned orders by country and category: rows per tier, customers and revenue."""
    segment = F.col("customer_segment")
    return (
        clean_orders(open_tables(spark, source)["customer_orders"])
        .groupBy("country", "category")
        .agg(
            F.count_if(segment == HIGH_VALUE).alias("high_value_orders"),
            F.count_if(segment == MEDIUM_VALUE).alias("medium_value_orders"),
            F.count_if(segment == LOW_VALUE).alias("low_value_orders"),
            F.count_distinct("customer_id").alias("customers"),
            finite_sum("order_amount").alias("total_amount"),
        )
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Each customer's collected set and each cohort's window partition are bounded by the number of
    months, regardless of the number of orders or customers.
    """
    active_months = (
        open_tables(spark, source)["customer_orders"]
        .filter(all_not_null("customer_id") & is_real_date("order_date"))
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count order status transitions and compute the mean hours spent in the preceding status.

    Rows with a null ``to_status`` count the orders that are still in ``from_status``.
    """
    intervals = materialize(
        status_intervals(open_tables(spark, source)["customer_orders"])
    )
    next_statuses = intervals.selectExpr(
        "order_id", "version_no - 1 version_no", "status to_status"
    )
    # Unlike timestamp_diff, subtraction does not apply the session's daylight saving rules.
    duration_secs = (F.col("valid_to") - F.col("valid_from")).cast("bigint")
    return (
        intervals.join(next_statuses, ["order_id", "version_no"], "left")
        .groupBy(F.col("status").alias("from_status"), "to_status")
        .agg(
            F.count("*").alias("interval_count"),
            (mean(duration_secs) / 3600).alias("mean_hours"),
        )
    )
