"""Predict the probability that a web order will be cancelled."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import log_amount
from tallymill.functions.vocabulary import standard_country
from tallymill.operators.joins import star_join
from tallymill.plans.orders import get_latest_orders
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

CANCELLED = "Cancelled"
CLOSED_STATUSES = ("Completed", "Returned", CANCELLED)

# Columns to target-encode by historical cancellation rate, with the pseudo-count used for each.
# Smoothing shrinks groups with few orders towards the overall rate.
HISTORY_SMOOTHING = {"customer_id": 8.0, "category": 50.0, "country": 50.0}


@dataclass(frozen=True)
class Histories:
    """Closed-order statistics: overall cancellation rate, mean log amount and counts per group."""

    rate: float
    typical_amount: float
    groups: dict[str, DataFrame]

    @classmethod
    def of(cls, closed_orders: DataFrame) -> "Histories":
        """Compute cancellation statistics from closed orders."""
        label = F.col("cancelled").cast("int")
        rate, mean_log_amount = closed_orders.agg(
            F.avg(label), F.avg("log_amount")
        ).first()
        group_counts = {}
        for group_col in HISTORY_SMOOTHING:
            counts = closed_orders.groupBy(group_col).agg(F.count("*"), F.sum(label))
            group_counts[group_col] = materialize(
                counts.toDF(group_col, f"{group_col}_orders", f"{group_col}_cancelled")
            )
        return cls(rate or 0.0, mean_log_amount or 0.0, group_counts)

    def with_features(self, orders: DataFrame, are_counted: bool) -> DataFrame:
        """Add a ``features`` array: the log amount, then each group's log odds of cancellation.

        Set ``are_counted`` for orders included in these statistics to use leave-one-out encoding.
        Otherwise target leakage would make the model heavily overweight a customer's history.
        """
        own_count, own_label = (
            (1, F.col("cancelled").cast("int")) if are_counted else (0, 0)
        )
        features = [F.coalesce("log_amount", F.lit(self.typical_amount))]
        for group_col, smoothing in HISTORY_SMOOTHING.items():
            order_count = (
                F.zeroifnull(F.col(f"{group_col}_orders") - own_count) + smoothing
            )
            cancelled_count = (
                F.zeroifnull(F.col(f"{group_col}_cancelled") - own_label)
                + smoothing * self.rate
            )
            features.append(F.ln(cancelled_count / (order_count - cancelled_count)))
        joined = star_join(
            orders, ((counts, group_col) for group_col, counts in self.groups.items())
        )
        return joined.select(*orders.columns, F.array(features).alias("features"))


def order_cancellation_risk(
    spark: SparkSession, source: Source, trained_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of orders that are open or not dated before the cutoff.

    A logistic regression uses the order amount and the historical cancellation rates of its
    customer, category and country. ``cancelled`` holds the actual outcome, if known, for evaluation.
    """
    status = F.col("status")
    is_closed = status.isin(*CLOSED_STATUSES)
    orders = materialize(
        get_latest_orders(open_tables(spark, source)["customer_orders"]).select(
            "order_id",
            "customer_id",
            "category",
            standard_country("country").alias("country"),
            log_amount("order_amount").alias("log_amount"),
            F.when(is_closed, status == CANCELLED).alias("cancelled"),
            (is_closed & (F.col("order_date") < trained_before))
            .eqNullSafe(True)
            .alias("is_training"),
        )
    )
    training_df = orders.filter("is_training")
    scoring_df = orders.filter("NOT is_training")
    histories = Histories.of(training_df)
    # Fall back to the overall rate unless the training data contains both classes.
    probability = F.lit(histories.rate)
    if 0 < histories.rate < 1:
        probability = _fit_probability(
            histories.with_features(training_df, are_counted=True)
        )
        scoring_df = histories.with_features(scoring_df, are_counted=False)
    return scoring_df.select(
        "order_id", "cancelled", probability.alias("cancel_probability")
    )


def _fit_probability(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    labelled_df = materialize(
        training_df.select("features", F.col("cancelled").cast("int").alias("label"))
    )
    examples = labelled_df.withColumn("features", array_to_vector("features"))
    # Standardizing a near-constant feature would amplify target leakage from leave-one-out encoding.
    model = LogisticRegression(regParam=1e-4, tol=1e-5, standardization=False).fit(
        examples
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
