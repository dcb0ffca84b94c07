"""Segment customers by clustering on behaviour rather than by fixed amount thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import EARLY_PLACEHOLDER
from tallymill.functions.money import finite
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def customer_behavior_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 5,
    as_of: date = date(2026, 1, 1),
) -> DataFrame:
    """Cluster customers with k-means on order count, mean order amount and recency.

    Counts and amounts are log-transformed, and all three features are standardized.
    """
    order_date = F.col("order_date")
    customers = materialize(
        open_tables(spark, source)["customer_orders"]
        .filter(all_not_null("order_id", "customer_id"))
        .filter(
            (finite("order_amount") > 0)
            & (order_date > EARLY_PLACEHOLDER)
            & (order_date < as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.avg("order_amount").alias("mean_amount"),
            F.datediff(F.lit(as_of), F.max(order_date)).alias("recency_days"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("cluster_id", F.lit(0))
    features = [F.ln("order_count"), F.ln("mean_amount"), F.col("recency_days")]
    features_df = customers.withColumn(
        "point", _standardize_features(customers, features)
    )
    # The default solver fails when there are too few customers to give every cluster a centroid.
    kmeans = KMeans(
        k=clusters,
        featuresCol="point",
        predictionCol="cluster_id",
        tol=0.02,
        seed=1,
        solver="row",
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of the features' z-scores over ``df``. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))
