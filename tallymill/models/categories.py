"""Predict missing categories for web orders and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import log_amount
from tallymill.functions.text import ascii_lower, trim_to_null, distinct_words
from tallymill.functions.vocabulary import UNKNOWN_CATEGORY
from tallymill.models.bayes import NaiveBayes
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

# Order features and their smoothing strength, as a pseudo-count of orders per feature value.
ORDER_FEATURES = {"customer_id": 4.0, "amount_band": 20.0}
# Each amount band is about 20% higher than the previous one.
BANDS_PER_LOG_UNIT = 5
WORD_SMOOTHING = 2.0
# Products whose key is a multiple of this are held out of training for model evaluation.
HOLDOUT_MODULUS = 5


def order_category_prediction(
    spark: SparkSession, source: Source, trained_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict a category for each unlabelled order row from its customer and amount.

    Labelled rows that are undated or dated on or after ``trained_before`` are excluded from
    training but still scored, so they can be used to measure accuracy.
    """
    orders = open_tables(spark, source)["customer_orders"].withColumn(
        "amount_band", F.floor(log_amount("order_amount") * BANDS_PER_LOG_UNIT)
    )
    is_labelled = trim_to_null("category").isNotNull() & (
        F.col("category") != UNKNOWN_CATEGORY
    )
    is_training = (is_labelled & (F.col("order_date") < trained_before)).eqNullSafe(
        True
    )
    training_df = orders.filter(is_training)

    model = NaiveBayes.fit(training_df, "category")
    # Wrap the features in a struct so that joining on them is null-safe.
    scoring_df = orders.filter(~is_training).withColumn(
        "features", F.struct(*ORDER_FEATURES)
    )
    distinct_features = materialize(scoring_df.select("features").distinct()).select(
        "features", "features.*"
    )
    evidence_dfs = (
        lookup_join(
            distinct_features,
            model.evidence(training_df, feature, smoothing),
            feature,
            "inner",
        )
        for feature, smoothing in ORDER_FEATURES.items()
    )
    return model.predict(
        scoring_df, "features", evidence_dfs, "predicted_category"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_amount",
        "category",
        "predicted_category",
    )


def product_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for every product row from the words in its name.

    ``is_training`` flags the training rows. The remaining rows can be used for evaluation.
    """
    is_complete = F.isnotnull("product") & F.isnotnull("category")
    is_holdout = F.col("productkey") % HOLDOUT_MODULUS == 0
    products = open_tables(spark, source)["dim_product"].select(
        "productkey",
        "product",
        "category",
        (is_complete & ~is_holdout).eqNullSafe(True).alias("is_training"),
        ascii_lower("product").alias("name"),
    )
    exploded_words = F.explode(distinct_words("name"))
    training_df = products.filter("is_training")

    model = NaiveBayes.fit(training_df, "category")
    word_evidence = model.evidence(
        training_df.withColumn("word", exploded_words), "word", WORD_SMOOTHING
    )
    name_words = products.select("name").distinct().withColumn("word", exploded_words)
    evidence_dfs = [lookup_join(name_words, word_evidence, "word", "inner")]
    prediction = F.when(F.isnotnull("product"), F.col("likeliest"))
    return model.predict(products, "name", evidence_dfs, "likeliest").select(
        "productkey",
        "product",
        "category",
        "is_training",
        prediction.alias("predicted_category"),
    )
