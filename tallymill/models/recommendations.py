"""Recommend products to resellers using collaborative filtering.

Latent factors are learned from all purchases by matrix factorisation (Hu, Koren and Volinsky,
"Collaborative Filtering for Implicit Feedback Datasets", 2008) and used to cluster resellers into
segments. A reseller's candidates are the most popular products in its segment and overall, ranked
by predicted preference. This avoids comparing resellers pairwise or scoring the whole catalogue.
"""

import math
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import lookup_join, star_join
from tallymill.operators.ordered import running_totals
from tallymill.operators.portions import aggregate_small_groups, portioned
from tallymill.operators.ranking import top_per_group
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables

ALS_PARAMS = {"rank": 32, "alpha": 5.0, "regParam": 1.0, "maxIter": 4, "seed": 1}
# Smaller segments yield too few candidates, so they are merged into the nearest large enough one.
MIN_SEGMENT_SIZE = 5

_PAIR_KEYS = ["resellerkey", "productkey"]
_PAIRS_PER_BLOCK = 2_000_000
# A reseller that needs more ranks than this is split across several buckets.
_RANKS_PER_BUCKET = 10_000
# Memory use of a pair with its latent factors attached, relative to a pair of keys alone.
_AFFINITY_WEIGHT = 3


def reseller_product_recommendations(
    spark: SparkSession,
    source: Source,
    count: int = 10,
    learned_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Recommend the top ``count`` products that each reseller has not purchased yet.

    A reseller gets fewer only if it has already purchased nearly every product.
    """
    purchases = (
        open_tables(spark, source)["fact_sales"]
        .filter(all_not_null(*_PAIR_KEYS))
        .filter((F.col("quantity") > 0) & (F.col("orderdate") < learned_before))
    )
    history = materialize(
        aggregate_small_groups(purchases, _PAIR_KEYS, F.count("*").alias("lines"))
    )
    resellers = _rank_by_count(history.groupBy("resellerkey").count(), "resellerkey")
    products = _rank_by_count(history.groupBy("productkey").count(), "productkey").drop(
        "count"
    )

    candidate_count = history.count() + count * resellers.count()
    candidates = _generate_candidates(
        resellers.drop("place"), products, ["place"], count, candidate_count
    )
    scored = candidates.withColumn("score", F.lit(0.0))
    if not history.isEmpty():
        user_factors, item_factors = _fit_latent_factors(history, resellers, products)
        segments = _cluster_resellers(user_factors)
        ranking = _rank_products_by_segment(history, segments)
        candidates = union_by_name(
            [
                candidates,
                _generate_candidates(
                    segments, ranking, ["segment", "place"], count, candidate_count
                ),
            ]
        )
        scored = _score_pairs(
            _exclude_purchased(candidates, history, 2 * candidate_count),
            user_factors,
            item_factors,
        )
    order_by = [F.desc("score"), "productkey"]
    recommendations = top_per_group(
        scored, ["resellerkey"], order_by, count, "recommendation_rank"
    )
    return recommendations.select(
        "resellerkey", "recommendation_rank", "productkey", "score"
    )


def _rank_by_count(
    counts: DataFrame, key: str, group_col: str | None = None
) -> DataFrame:
    """Add ``place``, the 1-based rank by descending ``count``."""
    ranked = running_totals(
        counts, [F.desc("count"), key], {"place": F.lit(1)}, group_col
    )
    return materialize(
        ranked.select(*counts.columns, F.col("running_place").alias("place"))
    )


def _generate_candidates(
    resellers: DataFrame,
    ranking: DataFrame,
    join_keys: list[str],
    top_n: int,
    candidate_count: int,
) -> DataFrame:
    """Pair each reseller with the top-ranked products, giving at most ``candidate_count`` rows.

    For a reseller that purchased ``count`` products, the top ``count + top_n`` include at least
    ``top_n`` new ones.
    """
    rank_limits = resellers.withColumn("needed", F.col("count") + top_n)
    # Explode in two stages to keep arrays small even if a reseller purchased the whole catalogue.
    buckets = rank_limits.selectExpr(
        "*", f"explode(sequence(1L, needed, {_RANKS_PER_BUCKET}L)) AS first"
    )
    ranks = portioned(buckets, ["resellerkey", "first"], candidate_count).selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_RANKS_PER_BUCKET - 1}, needed))) AS place",
    )
    total_rows = candidate_count + ranking.count()
    candidates = lookup_join(
        ranks.select("resellerkey", *join_keys),
        ranking,
        join_keys,
        "inner",
        row_count=total_rows,
    )
    return candidates.select(_PAIR_KEYS)


def _exclude_purchased(
    candidates: DataFrame, history: DataFrame, candidate_count: int
) -> DataFrame:
    """Deduplicate candidates and drop those already purchased. Each pair has at most three rows."""
    flagged = union_by_name(
        [candidates, history.select(*_PAIR_KEYS, F.lit(True).alias("bought"))]
    )
    by_pair = portioned(flagged, _PAIR_KEYS, candidate_count + history.count()).groupBy(
        _PAIR_KEYS
    )
    unpurchased = by_pair.agg(F.max("bought").alias("bought")).filter("bought IS NULL")
    return materialize(unpurchased.select(_PAIR_KEYS))


def _score_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Add ``score`` to materialized pairs, partitioned so each task can keep only its top rows."""
    row_count = pairs.count()
    factor_lookups = [(user_factors, "resellerkey"), (item_factors, "productkey")]
    with_factors = star_join(pairs, factor_lookups, row_count * _AFFINITY_WEIGHT)
    dot_product = " + ".join(
        f"double(taste[{i}]) * traits[{i}]" for i in range(ALS_PARAMS["rank"])
    )
    salt = F.pmod(F.xxhash64("productkey"), F.ceil(F.col("count") / _RANKS_PER_BUCKET))
    scored = with_factors.select(
        *_PAIR_KEYS, F.expr(dot_product).alias("score"), salt.alias("part")
    )
    return portioned(scored, ["resellerkey", "part"], row_count).drop("part")


def _fit_latent_factors(
    history: DataFrame, resellers: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the reseller factors (``taste``) and product factors (``traits``)."""
    users = resellers.withColumnRenamed("place", "user")
    items = products.withColumnRenamed("place", "item")
    indexed_history = star_join(
        history, [(users, "resellerkey"), (items, "productkey")]
    )
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, history.count() // _PAIRS_PER_BLOCK)
    als = ALS(
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        **ALS_PARAMS,
    )
    model = als.fit(
        indexed_history.select("user", "item", F.log1p("lines").alias("rating"))
    )
    user_factors = materialize(
        users.join(model.userFactors.toDF("user", "taste"), "user").drop("user")
    )
    item_factors = materialize(
        items.join(model.itemFactors.toDF("item", "traits"), "item").drop("item")
    )
    return user_factors, item_factors


def _cluster_resellers(user_factors: DataFrame) -> DataFrame:
    """Assign each reseller a k-means ``segment``. Segment count and size grow at the same rate."""
    vectors = user_factors.withColumn("vector", array_to_vector("taste"))
    features_df = Normalizer(inputCol="vector", outputCol="features").transform(vectors)
    num_segments = math.ceil(2 * math.sqrt(user_factors.count()))
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        initMode="random",
        maxIter=6,
        seed=1,
        solver="row",
    )
    model = kmeans.fit(features_df)
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)
    valid_ids = np.flatnonzero(sizes >= min(MIN_SEGMENT_SIZE, sizes.max()))
    merged_ids = (
        valid_ids[np.linalg.norm(centroids[valid_ids] - centroid, axis=1).argmin()]
        for centroid in centroids
    )
    segment_expr = f"array({', '.join(map(str, merged_ids))})[segment] AS segment"
    return materialize(
        model.transform(features_df).selectExpr("resellerkey", segment_expr, "count")
    )


def _rank_products_by_segment(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Rank each segment's products by number of buyers, with ``place`` 1 for the most popular."""
    purchases = lookup_join(
        history, segments.drop("count"), "resellerkey", row_count=history.count()
    )
    buyer_counts = aggregate_small_groups(
        purchases, ["segment", "productkey"], F.count("*").alias("count")
    )
    return _rank_by_count(buyer_counts, "productkey", "segment")
