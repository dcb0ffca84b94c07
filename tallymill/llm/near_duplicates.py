"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with identical shingle sets are deduplicated first. The rest share a bucket whenever a
band of their registers matches. Candidate pairs are filtered by a likelihood-based similarity
estimate and then verified against their texts. Only the connected components are needed, so no
bucket is ever expanded into all of its pairs:

1. Compare each document with the best-scoring of its buckets' first members. This merges most
   duplicate clusters with one comparison per document.
2. Re-bucket the members of large buckets that still span several components by their rarest
   shingles, which loses no matches. Such buckets are usually caused by a shared passage.
3. Compare a few pivots from each unresolved bucket with its members in other components, then
   remove the pivots. Repeat with a growing quota until no bucket spans multiple components.

Each step is materialized to scratch storage. Joins on buckets or their first members are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm.batches import sanitize_text, temp_column_name
from tallymill.llm.components import find_connected_components
from tallymill.llm.shingles import SimilarityConfig
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import first_per_group
from tallymill.scratch import materialize

# Performance tuning only; these do not affect the result.
LARGE_BUCKET_THRESHOLD = 16
_INITIAL_QUOTA = 16
_QUOTA_GROWTH = 8


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the connected component, and that document is kept.
    Texts that are null or have no words never match. Rows with a null key never match either; they
    get a null component and are kept. Rows with the same key are treated as one document,
    represented by the text with the smallest hash. Other columns are ignored.
    """
    texts = docs.select(
        named(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    row_sketches = materialize(
        config.sketched(texts.withColumn("version", F.xxhash64("text")))
    )
    canonical_sketch = F.min_by(
        F.struct("size", "digest", "registers"), "version"
    ).alias("chosen")
    sketches = (
        row_sketches.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(canonical_sketch)
        .select("id", "chosen.*")
    )
    sketches = materialize(sketches.filter("size > 0"))

    canonical_ids = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    canonical_ids = materialize(canonical_ids.filter("n > 1").drop("n"))
    duplicates = lookup_join(
        sketches.select("id", "digest"), canonical_ids, "digest", "inner"
    )
    duplicates = materialize(
        duplicates.filter("id != original").select("id", "original")
    )
    unique_docs = lookup_join(sketches, duplicates, "id").filter("original IS NULL")

    labels = _DuplicateGroupFinder(config, unique_docs, sketches, texts).components()
    resolved = lookup_join(row_sketches.select("id", "size"), duplicates, "id")
    resolved = resolved.withColumn("original", F.coalesce("original", "id"))
    component = F.coalesce("component", "original")
    return lookup_join(
        resolved, labels.withColumnRenamed("id", "original"), "original"
    ).select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same key are deduplicated deterministically, ordering by the hash of the text
    and then by the hash of the whole row.
    """
    join_key = temp_column_name()
    keep_col = temp_column_name()
    groups = near_duplicate_groups(docs, config, key, text).toDF(
        "id", "size", "group", "kept"
    )
    key_counts = groups.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").select("id", "kept")
    )
    keyed = docs.withColumn(join_key, named(key).cast("long"))
    flagged = lookup_join(keyed, duplicate_keys.toDF(join_key, keep_col), join_key)
    result = flagged.filter(F.isnull(keep_col))
    if not duplicate_keys.filter("kept").isEmpty():
        row_json = F.to_json(F.struct(*map(named, docs.columns)))
        order = [F.xxhash64(sanitize_text(text)), F.xxhash64(row_json)]
        result = result.union(
            first_per_group(flagged.filter(F.col(keep_col)), [join_key], order)
        )
    return result.drop(join_key, keep_col)


class _DuplicateGroupFinder:
    """Finds near-duplicate groups in ``unique_docs``, whose shingle sets are all distinct.

    Each bucket member has an ``id``, a ``size`` and a ``reach``. ``reach`` is an upper bound on its
    shingle overlap with any document that must be matched through this particular bucket.
    """

    def __init__(
        self,
        config: SimilarityConfig,
        unique_docs: DataFrame,
        sketches: DataFrame,
        texts: DataFrame,
    ):
        self.likeness = config
        banded = unique_docs.select(
            "id", F.explode(config.band_keys("registers")).alias("bucket")
        )
        id_ranges = banded.groupBy("bucket").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        shared_buckets = materialize(id_ranges.filter("first != last").drop("last"))
        self.banded = materialize(
            lookup_join(banded, shared_buckets, "bucket", "inner")
        )

        candidate_ids = self.banded.select("id").distinct()
        self.sketches = materialize(
            sketches.join(candidate_ids, "id").select("id", "size", "registers")
        )
        versions = lookup_join(texts, self.sketches.select("id"), "id", "inner")
        canonical_text = F.min_by("text", F.xxhash64("text")).alias("text")
        self.texts = materialize(versions.groupBy("id").agg(canonical_text))

    def components(self) -> DataFrame:
        """Return ``id`` and ``component`` for every document with at least one match."""
        star_edges = self.banded.filter("id != first").selectExpr(
            "id AS a", "first AS b"
        )
        best_candidate = F.max_by("b", F.struct("estimate", "b")).alias("b")
        labels = find_connected_components(
            self._verified(self._likely(star_edges).groupBy("a").agg(best_candidate))
        )

        sizes = self.sketches.selectExpr("id", "size", "size AS reach")
        members = self._unsettled(lookup_join(self.banded, sizes, "id"), labels)
        large_buckets = members.filter(F.col("members") > LARGE_BUCKET_THRESHOLD)
        if not large_buckets.isEmpty():
            rebucketed = self._by_rare_shingles(large_buckets.select("id").distinct())
            small_buckets = members.filter(
                F.col("members") <= LARGE_BUCKET_THRESHOLD
            ).select(rebucketed.columns)
            members = self._unsettled(
                materialize(small_buckets.union(rebucketed)), labels
            )

        quota = _INITIAL_QUOTA
        while not members.isEmpty():
            edges = self._verified(
                self._likely(self._pairs(members, _select_bucket_pivots(quota)))
            )
            if not edges.isEmpty():
                labels = find_connected_components(
                    edges.union(labels.filter("id != component"))
                )
            members = members.filter(
                (F.col("outsiders") > quota) & ~_select_bucket_pivots(quota)
            )
            if not members.isEmpty():
                members = self._unsettled(members, labels)
            quota *= _QUOTA_GROWTH
        return labels

    def _unsettled(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return members of buckets that could still merge two components, with bucket statistics.

        ``outsiders`` counts the members outside the bucket's ``largest`` component, and ``centre``
        is the member with the fewest rare shingles.
        """
        size, max_overlap = F.col("size"), F.col("reach")
        labelled = lookup_join(
            members.select("bucket", "id", "size", "reach"), labels, "id"
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "id"))
        can_match_as_smaller = self.likeness.is_enough(max_overlap, 2 * size)
        component_stats = labelled.groupBy("bucket", "component").agg(
            F.count("*").alias("count"),
            F.min(F.when(can_match_as_smaller, size)).alias("least_size"),
            F.min(F.struct((size - max_overlap).alias("rare"), "size", "id")).alias(
                "centre"
            ),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.min("least_size").alias("least_size"),
            F.min("centre")["id"].alias("centre"),
        )
        bucket_stats = materialize(
            bucket_stats.filter("outsiders > 0 AND least_size IS NOT NULL")
        )
        can_match = self.likeness.is_enough(
            max_overlap, size + F.least("least_size", "size")
        )
        return materialize(
            lookup_join(labelled, bucket_stats, "bucket", "inner").filter(can_match)
        )

    def _by_rare_shingles(self, ids: DataFrame) -> DataFrame:
        """Re-bucket documents by prefix filtering, so that every similar pair shares a bucket.

        Shingles are ranked rarest first. A pair is matched on its first shared shingle, and the
        number of shingles from there on bounds its overlap. A document with enough unique shingles
        is not assigned to any bucket.
        """
        shingle_sets = materialize(
            self.likeness.shingled(self.texts.join(ids, "id", "left_semi"))
        )
        size = F.size("shingles").cast("long").alias("size")
        exploded = shingle_sets.select("id", size, "shingles").select(
            "id", "size", F.explode("shingles").alias("bucket")
        )
        shared_shingles = materialize(
            exploded.groupBy("bucket").count().filter("count > 1")
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "bucket")), asc=False
        )
        grouped = lookup_join(exploded, shared_shingles, "bucket", "inner").groupBy(
            "id", "size"
        )
        with_max_overlap = F.transform(
            by_frequency_desc,
            lambda shingle, index: shingle.withField("reach", index.cast("long") + 1),
        )
        prefix = F.filter(
            with_max_overlap,
            lambda x: self.likeness.is_enough(x["reach"], x["reach"] + F.col("size")),
        )
        prefixes = grouped.agg(prefix.alias("prefix"))
        return prefixes.select("id", "size", F.inline("prefix")).drop("count")

    def _pairs(self, members: DataFrame, is_pivot: Column) -> DataFrame:
        """Pair each pivot with the members of its bucket that belong to a different component."""
        pivots = members.filter(is_pivot).selectExpr(
            "bucket",
            "id AS b",
            "size AS size_b",
            "reach AS reach_b",
            "component AS component_b",
        )
        candidates = members.select("bucket", "id", "size", "reach", "component")
        can_match = self.likeness.is_enough(
            F.least("reach", "reach_b"), F.expr("size + size_b")
        )
        joined = lookup_join(candidates, pivots, "bucket", "inner").filter(
            "component != component_b"
        )
        return joined.filter(can_match).selectExpr(
            "greatest(id, b) AS a", "least(id, b) AS b"
        )

    def _likely(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the sketch filter, with a similarity ``estimate``."""
        joined = _with_both_ends(pairs.distinct(), self.sketches)
        estimate = self.likeness.estimate(
            "registers_a", "registers_b", "size_a", "size_b"
        )
        return joined.select("a", "b", estimate.alias("estimate")).filter(
            "estimate IS NOT NULL"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        joined = _with_both_ends(pairs, self.texts)
        compared = joined.select(
            "a", "b", self.likeness.confirms("text_a", "text_b").alias("alike")
        )
        return materialize(compared.filter("alike").select("a", "b"))


def _select_bucket_pivots(quota: int) -> Column:
    """Return a predicate that selects the pivots of each bucket.

    All members outside the largest component are selected if they fit in ``quota``. Otherwise
    about ``quota`` of them are sampled, plus the ``centre``. Every cross-component pair has a
    member outside the largest component. Sampling hashes the document id, so buckets with the same
    members produce the same pairs.
    """
    sample_value = F.pmod(F.xxhash64("id", F.lit(quota)), 2**52) / 2**52
    is_sampled = (F.col("component") != F.col("largest")) & (
        sample_value * F.col("outsiders") <= quota
    )
    return is_sampled | (
        (F.col("id") == F.col("centre")) & (F.col("outsiders") > quota)
    )


def _with_both_ends(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """Join ``facts`` on both ``a`` and ``b``, suffixing its columns with ``_a`` and ``_b``."""
    joined = pairs = materialize(pairs.select("a", "b"))
    for side in ("a", "b"):
        names = [side if name == "id" else f"{name}_{side}" for name in facts.columns]
        joined = lookup_join(joined, facts.toDF(*names), side, "inner", keys_like=pairs)
    return joined
