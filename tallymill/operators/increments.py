"""Operators for merging an incoming batch with previously stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_by_name

# The Bloom filter has one 64-bit word per wanted row, capped at 16 MB, and sets three bits per key.
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3


def merge_totals(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two tables of sums and counts by summing per key. Null keys are grouped as usual."""
    sums = (F.sum(name).alias(name) for name in stored.columns if name not in keys)
    return stored.unionByName(incoming).groupBy(*keys).agg(*sums)


def sieved(stored: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``stored`` to the keys in ``wanted`` (null-safe), allowing some false positives.

    Rows are tested against a Bloom filter during the scan, so the history is neither joined nor
    shuffled. The filter size is capped regardless of batch size. The false positive rate is about
    1 in 1,000 for two million wanted rows, and 1 in 15 for twenty million.
    """
    num_words = max(1, min(wanted.count(), _MAX_BLOOM_FILTER_WORDS))
    key_hash = F.xxhash64(
        *(F.col(name).cast(stored.schema[name].dataType) for name in keys)
    )
    word_index = F.pmod(key_hash, num_words)
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = (
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    zeros = stored.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        zeros.union(wanted.select(word_index, mask))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) bits"))
    )
    bloom_filter = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return stored.filter(
        F.get(bloom_filter, word_index.cast("int")).bitwiseAND(mask) == mask
    )


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``stored`` (null-safe).

    Uses a single aggregation instead of an anti join, so heavily duplicated rows are combined
    map-side before the shuffle. Stored rows are prefiltered to likely duplicates.
    """
    columns = incoming.columns
    likely_duplicates = sieved(stored, incoming, columns)
    combined = union_by_name(
        [incoming, likely_duplicates.withColumn("_stored", F.lit(True))]
    )
    match_counts = combined.groupBy(*columns).agg(F.count("_stored").alias("_stored"))
    return match_counts.filter("_stored = 0").drop("_stored")
