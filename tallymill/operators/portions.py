"""Shuffles sized by row count, so larger inputs produce more partitions instead of larger ones.

Spark sizes scan tasks by file bytes and coalesces shuffle partitions by compressed bytes. A row of
a few keys compresses to a few bytes, but takes about a hundred in a hash table or a sort. A task
that looks small to Spark can therefore need gigabytes, especially if it explodes its rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName

ROWS_PER_TASK = 1_000_000
# Target number of sampled rows per ROWS_PER_TASK input rows.
_SAMPLES_PER_HOT_KEY = 400


def portioned(df: DataFrame, keys: Sequence[ColumnOrName], row_count: int) -> DataFrame:
    """Repartition by ``keys``, with at least one partition per ``ROWS_PER_TASK`` rows.

    ``row_count`` estimates how many rows the next step holds or produces. If they fit in one task,
    the shuffle is skipped. Rows with the same key share a partition, so keys should not be skewed.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, optimized for mostly very small groups.

    Map-side aggregation saves little on such data and holds a task's whole input in memory, so
    the rows are repartitioned first. Only hot keys, which would fill half a task, are aggregated
    map-side. Hot keys and the row count are estimated from a sample, which never affects the
    result. ``df`` is read more than once, so it should be materialized or cheap to compute.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*keys).agg(*aggregates)
            if aggregates
            else subset_df.select(*keys).distinct()
        )

    key_hash = F.xxhash64(*keys)
    row_count, hot_keys = _sample_key_stats(df, key_hash)
    if not hot_keys:
        return aggregate(portioned(df, keys, row_count))
    is_hot = key_hash.isin(hot_keys)
    non_hot_df = portioned(df.filter(~is_hot), keys, row_count)
    return aggregate(non_hot_df).union(aggregate(df.filter(is_hot)))


def _sample_key_stats(df: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Return the estimated row count and the hot key hashes (at most two per task)."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / ROWS_PER_TASK)
    sample_counts = (
        df.sample(fraction, seed=0).select(key_hash.alias("key")).rollup("key").count()
    )
    counts = dict(
        sample_counts.filter(2 * F.col("count") >= ROWS_PER_TASK * fraction).collect()
    )
    return round(counts.pop(None, 0) / fraction), list(counts)
