"""Equi-joins that handle key skew on either side.

Results match a plain join on shared column names: null keys never match and duplicate keys
multiply rows. Only the join strategy depends on the data:

1. A table that passes a size check is broadcast, and the other side is not shuffled at all.
2. Otherwise both sides are shuffled. The rows of each hot key are salted across all tasks, and
   the matching rows on the other side are replicated for each salt.

Spark's adaptive skew handling does not replace the second step. It skips joins whose input is an
aggregate, and it cannot split the right side of a left join.
"""

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

from tallymill.functions.columns import unique_column_name, named, all_not_null
from tallymill.operators.portions import portioned
from tallymill.operators.sizing import estimate_size_bytes, fits_broadcast

# A single task can easily handle a key with fewer rows than this.
HOT_KEY_ROWS = 5_000
# Target number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50
# Sampling is skipped for inputs too small to contain a hot key at this many bytes per row.
_MIN_ROW_BYTES = 4
# Salts are hash partitioned, so using several per task balances the load better.
_SALTS_PER_TASK = 4
_HASH_STABLE_TYPES = (IntegralType, DecimalType, StringType, DateType)

Keys = str | list[str]
JoinType = Literal["left", "inner"]


def lookup_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Keys,
    how: JoinType = "left",
    keys_like: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Join ``right_df`` to the larger ``left_df`` on the shared columns ``on``.

    A large ``right_df`` eagerly triggers small jobs on both sides, so pass materialized or cheap
    inputs. If ``left_df`` is expensive, pass a cheaper DataFrame with similar key counts as
    ``keys_like``. If ``row_count`` is given, :func:`portioned` sizes the shuffle instead of Spark.
    """
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), on, how)
    return salted_join(left_df, right_df, on, how, keys_like, row_count=row_count)


def one_to_many_join(left_df: DataFrame, right_df: DataFrame, on: Keys) -> DataFrame:
    """Left-join ``right_df`` to a ``left_df`` that has one row per key, such as an aggregate.

    Only the right side can be skewed, so ``left_df`` is not evaluated for hot key detection.
    """
    return lookup_join(left_df, right_df, on, keys_like=left_df.limit(0))


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is not in ``filter_df``, if a broadcast semi join is possible.

    This is only an optimization for later steps. ``df`` is returned unchanged if the keys are too
    large to broadcast, or if it is too small to benefit.
    """
    keys_df = filter_df.select(key)
    if estimate_size_bytes(keys_df) < estimate_size_bytes(df) and fits_broadcast(
        keys_df
    ):
        return df.join(F.broadcast(keys_df), key, "left_semi")
    return df


def star_join(
    fact_df: DataFrame, dimensions: Iterable[tuple[DataFrame, Keys]], row_count: int = 0
) -> DataFrame:
    """Left-join each ``(dimension, join keys)`` to the fact table, preserving all fact rows.

    Large dimensions are joined first so that the columns of broadcast ones are never shuffled.
    ``row_count`` sizes the shuffles as in :func:`lookup_join`.
    """
    small_dims, large_dims = [], []
    for dim_df, on in dimensions:
        (small_dims if fits_broadcast(dim_df) else large_dims).append(
            (dim_df, _as_key_list(on))
        )
    joined = fact_df
    salt_hash_col = unique_column_name(
        "_lot", fact_df, *(dim_df for dim_df, _ in large_dims + small_dims)
    )
    if large_dims:
        # Compute the salt hash once, or each shuffle would regroup rows the previous one spread.
        all_keys = sorted({key for _, keys in large_dims + small_dims for key in keys})
        joined = fact_df.withColumn(
            salt_hash_col, row_salt_hash(fact_df.select(all_keys))
        )
        hot_keys = _detect_hot_keys(
            fact_df,
            [_hash_join_keys(fact_df, dim_df, keys) for dim_df, keys in large_dims],
        )
        for (dim_df, keys), left_hot_keys in zip(large_dims, hot_keys):
            joined = _join_with_salts(
                joined,
                dim_df,
                keys,
                "left",
                left_hot_keys,
                F.col(salt_hash_col),
                HOT_KEY_ROWS,
                row_count,
            )
    for dim_df, keys in small_dims:
        joined = joined.join(F.broadcast(dim_df), keys, "left")
    return joined.drop(salt_hash_col)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Keys,
    how: JoinType = "left",
    keys_like: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
    row_count: int = 0,
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) to spread them across tasks."""
    keys = _as_key_list(on)
    sample_source = left_df if keys_like is None else keys_like
    (hot_keys,) = _detect_hot_keys(
        sample_source, [_hash_join_keys(left_df, right_df, keys)], hot_key_rows
    )
    return _join_with_salts(
        left_df,
        right_df,
        keys,
        how,
        hot_keys,
        row_salt_hash(left_df),
        hot_key_rows,
        row_count,
    )


def _join_with_salts(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    how: JoinType,
    left_hot_keys: set[int],
    salt_hash: Column,
    hot_key_rows: int,
    row_count: int,
) -> DataFrame:
    """Join given the hot keys of ``left_df``, salting their rows by ``salt_hash``."""

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return portioned(left, on, row_count).join(
            portioned(right, on, row_count), on, how
        )

    key_hash = _hash_join_keys(left_df, right_df, keys)
    right_df = right_df.filter(all_not_null(*keys))
    right_hot_keys = (
        _detect_hot_keys(right_df, [key_hash], hot_key_rows)[0] - left_hot_keys
    )
    # Without the hint Spark would still broadcast a side whose size it underestimates.
    right_df = right_df.hint("merge")
    if not left_hot_keys and not right_hot_keys:
        return shuffle_join(left_df, right_df, keys)

    num_salts = get_shuffle_partitions(left_df) * _SALTS_PER_TASK
    left_salts = _assign_salts(
        key_hash, salt_hash, left_hot_keys, right_hot_keys, num_salts
    )
    right_salts = _assign_salts(
        key_hash, row_salt_hash(right_df), right_hot_keys, left_hot_keys, num_salts
    )
    salt_col = unique_column_name("_salt", left_df, right_df)
    matched_col = unique_column_name("_matched", left_df, right_df)
    salted_right = right_df.withColumn(salt_col, right_salts).withColumn(
        matched_col, F.lit(True)
    )
    joined = shuffle_join(
        left_df.withColumn(salt_col, left_salts), salted_right, [*keys, salt_col]
    )
    if right_hot_keys:
        # These keys are known to exist on the right, so drop replicas whose salt had no match.
        joined = joined.filter(
            F.col(matched_col).isNotNull() | ~key_hash.isin(*right_hot_keys)
        )
    return joined.drop(salt_col, matched_col)


def _as_key_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else on


def row_salt_hash(df: DataFrame) -> Column:
    """Hash each row's values for salting, adding the input partition ID to spread duplicates.

    Unlike a random number, the hash is unchanged when a task is retried after executor loss.
    Floating-point and nested columns are excluded, since a retry may compute them in a different
    order.
    """
    stable_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _HASH_STABLE_TYPES)
    )
    return F.hash(F.spark_partition_id(), *map(named, stable_cols))


def _hash_join_keys(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys, casting to common types so that both sides hash identically."""
    common_schema = left_df.select(keys).union(right_df.select(keys)).schema
    key_cols = [F.col(field.name).cast(field.dataType) for field in common_schema]
    return F.xxhash64(*key_cols, *(key_col.isNull() for key_col in key_cols))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _detect_hot_keys(
    df: DataFrame, keys: list[Column], hot_key_rows: int = HOT_KEY_ROWS
) -> list[set[int]]:
    """Return the set of hot values for each expression in ``keys``.

    A value is hot if it has at least ``hot_key_rows`` rows and at least half the average rows per
    task, so there are at most two per task. Counts are estimated from a single sample, which
    affects load balancing but never the join result.
    """
    hot_keys: list[set[int]] = [set() for _ in keys]
    if estimate_size_bytes(df) < hot_key_rows * _MIN_ROW_BYTES:
        return hot_keys
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows)
    num_partitions = get_shuffle_partitions(df)
    sample = df.select(F.array(keys).alias("keys")).sample(fraction, seed=0)
    exploded = sample.select(F.posexplode("keys")).select(F.struct("*").alias("key"))
    candidates = (
        exploded.rollup("key").count().filter(F.col("count") >= hot_key_rows * fraction)
    )
    counts = dict(
        candidates.orderBy(F.desc("count")).take(2 * num_partitions * len(keys) + 1)
    )
    sample_size = counts.pop(None, 0) / len(keys)
    for (key_index, key_hash), count in counts.items():
        if 2 * num_partitions * count >= sample_size:
            hot_keys[key_index].add(key_hash)
    return hot_keys


def _assign_salts(
    key_hash: Column,
    salt_hash: Column,
    split_keys: set[int],
    replicated_keys: set[int],
    num_salts: int,
) -> Column:
    """Assign one salt per row for ``split_keys``, every salt for ``replicated_keys``, else 0."""
    salts = (
        F.when(key_hash.isin(*split_keys), F.array(F.pmod(salt_hash, num_salts)))
        .when(
            key_hash.isin(*replicated_keys), F.sequence(F.lit(0), F.lit(num_salts - 1))
        )
        .otherwise(F.array(F.lit(0)))
    )
    return F.explode(salts)
