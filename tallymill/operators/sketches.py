"""Single-scan approximate aggregations that shuffle only mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.columns import union_by_name

# 2**14 registers give a standard error below 1% in at most 16 kB.
_HLL_BITS = 14
# Gives a rank error of about 0.07%.
_KLL_SIZE = 4096
# With few groups, partial sketches are first merged into this many buckets, so that no single
# task has to merge a sketch from every input partition.
_MERGE_BUCKETS = 512


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the distinct non-null values of a column of any type into an HLL sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_BITS
    )


def merged_estimate(sketch_col: Column | str) -> Column:
    """Merge a group's HLL sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def trailing_distinct(
    daily_df: DataFrame, date_col: str, sketch_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over the named trailing windows ending on each date in ``daily_df``.

    Dates are split into blocks of the window length. Each window is then a suffix of one block
    plus a prefix of the next, both computed as cumulative unions within their block. This takes
    three merges per date instead of one for each day in the window.
    """
    windows = daily_df.select(
        date_col,
        sketch_col,
        F.explode(F.lit(sorted(set(window_days.values())))).alias("_span"),
    )
    window_ends = windows.withColumn("_at", F.unix_date(date_col))
    window_starts = window_ends.drop(sketch_col).withColumn(
        "_at", F.expr("_at - _span + 1")
    )
    block_window = Window.partitionBy("_span", F.expr("floor(_at / _span)"))
    prefix_sketch = F.hll_union_agg(sketch_col).over(block_window.orderBy("_at"))
    suffix_sketch = F.hll_union_agg(sketch_col).over(
        block_window.orderBy(F.desc("_at"))
    )
    has_suffix = F.count(sketch_col).over(block_window.orderBy(F.desc("_at"))) > 0
    partial_sketch = F.when(F.isnotnull(sketch_col), prefix_sketch).when(
        has_suffix, suffix_sketch
    )
    partials = union_by_name([window_ends, window_starts]).select(
        date_col, "_span", partial_sketch.alias("_piece")
    )
    return partials.groupBy(date_col).agg(
        *(
            merged_estimate(F.when(F.col("_span") == num_days, F.col("_piece"))).alias(
                name
            )
            for name, num_days in window_days.items()
        )
    )


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and the named approximate quantiles for each group.

    Each quantile is a value that occurs in the group. ``value_col`` must be a double column with
    no nulls or NaNs.
    """
    bucketed = _with_merge_bucket(df).groupBy(*group_cols, "_lane")
    partials = bucketed.agg(
        F.count("*").alias("value_count"),
        F.kll_sketch_agg_double(value_col, _KLL_SIZE).alias("sketch"),
    )
    merged = partials.groupBy(*group_cols).agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return merged.select(*group_cols, "value_count", *estimates)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values, including null, that occur in at least ``min_share`` of the rows.

    The result has ``column``, ``value``, the ``estimate`` of its count and the exact ``row_count``.
    The error is at most ``min_share / 10`` of all rows. No qualifying value is missed, and none
    below two thirds of ``min_share`` is returned. All columns must have the same type.
    """
    max_items_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    sketches = (
        F.call_function(
            "approx_top_k_accumulate", F.col(name), F.lit(max_items_tracked)
        ).alias(name)
        for name in columns
    )
    partials = (
        _with_merge_bucket(df)
        .groupBy("_lane")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    merged = (
        partials.unpivot("row_count", list(columns), "column", "sketch")
        .groupBy("column")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
            ).alias("top"),
        )
    )
    top_values = merged.select(
        "column", F.inline("top").alias("value", "estimate"), "row_count"
    )
    return top_values.filter(F.col("estimate") >= 0.8 * min_share * F.col("row_count"))


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
