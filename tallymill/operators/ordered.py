"""Order-dependent calculations over groups that may be too large for one task.

A window function sends each group to a single task. Here the rows are first range partitioned into
slices of roughly equal size, so a very large group spans many of them. Windows run within a slice,
and a small carry table propagates sums and boundary values between slices. Only the first and last
group of a slice can continue in another, so that table has at most two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.money import zero_if_null
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

# A single task can easily sort a group of up to this many rows.
WINDOW_ROWS = 10_000

_SLICE = "_slice"


class _RangeSlices:
    """Rows range partitioned by ``group_col`` and ``order``, with window specs over the slices."""

    def __init__(
        self,
        df: DataFrame,
        group_col: str,
        order: Sequence[ColumnOrName],
        count: int | None,
    ):
        self.group = group_col
        self.keys = [group_col, _SLICE]
        partitioned = df.repartitionByRange(
            *([count] if count else []), group_col, *order
        )
        # Spark resamples range boundaries on each evaluation, so materialize to keep them stable.
        self.rows = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        self.within = Window.partitionBy(*self.keys).orderBy(*order)
        # These three windows run over the carry table, in which a group has one row per slice.
        self.across = Window.partitionBy(group_col).orderBy(_SLICE)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)
        self.later = self.earlier.orderBy(F.desc(_SLICE))

    def border_rows(self) -> DataFrame:
        """Return the rows of each slice's first and last group."""
        group_col = F.col(self.group)
        bounds = self.rows.groupBy(_SLICE).agg(
            F.min(group_col).alias("_min"), F.max(group_col).alias("_max")
        )
        is_boundary = group_col.isNull() | group_col.isin(F.col("_min"), F.col("_max"))
        return (
            self.rows.join(F.broadcast(bounds), _SLICE)
            .filter(is_boundary)
            .drop("_min", "_max")
        )

    def attach(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Left-join the carry table. Its columns are null for groups not on a slice boundary."""
        key_aliases = {key: f"_carried_{key}" for key in self.keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        joined = df.join(
            F.broadcast(carry_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )
        return joined.drop(*key_aliases.values())


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    group_col: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each of the named amounts.

    These are the cumulative sum including the current row and the group total; nulls count as
    zero. ``order`` should have no ties within a group. A running total of the constant 1 gives
    row numbers. Spark chooses the number of slices unless ``slices`` is given.
    """
    if group_col is None:
        single_group_df = df.withColumn("_all", F.lit(True))
        return running_totals(single_group_df, order, amounts, "_all", slices).drop(
            "_all"
        )
    sliced = _RangeSlices(df, group_col, order, slices)
    sums = (F.sum(amount).alias(f"_sum_{name}") for name, amount in amounts.items())
    carry_df = (
        sliced.border_rows()
        .groupBy(*sliced.keys)
        .agg(*sums)
        .select(
            *sliced.keys,
            *(
                F.sum(f"_sum_{name}").over(sliced.earlier).alias(f"_before_{name}")
                for name in amounts
            ),
            *(
                F.sum(f"_sum_{name}").over(sliced.later).alias(f"_after_{name}")
                for name in amounts
            ),
        )
    )
    running_window = sliced.within.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sliced.within.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals: list[Column] = []
    for name, amount in amounts.items():
        sum_before = zero_if_null(f"_before_{name}")
        sum_after = zero_if_null(f"_after_{name}")
        running = sum_before + zero_if_null(F.sum(amount).over(running_window))
        overall = sum_before + zero_if_null(F.sum(amount).over(full_window)) + sum_after
        totals += [running.alias(f"running_{name}"), overall.alias(f"overall_{name}")]
    return sliced.attach(sliced.rows, carry_df).select(*df.columns, *totals)


def with_lag_and_lead(
    df: DataFrame,
    group_col: str,
    order: Sequence[ColumnOrName],
    value_col: str,
    slices: int | None = None,
    max_window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based ``position`` per group, ``previous_<value_col>`` and ``next_<value_col>``.

    Values must be non-null, so a null lag or lead marks a group boundary. Rows are range
    partitioned only if a group exceeds ``max_window_rows``; otherwise a plain window is used.
    """

    def add_window_columns(
        source_df: DataFrame, window: WindowSpec, *carry_cols: Column
    ) -> DataFrame:
        rows_before, value_before, value_after = carry_cols
        return source_df.select(
            *df.columns,
            (F.row_number().over(window) + rows_before).cast("long").alias("position"),
            F.coalesce(F.lag(value_col).over(window), value_before).alias(
                f"previous_{value_col}"
            ),
            F.coalesce(F.lead(value_col).over(window), value_after).alias(
                f"next_{value_col}"
            ),
        )

    if df.groupBy(group_col).count().filter(F.col("count") > max_window_rows).isEmpty():
        group_window = Window.partitionBy(group_col).orderBy(*order)
        return add_window_columns(df, group_window, F.lit(0), F.lit(None), F.lit(None))
    sliced = _RangeSlices(df, group_col, order, slices)
    carry_df = (
        sliced.border_rows()
        .withColumn("_place", F.row_number().over(sliced.within))
        .groupBy(*sliced.keys)
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(value_col, "_place").alias("_first"),
            F.max_by(value_col, "_place").alias("_last"),
        )
        .select(
            *sliced.keys,
            F.sum("_rows").over(sliced.earlier).alias("_rows_before"),
            F.lag("_last").over(sliced.across).alias("_before"),
            F.lead("_first").over(sliced.across).alias("_after"),
        )
    )
    boundary_cols = zero_if_null("_rows_before"), F.col("_before"), F.col("_after")
    return add_window_columns(
        sliced.attach(sliced.rows, carry_df), sliced.within, *boundary_cols
    )


def rank_descending(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``rank_col``, ranking each group by descending value. Ties behave as in SQL ``RANK``.

    Neither ``group_col`` nor ``value_col`` may contain nulls. ``df`` is read twice.
    """
    counts = df.groupBy(group_col, value_col).count()
    cumulative_counts = running_totals(
        counts, [F.desc(value_col)], {"count": "count"}, group_col, slices
    )
    ranks = cumulative_counts.select(
        group_col, value_col, F.expr("running_count - count + 1").alias(rank_col)
    )
    return lookup_join(df, ranks, [group_col, value_col])


def collapse_value_runs(
    df: DataFrame,
    group_col: str,
    time_col: str,
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Collapse each group's consecutive equal values into one row per run.

    ``df`` must have one non-null value per group and non-null time. The result has ``group_col``,
    a 1-based ``run_no``, ``value_col``, the run's first time as ``run_start``, and the start of
    the next run as ``run_end``, which is null for the last run.
    """
    sliced = _RangeSlices(df, group_col, [time_col], slices)
    is_first_in_slice = F.isnull("_previous")

    def filter_changes(source_df: DataFrame) -> DataFrame:
        with_previous = source_df.withColumn(
            "_previous", F.lag(value_col).over(sliced.within)
        )
        return with_previous.filter(
            is_first_in_slice | (F.col("_previous") != F.col(value_col))
        )

    # A slice's first row is not a real change if the previous slice ends with the same value.
    continues_run = F.col("_continues")
    first_change_time = F.when(continues_run, F.col("_second_time")).otherwise(
        F.col("_first_time")
    )
    carry_df = (
        filter_changes(sliced.border_rows())
        .groupBy(*sliced.keys)
        .agg(
            F.count("*").alias("_changes"),
            F.min_by(value_col, time_col).alias("_first_value"),
            F.max_by(value_col, time_col).alias("_last_value"),
            F.min(time_col).alias("_first_time"),
            F.min(F.when(~is_first_in_slice, F.col(time_col))).alias("_second_time"),
        )
        .withColumn(
            "_continues",
            F.lag("_last_value").over(sliced.across) == F.col("_first_value"),
        )
        .select(
            *sliced.keys,
            continues_run,
            F.sum(F.col("_changes") - F.when(continues_run, 1).otherwise(0))
            .over(sliced.earlier)
            .alias("_runs_before"),
            F.min(first_change_time).over(sliced.later).alias("_next_start"),
        )
    )
    run_starts = sliced.attach(filter_changes(sliced.rows), carry_df).filter(
        ~(is_first_in_slice & continues_run.eqNullSafe(True))
    )
    return run_starts.select(
        group_col,
        (zero_if_null("_runs_before") + F.row_number().over(sliced.within)).alias(
            "run_no"
        ),
        value_col,
        F.col(time_col).alias("run_start"),
        F.coalesce(F.lead(time_col).over(sliced.within), "_next_start").alias(
            "run_end"
        ),
    )


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, slices: int | None = None
) -> DataFrame:
    """Return the exact ``median`` and ``value_count`` of each group's non-null values.

    Spark's built-in ``median`` holds all values of a group in memory. This uses cumulative counts
    over the sorted distinct values instead, and preserves decimal precision.
    """
    counts = df.filter(F.isnotnull(value_col)).groupBy(group_col, value_col).count()
    cumulative_counts = running_totals(
        counts, [value_col], {"count": "count"}, group_col, slices
    )
    # The middle values are those with at most half of all values strictly on either side.
    middle_values = cumulative_counts.filter(
        "2 * (running_count - count) <= overall_count AND 2 * running_count >= overall_count"
    )
    return middle_values.groupBy(group_col).agg(
        F.avg(value_col).alias("median"), F.max("overall_count").alias("value_count")
    )
