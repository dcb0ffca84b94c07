"""Test distributed window operators against plain Python on groups spanning many partitions."""

import random
from itertools import accumulate, groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallymill.operators.ordered import (
    exact_medians,
    rank_descending,
    running_totals,
    collapse_value_runs,
    with_lag_and_lead,
)
from tallymill.operators.ranking import top_per_group
from tests.support import make_df, in_order, get_executed_plan, collect_sorted_rows

NUM_PARTITIONS = 13


@pytest.fixture(scope="module")
def groups():
    """Return each group's values in time order. The data is skewed: two groups hold most rows."""
    rng = random.Random(1)
    sizes = {None: 40, 3: 250, **{name: rng.randint(1, 6) for name in range(10, 40)}}
    groups = {
        name: [rng.randint(-1, 2) for _ in range(size)] for name, size in sizes.items()
    }
    return groups | {5: [1] * 150 + [2] + [1] * 100}


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    random.Random(2).shuffle(records)
    return make_df(spark, records, name="int", time="int", value="int")


def test_running_totals_within_groups(rows, groups):
    totals_df = running_totals(rows, ["time"], {"sum": "value"}, "name", NUM_PARTITIONS)
    assert collect_sorted_rows(
        totals_df, "name", "time", "running_sum", "overall_sum"
    ) == in_order(
        (name, time, running_sum, sum(values))
        for name, values in groups.items()
        for time, running_sum in enumerate(accumulate(values))
    )


def test_global_running_count_avoids_single_partition_shuffle(spark):
    numbered_df = running_totals(
        spark.range(500), [F.desc("id")], {"n": F.lit(1)}, slices=NUM_PARTITIONS
    )
    assert collect_sorted_rows(numbered_df) == [(n, 500 - n, 500) for n in range(500)]
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_ties_share_a_rank_and_leave_gaps(rows, groups):
    ranked_df = rank_descending(rows.dropna(), "name", "value", "rank", NUM_PARTITIONS)
    assert collect_sorted_rows(ranked_df, "name", "time", "rank") == in_order(
        (name, time, 1 + sum(other > value for other in values))
        for name, values in groups.items()
        for time, value in enumerate(values)
        if name is not None
    )


def test_value_runs_are_collapsed_across_partition_boundaries(rows, groups):
    expected = []
    for name, values in groups.items():
        starts = [
            next(run)
            for _, run in groupby(enumerate(values), key=lambda entry: entry[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        for run_number, ((start, value), end) in enumerate(
            zip(starts, ends, strict=True), start=1
        ):
            expected.append((name, run_number, value, start, end))
    assert collect_sorted_rows(
        collapse_value_runs(rows, "name", "time", "value", NUM_PARTITIONS)
    ) == in_order(expected)


def test_exact_medians_for_odd_and_even_group_sizes(rows, groups):
    assert collect_sorted_rows(
        exact_medians(rows, "name", "value", NUM_PARTITIONS)
    ) == in_order(
        (name, median(values), len(values)) for name, values in groups.items()
    )


def test_top_per_group_applies_partial_limit_before_shuffle(rows, groups):
    top_df = top_per_group(rows, ["name"], [F.desc("value"), "time"], 2, "place")
    assert collect_sorted_rows(top_df, "name", "value") == in_order(
        (name, value)
        for name, values in groups.items()
        for value in sorted(values)[-2:]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("window_rows", [100, 1000], ids=["sliced", "plain"])
def test_row_number_lag_and_lead_within_groups(rows, groups, window_rows):
    result_df = with_lag_and_lead(
        rows, "name", ["time"], "value", NUM_PARTITIONS, window_rows
    )
    assert collect_sorted_rows(
        result_df, "name", "position", "previous_value", "next_value"
    ) == in_order(
        (name, position, *lag_and_lead)
        for name, values in groups.items()
        for position, lag_and_lead in enumerate(
            zip([None, *values], [*values[1:], None]), start=1
        )
    )
