"""Test that shuffles sized by row count preserve results and keep partition sizes bounded."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators import portions
from tallymill.operators.joins import lookup_join
from tallymill.operators.portions import aggregate_small_groups, portioned
from tests.support import assert_dataframes_equal, get_max_partition_size


def test_skips_repartition_when_rows_fit_one_task(spark, task_rows):
    df = spark.range(task_rows)
    assert portioned(df, ["id"], task_rows) is df


@pytest.mark.parametrize("count", [3000, 12_000])
def test_partition_size_stays_bounded_as_group_count_grows(spark, task_rows, count):
    groups_df = aggregate_small_groups(spark.range(count), ["id"])
    assert (
        groups_df.count() == count
        and get_max_partition_size(groups_df) < 1.5 * task_rows
    )


@pytest.mark.parametrize("hot", ["-7", "NULL"])
def test_hot_key_is_pre_aggregated_before_shuffle(spark, task_rows, monkeypatch, hot):
    repartitioned_dfs = []
    monkeypatch.setattr(
        portions,
        "portioned",
        lambda *args: repartitioned_dfs.append(portioned(*args))
        or repartitioned_dfs[-1],
    )
    df = spark.range(4000).selectExpr(f"if(id % 2 = 0, {hot}, id DIV 4) AS key", "id")
    total = F.sum("id").alias("total")
    assert_dataframes_equal(
        aggregate_small_groups(df, ["key"], total),
        df.groupBy("key").agg(total).toArrow(),
    )
    assert get_max_partition_size(*repartitioned_dfs) < task_rows


@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 7, id)"], ids=["even", "hot"])
def test_lookup_join_sizes_partitions_by_row_count(
    spark, no_broadcasts, task_rows, key
):
    df = spark.range(20_000).selectExpr(f"{key} AS key", "id AS a")
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS b")
    joined_df = lookup_join(df, lookup_df, "key", row_count=20_000)
    assert_dataframes_equal(joined_df, df.join(lookup_df, "key", "left").toArrow())
    assert get_max_partition_size(joined_df) < 5 * task_rows
