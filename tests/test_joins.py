"""Test that each join strategy matches a plain join and that hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    salted_join,
    star_join,
)
from tallymill.operators.ranking import first_per_group
from tallymill.operators.sizing import (
    fits_broadcast,
    measure_size_bytes,
    repartition_small_scan,
)
from tests.support import (
    assert_dataframes_equal,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_keyed_df(spark, num_rows, key_expr, value_column):
    return spark.range(num_rows, numPartitions=16).selectExpr(
        f"{key_expr} AS key", f"id AS {value_column}"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_null_keys_never_match_and_duplicate_keys_fan_out(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], key="bigint")
    right_df = make_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], key="bigint", name="string"
    )
    assert collect_sorted_rows(lookup_join(left_df, right_df, "key")) == [
        (None, None),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    # Key 0 is hot on the left, 1 on the right, 2 on both sides; -1 is hot and unmatched.
    left_key = "CASE id % 6 WHEN 0 THEN 0 WHEN 2 THEN 2 WHEN 3 THEN NULL WHEN 4 THEN -1 ELSE id END"
    right_key = "int(CASE id % 4 WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN NULL ELSE id div 4 END)"
    left_df = make_keyed_df(spark, 600, left_key, "a")
    right_df = make_keyed_df(spark, 240, right_key, "b").coalesce(3)
    salted_df = salted_join(left_df, right_df, ["key"], how, hot_key_rows=50)
    assert "_salt" in get_executed_plan(salted_df)
    assert_dataframes_equal(salted_df, left_df.join(right_df, "key", how).toArrow())


def test_columns_with_special_characters_or_internal_names_are_preserved(
    spark, no_broadcasts
):
    extra_columns = dict.fromkeys(
        ["a.b", "c`d", "_SALT", "_salt_", "_matched", "_lot", "_position"], "x"
    )
    left_df = make_keyed_df(spark, 30_000, "7", "a").withColumns(
        dict.fromkeys(extra_columns, F.lit("x"))
    )
    joined_df = star_join(left_df, [(make_keyed_df(spark, 10, "id", "b"), "key")])
    assert "_salt__" in get_executed_plan(joined_df) and measure_size_bytes(left_df)
    [first_row] = first_per_group(joined_df, ["key"], ["a"]).collect()
    assert first_row.asDict() == {"key": 7, "a": 0, "b": 7, **extra_columns}


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, no_broadcasts, hot):
    left_df = make_keyed_df(spark, 400_000, f"if(id % 4 > 0, {hot}, id)", "a").drop("a")
    right_df = make_keyed_df(spark, 1000, "id", "b")
    with settings(spark, NO_COALESCE_CONFIG):
        assert get_max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.75
        assert get_max_partition_fraction(lookup_join(left_df, right_df, "key")) < 0.35


def test_hot_key_in_single_partition_lookup_is_spread_across_partitions(
    spark, no_broadcasts
):
    left_df = make_keyed_df(spark, 1000, "id", "a")
    right_df = make_keyed_df(spark, 300_000, "7", "b").coalesce(1)
    with settings(spark, NO_COALESCE_CONFIG):
        assert get_max_partition_fraction(lookup_join(left_df, right_df, "key")) < 0.3


def test_only_tables_within_size_threshold_are_broadcast(spark):
    left_df = make_keyed_df(spark, 50_000, "id", "a")
    large_df = make_keyed_df(spark, 10_000, "id", "b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(left_df, large_df, "key")
        )
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(left_df, large_df.filter("b < 20"), "key")
        )
        assert prefilter_by_keys(left_df, large_df, "key").count() == 50_000
        assert (
            prefilter_by_keys(left_df, large_df.filter("b < 20"), "key").count() == 20
        )


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark, tmp_path):
    compressible_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id key", "repeat('x', 2000) name"
    )
    compressible_df.write.parquet(str(tmp_path / "copies"))
    right_df = spark.read.parquet(str(tmp_path / "copies"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        left_df = make_keyed_df(spark, 10, "id", "a")
        assert "Broadcast" in get_executed_plan(left_df.join(right_df, "key", "left"))
        assert "Broadcast" not in get_executed_plan(
            lookup_join(left_df, right_df, "key")
        )


def test_fits_broadcast_is_false_when_broadcasts_are_disabled(spark, no_broadcasts):
    assert not fits_broadcast(spark.range(1))


def test_measured_size_includes_long_strings_and_arrays(spark):
    df = spark.range(3).selectExpr(
        "repeat('é', 5000) AS name", "sequence(1, 1000) AS numbers"
    )
    assert measure_size_bytes(df) > 3 * (10_000 + 4000)


def test_tiny_and_large_tables_are_not_repartitioned(spark):
    for df in (spark.range(10), spark.range(10**11)):
        assert repartition_small_scan(df) is df
