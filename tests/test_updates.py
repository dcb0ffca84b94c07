"""Test batch jobs that incrementally update a persisted table."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallymill.jobs.order_book import CurrentOrdersTable, merge_customer_orders
from tallymill.jobs.reseller_dimension import dimension_table, merge_export
from tallymill.jobs.restatement import MonthlySalesTable
from tallymill.operators.increments import sieved
from tallymill.sources.schemas import SCHEMAS
from tests.support import (
    make_arrow_table,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)


def test_ties_across_batches_are_broken_on_raw_values(spark, lake):
    """``US`` sorts before ``USA``, but ``United States`` would sort after it."""
    orders_table = CurrentOrdersTable(lake)
    for country in ("US", "USA"):
        order = {"order_id": 1, "country": country}
        orders_table.merge(make_df(spark, [order], **SCHEMAS["customer_orders"]))
    assert collect_sorted_rows(orders_table.read(), "country") == [("United States",)]


def test_merge_rewrites_only_affected_buckets(spark, lake):
    orders_table = CurrentOrdersTable(lake)
    orders_table.merge(
        make_df(spark, [(1,), (900_000_000,)], **SCHEMAS["customer_orders"])
    )
    orders_table.merge(make_df(spark, [(900_000_001,)], **SCHEMAS["customer_orders"]))
    assert [len(orders_table.table.parts_in(version)) for version in (0, 1)] == [2, 1]
    assert collect_sorted_rows(orders_table.read(), "order_id") == [
        (1,),
        (900_000_000,),
        (900_000_001,),
    ]


def test_reseller_dimension_upsert_is_atomic_and_idempotent(spark, lake):
    def make_resellers_df(*rows):
        return make_df(spark, rows, **SCHEMAS["dim_reseller"])

    table = dimension_table(lake)
    initial_df = make_resellers_df((1, "Kept"), (2, "Old"), (3, "Known"))
    export_df = make_resellers_df((2, "New"), (3, None), (4, "Added"))
    expected = [(1, "Kept"), (2, "New"), (3, "Known"), (4, "Added")]
    counts = merge_export(table, export_df, initial_df)
    assert counts == {"inserted": 1, "updated": 1, "unchanged": 1, "retained": 1}

    failing_df = spark.range(1).selectExpr(
        "id resellerkey", "string(raise_error('stop')) reseller"
    )
    with pytest.raises(PySparkException, match="stop"):
        merge_export(table, failing_df, initial_df)
    assert (
        collect_sorted_rows(dimension_table(lake).read(), "resellerkey", "reseller")
        == expected
    )

    counts = merge_export(table, export_df, initial_df)
    assert counts == {"inserted": 0, "updated": 0, "unchanged": 3, "retained": 1}
    assert collect_sorted_rows(table.read(), "resellerkey", "reseller") == expected


def test_late_rows_restate_only_their_month_and_replays_are_ignored(spark, lake):
    def post_sales(*entries):
        sales_rows = [
            {"orderdate": day, "loaded_at": loaded_at, "sales": sales}
            for day, loaded_at, sales in entries
        ]
        MonthlySalesTable(lake).post(
            make_df(spark, sales_rows, **SCHEMAS["fact_sales"])
        )

    def get_february_files():
        return MonthlySalesTable(lake).gold.read(["2025-02"]).inputFiles()

    post_sales(
        ("2025-01-31", "2025-02-01T23:59:59", 100),
        ("2025-02-10", "2025-02-11T02:00", 7),
    )
    original_files = get_february_files()
    entry_at_cutoff = ("2025-01-05", "2025-02-02T00:00", 20)
    post_sales(entry_at_cutoff, entry_at_cutoff)
    post_sales(("2025-01-06", "2025-04-01T02:00", 3))
    post_sales(entry_at_cutoff, entry_at_cutoff)

    restatements = collect_sorted_rows(MonthlySalesTable(lake).restatements())
    assert restatements == [(date(2025, 1, 1), None, 1, 100, 3, 43, 143)]
    assert get_february_files() == original_files != []


@pytest.mark.parametrize(
    "postings", [["a", "b", "a", "ab"], ["b", "a", "c"]], ids="-".join
)
def test_files_from_same_load_are_summed_without_double_counting(
    spark, lake, tmp_path, postings
):
    """File ``c`` is a duplicate of file ``a`` with a different name."""
    for filename, sales in {"a": 100, "b": 7, "c": 100}.items():
        row = {
            "orderdate": "2025-01-05",
            "loaded_at": "2025-03-01T02:00",
            "sales": sales,
        }
        pq.write_table(
            make_arrow_table(SCHEMAS["fact_sales"], [row]), tmp_path / filename
        )
    for filenames in postings:
        MonthlySalesTable(lake).post(
            spark.read.parquet(*(str(tmp_path / filename) for filename in filenames))
        )
    assert collect_sorted_rows(
        MonthlySalesTable(lake).restatements(), "late_lines", "late_sales"
    ) == [(2, 107)]


def test_small_merge_prefilters_existing_orders_and_writes_only_batch_rows(
    spark, lake, no_broadcasts
):
    def make_orders_df(order_ids, updated_at):
        rows = [
            {"order_id": order_id, "updated_at": updated_at} for order_id in order_ids
        ]
        return make_df(spark, rows, **SCHEMAS["customer_orders"])

    orders_table = CurrentOrdersTable(lake)
    batch_df = make_orders_df([5, 19_000, 20_001], "2025-02-01")
    orders_table.merge(make_orders_df(range(20_000), "2025-01-01"))
    assert {5, 19_000} <= (
        candidate_ids := {
            row.order_id for row in orders_table.known_states(batch_df).collect()
        }
    )
    assert len(candidate_ids) < 50
    orders_table.merge(batch_df)
    assert spark.read.parquet(f"{orders_table.table.root}/version=1").count() == 3
    assert [
        count
        for _, count in collect_sorted_rows(
            orders_table.read().groupBy("updated_at").count()
        )
    ] == [19_998, 3]


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_join(
    spark, no_broadcasts
):
    stored_df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    lookup_keys_df = spark.range(0, 200_000, 100).selectExpr(
        "int(nullif(id, 0)) AS key"
    )
    filtered_df = sieved(stored_df, lookup_keys_df, ["key"])
    assert "Join" not in get_executed_plan(filtered_df)
    assert (
        set(collect_sorted_rows(lookup_keys_df))
        <= set(actual := collect_sorted_rows(filtered_df))
        and len(actual) < 2000 + 500
    )
