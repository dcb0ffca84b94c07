"""Test that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallymill.operators import increments
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import CommittedTable
from tallymill.streaming import orders, sales, targets
from tallymill.streaming.arrivals import TriggerConfig
from tests.support import make_arrow_table, append_input_file, collect_sorted_rows

STREAMED_TABLES = {
    sales.stream_enriched_sales: "fact_sales",
    sales.stream_daily_sales_by_region: "fact_sales",
    sales.stream_sales_deduplication: "fact_sales",
    sales.update_product_summary: "sales_csv",
    orders.stream_cleaned_customer_orders: "customer_orders",
    orders.stream_order_status_totals: "customer_orders",
    targets.stream_target_reached: "sales_csv",
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_stream_input(input_dir, table_name, rows):
    append_input_file(
        input_dir / f"{table_name}.parquet", make_arrow_table(SCHEMAS[table_name], rows)
    )


def inject_failure_after_next_write(monkeypatch):
    """Fail after the batch is written to one table but before the stream checkpoints it."""
    original_write = CommittedTable._write
    write_counter = count()

    def write_then_fail(*args):
        original_write(*args)
        if next(write_counter) == 0:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(CommittedTable, "_write", write_then_fail)


def test_late_returns_delay_then_clear_target_reached_date(spark, lake, inbox):
    def process_batch(*entries):
        sales_rows = [
            {"employeekey": 1, "orderdate": f"2025-03-{day}", "sales": amount}
            for day, amount in entries
        ]
        write_stream_input(inbox, "sales_csv", sales_rows)
        progress_df = targets.stream_target_reached(spark, inbox, lake.root)
        return collect_sorted_rows(progress_df, "actual_sales", "reached_on")

    write_stream_input(inbox, "targets_csv", [(1, 100, "2025-03-15")])
    assert process_batch((11, 100), (20, 10), (28, -50)) == [(60, date(2025, 3, 11))]
    assert process_batch((10, -5)) == [(55, date(2025, 3, 20))]
    assert process_batch((10, -6)) == [(49, None)]


def test_streams_csv_files_from_initially_empty_folder(spark, lake, inbox):
    folder = inbox / "sales_csv.csv"
    folder.mkdir(parents=True)
    assert (
        collect_sorted_rows(
            sales.update_product_summary(spark, f"csv:{inbox}", lake.root)
        )
        == []
    )
    for price in (10, 20):
        text = f"ProductKey,SalesOrderNumber,Quantity,UnitPrice,Sales\n7,SO1,1,{price},{price}\n"
        (folder / f"{price}.csv").write_text(text)
        summary = sales.update_product_summary(spark, f"csv:{inbox}", lake.root)
    assert collect_sorted_rows(summary) == [(7, 30, 2, 2, 15)]


def test_missing_required_column_raises_instead_of_reading_nulls(spark, lake, inbox):
    arrow_table = make_arrow_table(SCHEMAS["sales_csv"], [{"productkey": 7}])
    append_input_file(
        inbox / "sales_csv.parquet", arrow_table.drop_columns("unitprice")
    )
    with pytest.raises(AnalysisException, match="unitprice"):
        sales.update_product_summary(spark, inbox, lake.root)


def test_new_file_with_old_modification_time_is_processed(spark, lake, inbox):
    folder = inbox / "sales_csv.parquet"
    write_stream_input(inbox, "sales_csv", [{"sales": 1}])
    sales.update_product_summary(spark, inbox, lake.root)
    processed_files = set(folder.iterdir())
    write_stream_input(inbox, "sales_csv", [{"sales": 2}])
    (new_file,) = set(folder.iterdir()) - processed_files
    os.utime(new_file, (1_000_000, 1_000_000))
    assert collect_sorted_rows(
        sales.update_product_summary(spark, inbox, lake.root), "total_sales"
    ) == [(3,)]


def test_interval_trigger_processes_new_files_until_stopped(spark, lake, inbox):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            lake.path(f"checkpoints/product_totals/commits/{batch_id}")
        ).exists():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    write_stream_input(inbox, "sales_csv", [{"sales": 1}])
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        stream_future = pool.submit(
            sales.update_product_summary, spark, inbox, lake.root, trigger
        )
        try:
            wait_for_batch(0)
            write_stream_input(inbox, "sales_csv", [{"sales": 2}])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(stream_future.result(), "total_sales") == [(3,)]


def test_superseded_large_amount_causes_no_precision_loss_in_status_totals(
    spark, lake, inbox
):
    for day, amounts in {
        "2025-01-01": {1: 1e300, 2: 300.1},
        "2025-01-02": {1: 5e-324},
    }.items():
        rows = [
            {"order_id": order_id, "order_amount": amounts[order_id], "updated_at": day}
            for order_id in amounts
        ]
        write_stream_input(inbox, "customer_orders", rows)
        totals = orders.stream_order_status_totals(spark, inbox, lake.root)
    assert collect_sorted_rows(totals) == [
        (None, "High Value", 1, 300.1),
        (None, "Low Value", 1, 5e-324),
    ]


def test_deduplication_prefilters_history_for_small_batch(
    spark, lake, inbox, monkeypatch, no_broadcasts
):
    history = [
        {"quantity": n, "orderdate": f"2025-03-{10 + n % 3}"} for n in range(30_000)
    ]
    write_stream_input(inbox, "fact_sales", history)
    sales.stream_sales_deduplication(spark, inbox, lake.root)
    candidate_counts = []
    original_prefilter = increments.sieved

    def prefilter_and_count(*args):
        candidate_counts.append(original_prefilter(*args).count())
        return original_prefilter(*args)

    monkeypatch.setattr(increments, "sieved", prefilter_and_count)
    write_stream_input(
        inbox,
        "fact_sales",
        [*history[:20], {"quantity": -1, "orderdate": "2025-03-10"}],
    )
    assert sales.stream_sales_deduplication(spark, inbox, lake.root).count() == 30_001
    assert 20 <= sum(candidate_counts) < 100
    assert (
        spark.read.parquet(lake.path("silver/distinct_sales_lines/version=1")).count()
        == 1
    )
