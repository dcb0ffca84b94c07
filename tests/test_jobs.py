"""Tests for the publishing jobs: output folders, input validation, reports and reruns."""

import csv
import logging
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.audits.reconciliation import layer_reconciliation
from tallymill.jobs import gold, landing, layered, quarantine, silver, transformed
from tallymill.jobs.job import InputError
from tallymill.jobs.refresh import RefreshError, refresh_all_datasets, run_jobs
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.feeds import ORDERS_FEED, SALES_FEED
from tallymill.sources.catalog import catalogued
from tallymill.sources.delimited import write_delimited
from tallymill.sources.lake import IncompleteDatasetError
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import open_tables
from tests.support import (
    assert_dataframes_equal,
    run_reference_sql,
    landed_file,
    get_max_partition_size,
    collect_sorted_rows,
    settings,
)


def list_lake_folders(lake):
    return {f"{path.parent.name}/{path.name}" for path in Path(lake.root).glob("*/*")}


def read_csv_records(lake, folder):
    part_files = sorted(Path(lake.path(folder)).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.fixture
def inputs(spark, awkward):
    source_tables = open_tables(spark, awkward)
    return {name: source_tables[name] for name in SCHEMAS}


def test_refresh_overwrites_all_output_folders(spark, lake, samples, awkward):
    run_jobs(open_tables(spark, samples / "sf0.001"), lake)
    report = refresh_all_datasets(spark, awkward, lake.root).toArrow()
    assert_dataframes_equal(report, run_reference_sql(refresh_all_datasets, awkward))
    assert list_lake_folders(lake) == set(report["folder"].to_pylist())
    assert report.num_rows == 13


def test_selected_job_writes_and_logs_only_its_own_outputs(spark, lake, inputs, caplog):
    orders = {"customer_orders": inputs["customer_orders"]}
    with caplog.at_level(logging.INFO, "tallymill"):
        run_jobs(open_tables(spark, orders), lake, ["cleaned_customer_orders"])
    assert list_lake_folders(lake) == {
        f"silver/cleaned_customer_orders{suffix}" for suffix in ("", "_csv")
    }
    assert caplog.text.count(f"wrote {orders['customer_orders'].count()} rows") == 2
    assert "job cleaned_customer_orders completed" in caplog.text


def test_all_input_errors_are_reported_before_any_write(spark, lake, inputs):
    inputs["sales_csv"] = inputs["sales_csv"].withColumn("sales", F.lit("$1,200.50"))
    inputs["dim_product"] = inputs["dim_product"].drop("category")
    with pytest.raises(InputError) as exc_info:
        run_jobs(open_tables(spark, inputs), lake)
    assert str(exc_info.value) == (
        "dim_product has no column category; sales_csv.sales must be numeric but is string"
    )
    assert not list_lake_folders(lake)
    with pytest.raises(InputError, match="must be numeric"):
        transformed.employee_performance(spark, inputs)


def test_empty_export_folder_raises_input_error(spark, lake, tmp_path):
    (tmp_path / "customer_orders.csv").mkdir()
    with pytest.raises(InputError, match="customer_orders cannot be read"):
        silver.cleaned_customer_orders(spark, f"csv:{tmp_path}", lake.root)


def test_export_file_without_header_raises_input_error(spark, lake, tmp_path):
    (tmp_path / "customer_orders.csv").touch()
    with pytest.raises(InputError, match="customer_orders"):
        silver.cleaned_customer_orders(spark, f"csv:{tmp_path}", lake.root)


def test_job_failure_skips_only_downstream_jobs(spark, lake, inputs):
    failing_expr = F.when(F.col("quantity") < 0, F.raise_error("unreadable")).otherwise(
        1
    )
    inputs["fact_sales"] = inputs["fact_sales"].withColumn("quantity", failing_expr)
    with pytest.raises(RefreshError) as exc_info:
        run_jobs(open_tables(spark, inputs), lake)
    statuses = {result.job: result.status for result in exc_info.value.results}
    assert statuses.pop("enriched_sales") == "failed"
    assert statuses.pop("sales_summaries") == "skipped"
    assert list(statuses.values()) == ["completed"] * 4
    with pytest.raises(IncompleteDatasetError):
        gold.publish_summaries(lake)


def test_gold_files_are_sorted_by_sales_descending_with_nulls_last(spark, lake, tables):
    amounts = [5, None, 40, -3, 17, 8]
    source = tables(
        fact_sales=[
            {"employeekey": key, "sales": amount} for key, amount in enumerate(amounts)
        ],
        dim_salesperson=[(key, f"Seller {key}") for key in range(len(amounts))],
    )
    expected = [40, 17, 8, 5, -3, None]
    gold.store_enriched_sales(open_tables(spark, source), lake)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_results = gold.publish_summaries(lake, ["sales_by_rep"])
    assert [result.row_count for result in write_results] == [6, 6]
    part_files = sorted(Path(lake.path("gold/sales_by_rep")).glob("*.parquet"))
    assert len(part_files) > 1
    assert [
        n for path in part_files for n in pq.read_table(path)["total_sales"].to_pylist()
    ] == expected
    csv_totals = [
        row["total_sales"] for row in read_csv_records(lake, "gold/sales_by_rep_csv")
    ]
    assert csv_totals == ["40.00", "17.00", "8.00", "5.00", "-3.00", ""]
    assert [
        row.total_sales for row in gold.sales_by_rep(spark, source).collect()
    ] == expected


@pytest.mark.parametrize("infer_types", [False, True])
def test_csv_and_parquet_inputs_produce_same_datasets(
    spark, samples, tmp_path, lake, infer_types
):
    parquet_tables = open_tables(spark, samples / "sf0.001")
    for name in SCHEMAS:
        write_delimited(parquet_tables[name], str(tmp_path / f"{name}.csv"))
    csv_tables = open_tables(spark, f"csv:{tmp_path}", infer_types)
    report = refresh_all_datasets(spark, csv_tables, lake.root)
    assert_dataframes_equal(
        report, run_reference_sql(refresh_all_datasets, samples / "sf0.001")
    )
    stored_df = cast_decimals_to_double(lake.read_parquet(silver.ENRICHED_SALES_FOLDER))
    expected = run_reference_sql(silver.enriched_sales, samples / "sf0.001")
    # Schema inference reads amounts as doubles, so differences near a half cent may round differently.
    inexact_columns = ["Profit"] if infer_types else []
    assert_dataframes_equal(
        stored_df.drop(*inexact_columns), expected.drop_columns(inexact_columns)
    )


def test_reconciliation_reads_published_layers(spark, lake, tables):
    line = {"productkey": 1, "sales": 10}
    initial_source = tables(
        fact_sales=[line], dim_product=[(1, "Pan"), (1, "Pan"), (1, "Wok")]
    )
    gold.store_enriched_sales(open_tables(spark, initial_source), lake)
    gold.publish_summaries(lake)
    result_df = layer_reconciliation(
        spark, tables(fact_sales=[line] * 2), published=lake.root
    )
    metric_counts = Counter(row[1:] for row in collect_sorted_rows(result_df))
    assert metric_counts == {(2, 20.0, 0, 0.0): 1, (3, 30.0, 1, 10.0): 4}


def test_every_sales_line_is_either_accepted_or_quarantined(lake, inputs):
    sales_df = inputs["fact_sales"]
    quarantine.split_sales_lines(sales_df, lake)
    accepted, rejected, violation_counts = quarantine.split_sales_lines(sales_df, lake)
    assert accepted.row_count and rejected.row_count
    assert_dataframes_equal(
        accepted.read().union(rejected.read().drop("reasons")), sales_df.toArrow()
    )
    reasons = collect_sorted_rows(rejected.read(), "reasons")
    assert violation_counts == Counter(
        rule for (failed_rules,) in reasons for rule in failed_rules.split(",")
    )


def test_rejected_landed_lines_are_quarantined_with_reasons(spark, lake, tables):
    # The malformed lines are synthetic.
    header = ",".join(ORDERS_FEED.columns)
    valid_line = '1,2,"Gifts, Décor",100,Pending,US,2026-01-31'
    malformed_lines = {
        "": "empty_line",
        header: "repeated_header",
        '1,"2': "broken_quotes",
        "1,2": "wrong_field_count",
        "n/a,2,,,,,2026-02-30": "invalid_order_id,invalid_order_date",
    }
    lines = landed_file(
        "customer_orders", "a.csv", header, valid_line, *malformed_lines
    )
    lines += landed_file("customer_orders", "b.csv", valid_line)
    landed_df = open_tables(spark, tables(landed_lines=lines))["landed_lines"]

    load_result = landing.load_feed(landed_df, ORDERS_FEED, lake)
    assert collect_sorted_rows(load_result.accepted, "line_no", "category") == [
        (2, "Gifts, Décor")
    ]
    assert (load_result.accepted_count, load_result.rejected.row_count) == (1, 6)
    assert collect_sorted_rows(load_result.rejected.read()) == [
        *(
            ("customer_orders/a.csv", n, malformed_lines[line], line)
            for n, line in enumerate(malformed_lines, 3)
        ),
        ("customer_orders/b.csv", 1, "unusable_header", valid_line),
    ]


def test_skipped_files_are_listed(spark, lake, tables):
    lines = landed_file("fact_sales", "good.csv", ",".join(SALES_FEED.columns))
    lines += landed_file("fact_sales", "tabs.csv", "\t".join(SALES_FEED.columns), "SO1")
    landing.landed_sales_csv_scan(spark, tables(landed_lines=lines), lake.root)
    assert read_csv_records(lake, "quarantine/skipped_fact_sales_files") == [
        {"file_name": "fact_sales/tabs.csv", "line_count": "2"}
    ]


def test_salesperson_separator_is_configurable(spark, tables):
    header = "EmployeeKey|EmployeeID|Salesperson|Title|UPN"
    source = tables(
        landed_lines=landed_file("salesperson", "a.csv", header, '1|2|"Bo|\t|')
    )
    parsed_df = landing.salesperson_tsv_scan(spark, source, separator="|")
    assert collect_sorted_rows(parsed_df) == [
        ("salesperson/a.csv", 2, 1, 2, '"Bo', "\t", None)
    ]


@pytest.mark.parametrize("amount", ["$1,200.50", "12,50"])
def test_non_numeric_csv_measure_is_reported_before_any_write(
    spark, lake, tmp_path, amount
):
    header = "salesordernumber,productkey,quantity,unitprice,sales"
    (tmp_path / "sales_csv.csv").write_text(
        f'{header}\nSO1,1,1,5,5\nSO2,1,1,5,"{amount}"\n'
    )
    for infer_types in (False, True):
        csv_tables = open_tables(spark, f"csv:{tmp_path}", infer_types)
        with pytest.raises(
            InputError, match="sales_csv.sales must be numeric"
        ) as exc_info:
            transformed.sales_summary_by_product(spark, csv_tables, lake.root)
        assert infer_types or amount in str(exc_info.value)
    assert not list_lake_folders(lake)


@pytest.mark.parametrize(
    "records", [1, 4000], ids=["small_file", "file_cut_into_records"]
)
def test_wrong_field_count_is_reported_before_any_write(spark, lake, tmp_path, records):
    header = "salesordernumber,productkey,quantity,unitprice,sales"
    valid_record = f'"{"x" * 900}\n",1,1,5,5'
    (tmp_path / "sales_csv.csv").write_text(
        "\n".join([header, *[valid_record] * records, "SO2,1,1,5,5,5"])
    )
    with pytest.raises(InputError, match="sales_csv cannot be read"):
        transformed.sales_summary_by_product(spark, f"csv:{tmp_path}", lake.root)


def test_failed_run_leaves_published_folders_unchanged(spark, lake, inputs):
    silver.cleaned_customer_orders(spark, inputs, lake.root)
    published_paths = set(Path(lake.root).rglob("*"))
    failing_df = inputs["customer_orders"].withColumn(
        "status", F.raise_error("stop").cast("string")
    )
    with pytest.raises(RefreshError):
        run_jobs(
            open_tables(spark, {"customer_orders": failing_df}),
            lake,
            [silver.CLEAN_ORDERS.name],
        )
    assert set(Path(lake.root).rglob("*")) == published_paths


def test_order_cleaning_is_idempotent_across_csv_round_trip(spark, samples, tmp_path):
    cleaned_df = silver.cleaned_customer_orders(spark, samples / "sf0.01")
    assert not cleaned_df.filter("category = ''").isEmpty()
    write_delimited(cleaned_df, str(tmp_path / "customer_orders.csv"))
    assert_dataframes_equal(
        silver.cleaned_customer_orders(spark, f"csv:{tmp_path}"), cleaned_df.toArrow()
    )


def test_quoted_empty_order_fields_are_null_except_in_string_columns(spark, tmp_path):
    record = ",".join(['""'] * len(ORDERS_FEED.columns))
    (tmp_path / "customer_orders.csv").write_text(
        f"{','.join(ORDERS_FEED.columns)}\n{record}\n"
    )
    cleaned_df = silver.cleaned_customer_orders(spark, f"csv:{tmp_path}")
    assert collect_sorted_rows(cleaned_df) == [
        (None, None, "", None, "", "", None, "Low Value")
    ]


def test_run_can_mix_file_and_catalog_sources(spark, tables, tmp_path):
    (tmp_path / "targets_csv.csv").write_text("employeekey,target\n1,80\n")
    source_tables = open_tables(
        spark, tables(sales_csv=[{"employeekey": 1, "sales": 100}])
    )
    with catalogued(source_tables, ["sales_csv", "salesperson_csv"]) as catalog_tables:
        sources = [f"csv:{tmp_path}", f"catalog:{catalog_tables.root}"]
        assert collect_sorted_rows(
            transformed.employee_performance(spark, sources), "variance"
        ) == [(20,)]


def test_single_partition_raw_export_is_read_as_multiple_partitions(
    spark, inputs, tmp_path
):
    single_row_df = (
        inputs["fact_sales"].filter("length(salesordernumber) < 20").limit(1)
    )
    sales_df = spark.range(600_000).crossJoin(F.broadcast(single_row_df)).coalesce(1)
    tables = open_tables(spark, inputs | {"fact_sales": sales_df})
    exported_df = layered.export_raw_files(tables, str(tmp_path))["fact_sales"]
    assert exported_df.count() == 600_000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert get_max_partition_size(exported_df) == 250_000
