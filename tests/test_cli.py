"""Tests for the CLI, run in the shared test Spark session. All input files are synthetic."""

import pytest

from tallymill.cli import build_parser, main
from tallymill.commands import COMMANDS
from tallymill.plans.feeds import ORDERS_FEED, SALES_FEED
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_commands():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in COMMANDS)


def test_runs_named_job_from_csv_files(tmp_path, lake):
    header = "order_id,customer_id,category,order_amount,status,country,order_date"
    (tmp_path / "customer_orders.csv").write_text(
        f"{header}\n1,2,,300,Pending,DE,2025-01-31\n"
    )
    args = [
        "run",
        "--job",
        "cleaned_customer_orders",
        "--job-name",
        "nightly",
        "--infer-types",
    ]
    assert main([*args, "--input", f"csv:{tmp_path}", "--output", lake.root]) == 0
    output_df = lake.read_parquet("silver/cleaned_customer_orders")
    cleaned_rows = collect_sorted_rows(
        output_df, "category", "country", "customer_segment"
    )
    assert cleaned_rows == [("Unknown", "Germany", "High Value")]


def test_builds_layers_from_raw_csv_exports(tmp_path, lake):
    exports = {
        "fact_sales": f"{','.join(SALES_FEED.columns)}\nSO1,2025-01-31,1,1,1,1,2,10.50,4\n",
        "dim_product": "ProductKey,Product,Category\n1,Wok,Cookware\n",
        "dim_region": 'SalesTerritoryKey,Region,Country\n0,"Export, Overseas",""\n',
        "dim_reseller": "ResellerKey,Reseller\n",
        "dim_salesperson": "EmployeeKey\tSalesperson\r\n1\tSeller One",
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    assert main(["layers", "--raw", str(tmp_path), "--output", lake.root]) == 0
    totals = (1, 10.5, 6.5)
    assert collect_sorted_rows(lake.read_parquet("gold/sales_by_rep")) == [
        ("Seller One", *totals)
    ]
    by_region = collect_sorted_rows(lake.read_parquet("gold/sales_by_region"))
    assert by_region == [("Export, Overseas", None, *totals)]


def test_loads_landing_zone_and_quarantines_malformed_lines(tmp_path, lake):
    folder = tmp_path / "landing" / "customer_orders"
    folder.mkdir(parents=True)
    lines = ["\ufeff" + ",".join(ORDERS_FEED.columns), "1,2,,5,,FR,", "cut short"]
    (folder / "monday.csv").write_bytes("\r\n".join(lines).encode())
    source = f"landed:{folder.parent}"
    assert (
        main(["landed_orders_to_silver", "--input", source, "--output", lake.root]) == 0
    )
    assert collect_sorted_rows(
        lake.read_parquet("silver/landed_customer_orders"), "country"
    ) == [("France",)]
    assert collect_sorted_rows(
        lake.read_parquet("quarantine/landed_customer_orders"), "line_no"
    ) == [(3,)]


def test_missing_input_logs_error_and_exits_nonzero(tmp_path, lake, caplog):
    assert main(["run", "--input", str(tmp_path), "--output", lake.root]) == 1
    assert "fact_sales cannot be read" in caplog.text


def test_invalid_sql_logs_error_and_exits_nonzero(caplog):
    assert main(["sql", "SELECT * FROM nowhere"]) == 1
    assert "`nowhere` cannot be found" in caplog.text


def test_report_accepts_parameters_as_cli_options(tables, lake):
    source = tables(targets_csv=[(1, 10, "2025-01-01"), (1, 10, "2025-02-01")])
    args = ["target_miss_streaks", "--min-months", "2"]
    assert main([*args, "--input", source, "--output", lake.root]) == 0
    assert collect_sorted_rows(
        lake.read_parquet("reports/target_miss_streaks"), "shortfall"
    ) == [(20,)]


def test_stream_processes_all_available_input(spark, tables, lake):
    source = tables(sales_csv=[{"productkey": 7, "sales": 5}])
    args = ["update_product_summary", "--files-per-batch", "1"]
    assert main([*args, "--input", source, "--output", lake.root]) == 0
    output_df = spark.read.parquet(lake.path("gold/product_totals"))
    assert collect_sorted_rows(output_df, "productkey", "total_sales") == [(7, 5)]


def test_sql_prints_result_when_output_is_omitted(tables, capsys):
    table_arg = f"p={tables(dim_product=[(1, 'Wok')])}/dim_product.parquet"
    assert main(["sql", "SELECT reverse(product) FROM p", "--table", table_arg]) == 0
    assert "koW" in capsys.readouterr().out
