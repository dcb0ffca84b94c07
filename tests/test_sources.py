"""Test reading inputs and writing outputs. All names and files are synthetic."""

import csv
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.scratch import (
    bind_scratch_context,
    materialize,
    scratch_space,
    get_checkpoint_root,
)
from tallymill.sources import layouts
from tallymill.sources.catalog import catalogued
from tallymill.sources.delimited import write_delimited
from tallymill.sources.lake import IncompleteDatasetError
from tallymill.sources.tables import open_tables, split_location
from tallymill.sources.views import run_sql
from tests.support import (
    assert_dataframes_equal,
    make_df,
    in_order,
    collect_sorted_rows,
    settings,
)

EDGE_CASE_STRINGS = [None, "", " ", " a ", "a,b", '"', '""', 'a"b', "\\", '\\"', "#é"]
LINE_BREAKS = ["a\nb", "a\r\nb", "\r"]


def test_csv_output_round_trips_with_spark_and_python_readers(spark, lake):
    pairs = list(product(EDGE_CASE_STRINGS + LINE_BREAKS, repeat=2))
    dataset = lake.write_csv(
        make_df(spark, pairs, a="string", b="string"), "layer/texts"
    )
    assert dataset.row_count == len(pairs)
    assert collect_sorted_rows(dataset.read()) == in_order(pairs)

    records = []
    for part_file in Path(lake.path("layer/texts")).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += [(row["a"], row["b"]) for row in csv.DictReader(file)]
    assert sorted(records) == sorted((a or "", b or "") for a, b in pairs)


@pytest.mark.parametrize("table", ["fact_sales", "customer_orders"])
def test_parquet_and_csv_outputs_round_trip_all_column_types(
    spark, lake, awkward, table
):
    df = open_tables(spark, awkward)[table]
    for dataset in lake.write_both(df, "layer/copy"):
        assert_dataframes_equal(dataset.read(), df.toArrow())
        assert dataset.row_count == df.count()


def test_write_overwrites_previous_output_and_stale_temp_files(spark, lake):
    lake.write_both(spark.range(3), "layer/numbers")
    stale_task_dir = Path(lake.path("layer/numbers_csv"), "_temporary", "0", "task_1")
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-00009.csv").write_text("id\n99\n")
    for dataset in lake.write_both(spark.range(1), "layer/numbers"):
        assert collect_sorted_rows(dataset.read()) == [(0,)]


def test_read_fails_without_success_marker(spark, lake):
    lake.write_parquet(spark.range(3), "layer/numbers")
    Path(lake.path("layer/numbers"), "_SUCCESS").unlink()
    with pytest.raises(IncompleteDatasetError):
        lake.read_parquet("layer/numbers")


def test_declared_schema_is_applied_by_header_name(spark, tmp_path):
    text = "Sales,Note,OrderDate,SalesOrderNumber\n1.5,007,2025-01-31,0042\n"
    (tmp_path / "fact_sales.csv").write_text(text)
    sales_df = open_tables(spark, f"csv:{tmp_path}")["fact_sales"]
    assert sales_df.columns == ["sales", "note", "orderdate", "salesordernumber"]
    assert collect_sorted_rows(sales_df) == [
        (Decimal("1.5"), "007", date(2025, 1, 31), "0042")
    ]
    inferred_df = open_tables(spark, f"csv:{tmp_path}", infer_types=True)["fact_sales"]
    assert collect_sorted_rows(inferred_df) == [(1.5, 7, date(2025, 1, 31), 42)]


def test_headers_with_spaces_and_hyphens_are_normalized(spark, tmp_path):
    (tmp_path / "reseller_csv.csv").write_text(
        'Reseller Key,State-Province\n1,"two\nlines"\n'
    )
    resellers_df = open_tables(spark, f"csv:{tmp_path}")["reseller_csv"]
    assert resellers_df.first().asDict() == {
        "resellerkey": 1,
        "state_province": "two\nlines",
    }


@pytest.mark.parametrize("kind", ["tsv", "csv"])
def test_reads_tab_separated_export_with_bom_and_crlf(spark, tmp_path, kind):
    text = "\ufeffEmployeeKey\tSalesperson\tTitle\r\n1\tZoë Vélu\tLead, North\r\n2\tBo Ek\tAgent"
    (tmp_path / "salesperson_csv.csv").write_bytes(text.encode())
    salespeople_df = open_tables(spark, f"{kind}:{tmp_path}")["salesperson_csv"]
    assert collect_sorted_rows(salespeople_df) == [
        (1, "Zoë Vélu", "Lead, North"),
        (2, "Bo Ek", "Agent"),
    ]


def load_targets_from_two_csv_files(spark, tmp_path, second_file_text):
    folder = tmp_path / "targets_csv.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("employeekey,target\n1,100\n")
    (folder / "b [1+1].csv").write_text(second_file_text)
    return open_tables(spark, f"csv:{tmp_path}")["targets_csv"]


@pytest.mark.parametrize(
    "record, complaint",
    [
        pytest.param("2,$5", r"target must be .* but holds \$5", id="amount_as_text"),
        pytest.param(
            '2,"12,50"', "target must be .* but holds 12,50", id="decimal_comma"
        ),
        pytest.param("2", "FAILED_READ_FILE", id="missing_field"),
        pytest.param("2,1,500", "FAILED_READ_FILE", id="surplus_field"),
    ],
)
def test_read_fails_on_malformed_record(spark, tmp_path, record, complaint):
    targets_df = load_targets_from_two_csv_files(
        spark, tmp_path, f"employeekey,target\n{record}\n"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match=complaint):
        targets_df.select("target").collect()


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    targets_df = load_targets_from_two_csv_files(
        spark, tmp_path, "Target,Note,Employee Key\n5,late,2\n"
    )
    assert collect_sorted_rows(targets_df, "employeekey", "target") == [
        (1, 100),
        (2, 5),
    ]


def test_splitting_large_files_preserves_multiline_values(spark, tmp_path, monkeypatch):
    """Only the file with both embedded newlines and unescaped quotes must be read by one task."""
    monkeypatch.setattr(layouts, "_LOPSIDED_SHARES", 0)
    folder = tmp_path / "fact_sales.csv"
    padding = "x" * 300
    folder.mkdir()
    single_line_value = f'a, "b" {padding}'
    multiline_value = f'a\n"b"\r\n\n{padding}\n'
    for filename, values in {
        "plain": [single_line_value],
        "broken": [multiline_value, "b"],
    }.items():
        with (folder / filename).open("w", newline="") as out:
            csv.writer(out).writerows(
                [("SalesOrderNumber", "Sales"), *product(values * 4000, [1])]
            )
    (folder / "stray").write_text(
        "Sales,SalesOrderNumber\n" + '1,c 12" pan\n1,"d\ne"\n' * 40_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        sales_df = open_tables(spark, f"csv:{tmp_path}", multiline=True)["fact_sales"]
        by_order_number = sales_df.withColumn("task", F.spark_partition_id()).groupBy(
            "salesordernumber"
        )
        actual = collect_sorted_rows(
            by_order_number.agg(F.sum("sales"), F.count_distinct("task") > 1)
        )
    assert [row[:2] for row in actual] == [
        *((value, 4000) for value in (multiline_value, single_line_value, "b")),
        *((value, 40_000) for value in ('c 12" pan', "d\ne")),
    ]
    assert [row[2] for row in actual[1:]] == [True, True, False, False]


def test_reads_backslash_escaped_quotes(spark, tmp_path):
    (tmp_path / "dim_reseller.csv").write_text(
        'ResellerKey,Reseller\n1,"The \\"Pan\\", Ltd"\n'
    )
    resellers_df = open_tables(spark, f"csv:{tmp_path}", escape="\\")["dim_reseller"]
    assert collect_sorted_rows(resellers_df) == [(1, 'The "Pan", Ltd')]


def test_files_are_registered_in_catalog_and_preserved_after_cleanup(spark, tmp_path):
    file = tmp_path / "targets_csv.csv"
    file.write_text("EmployeeKey,Target\n1,100\n")
    relative_path_tables = open_tables(spark, f"csv:{os.path.relpath(tmp_path)}")
    with catalogued(relative_path_tables, ["targets_csv"]) as registered:
        catalog_tables = open_tables(spark, f"catalog:{registered.root}")
        assert collect_sorted_rows(catalog_tables["targets_csv"]) == [(1, 100)]
    assert not spark.catalog.databaseExists(registered.root)
    assert file.exists()


def test_split_location_parses_format_prefix_and_defaults_to_parquet():
    assert split_location("csv:hdfs://cluster/in") == ("csv", "hdfs://cluster/in")
    assert split_location("hdfs://cluster/in") == ("parquet", "hdfs://cluster/in")
    assert split_location("csv") == ("parquet", "csv")


def test_sql_runs_over_csv_parquet_and_catalog_inputs(spark, tmp_path, tables):
    (tmp_path / "names.csv").write_text("employeekey,name\n1,Ana\n")
    folder = tables(targets_csv=[(1, 100)], sales_csv=[{"employeekey": 1, "sales": 40}])
    with catalogued(open_tables(spark, folder), ["targets_csv"]) as registered:
        result = run_sql(
            spark,
            "SELECT name, target - sales, '{kept}' FROM n NATURAL JOIN s NATURAL JOIN t",
            {
                "n": f"csv:{tmp_path}/names.csv",
                "s": f"{folder}/sales_csv.parquet",
                "t": f"catalog:{registered.root}.targets_csv",
            },
        )
        assert collect_sorted_rows(result) == [("Ana", 60, "{kept}")]


def test_sql_leaves_session_temp_views_unchanged(spark):
    spark.range(5).createOrReplaceTempView("mine")
    inputs = {"mine": spark.range(1), "other": spark.range(2)}
    assert run_sql(spark, "FROM mine UNION ALL FROM other", inputs).count() == 3
    assert spark.table("mine").count() == 5
    assert not spark.catalog.tableExists("other")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "fact_sales").mkdir()
    lines = [f"line {n}\r" if n % 9 else "" for n in range(1, 3001)]
    (tmp_path / "fact_sales" / "export 1+1 (2).csv").write_bytes(
        "\n".join(lines).encode()
    )
    (tmp_path / "fact_sales" / "small.csv").write_text("only\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        landed_rows = collect_sorted_rows(
            open_tables(spark, f"landed:{tmp_path}")["landed_lines"]
        )
    large_file = "fact_sales/export 1+1 (2).csv"
    assert landed_rows == [
        *(
            (large_file, line_number, "fact_sales", line)
            for line_number, line in enumerate(lines, start=1)
        ),
        ("fact_sales/small.csv", 1, "fact_sales", "only"),
    ]


def test_scratch_space_deletes_only_files_created_in_its_context(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(1)))
    with scratch_space(spark), ThreadPoolExecutor() as pool:
        unscoped_paths += get_input_paths(
            pool.submit(materialize, spark.range(1)).result()
        )
        scoped_paths = get_input_paths(materialize(spark.range(1)))
        scoped_paths += get_input_paths(
            pool.submit(bind_scratch_context(materialize), spark.range(1)).result()
        )
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared"}
    )
    assert get_checkpoint_root(configured_session) == "hdfs://cluster/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_cluster_session({}))


def test_compression_reduces_file_size_and_preserves_values(spark, tmp_path):
    pairs = list(product(EDGE_CASE_STRINGS + LINE_BREAKS, repeat=2)) * 50
    df = make_df(spark, pairs, a="string", b="string")
    sizes = {}
    for compressed in (False, True):
        folder = tmp_path / f"{compressed}.csv"
        write_delimited(df, str(folder), compressed=compressed)
        sizes[compressed] = sum(
            part_file.stat().st_size for part_file in folder.glob("part-*")
        )
        csv_tables = open_tables(
            spark, {"texts": f"csv:{folder}"}, multiline=True, keep_empty_text=True
        )
        assert collect_sorted_rows(csv_tables["texts"]) == in_order(pairs)
    assert sizes[True] < sizes[False] / 3
