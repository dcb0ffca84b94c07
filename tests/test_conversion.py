"""Tests for both CSV dialects and per-table input locations. All values are synthetic."""

from itertools import product
from pathlib import Path

import pytest

from tallymill.cli import main
from tallymill.jobs.conversion import convert_to_parquet
from tallymill.jobs.job import InputError
from tallymill.jobs.lineage import LINEAGE_FOLDER, refresh_with_lineage
from tallymill.sources.catalog import catalogued
from tallymill.sources.delimited import Dialect, write_delimited
from tallymill.sources.tables import open_tables
from tests.support import make_df, in_order, collect_sorted_rows

BACKSLASH = "\\"
# Null, plus every string of up to five characters drawn from "a" and the CSV special characters.
SPECIAL_CHARACTER_STRINGS = [
    None,
    *("".join(chars) for n in range(6) for chars in product('a \\",\r\n', repeat=n)),
]


def spelled(value: str | None, escape: str) -> str:
    if value is None or (value and not set(value) & set(',"\r\n')):
        return value or ""
    return (
        '"' + "".join(escape * (char in ('"', escape)) + char for char in value) + '"'
    )


@pytest.mark.parametrize("escape", ['"', BACKSLASH])
def test_special_characters_are_escaped_per_dialect_and_round_trip(
    spark, lake, tmp_path, escape
):
    rows = list(zip(SPECIAL_CHARACTER_STRINGS, reversed(SPECIAL_CHARACTER_STRINGS)))
    records = [",".join(spelled(value, escape) for value in row) for row in rows]
    notes_df = make_df(spark, rows, left="string", right="string").coalesce(1)
    write_delimited(notes_df, str(tmp_path / "notes"), escape=escape)
    (file,) = (tmp_path / "notes").glob("*.csv")
    expected = "\n".join(["left,right", *records, ""]).encode()
    assert file.read_bytes().split(b"\n") == expected.split(b"\n")

    (converted_table,) = convert_to_parquet(lake, {"notes": str(file)}, escape)
    output_df = converted_table.read().withColumn(
        "record", Dialect(escape=escape).record(notes_df.columns)
    )
    assert collect_sorted_rows(output_df) == in_order(
        (*row, text) for row, text in zip(rows, records)
    )


def test_conversion_overwrites_output_unless_type_validation_fails(
    spark, lake, tmp_path, caplog
):
    export_path = tmp_path / "targets.txt"
    args = ["convert", "--table", f"targets_csv={export_path}", "--output", lake.root]
    for target, exit_code in (("5", 0), ("7.25", 0), ('"12,50"', 1)):
        export_path.write_text(f"EmployeeKey,Target\n1,{target}\n")
        assert main(args) == exit_code
    assert "targets_csv.target must be numeric" in caplog.text
    assert collect_sorted_rows(open_tables(spark, lake.root)["targets_csv"]) == [
        (1, 7.25)
    ]


def test_run_writes_backslash_escapes_when_requested(tables, lake):
    source = tables(reseller_csv=[(1, 'The "A\\B" Shop')])
    region_input = f"region_csv={source}/region_csv.parquet"
    args = [
        "run",
        "--job",
        "reseller_geographic",
        "--input",
        region_input,
        "--input",
        source,
    ]
    assert main([*args, "--output", lake.root, "--output-escape", BACKSLASH]) == 0
    output_files = Path(lake.path("transformed/reseller_geographic")).glob("*.csv")
    assert r'1,"The \"A\\B\" Shop",' in "".join(
        file.read_text() for file in output_files
    )


def test_run_records_lineage_for_each_input(spark, tables, lake, tmp_path):
    source = tables(fact_sales=[{"productkey": 1}], sales_csv=[{"productkey": 1}] * 3)
    products_path = tmp_path / "catalogue.csv"
    products_path.write_text('ProductKey,Product,Category\n1,"Two\nlines",""\n1,Wok,\n')
    with catalogued(open_tables(spark, source), ["sales_csv"]) as catalog:
        table_locations = {
            "dim_product": f"csv:{products_path}",
            "sales_csv": f"catalog:{catalog.root}.sales_csv",
        }
        inputs = open_tables(spark, [table_locations, source], keep_empty_text=True)
        lineage_rows = collect_sorted_rows(
            refresh_with_lineage(spark, inputs, lake.root)
        )
    assert len(lineage_rows) == 15 and lineage_rows == collect_sorted_rows(
        lake.read_parquet(LINEAGE_FOLDER)
    )
    assert ("enriched_sales", "dim_product", "files", 2, 2) in lineage_rows
    assert ("sales_by_category", "enriched_sales", "silver", 2, 2) in lineage_rows
    assert ("sales_summary_by_product", "sales_csv", "catalog", 3, 1) in lineage_rows
    product_rows = collect_sorted_rows(
        lake.read_parquet("silver/enriched_sales"), "Product", "ProductCategory"
    )
    assert product_rows == [("Two\nlines", ""), ("Wok", None)]


def test_missing_table_location_fails_before_writing(spark, empty, lake):
    with pytest.raises(InputError, match="no input is given for dim_region"):
        refresh_with_lineage(
            spark, {"fact_sales": f"{empty}/fact_sales.parquet"}, lake.root
        )
    assert not Path(lake.root).exists()
