"""Repairing and compacting stored sales. All rows are made up."""

from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tallymill import storage
from tallymill.jobs.backfill import ResellerSalesTable, late_dimension_backfill
from tallymill.jobs.compaction import sales_archive, sales_table_compaction
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import ControlTotalsError
from tallymill.sources.tables import open_tables
from tests.support import make_df, collect_sorted_rows


def stop(*_):
    raise InterruptedError


def make_sales_row(orderdate, loaded_at, quantity=1):
    return {
        "orderdate": orderdate,
        "loaded_at": loaded_at,
        "quantity": quantity,
        "sales": 2,
    }


def read_rows_per_file(rows):
    paths = (unquote(urlparse(uri).path) for uri in rows.inputFiles())
    return [pq.ParquetFile(path).read().to_pylist() for path in paths]


def test_a_repair_is_logged_once_and_rewrites_only_its_months(
    spark, tables, lake, monkeypatch
):
    sold = [(1, "2025-01-05")] * 2 + [
        (2, "2025-02-05"),
        (3, "2025-03-05"),
        (None, None),
    ]
    source = tables(
        fact_sales=[{"resellerkey": key, "orderdate": day} for key, day in sold],
        dim_reseller=[(1, "Old"), (1, "Older"), (3, "Kept"), (None, "Nobody")],
    )
    assert collect_sorted_rows(late_dimension_backfill(spark, source, lake.root)) == []
    sales = ResellerSalesTable(lake)
    before = collect_sorted_rows(sales.table.read())
    listed = [(1, "old"), (1, None), (2, "New"), (3, None), (None, "Anybody")]
    newer = {"reseller_csv": make_df(spark, listed, **SCHEMAS["dim_reseller"])}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish_text", stop)
        late_dimension_backfill(spark, newer, lake.root)
    assert (
        collect_sorted_rows(sales.table.read()),
        collect_sorted_rows(sales.changes()),
    ) == (before, [])

    for _ in range(2):
        log = late_dimension_backfill(spark, newer, lake.root)
        changes = collect_sorted_rows(
            log, "previous_reseller", "reseller", "change_kind"
        )
        assert changes == [(None, "New", "filled"), *[("Old", "old", "renamed")] * 2]
    after = collect_sorted_rows(sales.table.read())
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == [None, "old", "old", "New", "Kept"]
    assert sales.table.versions() == range(2)
    assert sales.table.parts_in(1) == {"2025-01", "2025-02"}


def test_compaction_bounds_its_files_and_touches_only_the_months_of_new_loads(
    spark, tables, lake
):
    def compact(lines, file_rows=10):
        totals = sales_table_compaction(
            spark, tables(fact_sales=lines), lake.root, file_rows
        )
        return collect_sorted_rows(
            totals, "month_start", "line_count", "load_dates", "file_count"
        )

    lines = [
        make_sales_row("2025-01-31", f"2025-02-0{1 + n % 3}T02:00", n // 2)
        for n in range(45)
    ]
    lines += [make_sales_row(None, "2025-02-01T03:00")] * 25
    undated, january = compact(lines)
    assert undated == (None, 25, 1, 3)
    assert january[:3] == (date(2025, 1, 1), 45, 3) and 5 <= january[3] <= 10
    archive = sales_archive(lake)
    for rows in read_rows_per_file(archive.read()):
        assert len(rows) <= 10 and len({row["orderdate"] for row in rows}) == 1
    assert sum(map(len, read_rows_per_file(archive.read(["undated"])))) == 25
    assert len(archive.superseded()) == 3

    assert compact(lines) == [undated, january] and archive.versions() == range(2)
    assert compact([*lines, make_sales_row(None, "2025-02-04T02:00")])[0][:3] == (
        None,
        26,
        2,
    )
    assert archive.parts_in(3) == {"undated"}
    assert compact([], file_rows=100) == [
        (None, 26, 2, 1),
        (date(2025, 1, 1), 45, 3, 1),
    ]


def test_nightly_files_stay_in_use_until_their_rewrite_is_proven(
    spark, tables, lake, monkeypatch
):
    lines = [
        make_sales_row("2025-01-31", f"2025-02-0{night}T02:00", night)
        for night in (1, 2)
    ]
    source = tables(
        fact_sales=[*lines, make_sales_row("2025-02-01", "2025-02-02T09:00")]
    )
    lines = open_tables(spark, source)["fact_sales"]
    archive = sales_archive(lake)
    archive.catch_up(lines)
    nights = [
        {row["loaded_at"].day for row in rows}
        for rows in read_rows_per_file(archive.read())
    ]
    assert sorted(nights, key=min) == [{1}, {2}]
    with pytest.raises(ControlTotalsError, match="2025-02-02 differ"):
        archive.catch_up(lines.filter("quantity = 1"))

    store = archive._store_by

    def lose_a_line(label, rows, *others, **named):
        return store(label, rows.filter("quantity = 1"), *others, **named)

    with monkeypatch.context() as patch, pytest.raises(
        ControlTotalsError, match="2025-01 changed"
    ):
        patch.setattr(archive, "_store_by", lose_a_line)
        archive.compact()
    assert (
        collect_sorted_rows(archive.read()) == collect_sorted_rows(lines)
        and not archive.superseded()
    )
    assert collect_sorted_rows(archive.read(["2025-01"]), "quantity") == [(1,), (2,)]

    archive.compact()
    assert (
        collect_sorted_rows(archive.read()) == collect_sorted_rows(lines)
        and len(archive.superseded()) == 2
    )
