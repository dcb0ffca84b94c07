"""Test tables persisted between runs: commits, failure recovery and partition overwrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.sources import state
from tallymill.sources.state import AppendOnlyTable, VersionedTable
from tests.support import make_df, collect_sorted_rows

COLUMN_TYPES = {"shelf": "string", "stock": "int"}


@pytest.fixture
def stock(spark):
    return lambda *rows: make_df(spark, rows, **COLUMN_TYPES)


def test_commit_overwrites_only_affected_partitions(spark, tmp_path, stock):
    table = VersionedTable(spark, str(tmp_path), COLUMN_TYPES, part=F.col("shelf"))
    assert collect_sorted_rows(table.read()) == []
    table.commit(stock(("a", 1), ("b", 2)))
    table.commit(stock(("b", 3), ("c", 4)))

    reopened = VersionedTable(spark, str(tmp_path), COLUMN_TYPES, part=F.col("shelf"))
    assert collect_sorted_rows(reopened.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert collect_sorted_rows(reopened.read_parts_of(stock(("b", 0), ("z", 0)))) == [
        ("b", 3)
    ]
    assert list(map(Path, reopened.superseded())) == [tmp_path / "version=0" / "part=b"]


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path, stock):
    table = VersionedTable(spark, str(tmp_path), COLUMN_TYPES)
    table.commit(stock(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'a' AS shelf", "if(id < 7, id, raise_error('stop')) stock"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.commit(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.commit(stock(("a", 2)))
    assert (list(table.versions()), collect_sorted_rows(table.read())) == (
        [0, 1],
        [("a", 2)],
    )


def test_replayed_batch_is_appended_once(spark, tmp_path, stock):
    table = AppendOnlyTable(spark, str(tmp_path), COLUMN_TYPES)
    for version in (0, 1, 1):
        table.commit(stock(("a", version)), version)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("version", [0, 3], ids=["checkpoint_lost", "commit_lost"])
def test_out_of_order_batch_is_rejected(spark, tmp_path, stock, version):
    table = AppendOnlyTable(spark, str(tmp_path), COLUMN_TYPES)
    table.commit(stock())
    table.commit(stock())
    with pytest.raises(ValueError, match="expects version 2"):
        table.commit(stock(), version)


def test_compaction_preserves_rows_and_reduces_folder_count(
    spark, tmp_path, stock, monkeypatch
):
    monkeypatch.setattr(state, "FOLDERS_PER_COMPACTION", 2)
    rows = [("b", 0), *(("a", number) for number in range(1, 10))]
    for row in rows:
        table = AppendOnlyTable(spark, str(tmp_path), COLUMN_TYPES, part=F.col("shelf"))
        table.commit(stock(row))
    assert collect_sorted_rows(table.read()) == sorted(rows)
    active_folders = {Path(file).parent for file in table.read().inputFiles()}
    assert len(active_folders) <= 4 and len(active_folders) + len(
        table.superseded()
    ) == len(rows)


def test_commits_without_manifests_are_not_overwritten(spark, tmp_path, stock):
    (tmp_path / "version=1").mkdir()
    with pytest.raises(ValueError, match="lacks their manifests"):
        VersionedTable(spark, str(tmp_path), COLUMN_TYPES).commit(stock())
