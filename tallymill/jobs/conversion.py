"""Convert CSV exports to Parquet tables so that downstream jobs do not have to reparse them."""

from collections.abc import Mapping

from tallymill.jobs.job import validate_inputs, run_concurrently
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import DelimitedTables


def convert_to_parquet(
    lake: Lake, paths: Mapping[str, str], escape: str = '"'
) -> list[WriteResult]:
    """Overwrite ``<table>.parquet`` with the records from each table's CSV file or folder.

    The lake root can then be used as a source. ``escape`` is the escape character for quotes
    inside a value: another quote, or a backslash (Spark's default). Nulls, empty strings, spaces,
    line breaks and duplicate rows are preserved. Known columns are cast to their declared types
    and the rest remain strings. If any value does not match its type, nothing is written.
    """
    tables = DelimitedTables(
        lake.spark, paths, multiline=True, escape=escape, keep_empty_text=True
    )
    validate_inputs(tables, {name: tables[name].columns for name in paths})

    def convert(name: str) -> WriteResult:
        return lake.write_parquet(tables[name], f"{name}.parquet")

    return run_concurrently(lake.spark, convert, paths)
