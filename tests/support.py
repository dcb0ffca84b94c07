"""Test helpers for building small input tables and comparing results."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.definitions import load_sql_definition
from tallymill.sources.schemas import MONEY, SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "landed_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "raw_line": "string",
    },
}

# Maps each Spark SQL type to its Arrow type and a converter for test literals.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    MONEY: (pa.decimal128(18, 4), lambda value: Decimal(str(value))),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}

Rows = Iterable[Mapping | tuple]


def make_arrow_table(schema: Mapping[str, str], rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted values are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    columns = {}
    for name, data_type in schema.items():
        arrow_type, convert = _TYPES[data_type]
        values = (record.get(name) for record in records)
        columns[name] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Rows, **schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.pop(name, ())),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def append_input_file(folder: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a table's directory."""
    folder.mkdir(parents=True, exist_ok=True)
    hidden_temp_path = folder / ".arriving"
    pq.write_table(table, hidden_temp_path)
    hidden_temp_path.rename(folder / f"{uuid.uuid4().hex}.parquet")


def landed_file(feed: str, file_name: str, *lines: str) -> list[tuple]:
    return [
        (f"{feed}/{file_name}", line_no, feed, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would infer an incorrect upper bound from them.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in ALL_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_reference_sql(query, folder: str | Path) -> pa.Table:
    """Run the query's SQL definition in DuckDB on the tables in ``folder``."""
    return connect_duckdb(folder).sql(load_sql_definition(query)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if columns:
        table = table.select(columns)
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_dataframes_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                n for n in range(len(actual_col)) if actual_col[n] != expected_col[n]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def largest_file(stored: DataFrame) -> int:
    """Return the maximum row count per file of a table materialized in scratch space."""
    paths = (uri.removeprefix("file://") for uri in stored.inputFiles())
    return max(pq.read_metadata(path).num_rows for path in paths)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
