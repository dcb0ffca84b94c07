"""Shared support for publishing jobs: declared inputs that are validated before any write."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import NumericType

from tallymill.scratch import bind_scratch_context
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.schemas import MEASURES
from tallymill.sources.tables import Tables

Item = TypeVar("Item")
Result = TypeVar("Result")


class InputError(ValueError):
    """An input table is missing, lacks a required column, or has a non-numeric measure."""


@dataclass(frozen=True)
class Job:
    """A named pipeline step that reads input tables and publishes datasets.

    ``inputs`` maps each table to its required columns. Extra columns are allowed.
    """

    name: str
    inputs: Mapping[str, Sequence[str]]
    publish: Callable[[Tables, Lake], Sequence[WriteResult]]

    def run(self, tables: Tables, lake: Lake) -> Sequence[WriteResult]:
        """Validate the inputs, then publish."""
        validate_inputs(tables, self.inputs)
        return self.publish(tables, lake)


def validate_inputs(tables: Tables, *requirements: Mapping[str, Sequence[str]]) -> None:
    """Validate the input tables, raising a single :class:`InputError` that lists all failures.

    Spark implicitly casts a string column to sum it, and without ANSI mode it silently skips
    amounts such as ``$1,200.50``. Measures must therefore be numeric. For delimited files,
    checking this requires one scan of each table.
    """
    required: dict[str, list[str]] = {}
    for table, columns in (
        entry for requirement in requirements for entry in requirement.items()
    ):
        required.setdefault(table, []).extend(columns)
    errors_by_table = run_concurrently(
        tables.spark, lambda entry: _find_input_errors(tables, *entry), required.items()
    )
    errors = [error for table_errors in errors_by_table for error in table_errors]
    if errors:
        raise InputError("; ".join(dict.fromkeys(errors)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an action on a few items concurrently so that small Spark jobs can use idle cores."""
    action = bind_scratch_context(action)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _find_input_errors(tables: Tables, table: str, columns: Sequence[str]) -> list[str]:
    try:
        types = {field.name: field.dataType for field in tables[table].schema}
    except AnalysisException as error:
        return [f"{table} cannot be read: {error.getMessage()}"]
    except KeyError:
        return [f"no input is given for {table}"]
    missing = [f"{table} has no column {name}" for name in columns if name not in types]
    not_numeric = [
        f"{table}.{name} must be numeric but is {data_type.simpleString()}"
        for name, data_type in types.items()
        if name in columns
        and name in MEASURES
        and not isinstance(data_type, NumericType)
    ]
    return missing + not_numeric + _find_type_mismatches(tables, table, columns)


def _find_type_mismatches(
    tables: Tables, table: str, columns: Sequence[str]
) -> list[str]:
    try:
        mismatches = tables.misfits(table, columns)
    except Py4JJavaError as error:
        reason = str(error.java_exception.getMessage())
        if not reason.startswith(("[FAILED_READ_FILE", "[MALFORMED_RECORD")):
            raise
        return [f"{table} cannot be read: {reason}"]
    types = dict(tables[table].dtypes)
    return [
        f"{table}.{name} must be {'numeric' if name in MEASURES else types[name]} "
        f"but holds {example!r}"
        for name, example in mismatches.items()
    ]
