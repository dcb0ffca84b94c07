"""Run SQL against inputs registered as temporary views with caller-supplied names."""

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.delimited import Dialect, read_delimited
from tallymill.sources.tables import SEPARATORS, split_location

Input = DataFrame | str | os.PathLike

# Temporary views are session-scoped, so threads sharing a session must lock to avoid name clashes.
_temp_view_lock = threading.Lock()


def open_input(
    spark: SparkSession, location: Input, multiline: bool = False
) -> DataFrame:
    """Load a DataFrame, Parquet path, ``csv:path``, ``tsv:path`` or ``catalog:db.table`` input.

    The schema of delimited files is inferred. ``multiline`` allows line breaks in their values.
    """
    if isinstance(location, DataFrame):
        return location
    source_type, path = split_location(location)
    if source_type == "catalog":
        return spark.table(path)
    if source_type in SEPARATORS:
        return read_delimited(
            spark, path, dialect=Dialect(SEPARATORS[source_type], multiline)
        )
    return spark.read.parquet(path)


def run_sql(
    spark: SparkSession, statement: str, inputs: Mapping[str, Input]
) -> DataFrame:
    """Run ``statement`` with each input registered as a temporary view named after its key.

    The views exist only while the statement is analysed. The session's original temporary views
    are restored afterwards.
    """
    with _temp_view_lock, ExitStack() as stack:
        for name, location in inputs.items():
            stack.enter_context(_scoped_temp_view(open_input(spark, location), name))
        return spark.sql(statement)


@contextmanager
def _scoped_temp_view(rows: DataFrame, name: str) -> Iterator[None]:
    spark = rows.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_df = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        if previous_df is None:
            spark.catalog.dropTempView(name)
        else:
            previous_df.createOrReplaceTempView(name)
