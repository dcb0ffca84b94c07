"""Register file inputs as tables in the Spark catalog."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.scratch import scratch_folder
from tallymill.sources.layouts import FileLayout
from tallymill.sources.schemas import to_ddl
from tallymill.sources.tables import CatalogTables, Tables


def register_table(
    spark: SparkSession, qualified_name: str, layout: FileLayout
) -> None:
    """Register files as an external table. No data is copied, and dropping it keeps the files."""
    # Parquet is self-describing. An explicit schema would silently read missing columns as null.
    schema = (
        None if layout.format == "parquet" else StructType.fromDDL(to_ddl(layout.types))
    )
    options = {name: str(value) for name, value in layout.options.items()}
    path = storage.qualify_path(spark, *layout.paths)
    spark.catalog.createTable(qualified_name, path, layout.format, schema, **options)


@contextmanager
def catalogued(tables: Tables, names: Iterable[str]) -> Iterator[Tables]:
    """Yield a source that reads the named tables through the catalog.

    File inputs are registered in a temporary database that is dropped on exit. The source is
    yielded unchanged if any table is not file-based or cannot be described by one catalog entry.
    """
    layouts_by_table = {name: tables.present_layouts(name) for name in names}
    if any(
        len(layouts) != 1 or layouts[0].records is not None
        for layouts in layouts_by_table.values()
    ):
        yield tables
        return
    spark = tables.spark
    database = f"tallymill_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{at}}",
        at=scratch_folder(spark, "database"),
    )
    try:
        for name, (layout,) in layouts_by_table.items():
            register_table(spark, f"{database}.{name}", layout)
        yield CatalogTables(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
