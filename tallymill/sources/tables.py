"""Data sources for input tables.

Every job, report and model takes a ``source`` and looks up tables in it by name:

* ``/data/in`` or ``parquet:/data/in`` contains ``<name>.parquet`` files or folders;
* ``csv:/data/in`` and ``tsv:/data/in`` contain ``<name>.csv`` files or folders;
* ``catalog:sales`` is a database in the session catalog;
* ``landed:/data/in`` contains raw files in one folder per feed, read as the table ``landed_lines``;
* a dict maps each table name to a DataFrame or to its own location, such as
  ``csv:/data/in/orders.csv`` or ``catalog:sales.targets``;
* a :class:`Tables` object supports additional options;
* a list of sources resolves each table from the first source that contains it.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill import storage
from tallymill.operators.columns import union_by_name
from tallymill.sources.delimited import Dialect
from tallymill.sources.landed import read_landed_lines
from tallymill.sources.layouts import FileLayout, FileGroup, group_files_by_layout
from tallymill.sources.lines import read_multiline_records
from tallymill.sources.schemas import MEASURES, SCHEMAS, normalize_column_name

SEPARATORS = {"csv": ",", "tsv": "\t"}

# Exports of keys, codes and amounts. They are large and have no multiline values, so each file
# can be split across tasks.
_SINGLE_LINE_TABLES = frozenset(
    {"fact_sales", "sales_csv", "customer_orders", "targets_csv"}
)
# Order cleaning fills null categories but keeps empty strings, so the two must stay distinct.
_TABLES_WITH_EMPTY_TEXT = frozenset({"customer_orders"})

Root = str | Mapping[str, str]


class Tables(ABC):
    """Input tables by name, with column names lowercased and hyphens replaced by underscores."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = normalize_column_names(self._open(name))
        return self._opened[name]

    def layout(self, name: str) -> FileLayout | None:
        """Return the layout for a table's current and future files, or None if not applicable."""
        return None

    def present_layouts(self, name: str) -> list[FileLayout]:
        """Return the layouts of a table's existing files, which may differ from file to file."""
        layout = self.layout(name)
        return [layout] if layout else []

    def misfits(self, name: str, columns: Collection[str]) -> dict[str, str]:
        """Return a sample malformed value for each of ``columns`` that fails type conversion."""
        return {}

    def kind_of(self, name: str) -> str:
        """Return a table's source type: ``files``, ``catalog`` or ``dataframe``."""
        return "files"

    @abstractmethod
    def __contains__(self, name: str) -> bool:
        """Return whether the source contains the named table."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Load the table with its original column names."""


class StoredTables(Tables):
    """Tables stored by name under ``root``, or at explicit locations if ``root`` is a mapping."""

    def __init__(self, spark: SparkSession, root: Root):
        super().__init__(spark)
        self.root = root

    def path(self, name: str) -> str:
        """Return a table's file path, folder path or qualified name."""
        return (
            self.root[name]
            if isinstance(self.root, Mapping)
            else self._within_root(name)
        )

    def __contains__(self, name: str) -> bool:
        return (
            name in self.root if isinstance(self.root, Mapping) else self._exists(name)
        )

    def _exists(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    @abstractmethod
    def _within_root(self, name: str) -> str:
        """Return the default path for a table with no explicit location."""


class ParquetTables(StoredTables):
    """A folder with one Parquet file or folder per table."""

    def layout(self, name: str) -> FileLayout:
        # A declared column that is missing from the files would read as nulls instead of failing.
        declared_types = SCHEMAS[name]
        stored_columns = _get_column_names(lambda: self[name]) or declared_types
        types = {
            column: dtype
            for column, dtype in declared_types.items()
            if column in stored_columns
        }
        return FileLayout((self.path(name),), "parquet", types)

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _within_root(self, name: str) -> str:
        return storage.child(self.root, f"{name}.parquet")


class DelimitedTables(StoredTables):
    """A folder with one delimited file or folder per table.

    Columns are resolved by name from each file's header and use their declared types unless
    ``infer_types`` is set. A file whose header has tabs and no ``separator`` is read as TSV.

    Name and address tables may contain multiline values; ``multiline`` allows them in transaction
    tables too. Large files are split across tasks either way. A quoted empty field is read as an
    empty string in web orders, or in all tables with ``keep_empty_text``; otherwise it is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Root,
        separator: str = ",",
        infer_types: bool = False,
        multiline: bool = False,
        escape: str = '"',
        keep_empty_text: bool = False,
    ):
        super().__init__(spark, root)
        self.infer_types = infer_types
        self.dialect = Dialect(separator, multiline, keep_empty_text, escape)
        self._surveyed: dict[str, list[FileLayout]] = {}

    def layout(self, name: str) -> FileLayout:
        file_group = FileGroup([self.path(name)], self._dialect(name).multiline)
        return self._describe(name, file_group, SCHEMAS[name])

    def present_layouts(self, name: str) -> list[FileLayout]:
        if name not in self._surveyed:
            file_groups = group_files_by_layout(
                self.spark, self.path(name), self._dialect(name)
            )
            layouts = (self._describe(name, file_group) for file_group in file_groups)
            self._surveyed[name] = [layout for layout in layouts if layout.types]
        return self._surveyed[name]

    def misfits(self, name: str, columns: Collection[str]) -> dict[str, str]:
        layout_samples = (
            layout.misfits(self.spark, columns) for layout in self.present_layouts(name)
        )
        return {
            column: value
            for samples in layout_samples
            for column, value in samples.items()
        }

    def _within_root(self, name: str) -> str:
        """Return the table's default path. TSV exports also use the ``.csv`` extension."""
        return storage.child(self.root, f"{name}.csv")

    def _open(self, name: str) -> DataFrame:
        dfs = [
            normalize_column_names(layout.load(self.spark.read))
            for layout in self.present_layouts(name)
        ]
        if not dfs:
            return self.spark.read.csv(self.path(name))
        # Drop columns that are missing from any file instead of filling them with nulls.
        common_columns = [
            column
            for column in dfs[0].columns
            if all(column in df.columns for df in dfs)
        ]
        return union_by_name(
            df.drop(*set(df.columns).difference(common_columns)) for df in dfs
        )

    def _dialect(self, name: str) -> Dialect:
        return replace(
            self.dialect,
            multiline=self.dialect.multiline or name not in _SINGLE_LINE_TABLES,
            keep_empty_text=self.dialect.keep_empty_text
            or name in _TABLES_WITH_EMPTY_TEXT,
        )

    def _describe(
        self, name: str, file_group: FileGroup, default_columns: Collection[str] = ()
    ) -> FileLayout:
        """Build a file group's layout in header order, since Spark maps CSV columns by position.

        ``default_columns`` is used when there is no file to read the header from yet.
        """
        paths = file_group.paths
        dialect = replace(self._dialect(name), multiline=file_group.values_span_lines)

        def read_csv(csv_paths: list[str], **options: object) -> DataFrame:
            return self.spark.read.options(**dialect.read_options() | options).csv(
                csv_paths
            )

        header, declared_types = _get_column_names(
            lambda: read_csv(paths[:1])
        ), SCHEMAS.get(name, {})
        if len(header) == 1 and "\t" in header[0]:
            dialect = replace(dialect, separator="\t")
            header = _get_column_names(lambda: read_csv(paths[:1]))
        types = {
            column: declared_types.get(normalize_column_name(column), "string")
            for column in header or default_columns
        }
        if self.infer_types and header:
            types = dict(read_csv(paths, inferSchema=True, nullValue="").dtypes)
        # When empty strings are preserved, Spark's reader would fail on them in non-string columns.
        validated_columns = (
            declared_types.keys() if dialect.keep_empty_text else MEASURES
        )
        non_string_columns = (
            column for column, dtype in types.items() if dtype != "string"
        )
        strict_columns = (
            column
            for column in non_string_columns
            if normalize_column_name(column) in validated_columns
        )
        records = (
            read_multiline_records(self.spark, paths, dialect)
            if file_group.lopsided
            else None
        )
        options = dialect.read_options()
        return FileLayout(
            tuple(paths), "csv", types, options, tuple(strict_columns), records
        )


class CatalogTables(StoredTables):
    """Tables in the session catalog database named by ``root``."""

    def kind_of(self, name: str) -> str:
        return "catalog"

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path(name))

    def _within_root(self, name: str) -> str:
        return f"{self.root}.{name}"

    def _open(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))


class LandingArea(Tables):
    """Raw files that have not been loaded yet."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def __contains__(self, name: str) -> bool:
        return name == "landed_lines"

    def _open(self, name: str) -> DataFrame:
        if name not in self:
            raise ValueError(f"a landing area holds only landed_lines, not {name}")
        return read_landed_lines(self.spark, self.root)


class DataFrameTables(Tables):
    """Tables backed by caller-supplied DataFrames."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self.frames = frames

    def kind_of(self, name: str) -> str:
        return "dataframe"

    def __contains__(self, name: str) -> bool:
        return name in self.frames

    def _open(self, name: str) -> DataFrame:
        return self.frames[name]


class CombinedTables(Tables):
    """Multiple sources, such as files and a catalog, searched in order for each table."""

    def __init__(self, spark: SparkSession, sources: Sequence[Tables]):
        super().__init__(spark)
        self.sources = sources

    def layout(self, name: str) -> FileLayout | None:
        return self._holder(name).layout(name)

    def present_layouts(self, name: str) -> list[FileLayout]:
        return self._holder(name).present_layouts(name)

    def misfits(self, name: str, columns: Collection[str]) -> dict[str, str]:
        return self._holder(name).misfits(name, columns)

    def kind_of(self, name: str) -> str:
        return self._holder(name).kind_of(name)

    def __contains__(self, name: str) -> bool:
        return any(name in source for source in self.sources)

    def _open(self, name: str) -> DataFrame:
        return self._holder(name)[name]

    def _holder(self, name: str) -> Tables:
        *preferred, fallback = self.sources
        return next((source for source in preferred if name in source), fallback)


Source = str | os.PathLike | Tables | Mapping[str, DataFrame | str | os.PathLike] | list


def open_tables(
    spark: SparkSession,
    source: Source,
    infer_types: bool = False,
    multiline: bool = False,
    escape: str = '"',
    keep_empty_text: bool = False,
) -> Tables:
    """Resolve ``source`` to a :class:`Tables` instance. The options apply to delimited files."""
    options = infer_types, multiline, escape, keep_empty_text

    def open_location(location: str | os.PathLike, name: str | None = None) -> Tables:
        source_type, path = split_location(location)
        root = path if name is None else {name: path}
        if source_type == "catalog":
            return CatalogTables(spark, root)
        if source_type == "landed":
            return LandingArea(spark, path)
        if source_type in SEPARATORS:
            return DelimitedTables(spark, root, SEPARATORS[source_type], *options)
        return ParquetTables(spark, root)

    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        frames = {
            name: entry
            for name, entry in source.items()
            if isinstance(entry, DataFrame)
        }
        stored_tables = [
            open_location(entry, name)
            for name, entry in source.items()
            if name not in frames
        ]
        return CombinedTables(spark, [*stored_tables, DataFrameTables(spark, frames)])
    if isinstance(source, list):
        return CombinedTables(
            spark, [open_tables(spark, entry, *options) for entry in source]
        )
    return open_location(source)


def split_location(location: str | os.PathLike) -> tuple[str, str]:
    """Split a location into source type and path. A bare path or URI defaults to ``parquet``."""
    location = os.fspath(location)
    source_type, colon, path = location.partition(":")
    if colon and source_type in ("parquet", "catalog", "landed", *SEPARATORS):
        return source_type, path
    return "parquet", location


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename the columns of ``df`` to the normalized names that jobs expect."""
    names = [normalize_column_name(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _get_column_names(open_table: Callable[[], DataFrame]) -> list[str]:
    """Return a table's column names, or an empty list if its folder has no files yet."""
    try:
        return open_table().columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
