"""Crash-safe state tables that persist between job runs.

Each commit writes a new ``version=N`` folder, then a small manifest listing the table's active
folders. Readers use the latest manifest, so commits are atomic and reads never list the table's
history. A stream uses its batch ID as the version, so after a restart it can tell whether a batch
has already been committed.

A table can be partitioned, for example by month. A job then reads and writes only the partitions
affected by its new rows, so its cost scales with the size of the change rather than the history.
"""

import json
import math
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.operators.columns import conform_to_schema, create_literal_df
from tallymill.operators.joins import row_salt_hash, get_shuffle_partitions
from tallymill.sources.delimited import LOSSLESS, read_delimited, write_delimited
from tallymill.sources.schemas import to_ddl

# Number of folders in one partition and generation that triggers compaction into the next one.
FOLDERS_PER_COMPACTION = 8

_VERSION_COLUMN = "version"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


class ControlTotalsError(RuntimeError):
    """Raised when datasets that should match differ in row count, sums or checksum."""


class _CommitFolder(NamedTuple):
    """One commit's output for one partition. ``generation`` is its compaction level."""

    version: int
    part: str
    generation: int


class CommittedTable(ABC):
    """A single-writer Parquet table made up of versioned commits.

    ``types`` is the table schema. ``part`` is the partition expression over its columns: a non-null
    number or short string with at most a few thousand distinct values. Files are sorted by
    ``sorted_by`` so that filters on that column can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        types: Mapping[str, str],
        part: Column | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.types = dict(types)
        self._part = part
        self._sorted_by = sorted_by
        self._known_commits = 0

    def versions(self) -> range:
        """Return the committed versions. They are contiguous, so binary search finds the latest."""

        def is_missing(version: int) -> bool:
            return not storage.is_file(self.spark, self._manifest_path(version))

        low, step = self._known_commits, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        self._known_commits = bisect_left(
            range(low + step - 1), True, low, key=is_missing
        )
        return range(self._known_commits)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        if self._part is None:
            return {_UNPARTITIONED}
        return {str(row[0]) for row in df.select(self._part).distinct().collect()}

    def parts_in(self, version: int) -> set[str]:
        """Return the partitions written by a committed version."""
        return {
            folder.part
            for folder in self._manifest(version)
            if folder.version == version
        }

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. A table with no commits is empty."""
        paths = [
            self._path(folder)
            for folder in self._live()
            if parts is None or folder.part in parts
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in self.types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self._read(paths)

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that ``df`` has rows for."""
        return self.read(self.parts_of(df) if self.versions() else ())

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the next version. Recommitting the latest ``version`` is a no-op.

        Any other version means the table is out of sync with its stream's checkpoint, and
        continuing would lose or duplicate rows.
        """
        latest = len(self.versions()) - 1
        if version == latest:
            return
        if version not in (None, latest + 1):
            raise ValueError(
                f"{self.root} expects version {latest + 1} next, not {version}"
            )
        if storage.exists(
            self.spark, self._path(_CommitFolder(latest + 2, _UNPARTITIONED, 0))
        ):
            raise ValueError(f"{self.root} has commits but lacks their manifests")
        self._write(conform_to_schema(df, self.types), latest + 1)

    def superseded(self) -> list[str]:
        """Return the folders replaced by later commits, for a retention policy to expire."""
        all_folders = {
            folder for version in self.versions() for folder in self._manifest(version)
        }
        return [
            self._path(folder)
            for folder in sorted(all_folders.difference(self._live()))
        ]

    @abstractmethod
    def _apply(
        self, df: DataFrame, version: int, active: list[_CommitFolder]
    ) -> list[_CommitFolder]:
        """Write ``df`` and return the table's active folders after the commit."""

    def _write(self, df: DataFrame, version: int) -> None:
        self._publish(self._apply(df, version, self._live()), version)

    def _publish(self, folders: list[_CommitFolder], version: int) -> None:
        storage.publish_text(
            self.spark, self._manifest_path(version), json.dumps(folders)
        )

    def _live(self) -> list[_CommitFolder]:
        versions = self.versions()
        return self._manifest(versions[-1]) if versions else []

    def _manifest(self, version: int) -> list[_CommitFolder]:
        entries = json.loads(
            storage.read_text(self.spark, self._manifest_path(version))
        )
        return [_CommitFolder(*entry) for entry in entries]

    def _manifest_path(self, version: int) -> str:
        return storage.child(self.root, "_manifests", f"{version}.json")

    def _path(self, folder: _CommitFolder) -> str:
        partition_dirs = (
            []
            if folder.part == _UNPARTITIONED
            else [f"{_PARTITION_COLUMN}={folder.part}"]
        )
        return storage.child(
            self.root, f"{_VERSION_COLUMN}={folder.version}", *partition_dirs
        )

    def _store(self, df: DataFrame, version: int) -> list[str]:
        """Write a commit's folder, overwriting any failed attempt, and return its partitions."""
        path = self._path(_CommitFolder(version, _UNPARTITIONED, 0))
        self._write_files(df, path)
        if self._part is None:
            return [_UNPARTITIONED]
        return list(storage.list_partition_folders(self.spark, path, _PARTITION_COLUMN))

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.types)).parquet(*paths)

    def _write_files(self, df: DataFrame, path: str) -> None:
        partition_columns = [] if self._part is None else [_PARTITION_COLUMN]
        if partition_columns:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            df = df.withColumn(_PARTITION_COLUMN, self._part).hint(
                "rebalance", F.col(_PARTITION_COLUMN)
            )
        if self._sorted_by:
            df = df.sortWithinPartitions(*partition_columns, self._sorted_by)
        writer = df.write.partitionBy(partition_columns).options(
            **storage.STATIC_OVERWRITE_OPTIONS
        )
        writer.parquet(path, mode="overwrite")


class VersionedTable(CommittedTable):
    """A table whose commits overwrite the affected partitions, or all data if unpartitioned."""

    def _apply(
        self, df: DataFrame, version: int, active: list[_CommitFolder]
    ) -> list[_CommitFolder]:
        new_folders = {
            part: _CommitFolder(version, part, 0) for part in self._store(df, version)
        }
        return list(({folder.part: folder for folder in active} | new_folders).values())


class AppendOnlyTable(CommittedTable):
    """A table whose commits append rows.

    A commit also rewrites any folders that are due for compaction. After n commits, a partition
    therefore has O(log n) folders and each row has been rewritten O(log n) times. ``condense``
    can drop outdated rows during compaction.
    """

    def __init__(
        self, *args, condense: Callable[[DataFrame], DataFrame] | None = None, **kwargs
    ):
        super().__init__(*args, **kwargs)
        self._condense = condense

    def _apply(
        self, df: DataFrame, version: int, active: list[_CommitFolder]
    ) -> list[_CommitFolder]:
        folder_counts = Counter((folder.part, folder.generation) for folder in active)
        to_compact = {
            folder
            for folder in active
            if folder_counts[folder.part, folder.generation] >= FOLDERS_PER_COMPACTION
        }
        generations = Counter()
        for folder in to_compact:
            generations[folder.part] = max(
                generations[folder.part], folder.generation + 1
            )
        if to_compact:
            df = df.unionByName(self._read(sorted(map(self._path, to_compact))))
            df = (
                conform_to_schema(self._condense(df), self.types)
                if self._condense
                else df
            )
        new_folders = [
            _CommitFolder(version, part, generations[part])
            for part in self._store(df, version)
        ]
        return [folder for folder in active if folder not in to_compact] + new_folders


class AppendOnlyCsvTable(AppendOnlyTable):
    """An unpartitioned append-only table stored as CSV files with headers."""

    def __init__(self, spark: SparkSession, root: str, types: Mapping[str, str]):
        super().__init__(spark, root, types)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_delimited(self.spark, paths, to_ddl(self.types), LOSSLESS)

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_delimited(df, path)


class ArchiveTable(CommittedTable):
    """A table that stores rows by ingestion batch until they are compacted into partitions.

    A commit adds one folder per value of ``arrival``, such as the load date. Each file has at most
    ``file_rows`` rows, and each folder has at most twice the minimum number of files required.
    Control totals are the row count, a checksum, and the sums of the exact numeric ``measures``.
    """

    def __init__(
        self,
        *args,
        part: Column,
        arrival: Column,
        measures: Collection[str],
        file_rows: int,
    ):
        if file_rows < 1:
            raise ValueError("a file must be allowed at least one row")
        super().__init__(*args, part=part.cast("string"))
        self._arrival = arrival.cast("string")
        self._measures = measures
        self._file_rows = file_rows

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        if parts is None:
            return super().read()
        uncompacted = {folder.part for folder in self._live() if not folder.generation}
        return super().read({*parts, *uncompacted}).filter(self._part.isin(*parts))

    def catch_up(self, df: DataFrame) -> None:
        """Commit missing ingestion batches. Raise if a batch is already stored with other rows."""
        df = conform_to_schema(df, self.types)
        if not self.versions():
            return self.commit(df)
        incoming_totals, stored_totals = (
            self._totals(frame, self._arrival) for frame in (df, self.read())
        )
        loaded_batches = incoming_totals.keys() & stored_totals.keys()
        _validate_control_totals(
            incoming_totals,
            stored_totals,
            loaded_batches,
            "differ from the stored ones",
        )
        if len(loaded_batches) < len(incoming_totals):
            self.commit(
                df.filter(self._arrival.isin(*incoming_totals.keys() - loaded_batches))
            )

    def compact(self) -> None:
        """Compact new batches, the partitions they affect, and any that violate the file limits.

        The old files are superseded only if the control totals match in every partition.
        """
        active = self._live()
        version = len(self.versions())
        uncompacted = [folder for folder in active if not folder.generation]
        compacted = [folder for folder in active if folder.generation]
        dirty_partitions = self._ill_fitting(compacted) if compacted else set()
        if uncompacted and compacted:
            dirty_partitions |= self.parts_of(self._rows_in(uncompacted))
        to_compact = uncompacted + [
            folder for folder in compacted if folder.part in dirty_partitions
        ]
        if not to_compact:
            return
        df = self._rows_in(to_compact)
        old_totals = self._totals(df, self._part)
        row_counts = {part: count for part, (count, *_) in old_totals.items()}
        new_folders = self._store_by(self._part, df, row_counts, version, generation=1)
        new_totals = self._totals(self._rows_in(new_folders), self._part)
        _validate_control_totals(
            old_totals,
            new_totals,
            old_totals | new_totals,
            "changed while they were rewritten",
        )
        self._publish(
            [folder for folder in compacted if folder.part not in dirty_partitions]
            + new_folders,
            version,
        )

    def _apply(
        self, df: DataFrame, version: int, active: list[_CommitFolder]
    ) -> list[_CommitFolder]:
        row_counts = dict(df.groupBy(self._arrival).count().collect())
        return active + self._store_by(
            self._arrival, df, row_counts, version, generation=0
        )

    def _rows_in(self, folders: list[_CommitFolder]) -> DataFrame:
        return self._read([self._path(folder) for folder in folders])

    def _totals(self, df: DataFrame, label: Column) -> dict[str, list]:
        checksum = F.xxhash64(*self.types).cast("decimal(19,0)")
        totals_df = df.groupBy(label).agg(
            F.count("*"), *map(F.sum, [checksum, *self._measures])
        )
        return {name: totals for name, *totals in totals_df.collect()}

    def _ill_fitting(self, folders: list[_CommitFolder]) -> set[str]:
        """Return partitions written with a different row limit that now violate the file limits."""
        by_file = self._rows_in(folders).groupBy(
            self._part.alias(_PARTITION_COLUMN), "_metadata.file_path"
        )
        has_oversized_file = F.max("count") > self._file_rows
        has_too_many_files = F.count("*") > 2 * F.ceil(F.sum("count") / self._file_rows)
        checks_df = (
            by_file.count()
            .groupBy(_PARTITION_COLUMN)
            .agg(has_oversized_file | has_too_many_files)
        )
        return {part for part, needs_rewrite in checks_df.collect() if needs_rewrite}

    def _store_by(
        self,
        label: Column,
        df: DataFrame,
        row_counts: dict[str, int],
        version: int,
        generation: int,
    ) -> list[_CommitFolder]:
        """Write one folder per ``label`` value, salting its rows into one bucket per required file.

        Even if the buckets are skewed, only the last file of each can be partially filled.
        """
        file_counts = (
            (name, math.ceil(count / self._file_rows))
            for name, count in row_counts.items()
        )
        bucket_counts_df = F.broadcast(
            create_literal_df(self.spark, file_counts, part="string", _shares="int")
        )
        salted_df = df.withColumns(
            {_PARTITION_COLUMN: label, "_lot": row_salt_hash(df)}
        ).join(bucket_counts_df, _PARTITION_COLUMN)
        salted_df = salted_df.repartition(
            get_shuffle_partitions(df), _PARTITION_COLUMN, F.pmod("_lot", "_shares")
        )
        options = {
            **storage.STATIC_OVERWRITE_OPTIONS,
            "maxRecordsPerFile": self._file_rows,
        }
        writer = (
            salted_df.drop("_lot", "_shares")
            .write.partitionBy(_PARTITION_COLUMN)
            .options(**options)
        )
        writer.parquet(
            self._path(_CommitFolder(version, _UNPARTITIONED, 0)), mode="overwrite"
        )
        return [_CommitFolder(version, name, generation) for name in sorted(row_counts)]


def _validate_control_totals(
    left: Mapping, right: Mapping, labels: Collection[str], reason: str
) -> None:
    mismatched = sorted(
        label for label in labels if left.get(label) != right.get(label)
    )
    if mismatched:
        raise ControlTotalsError(f"the rows of {', '.join(mismatched)} {reason}")
