"""Data lake output, with datasets stored in ``layer/name`` folders under one root."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.scratch import materialize, scratch_folder
from tallymill.sources.delimited import LOSSLESS, read_delimited, write_delimited

log = logging.getLogger(__name__)

CSV_SUFFIX = "_csv"


class IncompleteDatasetError(RuntimeError):
    """Raised when a dataset is missing or the job that wrote it did not finish."""


@dataclass(frozen=True)
class WriteResult:
    """Metadata for a completed dataset write."""

    lake: "Lake"
    folder: str
    format: str
    schema: StructType
    row_count: int

    @property
    def layer(self) -> str:
        """The dataset's layer, such as ``silver``."""
        return self.folder.partition("/")[0]

    @property
    def dataset(self) -> str:
        """The dataset's name, without layer or format suffix."""
        return self.folder.rpartition("/")[2].removesuffix(CSV_SUFFIX)

    def read(self) -> DataFrame:
        """Read the written dataset back."""
        spark = self.lake.spark
        path = self.lake.path(self.folder)
        if self.format == "csv":
            return read_delimited(spark, path, self.schema, self.lake.dialect)
        return spark.read.schema(self.schema).parquet(path)


class Lake:
    """Writes and reads datasets under ``root``, which defaults to a new scratch folder.

    Every write overwrites its folder, including partial output from an interrupted run, so reruns
    are idempotent. Rows are counted during the write, which avoids a second pass.

    Before a complete dataset is overwritten, the new rows are staged in scratch space. A job that
    fails on bad input or a transformation error therefore leaves the existing dataset intact.

    ``escape`` is the CSV escape character for quotes inside a value: a quote or a backslash.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, escape: str = '"'):
        self.spark = spark
        self.dialect = replace(LOSSLESS, escape=escape)
        self.root = scratch_folder(spark, "output") if root is None else str(root)

    def path(self, folder: str) -> str:
        """The full path of a folder such as ``gold/sales_by_rep``."""
        return storage.child(self.root, folder)

    def write_parquet(
        self, df: DataFrame, folder: str, order: Sequence[Column] = ()
    ) -> WriteResult:
        """Overwrite ``folder`` with Parquet files, sorted by ``order``."""
        observed, observation = _observe_row_count(
            _apply_sort_order(self._staged(df, folder), order)
        )
        writer = observed.write.options(**storage.STATIC_OVERWRITE_OPTIONS)
        writer.parquet(self.path(folder), mode="overwrite")
        return self._receipt(folder, "parquet", df.schema, observation)

    def write_csv(self, df: DataFrame, folder: str) -> WriteResult:
        """Overwrite ``folder`` with CSV files that have headers."""
        return self._write_csv(self._staged(df, folder), folder)

    def write_both(
        self, df: DataFrame, folder: str, order: Sequence[Column] = ()
    ) -> tuple[WriteResult, WriteResult]:
        """Overwrite ``folder`` with Parquet and ``folder_csv`` with CSV, both sorted by ``order``.

        The CSV copy is written from the Parquet output, so the rows are computed once and the two
        copies are consistent.
        """
        parquet_result = self.write_parquet(df, folder, order)
        return parquet_result, self._write_csv(
            _apply_sort_order(parquet_result.read(), order), folder + CSV_SUFFIX
        )

    def read_parquet(self, folder: str) -> DataFrame:
        """Read a dataset published by another job, raising if it is missing or incomplete."""
        path = self.path(folder)
        if not storage.is_complete(self.spark, path):
            raise IncompleteDatasetError(
                f"{path} is missing or incomplete; run its job first"
            )
        return self.spark.read.parquet(path)

    def _staged(self, df: DataFrame, folder: str) -> DataFrame:
        return (
            materialize(df)
            if storage.is_complete(self.spark, self.path(folder))
            else df
        )

    def _write_csv(self, df: DataFrame, folder: str) -> WriteResult:
        observed, observation = _observe_row_count(df)
        write_delimited(observed, self.path(folder), escape=self.dialect.escape)
        return self._receipt(folder, "csv", df.schema, observation)

    def _receipt(
        self,
        folder: str,
        file_format: str,
        schema: StructType,
        observation: Observation,
    ) -> WriteResult:
        row_count = observation.get["row_count"]
        log.info("wrote %d rows to %s", row_count, self.path(folder))
        return WriteResult(self, folder, file_format, schema, row_count)


def _apply_sort_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order) if order else df


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("row_count")), observation
