"""File layouts for input tables, and layout detection for delimited files."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.operators.sizing import estimate_size_bytes
from tallymill.sources.delimited import Dialect
from tallymill.sources.lines import decoded_path, may_have_open_quote
from tallymill.sources.schemas import to_ddl, normalize_column_name

_EXAMPLE_CHARS = 40
# Files up to this size are read by a single task anyway.
_UNSPLIT_BYTES = 1 << 20
# Splitting a file takes extra passes, so it only pays off above this multiple of bytes per core.
_LOPSIDED_SHARES = 3


@dataclass(frozen=True)
class FileLayout:
    """Settings for reading files that share a layout from a batch job, catalog or stream.

    The ``strict`` columns are read as strings and then cast, because Spark's CSV reader strips
    commas from decimals and would parse ``12,50`` as 1250. If set, the pre-extracted ``records``
    are parsed instead of the source files.
    """

    paths: tuple[str, ...]
    format: str
    types: Mapping[str, str]
    options: Mapping[str, object] = field(default_factory=dict)
    strict: tuple[str, ...] = ()
    records: DataFrame | None = None

    def load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load rows with their declared types. An invalid value fails the job that reads it."""
        casts = {name: self._cast(name) for name in self.strict}
        return self._as_written(reader).withColumns(casts)

    def misfits(self, spark: SparkSession, columns: Collection[str]) -> dict[str, str]:
        """Return an example invalid value for each of ``columns`` that fails its strict cast."""
        example_exprs = [
            F.min(self._misfit(name)).alias(normalize_column_name(name))
            for name in self.strict
            if normalize_column_name(name) in columns
        ]
        examples = (
            self._as_written(spark.read).agg(*example_exprs).first().asDict()
            if example_exprs
            else {}
        )
        return {
            name: example for name, example in examples.items() if example is not None
        }

    def _as_written(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = to_ddl({**self.types, **dict.fromkeys(self.strict, "string")})
        if self.records is not None:
            options = {name: str(value) for name, value in self.options.items()}
            # The generator forces one full parse per record, regardless of the selected columns.
            return self.records.select(
                F.inline(F.array(F.from_csv("record", schema, options)))
            )
        paths = self.paths[0] if len(self.paths) == 1 else list(self.paths)
        return (
            reader.format(self.format)
            .schema(schema)
            .options(**self.options)
            .load(paths)
        )

    def _misfit(self, name: str) -> Column:
        raw_value = F.col(name)
        is_invalid = (raw_value != "") & raw_value.try_cast(self.types[name]).isNull()
        return F.when(is_invalid, F.substring(raw_value, 1, _EXAMPLE_CHARS))

    def _cast(self, name: str) -> Column:
        invalid_value = self._misfit(name)
        data_type = self.types[name]
        error_message = F.concat(
            F.lit(f"{normalize_column_name(name)} must be {data_type} but holds "),
            invalid_value,
        )
        cast_error = F.when(invalid_value.isNotNull(), F.raise_error(error_message))
        return F.coalesce(F.col(name).try_cast(data_type), cast_error)


@dataclass(frozen=True)
class FileGroup:
    """Files sharing a header. ``lopsided`` flags skew: one task per file would leave cores idle."""

    paths: list[str]
    values_span_lines: bool
    lopsided: bool = False


def group_files_by_layout(
    spark: SparkSession, path: str, dialect: Dialect
) -> list[FileGroup]:
    """Group the files at ``path`` by header, presence of multiline values and size skew.

    The raw lines are scanned in parallel. A file with one complete record per line can then be
    split across tasks, even if the dialect allows multiline values.
    """
    raw_lines = spark.read.text(path)
    total_bytes = estimate_size_bytes(raw_lines)
    if len(raw_lines.inputFiles()) == 1 and not (
        dialect.multiline and total_bytes > _UNSPLIT_BYTES
    ):
        return [FileGroup([path], dialect.multiline)]

    position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    lines = raw_lines.select(
        "_metadata.file_path", "_metadata.file_size", position.alias("at"), "value"
    )
    header_hash = F.min_by(F.when(F.isnotnull("at"), F.xxhash64("value")), "at")
    is_multiline = F.bool_or(
        F.lit(dialect.multiline) & may_have_open_quote(F.col("value"), dialect)
    )
    bytes_per_core = max(
        _UNSPLIT_BYTES, total_bytes // spark.sparkContext.defaultParallelism
    )
    is_skewed = is_multiline & (F.col("file_size") > _LOPSIDED_SHARES * bytes_per_core)
    lines_by_file = lines.filter("value != ''").groupBy("file_path", "file_size")
    file_stats = lines_by_file.agg(
        decoded_path("file_path"), header_hash, is_multiline, is_skewed
    )
    groups: dict[tuple, list[str]] = {}
    for _, _, file_path, *layout_key in sorted(file_stats.collect()):
        groups.setdefault(tuple(layout_key), []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path)
        )
    return [
        FileGroup(paths if len(groups) > 1 else [path], *key[1:])
        for key, paths in groups.items()
    ]
