"""Read and write delimited files with headers and RFC 4180 quoting.

By default, Spark escapes quotes with a backslash and trims values on write. The options here
preserve every value through a round trip and keep the files compatible with other tools.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.storage import STATIC_OVERWRITE_OPTIONS

# Spark reads a quoted empty field as null unless nullValue is set to another string.
_UNUSED_NULL_MARKER = "\x00null\x00"
_MICROSECOND_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Multiline files are not splittable, so a single task has to read each one in full.
RECORDS_PER_FILE = 250_000
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    ``multiline`` allows line breaks inside quoted values, but limits reads to one task per file.
    ``keep_empty_text`` reads quoted empty fields as empty strings and only unquoted ones as null.
    ``escape`` is the escape character for quotes inside a value; Spark's default is a backslash.
    """

    separator: str = ","
    multiline: bool = False
    keep_empty_text: bool = False
    escape: str = '"'

    def read_options(self) -> dict[str, object]:
        """Return reader options that fail the job if a record or header violates the schema."""
        return {
            "header": True,
            "sep": self.separator,
            "escape": self.escape,
            "multiLine": self.multiline,
            "nullValue": _UNUSED_NULL_MARKER if self.keep_empty_text else "",
            "enforceSchema": False,
            "mode": "FAILFAST",
            # Column pruning would stop the parser from detecting missing or extra fields.
            "columnPruning": False,
        }

    def write_options(self) -> dict[str, str]:
        """Return writer options that preserve whitespace and quote empty strings but not nulls."""
        return {
            "sep": self.separator,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": _MICROSECOND_TIMESTAMP,
        }

    def record(self, columns: Sequence[str]) -> Column:
        """Serialize ``columns`` as a record in this dialect, without a line terminator."""
        return F.to_csv(F.struct(*columns), self.write_options())


PLAIN = Dialect()
LOSSLESS = Dialect(multiline=True, keep_empty_text=True)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """Read a file or a folder of files. Without a schema, an extra pass infers the types."""
    reader = spark.read.options(**dialect.read_options())
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    escape: str = '"',
    compressed: bool = False,
) -> None:
    """Overwrite the folder ``path`` with part files that each have a header.

    Files are capped at ``RECORDS_PER_FILE`` records, unless the session sets its own limit.
    ``compressed`` enables gzip compression, which is transparent on read.
    """
    options = (
        Dialect(separator, escape=escape).write_options() | STATIC_OVERWRITE_OPTIONS
    )
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    options["maxRecordsPerFile"] = str(
        session_limit if session_limit > 0 else RECORDS_PER_FILE
    )
    if compressed:
        options |= _FAST_GZIP
    df.write.options(**options).csv(path, mode="overwrite", header=True)
