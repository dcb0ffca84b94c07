"""Read landing zone files as numbered lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import storage
from tallymill.sources.lines import read_numbered_lines


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read files in ``<root>/<feed>/`` as ``file_name``, ``line_no``, ``feed`` and ``raw_line``."""
    file_name = F.substring_index("file", "/", -2)
    return read_numbered_lines(spark, storage.child(root, "*", "*")).select(
        file_name.alias("file_name"),
        "line_no",
        F.substring_index(file_name, "/", 1).alias("feed"),
        "raw_line",
    )
