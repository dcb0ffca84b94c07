"""Size checks for deciding when to broadcast, repartition or materialize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.columns import named
from tallymill.scratch import materialize

# Spark's broadcast threshold is meant for compressed files. A table's in-memory size may exceed it
# by this factor, and an estimate must be below it by this factor to be trusted without measuring.
_COMPRESSION_ALLOWANCE = 12
_MAX_BROADCAST_BYTES = 512 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8
_SCAN_TASK_BYTES = 4 * 1024 * 1024
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 512 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    The limit derives from ``spark.sql.autoBroadcastJoinThreshold``, so this returns False when
    broadcasts are disabled. Spark's estimate is far too high for filtered or aggregated tables and
    too low for well compressed ones. Unless a table is clearly small or clearly too large, a job
    measures its size, which is cheap compared to needlessly shuffling the other side of the join.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    threshold = sql_conf.autoBroadcastJoinThreshold()
    if threshold <= 0:
        return False
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes * _COMPRESSION_ALLOWANCE <= threshold:
        return True
    max_bytes = min(threshold * _COMPRESSION_ALLOWANCE, _MAX_BROADCAST_BYTES)
    return (
        not (estimated_bytes > max_bytes and _is_full_scan(df))
        and measure_size_bytes(df) <= max_bytes
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across the cores before expensive work such as a wide write.

    Spark creates at most one scan task per 4 MB, so a single nightly file would leave most cores
    idle. A scan that already uses at least half of them is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    if num_partitions > 2 and size_bytes / _SCAN_TASK_BYTES < parallelism / 2:
        return df.repartition(num_partitions)
    return df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that size checks will reread, unless recomputing it is cheaper."""
    return materialize(df) if estimate_size_bytes(df) > _SCAN_TASK_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For file sources, this is the size on disk."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the approximate memory footprint of the rows in a hash table."""
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "long"
    )
    row_bytes = sum((_variable_bytes(field) for field in df.schema), fixed_bytes)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _is_full_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is an unfiltered file scan, so the file sizes reflect its size."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(named(field.name)))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.zeroifnull(F.octet_length(F.to_json(named(field.name)))) * (
            _FIELD_BYTES // 2
        )
    return F.lit(0)
