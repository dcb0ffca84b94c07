"""Read a table's files as a stream and process them in micro-batches.

Sales lines can arrive months late and must still be counted, so no watermark could safely expire
streaming state. Jobs therefore persist their state in tables, where it uses no executor memory,
survives executor loss, and is read only for the partitions that a batch affects.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallymill import storage
from tallymill.scratch import bind_scratch_context
from tallymill.sources.lake import Lake
from tallymill.sources.tables import Tables, normalize_column_names


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available files and
    stops. ``files_per_batch`` splits a backlog into multiple micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    tables: Tables,
    name: str,
    columns: Sequence[str],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream ``columns`` from the table's current and future files, using their declared types."""
    layout = tables.layout(name)
    if layout is None:
        raise ValueError(
            f"{name} can only be streamed from a folder of Parquet or CSV files"
        )
    # By default, Spark ignores files modified more than a week before the newest one seen.
    reader = tables.spark.readStream.option("maxFileAge", "36500d")
    if trigger.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    (path,) = layout.paths
    if storage.is_file(tables.spark, path):
        # The file source requires a folder or glob, so pass a single file as a glob pattern.
        folder, _, file_name = path.rpartition("/")
        layout = replace(layout, paths=(storage.child(folder, f"{{{file_name}}}"),))
    return normalize_column_names(layout.load(reader)).select(*columns)


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    lake: Lake,
    name: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch until the query terminates.

    ``checkpoints/<name>`` in the lake records the files in each batch. On restart, an unfinished
    batch is replayed with the same files and ID, so a handler that commits under that ID neither
    loses nor duplicates rows.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger.interval is None
        else {"processingTime": trigger.interval}
    )
    query = (
        stream_df.writeStream.foreachBatch(bind_scratch_context(process_batch))
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
