"""Scratch storage that survives executor loss.

Intermediate results are written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallymill import storage

# Folders allocated in the current thread's innermost scratch_space block.
_allocated_folders: ContextVar[list[str]] = ContextVar("handed_out")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Allocate a unique scratch folder path."""
    folder = storage.child(
        get_checkpoint_root(spark), f"tallymill-{label}-{uuid.uuid4().hex}"
    )
    _allocated_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint. Using Parquet also enables downstream column
    pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.option(storage.SUCCESS_MARKER_OPTION, False).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders allocated inside the block and delete them on exit.

    Results are read lazily from these folders, so they must be consumed inside the block. Folders
    allocated by other threads are kept, unless those threads use :func:`bind_scratch_context`.
    """
    allocated_paths: list[str] = []
    token = _allocated_folders.set(allocated_paths)
    try:
        yield
    finally:
        _allocated_folders.reset(token)
        for path in allocated_paths:
            file_system, folder = storage.resolve_hadoop_path(spark, path)
            file_system.delete(folder, True)


def bind_scratch_context(func: Callable) -> Callable:
    """Wrap ``func`` so that another thread can run it in the caller's scratch space."""
    context = copy_context()
    return lambda *args: context.copy().run(func, *args)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _create_local_root()


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="tallymill-")
