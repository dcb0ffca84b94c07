"""File and folder utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Writer options that make Spark overwrite the whole folder and write a _SUCCESS marker, regardless
# of the session defaults.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    SUCCESS_MARKER_OPTION: "true",
}


def child(root: object, *segments: str) -> str:
    """Join path ``segments`` onto ``root``, which may be a URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves the same way everywhere."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return is_file(spark, child(folder, "_SUCCESS"))


def list_partition_folders(
    spark: SparkSession, folder: str, key: str
) -> dict[str, str]:
    """Map partition values to their ``key=value`` paths. Empty if ``folder`` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    prefix = f"{key}="
    return {
        name.removeprefix(prefix): child(folder, name)
        for name in names
        if name.startswith(prefix)
    }


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"could not create {path}; is another writer at work?")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
