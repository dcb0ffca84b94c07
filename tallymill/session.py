"""Spark session setup for the CLI.

Library functions take the caller's session and never change its settings.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes planning four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches are aggregated per day or month. The default sort fallback is 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Iterative and batched jobs reuse generated code that the default cache size would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session named ``app_name``. ``settings`` override ``DEFAULT_SETTINGS``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
