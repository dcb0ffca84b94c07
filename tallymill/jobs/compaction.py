"""Archive raw sales lines and compact the small nightly files into order month partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import load_date, month_label, month_start
from tallymill.functions.money import sum_or_zero
from tallymill.jobs.job import validate_inputs
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.sources.lake import Lake
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.state import ArchiveTable
from tallymill.sources.tables import Source, open_tables

ROWS_PER_FILE = 1_000_000

_MEASURES = ("quantity", "sales", "cost")


def sales_archive(lake: Lake, file_rows: int = ROWS_PER_FILE) -> ArchiveTable:
    """Return the sales archive. ``read(["2025-03"])`` prunes other months' compacted files."""
    return ArchiveTable(
        lake.spark,
        lake.path("archive/fact_sales"),
        SCHEMAS["fact_sales"],
        part=month_label("orderdate"),
        arrival=F.coalesce(load_date().cast("string"), F.lit("unstamped")),
        measures=_MEASURES,
        file_rows=file_rows,
    )


def monthly_control_totals(lines: DataFrame) -> DataFrame:
    """Return line, load date and file counts and measure totals per order month.

    ``lines`` must be read from files, because the file count relies on ``input_file_name``.
    """
    group_columns = {
        "month_start": month_start("orderdate"),
        "load_date": load_date(),
        "file": F.input_file_name(),
    }
    # Pre-aggregate so that the two distinct counts do not expand every input row.
    subtotals = (
        lines.withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("lines"),
            *(F.sum(name).alias(name) for name in _MEASURES),
        )
    )
    return subtotals.groupBy("month_start").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("load_date").alias("load_dates"),
        *(sum_or_zero(name).alias(f"total_{name}") for name in _MEASURES),
        F.count_distinct("file").alias("file_count"),
    )


def sales_table_compaction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    file_rows: int = ROWS_PER_FILE,
) -> DataFrame:
    """Archive new nightly sales loads, compact them by order month, and return control totals.

    Only partitions with new data are rewritten, into files of at most ``file_rows`` rows.
    The totals are computed from the compacted table.
    """
    tables = open_tables(spark, source)
    archive = sales_archive(Lake(spark, output), file_rows)
    validate_inputs(tables, {"fact_sales": tuple(archive.types)})
    archive.catch_up(tables["fact_sales"])
    archive.compact()
    return cast_decimals_to_double(monthly_control_totals(archive.read()))
