"""Full refresh that records the lineage of each dataset."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.job import run_concurrently
from tallymill.jobs.refresh import JOB_CHAINS, JobResult, run_jobs
from tallymill.operators.columns import create_literal_df
from tallymill.sources.lake import Lake
from tallymill.sources.tables import Source, Tables, open_tables

LINEAGE_FOLDER = "audit/run_lineage"

_LINEAGE_SCHEMA = {
    "dataset": "string",
    "input_name": "string",
    "source_kind": "string",
    "input_rows": "bigint",
    "output_rows": "bigint",
}


def refresh_with_lineage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run all six jobs and record each dataset's direct inputs with their source and row counts.

    Each table may have its own location. ``source_kind`` is ``files``, ``catalog``, or the layer
    of a dataset published by this run. The previous run's lineage is overwritten once all jobs
    have completed.
    """
    tables = open_tables(spark, source)
    lake = Lake(spark, output)
    lineage_df = create_literal_df(
        spark, _links(tables, run_jobs(tables, lake)), **_LINEAGE_SCHEMA
    )
    return lake.write_parquet(lineage_df, LINEAGE_FOLDER).read()


def _links(tables: Tables, results: Sequence[JobResult]) -> Iterator[tuple]:
    """Yield one lineage row per dataset and input, reusing output counts from write time."""
    names = sorted(
        {name for chain in JOB_CHAINS for job in chain for name in job.inputs}
    )
    row_counts = dict(
        zip(
            names,
            run_concurrently(tables.spark, lambda name: tables[name].count(), names),
        )
    )
    outputs_by_job = {result.job: result.outputs for result in results}
    for chain in JOB_CHAINS:
        datasets = {}
        for job in chain:
            inputs = [
                (name, tables.kind_of(name), row_counts[name]) for name in job.inputs
            ]
            inputs += [
                (name, upstream.layer, upstream.row_count)
                for name, upstream in datasets.items()
            ]
            datasets = {output.dataset: output for output in outputs_by_job[job.name]}
            for name, output in datasets.items():
                yield from (
                    (name, *input_info, output.row_count) for input_info in inputs
                )
