"""Orchestration of the six publishing jobs."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.gold import SUMMARIZE_SALES
from tallymill.jobs.job import Job, validate_inputs, run_concurrently
from tallymill.jobs.silver import CLEAN_ORDERS, ENRICH_SALES
from tallymill.jobs.transformed import (
    GROUP_RESELLERS,
    RATE_EMPLOYEES,
    SUMMARIZE_PRODUCTS,
)
from tallymill.operators.columns import create_literal_df
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# Each job in a chain reads the previous job's output. Chains are independent of each other.
JOB_CHAINS = (
    (ENRICH_SALES, SUMMARIZE_SALES),
    (CLEAN_ORDERS,),
    (SUMMARIZE_PRODUCTS,),
    (GROUP_RESELLERS,),
    (RATE_EMPLOYEES,),
)
JOB_NAMES = tuple(job.name for chain in JOB_CHAINS for job in chain)


@dataclass(frozen=True)
class JobResult:
    """The outcome of one job. A job is skipped if its upstream job did not complete."""

    job: str
    status: Literal["completed", "failed", "skipped"]
    outputs: Sequence[WriteResult] = ()
    error: Exception | None = None


class RefreshError(RuntimeError):
    """Raised when any job does not complete. ``results`` holds the outcome of every job."""

    def __init__(self, results: Sequence[JobResult]):
        super().__init__(
            ", ".join(f"{result.job} {result.status}" for result in results)
        )
        self.results = results


def run_jobs(
    tables: Tables, lake: Lake, job_names: Collection[str] = JOB_NAMES
) -> list[JobResult]:
    """Run the named jobs, or all jobs by default.

    All inputs are validated before anything is written. A failed job does not stop independent
    jobs; :class:`RefreshError` is raised after they finish.
    """
    unknown = sorted(set(job_names) - set(JOB_NAMES))
    if unknown:
        raise ValueError(f"unknown jobs {unknown}; choose from {list(JOB_NAMES)}")
    chains = [[job for job in chain if job.name in job_names] for chain in JOB_CHAINS]
    validate_inputs(tables, *(job.inputs for chain in chains for job in chain))

    results_by_chain = run_concurrently(
        lake.spark, lambda chain: _run_chain(chain, tables, lake), chains
    )
    results = [result for chain_results in results_by_chain for result in chain_results]
    errors = [result.error for result in results if result.error is not None]
    if errors:
        raise RefreshError(results) from errors[0]
    return results


def refresh_all_datasets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    job: str | None = None,
) -> DataFrame:
    """Run all six jobs, or only the named one, and report the row count of each output folder."""
    job_names = JOB_NAMES if job is None else [job]
    results = run_jobs(open_tables(spark, source), Lake(spark, output), job_names)
    writes = (write for result in results for write in result.outputs)
    report_rows = (
        (write.folder, write.dataset, write.format, write.row_count) for write in writes
    )
    return create_literal_df(
        spark,
        report_rows,
        folder="string",
        dataset="string",
        format="string",
        row_count="bigint",
    )


def _run_chain(chain: Sequence[Job], tables: Tables, lake: Lake) -> list[JobResult]:
    results: list[JobResult] = []
    for job in chain:
        if results and results[-1].status != "completed":
            log.warning(
                "job %s skipped because %s did not complete", job.name, results[-1].job
            )
            results.append(JobResult(job.name, "skipped"))
            continue
        try:
            results.append(JobResult(job.name, "completed", job.publish(tables, lake)))
            log.info("job %s completed", job.name)
        except Exception as error:
            log.error("job %s failed: %s", job.name, error)
            results.append(JobResult(job.name, "failed", error=error))
    return results
