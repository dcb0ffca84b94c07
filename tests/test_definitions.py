"""Tests that each command's output matches its SQL definition, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.commands import COMMANDS
from tallymill.definitions import definition_path
from tallymill.scratch import scratch_space
from tests.support import (
    assert_dataframes_equal,
    run_reference_sql,
    get_executed_plan,
    settings,
)

# Run the edge-case tables without automatic broadcast joins or partition coalescing to mimic
# full scale, and in a time zone whose DST gap contains some of their timestamps.
STRESS_SPARK_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)

# Physical plans of every DataFrame the current command has written, including intermediates.
written_plans: ContextVar[list[str]] = ContextVar("written_plans")


def with_plan_recording(write):
    def wrapper(writer, *args, **kwargs):
        written_plans.get().append(get_executed_plan(writer._df))
        write(writer, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, samples, awkward, empty):
    """Run the selected commands concurrently for speed, yielding the input folder and futures."""
    folder = {"sample": str(samples / "sf0.01"), "awkward": awkward, "empty": empty}[
        request.param
    ]
    selected_commands = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_command(name):
        written_plans.set([])
        with scratch_space(spark):
            result = COMMANDS[name](spark, folder)
            return result.toArrow(), "".join(
                [*written_plans.get(), get_executed_plan(result)]
            )

    spark_config = STRESS_SPARK_CONFIG if folder == awkward else {}
    with settings(spark, spark_config), pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_recording(getattr(DataFrameWriter, method)),
            )
        pool = ThreadPoolExecutor(max_workers=5)
        yield folder, {
            name: pool.submit(run_command, name) for name in selected_commands
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS)
def test_command_matches_reference_sql_with_scalable_plan(runs, name):
    folder, futures = runs
    actual, plan = futures[name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if definition_path(COMMANDS[name]).exists():
        assert_dataframes_equal(actual, run_reference_sql(COMMANDS[name], folder))
