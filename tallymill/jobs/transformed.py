"""The transformed layer: CSV reports on products, resellers and employees.

These jobs read their inputs from the catalog by database and table name. For file sources, the
entry points register the files in the catalog first.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.job import Job, validate_inputs
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.plans.employees import EMPLOYEE_DETAILS, performance_against_targets
from tallymill.plans.resellers import ADDRESS_COLUMNS, reseller_geography
from tallymill.plans.summaries import PRODUCT_SUMMARY_COLUMNS, product_summary
from tallymill.sources.catalog import catalogued
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.tables import Source, Tables, open_tables


def _publish_products(tables: Tables, lake: Lake) -> list[WriteResult]:
    df = product_summary(tables["sales_csv"])
    return [lake.write_csv(df, "transformed/sales_summary_by_product")]


def _publish_resellers(tables: Tables, lake: Lake) -> list[WriteResult]:
    df = reseller_geography(tables["reseller_csv"], tables["region_csv"])
    return [lake.write_csv(df, "transformed/reseller_geographic")]


def _publish_employees(tables: Tables, lake: Lake) -> list[WriteResult]:
    df = performance_against_targets(
        tables["sales_csv"], tables["salesperson_csv"], tables["targets_csv"]
    )
    return [lake.write_csv(df, "transformed/employee_performance")]


SUMMARIZE_PRODUCTS = Job(
    "sales_summary_by_product",
    {"sales_csv": PRODUCT_SUMMARY_COLUMNS},
    _publish_products,
)
GROUP_RESELLERS = Job(
    "reseller_geographic",
    {"reseller_csv": ADDRESS_COLUMNS, "region_csv": ("country",)},
    _publish_resellers,
)
RATE_EMPLOYEES = Job(
    "employee_performance",
    {
        "sales_csv": ("employeekey", "sales", "cost"),
        "salesperson_csv": EMPLOYEE_DETAILS,
        "targets_csv": ("employeekey", "target"),
    },
    _publish_employees,
)


def sales_summary_by_product(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish sales, quantity, order count and mean unit price per product key."""
    return _run_from_catalog(SUMMARIZE_PRODUCTS, spark, source, output)


def reseller_geographic(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each reseller's address and region group, with one row per matching territory."""
    return _run_from_catalog(GROUP_RESELLERS, spark, source, output)


def employee_performance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each employee's all-time sales and cost against each of their targets."""
    return _run_from_catalog(RATE_EMPLOYEES, spark, source, output)


def _run_from_catalog(
    job: Job, spark: SparkSession, source: Source, output: str | None
) -> DataFrame:
    """Run a single-output job and return the rows read back from storage."""
    source_tables = open_tables(spark, source)
    validate_inputs(source_tables, job.inputs)
    with catalogued(source_tables, job.inputs) as tables:
        (write_result,) = job.publish(tables, Lake(spark, output))
    return cast_decimals_to_double(write_result.read())
