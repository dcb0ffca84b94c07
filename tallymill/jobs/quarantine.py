"""Data quality validation of sales lines before enrichment."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import EARLY_PLACEHOLDER
from tallymill.functions.labels import all_matches
from tallymill.functions.text import trim_to_null
from tallymill.jobs.job import validate_inputs, run_concurrently
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.sources.lake import Lake, WriteResult
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

ACCEPTED_FOLDER = "silver/accepted_sales_lines"
QUARANTINE_FOLDER = "quarantine/sales_lines"


def quarantine_rules() -> dict[str, Column]:
    """Return the conditions that quarantine a sales line, keyed by rule name.

    A product return, with negative quantity and negative sales, is valid.
    """
    order_date = F.col("orderdate")
    quantity = F.col("quantity")
    sales = F.col("sales")
    return {
        "missing_order_number": trim_to_null("salesordernumber").isNull(),
        "bad_order_date": (
            order_date.isNull()
            | (order_date <= EARLY_PLACEHOLDER)
            | (order_date > F.col("loaded_at").cast("date"))
        ),
        "missing_key": ~all_not_null(
            "productkey", "resellerkey", "employeekey", "salesterritorykey"
        ),
        "missing_measure": ~all_not_null("quantity", "sales", "cost"),
        "sign_mismatch": ((quantity > 0) & (sales < 0))
        | ((quantity < 0) & (sales > 0)),
        "zero_quantity": quantity == 0,
    }


def split_sales_lines(
    sales_df: DataFrame, lake: Lake
) -> tuple[WriteResult, WriteResult, dict[str, int]]:
    """Overwrite the accepted and quarantine tables, routing each line to exactly one of them.

    Returns both write results and the violation count for each rule.
    """
    rules = quarantine_rules()
    is_invalid = reduce(or_, rules.values()).eqNullSafe(True)
    invalid_df = sales_df.filter(is_invalid).withColumn("reasons", all_matches(rules))
    observation = Observation()
    violation_counts = (
        F.count_if(condition).alias(name) for name, condition in rules.items()
    )
    outputs = {
        ACCEPTED_FOLDER: sales_df.filter(~is_invalid),
        QUARANTINE_FOLDER: invalid_df.observe(observation, *violation_counts),
    }
    accepted, quarantined = run_concurrently(
        lake.spark, lambda folder: lake.write_parquet(outputs[folder], folder), outputs
    )
    return accepted, quarantined, observation.get


def sales_line_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid sales lines and quarantine the rest, tagged with every rule they violate.

    Returns the quarantine table and logs the violation count for each rule.
    """
    tables = open_tables(spark, source)
    columns = list(SCHEMAS["fact_sales"])
    validate_inputs(tables, {"fact_sales": columns})
    sales_df = tables["fact_sales"].select(columns)
    _, quarantined, violation_counts = split_sales_lines(sales_df, Lake(spark, output))
    for rule, count in violation_counts.items():
        log.info("%d sales lines break the rule %s", count, rule)
    return cast_decimals_to_double(quarantined.read())
