"""Extracts that return join results with the join keys retained."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.money import percent_of, target_variance
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.joins import lookup_join, star_join
from tallymill.plans.employees import (
    EMPLOYEE_DETAILS,
    monthly_totals,
    actuals_with_employee_details,
)
from tallymill.plans.resellers import match_territories
from tallymill.plans.star import DIMENSIONS, PRODUCT, REGION, Dimension
from tallymill.sources.tables import Source, Tables, open_tables


def lines_with_products(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales line to its product name and category on the product key."""
    return _join_dimension_names(open_tables(spark, source), PRODUCT)


def lines_with_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales line to the region whose key is the line's territory key minus one."""
    return _join_dimension_names(open_tables(spark, source), REGION)


def lines_with_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales line to all four dimensions, returning their keys and attributes."""
    return _join_dimension_names(open_tables(spark, source), *DIMENSIONS)


def targets_with_salespeople(spark: SparkSession, source: Source) -> DataFrame:
    """Join each sales target to its employee's details."""
    tables = open_tables(spark, source)
    employees_df = tables["salesperson_csv"].select(*EMPLOYEE_DETAILS)
    return cast_decimals_to_double(
        lookup_join(tables["targets_csv"], employees_df, "employeekey")
    )


def resellers_with_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the territory matched to each reseller geography row to explain duplicate rows."""
    tables = open_tables(spark, source)
    matched_df = match_territories(tables["reseller_csv"], tables["region_csv"])
    return matched_df.select(
        "resellerkey", "city", "salesterritorykey", "region", "country"
    )


def employee_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return details and all-time sales and cost per employee with sales, before joining targets."""
    tables = open_tables(spark, source)
    return cast_decimals_to_double(
        actuals_with_employee_details(tables["sales_csv"], tables["salesperson_csv"])
    )


def monthly_achievement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's monthly sales as a percentage of the monthly target."""
    achievement_pct = percent_of("actual_sales", "target")
    return cast_decimals_to_double(
        _load_monthly_totals(spark, source).withColumn(
            "target_achievement_pct", achievement_pct
        )
    )


def monthly_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the difference between each employee's monthly sales and the monthly target."""
    variance = target_variance("actual_sales", "target")
    return cast_decimals_to_double(
        _load_monthly_totals(spark, source).withColumn("variance", variance)
    )


def _join_dimension_names(tables: Tables, *dimensions: Dimension) -> DataFrame:
    joined_df = star_join(
        tables["fact_sales"], ((dim.rows(tables), dim.key) for dim in dimensions)
    )
    dimension_columns = (
        name for dim in dimensions for name in (dim.key, *dim.attributes)
    )
    return cast_decimals_to_double(
        joined_df.select("salesordernumber", "sales", *dimension_columns)
    )


def _load_monthly_totals(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(spark, source)
    return monthly_totals(tables["sales_csv"], tables["targets_csv"])
