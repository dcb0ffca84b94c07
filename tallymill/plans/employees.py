"""Employee sales, targets and target attainment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_start
from tallymill.functions.money import percent_of, sum_or_zero, target_variance
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import one_to_many_join, lookup_join

EMPLOYEE_DETAILS = ("employeekey", "employeeid", "salesperson", "title")


def target_metrics(actual_column: str, target_column: str) -> list[Column]:
    """Return the achievement percentage (null for a zero target) and the signed variance."""
    return [
        percent_of(actual_column, target_column).alias("target_achievement_pct"),
        target_variance(actual_column, target_column).alias("variance"),
    ]


def all_time_actuals(sales: DataFrame) -> DataFrame:
    """Sum sales and cost per employee key without rounding. Null keys form their own group."""
    agg_exprs = (
        F.sum(measure).alias(f"actual_{measure}") for measure in ("sales", "cost")
    )
    return sales.groupBy("employeekey").agg(*agg_exprs)


def actuals_with_employee_details(
    sales: DataFrame, salespeople: DataFrame
) -> DataFrame:
    """Join all-time actuals to employee details for each employee with sales."""
    details = salespeople.select(*EMPLOYEE_DETAILS)
    joined = one_to_many_join(all_time_actuals(sales), details, "employeekey")
    return joined.select(*EMPLOYEE_DETAILS, "actual_sales", "actual_cost")


def performance_against_targets(
    sales: DataFrame, salespeople: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare the all-time actuals of each employee with sales against each of their targets.

    Months are ignored: an employee with twelve targets has twelve rows with the same actuals.
    See :mod:`tallymill.reports.attainment` for comparisons at a matching grain.
    """
    employee_targets = targets.select("employeekey", "target")
    actuals = actuals_with_employee_details(sales, salespeople)
    joined = lookup_join(
        actuals, employee_targets, "employeekey", keys_like=salespeople
    )
    return joined.select("*", *target_metrics("actual_sales", "target"))


def employee_names(salespeople: DataFrame) -> DataFrame:
    """Return one name per employee key, taking the minimum if a key has several."""
    return salespeople.groupBy("employeekey").agg(
        F.min("salesperson").alias("salesperson")
    )


def overall_totals(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Sum sales, cost and targets for each employee in either table.

    A union followed by one aggregation needs a single shuffle, whereas an outer join of two
    aggregates would need two shuffles and a sort.
    """
    combined = union_by_name(
        [
            sales.select("employeekey", "sales", "cost"),
            targets.select("employeekey", "target"),
        ]
    )
    return (
        combined.filter(all_not_null("employeekey"))
        .groupBy("employeekey")
        .agg(
            sum_or_zero("sales").alias("actual_sales"),
            sum_or_zero("cost").alias("actual_cost"),
            F.sum("target").alias("total_target"),
        )
    )


def monthly_totals(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Sum sales (zero if none) and targets (null if none) per employee-month in either table."""
    combined = union_by_name(
        [
            sales.select(
                "employeekey", month_start("orderdate").alias("month_start"), "sales"
            ),
            targets.select(
                "employeekey", month_start("targetmonth").alias("month_start"), "target"
            ),
        ]
    )
    return (
        combined.filter(all_not_null("employeekey", "month_start"))
        .groupBy("employeekey", "month_start")
        .agg(
            sum_or_zero("sales").alias("actual_sales"), F.sum("target").alias("target")
        )
    )
