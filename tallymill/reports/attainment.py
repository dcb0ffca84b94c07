"""Target attainment and sales rankings for employees and their teams.

The windows defined here cover one employee's months or years, so partition sizes are bounded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import month_index
from tallymill.functions.money import percent_of, sum_or_zero
from tallymill.operators.columns import cast_decimals_to_double
from tallymill.operators.hierarchies import roll_up
from tallymill.operators.ordered import rank_descending
from tallymill.plans.employees import (
    target_metrics,
    employee_names,
    monthly_totals,
    overall_totals,
)
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, open_tables


def employee_total_target_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare total sales with total targets per employee, including employees with no sales."""
    tables = open_tables(spark, source)
    totals = overall_totals(tables["sales_csv"], tables["targets_csv"])
    joined = totals.join(
        employee_names(tables["salesperson_csv"]), "employeekey", "left"
    )
    return cast_decimals_to_double(
        joined.select(
            "employeekey",
            "salesperson",
            "actual_sales",
            "actual_cost",
            "total_target",
            *target_metrics("actual_sales", "total_target"),
        )
    )


def employee_monthly_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales with targets per employee and month, with year-to-date totals for both."""
    tables = open_tables(spark, source)
    ytd_window = Window.partitionBy("employeekey", F.year("month_start")).orderBy(
        "month_start"
    )
    return cast_decimals_to_double(
        monthly_totals(tables["sales_csv"], tables["targets_csv"]).select(
            "*",
            *target_metrics("actual_sales", "target"),
            F.sum("actual_sales").over(ytd_window).alias("ytd_sales"),
            F.zeroifnull(F.sum("target").over(ytd_window)).alias("ytd_target"),
        )
    )


def target_miss_streaks(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Find each employee's streaks of at least ``min_months`` consecutive months below target.

    A streak ends at any month that meets its target or has no positive target.
    """
    tables = open_tables(spark, source)
    monthly = monthly_totals(tables["sales_csv"], tables["targets_csv"])
    missed_months = monthly.filter("target > 0 AND actual_sales < target")
    # Gaps and islands: the month index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("employeekey").orderBy("month_start")
    )
    streaks = (
        missed_months.withColumn("streak", month_index("month_start") - row_number)
        .groupBy("employeekey", "streak")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("streak_months"),
            F.sum(F.col("target") - F.col("actual_sales")).alias("shortfall"),
        )
    )
    return cast_decimals_to_double(
        streaks.filter(F.col("streak_months") >= min_months).drop("streak")
    )


def salesperson_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank salespeople by yearly sales and include their rank in the previous year.

    Unlike the gold summary, this groups by employee key, so people sharing a name stay separate.
    """
    tables = open_tables(spark, source)
    yearly = materialize(
        tables["fact_sales"]
        .filter(all_not_null("employeekey", "orderdate"))
        .groupBy(F.year("orderdate").alias("order_year"), "employeekey")
        .agg(
            F.count_distinct("salesordernumber").alias("distinct_orders"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    ranked = rank_descending(yearly, "order_year", "total_sales", "sales_rank")
    prev_year_window = (
        Window.partitionBy("employeekey").orderBy("order_year").rangeBetween(-1, -1)
    )
    return cast_decimals_to_double(
        ranked.join(
            employee_names(tables["dim_salesperson"]), "employeekey", "left"
        ).select(
            "order_year",
            "employeekey",
            "salesperson",
            "distinct_orders",
            "total_sales",
            "sales_rank",
            F.max("sales_rank").over(prev_year_window).alias("previous_rank"),
        )
    )


def team_performance_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales and targets for each employee and all their direct and indirect reports.

    An employee with two managers counts toward both, but only once toward a common ancestor.
    Employees in a reporting cycle all have the same team.
    """
    tables = open_tables(spark, source)
    employees = tables["salesperson_csv"].filter(all_not_null("employeekey"))
    totals = overall_totals(tables["sales_csv"], tables["targets_csv"])
    nodes = (
        employees.select("employeekey")
        .distinct()
        .join(totals, "employeekey", "left")
        .selectExpr(
            "employeekey node", "actual_sales team_sales", "total_target team_target"
        )
    )
    edges = employees.selectExpr("employeekey AS start", "managerkey AS end")
    return cast_decimals_to_double(
        roll_up(nodes, edges, ["team_sales", "team_target"]).select(
            F.col("node").alias("employeekey"),
            F.col("members").alias("team_size"),
            F.col("depth").alias("team_depth"),
            "team_sales",
            "team_target",
            percent_of("team_sales", "team_target").alias("target_achievement_pct"),
        )
    )
