"""Sales forecasts per territory and target proposals per employee."""

from datetime import date
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.dates import EARLY_PLACEHOLDER, is_real_date, month_start
from tallymill.functions.money import (
    mean,
    zero_if_null,
    safe_divide,
    round_half_up,
    sum_or_zero,
)
from tallymill.functions.text import ascii_lower, trim_to_null
from tallymill.models.seasons import (
    MIN_ACTIVITY_RATIO,
    SalesCurve,
    month_offset,
    weighted_median_amount,
)
from tallymill.operators.columns import cast_decimals_to_double, union_by_name
from tallymill.operators.joins import lookup_join
from tallymill.plans.employees import monthly_totals
from tallymill.scratch import materialize
from tallymill.sources.tables import Source, Tables, open_tables

# Weight of the peer group's median level, in months of an employee's own history.
PEER_MONTHS = 2
# Target uplift over expected sales for an employee with exactly 100% past attainment.
BASE_TARGET_UPLIFT = 0.05
# The uplift changes by this fraction of past over- or underattainment, capped at +/- its base.
ATTAINMENT_RESPONSE = 0.25
# Minimum target as a fraction of last year's, regardless of sales.
TARGET_FLOOR = 0.5


def territory_sales_forecast(
    spark: SparkSession, source: Source, start: date = date(2025, 7, 1), months: int = 6
) -> DataFrame:
    """Forecast monthly sales per territory from ``start``, training on the preceding months.

    The result also includes actual sales, where available, and a naive baseline: the mean of the
    last twelve months.
    """
    lines = open_tables(spark, source)["fact_sales"].filter(
        all_not_null("salesterritorykey", "sales")
    )
    monthly_df = materialize(
        lines.filter(F.col("orderdate") > EARLY_PLACEHOLDER)
        .groupBy("salesterritorykey", month_start("orderdate").alias("month_start"))
        .agg(F.sum("sales").alias("sales"))
    )
    curve = SalesCurve.fit(monthly_df, start)
    offset = month_offset(start)
    last_year_sales = sum_or_zero(F.when(offset >= -12, F.col("sales")))
    territories = (
        monthly_df.filter(offset < 0)
        .groupBy("salesterritorykey")
        .agg(safe_divide(last_year_sales, F.lit(12)).alias("baseline_sales"))
        .join(
            curve.levels(monthly_df, "salesterritorykey"), "salesterritorykey", "left"
        )
    )
    return cast_decimals_to_double(
        curve.ahead(territories, months)
        .join(monthly_df, ["salesterritorykey", "month_start"], "left")
        .select(
            "salesterritorykey",
            "month_start",
            zero_if_null("sales").alias("actual_sales"),
            "baseline_sales",
            F.greatest(F.col("level") * F.col("curve"), F.lit(0.0)).alias(
                "forecast_sales"
            ),
        )
    )


def sales_target_proposal(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Propose a target for every employee and month of ``year``, based on earlier years.

    ``expected_sales`` is the employee's sales level times the company's trend and seasonality
    curve. With a short history, the level is shrunk towards that of peers with the same title. The
    target adds an uplift of up to 10% that increases with last year's attainment, and is never cut
    by more than half. ``past_target`` is last year's monthly mean. An employee's history starts at
    their first sale or target. ``year`` defaults to the year after the last month with substantial
    sales (falling back to targets), so a few misdated lines do not affect it. If there is no such
    month, the result is empty.
    """
    tables = open_tables(spark, source)
    monthly_df = materialize(
        monthly_totals(
            tables["sales_csv"].filter(is_real_date("orderdate")),
            tables["targets_csv"].filter(is_real_date("targetmonth")),
        ).withColumnRenamed("actual_sales", "sales")
    )
    if year is None:
        last_month = _last_active_month(monthly_df, "sales") or _last_active_month(
            monthly_df, "target"
        )
        year = last_month and last_month.year + 1
    curve = SalesCurve.fit(monthly_df, date(year or EARLY_PLACEHOLDER.year, 1, 1))

    employees = materialize(
        _build_employee_history(tables, monthly_df, curve).filter(
            F.lit(year is not None)
        )
    )
    history_months = zero_if_null("history_months")
    blended_level = (
        zero_if_null("level") * history_months + F.col("peer_level") * PEER_MONTHS
    ) / (history_months + PEER_MONTHS)
    expected_sales = F.greatest(blended_level * F.col("curve"), F.lit(0.0))
    adjustment = (F.coalesce("past_attainment", F.lit(1.0)) - 1) * ATTAINMENT_RESPONSE
    uplift = BASE_TARGET_UPLIFT + F.least(
        F.greatest(adjustment, F.lit(-BASE_TARGET_UPLIFT)), F.lit(BASE_TARGET_UPLIFT)
    )
    seasonal_index = F.col("curve") / fmean(curve.values[month] for month in range(12))
    min_target = F.col("past_target") * seasonal_index * TARGET_FLOOR
    return curve.ahead(_with_peer_level(employees), 12).select(
        "employeekey",
        "month_start",
        "peer_group",
        history_months.alias("history_months"),
        "past_target",
        "past_attainment",
        round_half_up(expected_sales).alias("expected_sales"),
        round_half_up(F.greatest(expected_sales * (1 + uplift), min_target)).alias(
            "proposed_target"
        ),
    )


def _last_active_month(monthly_df: DataFrame, amount_col: str) -> date | None:
    """Return the last month whose employee count and total amount meet the activity thresholds."""
    active_by_month = monthly_df.filter(F.col(amount_col) != 0).groupBy("month_start")
    month_stats = active_by_month.agg(
        F.count("*"), F.sum(F.abs(amount_col)).cast("double")
    ).collect()
    if not month_stats:
        return None
    min_headcount = MIN_ACTIVITY_RATIO * weighted_median_amount(
        [headcount for _, headcount, _ in month_stats]
    )
    totals = {
        month: total
        for month, headcount, total in month_stats
        if headcount >= min_headcount
    }
    min_total = MIN_ACTIVITY_RATIO * median(totals.values())
    return max(month for month, total in totals.items() if total >= min_total)


def _build_employee_history(
    tables: Tables, monthly_df: DataFrame, curve: SalesCurve
) -> DataFrame:
    """Return each employee's peer group, sales level, and last year's target and attainment.

    Includes everyone in the salesperson table or with past sales or targets.
    """
    offset = month_offset(curve.start)
    had_target = (offset >= -12) & (F.col("target") > 0)
    past_sales, past_target = (
        F.when(had_target, F.col(name)) for name in ("sales", "target")
    )
    titles = tables["salesperson_csv"].select("employeekey", "title")
    return (
        union_by_name([titles, monthly_df.filter(offset < 0)])
        .filter(all_not_null("employeekey"))
        .groupBy("employeekey")
        .agg(
            F.min(ascii_lower(trim_to_null("title"))).alias("peer_group"),
            mean(past_target).alias("past_target"),
            safe_divide(F.sum(past_sales), F.sum(past_target)).alias("past_attainment"),
        )
        .join(curve.levels(monthly_df, "employeekey"), "employeekey", "left")
    )


def _with_peer_level(employees: DataFrame) -> DataFrame:
    """Add ``peer_level``, the median level per title, falling back to the overall median."""
    median_level = F.percentile_approx("level", 0.5)
    overall_median = employees.agg(median_level).first()[0] or 0.0
    peer_levels = employees.groupBy("peer_group").agg(median_level.alias("peer_level"))
    return lookup_join(employees, peer_levels, "peer_group").fillna(
        {"peer_level": overall_median}
    )
