"""Tests that sketch estimates match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallymill.operators import sketches
from tallymill.plans.orders import clean_orders
from tallymill.reports import estimates
from tests.support import connect_duckdb, in_order, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request, samples, awkward):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def assert_close_counts(result, exact_rows, num_exact_columns):
    estimated = collect_sorted_rows(result)
    exact = in_order(exact_rows)
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[num_exact_columns:] == pytest.approx(
            expected[num_exact_columns:], rel=0.04, abs=1
        )


def test_distinct_counts_per_territory_and_month(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT CASE grouping(salesterritorykey, month_start)
                    WHEN 0 THEN 'month' WHEN 1 THEN 'territory' ELSE 'all' END,
               salesterritorykey, month_start, count(*), count(DISTINCT salesordernumber),
               count(DISTINCT resellerkey), count(DISTINCT productkey)
        FROM (SELECT *, date_trunc('month', orderdate)::DATE AS month_start FROM fact_sales)
        GROUP BY ROLLUP (salesterritorykey, month_start)
        """)
    assert_close_counts(
        estimates.approx_distinct_by_territory(spark, source), exact.fetchall(), 4
    )


def test_active_customers_over_trailing_windows(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT DISTINCT order_date, count(*) OVER (PARTITION BY order_date),
               count(DISTINCT customer_id) OVER (days RANGE INTERVAL 29 DAYS PRECEDING),
               count(DISTINCT customer_id) OVER (days RANGE INTERVAL 364 DAYS PRECEDING)
        FROM customer_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
        WINDOW days AS (ORDER BY order_date)
        """)
    assert_close_counts(
        estimates.approx_active_customers(spark, source), exact.fetchall(), 2
    )


def test_trailing_window_bounds_are_inclusive(spark):
    days = [n for n in range(-15, 30) if n % 7 not in (2, 3)]
    visits = spark.range(-15, 30).filter(F.col("id").isin(days))
    visits_by_day = visits.groupBy(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    daily_sketches = visits_by_day.agg(sketches.distinct_sketch("id").alias("seen"))
    result = sketches.trailing_distinct(
        daily_sketches, "day", "seen", {"one": 1, "five": 5}
    )
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        (1, sum(day - 5 < other_day <= day for other_day in days)) for day in days
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    cleaned_df = spark.read.parquet(f"{source}/customer_orders.parquet").transform(
        clean_orders
    )
    amounts_by_group = {}
    for country, category, amount in collect_sorted_rows(
        cleaned_df, "country", "category", "order_amount"
    ):
        if amount is not None and math.isfinite(amount):
            amounts_by_group.setdefault((country, category), []).append(amount)

    result = collect_sorted_rows(estimates.approx_order_amount_quantiles(spark, source))
    assert {row[:2]: row[2] for row in result} == {
        key: len(amounts) for key, amounts in amounts_by_group.items()
    }
    for country, category, count, *values in result:
        sorted_amounts = sorted(amounts_by_group[country, category])
        for value, quantile in zip(values, estimates.PERCENTILES.values(), strict=True):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_and_excludes_rare_keys(spark, source):
    key_counts = connect_duckdb(source).sql("""
        SELECT name, key, count(*)
        FROM fact_sales UNPIVOT INCLUDE NULLS (
            key FOR name IN (productkey, resellerkey, employeekey, salesterritorykey)
        )
        GROUP BY ALL
        """)
    exact = {(name, key): count for name, key, count in key_counts.fetchall()}
    total = sum(exact.values()) // 4

    result = collect_sorted_rows(estimates.approx_dominant_sales_keys(spark, source))
    assert {row[:2] for row in result} >= {
        key for key in exact if exact[key] >= total / 100
    }
    for name, key, estimate, total_lines in result:
        assert total_lines == total
        assert exact[name, key] >= total / 150
        assert abs(estimate - exact[name, key]) <= total / 1000
