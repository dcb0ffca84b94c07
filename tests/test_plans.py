"""Test business logic on small, hand-calculated inputs and check the physical plans."""

from dataclasses import replace
from decimal import Decimal

from tallymill.plans.employees import performance_against_targets
from tallymill.plans.orders import clean_orders
from tallymill.plans.resellers import reseller_geography
from tallymill.plans.star import REGION, prune_dimensions, enrich, weighted_lines
from tallymill.plans.summaries import product_summary, summarize
from tallymill.reports.resellers import reseller_trailing_sales
from tallymill.sources.tables import open_tables
from tests.support import (
    assert_dataframes_equal,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


def test_region_join_applies_territory_key_offset(spark, tables):
    sales_rows = [{"quantity": key, "salesterritorykey": key} for key in range(4)]
    star = open_tables(
        spark, tables(fact_sales=sales_rows, dim_region=[(0, "A"), (1, "B")])
    )
    offset_df = enrich(star["fact_sales"], star)
    assert collect_sorted_rows(offset_df, "Quantity", "Region") == [
        (0, None),
        (1, "A"),
        (2, "B"),
        (3, None),
    ]
    no_offset_df = enrich(star["fact_sales"], star, [replace(REGION, key_offset=0)])
    assert collect_sorted_rows(no_offset_df, "Quantity", "Region") == [
        (0, "A"),
        (1, "B"),
        (2, None),
        (3, None),
    ]


def test_summarize_groups_by_name_and_rounds_profit_per_line(spark, tables):
    sales_rows = [
        {"employeekey": key, "sales": "1.004", "cost": 1} for key in (1, 1, 2)
    ]
    sales_rows += [{"employeekey": 3, "sales": 5}, {"sales": 7, "cost": 6}]
    salespeople = [(1, "Sam Lee"), (2, "Sam Lee")]
    star = open_tables(
        spark, tables(fact_sales=sales_rows, dim_salesperson=salespeople)
    )
    summary = summarize(enrich(star["fact_sales"], star), ["Salesperson"])
    assert collect_sorted_rows(summary) == [
        (None, 2, 12, 1),
        ("Sam Lee", 3, Decimal("3.01"), 0),
    ]


def test_product_summary_counts_non_null_order_numbers_and_uses_unweighted_average_price(
    spark, tables
):
    sales = [
        ("SO1", 1, None, 1, 10, 10),
        ("SO1", 1, None, 9, 20, 180),
        (None, 1, None, 5),
    ]
    summary = product_summary(open_tables(spark, tables(sales_csv=sales))["sales_csv"])
    assert collect_sorted_rows(summary) == [(1, 190, 15, 2, 15.0)]


def test_performance_has_one_row_per_target_and_excludes_employees_without_sales(
    spark, tables
):
    folder = tables(
        sales_csv=[{"employeekey": 1, "sales": 75}] * 2,
        targets_csv=[(1, 200), (1, 0), (2, 50)],
    )
    inputs = open_tables(spark, folder)
    result = performance_against_targets(
        inputs["sales_csv"], inputs["salesperson_csv"], inputs["targets_csv"]
    )
    columns = (
        "employeekey",
        "actual_sales",
        "target",
        "target_achievement_pct",
        "variance",
    )
    assert collect_sorted_rows(result, *columns) == [
        (1, 150, 0, None, 150),
        (1, 150, 200, 75, -50),
    ]


def test_city_state_reseller_fans_out_to_one_row_per_territory(spark, tables):
    resellers = [
        {"resellerkey": 1, "city": "Singapore"},
        {"resellerkey": 2, "city": "Lyon", "country_region": "France"},
    ]
    regions = [{"country": "Singapore"}] * 3 + [{"country": "France"}] * 2
    inputs = open_tables(spark, tables(reseller_csv=resellers, region_csv=regions))
    by_city = reseller_geography(inputs["reseller_csv"], inputs["region_csv"])
    assert collect_sorted_rows(by_city, "resellerkey", "region_group") == [
        (1, "Other")
    ] * 3 + [(2, "Europe")]
    by_country = reseller_geography(
        inputs["reseller_csv"], inputs["region_csv"], "country_region"
    )
    assert collect_sorted_rows(by_country, "resellerkey") == [(1,), (2,), (2,)]


def test_clean_orders_avoids_shuffle_and_is_idempotent(spark, awkward):
    cleaned_df = clean_orders(open_tables(spark, awkward)["customer_orders"])
    assert "Exchange" not in get_executed_plan(cleaned_df)
    assert_dataframes_equal(clean_orders(cleaned_df), cleaned_df.toArrow())


def test_small_dimensions_are_broadcast_without_shuffling_fact_table(spark, awkward):
    star = open_tables(spark, awkward)
    plan = get_executed_plan(enrich(star["fact_sales"], star))
    assert plan.count("BroadcastHashJoin") == 4
    assert "hashpartitioning" not in plan


def test_large_dimensions_without_selected_columns_avoid_sort_merge_join(
    spark, samples
):
    star = open_tables(spark, samples / "sf0.1")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert (
            get_executed_plan(enrich(star["fact_sales"], star)).count("SortMergeJoin")
            == 3
        )
        assert "SortMergeJoin" not in get_executed_plan(
            weighted_lines(star["fact_sales"], star, ["Country"])
        )


def test_small_batch_does_not_shuffle_large_dimensions(spark, samples, tables):
    star = open_tables(spark, samples / "sf0.1")
    sales_rows = star["fact_sales"].limit(20).toArrow().to_pylist()
    batch_df = open_tables(spark, tables(fact_sales=sales_rows))["fact_sales"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        enriched_df = enrich(batch_df, prune_dimensions(batch_df, star))
        assert "SortMergeJoin" not in get_executed_plan(enriched_df)
    assert_dataframes_equal(enriched_df, enrich(batch_df, star).toArrow())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_executed_plan(reseller_trailing_sales(spark, awkward))
    assert (
        "ReadSchema: struct<orderdate:date,resellerkey:bigint,sales:decimal(18,4)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(resellerkey), IsNotNull(orderdate)]" in plan
