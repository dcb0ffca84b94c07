"""Test reports and audits on small synthetic inputs with hand-calculated results."""

import math
from datetime import date

import pytest

from tallymill.audits.keys import territory_offset_audit
from tallymill.audits.landed_files import csv_schema_inference, landed_file_audit
from tallymill.audits.timeliness import nightly_load_monitor
from tallymill.jobs.channels import all_channel_sales
from tallymill.models.elasticity import category_price_elasticity
from tallymill.plans.feeds import ORDERS_FEED
from tallymill.reports.attainment import target_miss_streaks
from tallymill.reports.bridges import price_volume_bridge, reseller_revenue_bridge
from tallymill.reports.sales import monthly_sales_growth, sales_summary_cube
from tests.support import landed_file, collect_sorted_rows


def test_cube_distinguishes_null_salesperson_from_subtotal(spark, tables):
    base_row = {"productkey": 1, "salesterritorykey": 1}
    source = tables(
        fact_sales=[
            {**base_row, "employeekey": 1, "sales": 10, "cost": 4},
            {**base_row, "sales": 5},
        ],
        dim_product=[(1, "Wok", "Pans"), (1, "Wok", "Pans")],
        dim_region=[(0, "West", "Peru")],
        dim_salesperson=[(1, "Ana")],
    )
    unknown_totals = (2, 10, None)
    ana_totals = (2, 20, 12)
    combined_totals = (4, 30, 12)
    assert collect_sorted_rows(sales_summary_cube(spark, source)) == [
        (0, "West", "Peru", None, "Pans", *unknown_totals),
        (0, "West", "Peru", "Ana", "Pans", *ana_totals),
        (1, "West", "Peru", None, None, *unknown_totals),
        (1, "West", "Peru", "Ana", None, *ana_totals),
        (2, "West", "Peru", None, "Pans", *combined_totals),
        (3, "West", "Peru", None, None, *combined_totals),
        (4, None, None, None, "Pans", *unknown_totals),
        (4, None, None, "Ana", "Pans", *ana_totals),
        (5, None, None, None, None, *unknown_totals),
        (5, None, None, "Ana", None, *ana_totals),
        (6, None, None, None, "Pans", *combined_totals),
        (7, None, None, None, None, *combined_totals),
    ]


def test_growth_compares_calendar_months_and_divides_by_absolute_prior_sales(
    spark, tables
):
    sales_by_date = {
        "2024-01-31": 200,
        "2024-02-01": -50,
        "2024-03-09": 25,
        "2024-12-01": 0,
    }
    sales_by_date |= {"2025-01-15": 300, "2025-03-01": 20, None: 999}
    source = tables(
        fact_sales=[
            {"orderdate": day, "sales": amount} for day, amount in sales_by_date.items()
        ]
    )
    assert [
        row[2:] for row in collect_sorted_rows(monthly_sales_growth(spark, source))
    ] == [
        (date(2024, 1, 1), 200, None, None),
        (date(2024, 2, 1), -50, -125, None),
        (date(2024, 3, 1), 25, 150, None),
        (date(2024, 12, 1), 0, None, None),
        (date(2025, 1, 1), 300, None, 50),
        (date(2025, 3, 1), 20, None, -20),
    ]


def test_miss_streak_spans_year_boundary_and_ends_on_met_or_missing_target(
    spark, tables
):
    months = [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
        "2025-03",
        "2025-04",
        "2025-06",
    ]
    sales_by_date = {"2024-12-24": 30, "2025-02-28": 100}
    source = tables(
        targets_csv=[(1, 100, f"{month}-01") for month in months],
        sales_csv=[
            {"employeekey": 1, "orderdate": day, "sales": amount}
            for day, amount in sales_by_date.items()
        ],
    )
    expected_streak = (1, date(2024, 11, 1), date(2025, 1, 1), 3, 270)
    assert collect_sorted_rows(target_miss_streaks(spark, source)) == [expected_streak]


def test_territory_offset_audit_counts_country_matches_per_offset(spark, tables):
    source = tables(
        fact_sales=[{"salesterritorykey": key, "resellerkey": 7} for key in (1, 1, 2)],
        dim_region=[(0, "West", "Peru"), (0, "Coast", "Peru"), (1, "North", "Chile")],
        reseller_csv=[{"resellerkey": 7, "country_region": "Peru"}] * 2,
    )
    expected = [(1, 0, 2, 2, 0), (1, 1, 2, 2, 2), (2, 0, 1, 0, 0), (2, 1, 1, 1, 0)]
    assert collect_sorted_rows(territory_offset_audit(spark, source)) == expected


def test_landed_file_audit_counts_each_defect_type(spark, tables):
    columns = list(ORDERS_FEED.columns)
    header = ",".join(columns)
    files = {
        "a": ["\ufeff" + header + "\r", '1,2,"x,y",4,5,6,7', "", header, "1,2"],
        "b": ["\t".join(reversed(columns))],
        "c": [header + ",note", "1,2,3,4,5,6,7"],
        "d": ["1,2"],
    }
    lines = [
        row
        for name in files
        for row in landed_file("customer_orders", name, *files[name])
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            landed_file_audit(spark, tables(landed_lines=lines))
        )
    ] == [
        ("comma", 7, "ok", 4, 1, 1, 1),
        ("tab", 7, "reordered", 0, 0, 0, 0),
        ("comma", 8, "extra", 1, 0, 0, 1),
        ("comma", 2, "missing", 0, 0, 0, 0),
    ]


def test_schema_inference_widens_on_single_value_and_ignores_ragged_rows(spark, tables):
    content = [
        "a,b,c,d,e,f",
        "007,1,1,2024-02-29,2024-02-29,",
        ",2147483648,-1.5,,2025-02-29,",
    ]
    source = tables(landed_lines=landed_file("fact_sales", "a.csv", *content, "ragged"))
    assert [
        row[2:] for row in collect_sorted_rows(csv_schema_inference(spark, source))
    ] == [
        ("a", "int", 1, 1),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "date", 1, 1),
        ("e", "string", 2, 0),
        ("f", "string", 0, 2),
    ]


def test_price_volume_and_revenue_bridges_reconcile_year_over_year_sales(spark, tables):
    """Key 1 sells two more units at a higher price, 2 sells fewer, 3 churns and 4 is new."""
    yearly_sales = [
        (1, 2024, 10, 100),
        (1, 2025, 12, 150),
        (2, 2024, 4, 40),
        (2, 2025, 3, 30),
    ]
    yearly_sales += [(3, 2024, 1, 7), (4, 2025, 1, 20), (4, 1970, 1, 999)]
    columns = "productkey", "resellerkey", "orderdate", "quantity", "sales"
    sales_rows = [
        dict(zip(columns, (key, key, f"{year}-01-01", *measures)))
        for key, year, *measures in yearly_sales
    ]
    source = tables(fact_sales=sales_rows)
    assert collect_sorted_rows(price_volume_bridge(spark, source)) == [
        (2025, 147, 20 - 10, 30, 20 - 7, 200)
    ]
    assert collect_sorted_rows(reseller_revenue_bridge(spark, source)) == [
        (2025, 147, 20, 50, -10, -7, 200)
    ]


def test_all_channel_sales_counts_each_sale_once_and_normalizes_names(
    spark, tables, lake
):
    order = {
        "country": "US",
        "order_date": "2025-03-09",
        "updated_at": "2025-03-09T10:00",
    }
    updated_order = {**order, "updated_at": "2025-03-10T10:00"}
    source = tables(
        fact_sales=[{"orderdate": "2025-03-31", "salesterritorykey": 1, "sales": 100}]
        * 2,
        dim_region=[(0, "West", "USA"), (0, "West", None), (0, "Far West", "Uruguay")],
        customer_orders=[
            {**order, "order_id": 1, "order_amount": 5},
            {**updated_order, "order_id": 1, "order_amount": 7},
            {**order, "order_id": 2, "order_amount": 30, "status": "Shipped"},
            {**updated_order, "order_id": 2, "order_amount": 30, "status": "Returned"},
            {**order, "order_id": 3, "order_amount": "nan", "status": "cancelled"},
            {**order, "order_amount": 900},
        ],
    )
    for _ in range(2):
        totals = collect_sorted_rows(all_channel_sales(spark, source, lake.root))
        assert totals == [
            (date(2025, 3, 1), "United States", "Unknown", 2, 2, 200, 7, 207)
        ]
    assert (
        spark.read.csv(lake.path("gold/all_channel_sales_csv"), header=True).count()
        == 1
    )


def test_load_monitor_uses_same_weekday_baseline(spark, tables):
    monday_loads = {
        6: range(4),
        13: [0, 0, *range(4, 10)],
        20: range(10, 23),
        27: [3, 30, 30],
    }
    sales_rows = [
        {"quantity": quantity, "loaded_at": f"2025-01-{day:02}T02:00"}
        for day, quantities in monday_loads.items()
        for quantity in quantities
    ]
    report = collect_sorted_rows(
        nightly_load_monitor(spark, tables(fact_sales=sales_rows))
    )
    assert len(report) == 22 and report[8] == (date(2025, 1, 14), 0, 0, 0, "missing")
    assert [row[1:] for row in report[::7]] == [
        (4, 0, None, "no_baseline"),
        (8, 2, 4, "ok"),
        (13, 0, 6, "high"),
        (3, 1, 8, "low"),
    ]


def test_elasticity_is_estimated_from_within_product_price_variation(spark, tables):
    unit_elastic_sales = [
        (1, 10, 8),
        (1, 20, 4),
        (1, 40, 2),
        (1, 900, 50),
        (2, 500, 60),
        (2, 1000, 30),
    ]
    other_sales = [
        (3, 5, 1),
        (3, 5, 9),
        (4, 1, 1),
        (4, 2, 4),
        (5, 1, 1),
        (5, 1, 4),
        (5, 2, 2),
    ]
    sales_rows = [
        dict(zip(("productkey", "unitprice", "quantity"), row))
        for row in unit_elastic_sales + other_sales
    ]
    products = [
        (1, "", "Pans"),
        (1, "", "Pots"),
        (2, "", "Pans"),
        (4, "", "Rugs"),
        (5, "", "Toys"),
    ]
    source = tables(sales_csv=sales_rows, dim_product=products)
    assert collect_sorted_rows(category_price_elasticity(spark, source)) == [
        (None, 2, 1, None, None),
        ("Pans", 5, 2, pytest.approx(-1), pytest.approx(0, abs=1e-6)),
        ("Rugs", 2, 1, pytest.approx(2), None),
        ("Toys", 3, 1, pytest.approx(0, abs=1e-9), pytest.approx(math.sqrt(3))),
    ]
