"""Test return matching against a unit-level FIFO queue. All rows are synthetic."""

import random
from collections import Counter, defaultdict, deque
from datetime import date

from tallymill.reports.returns import sales_return_matching
from tests.support import (
    assert_dataframes_equal,
    run_reference_sql,
    in_order,
    get_max_partition_size,
    get_executed_plan,
    collect_sorted_rows,
)


def make_sales_rows(transactions):
    columns = "resellerkey", "productkey", "orderdate", "quantity", "sales"
    return [dict(zip(columns, txn)) for txn in transactions]


def test_return_matches_multiple_purchases_but_not_later_ones(spark, tables):
    jan_1, jan_2, jan_3, jan_4 = (date(2025, 1, day) for day in range(1, 5))
    transactions = [(jan_1, 2, 20), (jan_2, 1, 10), (jan_2, -3, -40), (jan_2, -1, None)]
    transactions += [
        (jan_3, 5, 50),
        (jan_4, -1, None),
        ("1970-01-01", 9, 90),
        (jan_4, 0, -7),
    ]
    source = tables(fact_sales=make_sales_rows((7, 8, *txn) for txn in transactions))
    assert [
        row[2:] for row in collect_sorted_rows(sales_return_matching(spark, source))
    ] == [
        (jan_2, None, 1, -10),
        (jan_2, jan_1, 2, -20),
        (jan_2, jan_2, 1, -10),
        (jan_4, jan_3, 1, 0),
    ]


def test_matching_agrees_with_fifo_reference_without_join(spark, tables):
    rng = random.Random(3)
    transactions = [
        (rng.randrange(6), rng.randrange(4), date(2025, 1, rng.randint(1, 28)), units)
        for units in rng.choices(range(-6, 7), k=900)
    ]
    purchase_queues = defaultdict(deque)
    match_counts = Counter()
    for *group_key, day, units in sorted(
        transactions, key=lambda txn: (txn[2], -txn[3])
    ):
        queue = purchase_queues[tuple(group_key)]
        queue.extend([day] * units)
        match_counts.update(
            (*group_key, day, queue.popleft() if queue else None) for _ in range(-units)
        )
    result = sales_return_matching(
        spark, tables(fact_sales=make_sales_rows(transactions))
    )
    assert (
        "Join" not in get_executed_plan(result)
        and get_executed_plan(result).count("Exchange") == 2
    )
    expected = in_order((*key, units) for key, units in match_counts.items())
    assert collect_sorted_rows(result.drop("returned_sales")) == expected


def test_partition_size_stays_bounded_with_many_reseller_product_pairs(
    spark, tables, task_rows
):
    purchase_and_return = [("2025-01-01", 2, 20), ("2025-01-02", -1, -10)]
    transactions = [
        (n // 40, n % 40, *txn) for n in range(1500) for txn in purchase_and_return
    ]
    transactions += [(0, 0, "2025-01-03", -1, -10)] * 600
    source = tables(fact_sales=make_sales_rows(transactions))
    result = sales_return_matching(spark, source)
    assert get_max_partition_size(result) < task_rows
    assert_dataframes_equal(result, run_reference_sql(sales_return_matching, source))
