"""Test frequent pairs and itemsets against brute-force subset counts in plain Python."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallymill.operators import itemsets
from tallymill.operators.itemsets import Baskets
from tests.support import make_df, in_order, largest_file, collect_sorted_rows


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(4)
    sizes = [
        *(rng.randint(1, 4) for _ in range(40)),
        *(rng.randint(5, 9) for _ in range(9)),
        16,
    ]
    return [sorted(rng.sample(range(-2, 14), size)) for size in sizes]


@pytest.fixture(scope="module", params=[3, 256], ids=["mostly_wide", "all_narrow"])
def baskets(request, spark, contents):
    rows = [(f"order {n}", item) for n, items in enumerate(contents) for item in items]
    rows += [*rows[:30], (None, 1), ("order 0", None)]
    return Baskets.of(
        make_df(spark, rows, name="string", key="bigint"), "name", "key", request.param
    )


def supports(contents, size, min_support):
    counts = Counter(
        subset for items in contents for subset in combinations(items, size)
    )
    return [(subset, count) for subset, count in counts.items() if count >= min_support]


def test_basket_count_and_item_support_ignore_duplicates(baskets, contents):
    assert baskets.count() == len(contents)
    expected = in_order((*item, count) for item, count in supports(contents, 1, 1))
    assert collect_sorted_rows(baskets.item_support()) == expected


@pytest.mark.parametrize("min_support", [1, 3])
def test_frequent_pairs_match_brute_force(baskets, contents, min_support):
    expected = in_order(
        (*pair, count) for pair, count in supports(contents, 2, min_support)
    )
    assert collect_sorted_rows(baskets.frequent_pairs(min_support)) == expected


def test_frequent_itemsets_of_all_sizes_match_brute_force(baskets, contents):
    itemset_counts = (
        entry for size in range(2, 17) for entry in supports(contents, size, 5)
    )
    expected = in_order((list(items), count) for items, count in itemset_counts)
    assert max(len(items) for items, _ in expected) >= 3
    assert collect_sorted_rows(baskets.frequent_sets(5)) == expected


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    """Expanding this basket into its twenty billion pairs would hang the test."""
    oversized_basket_df = spark.range(200_000).selectExpr(
        "'placeholder' AS name", "id AS key"
    )
    lines = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3)]
    df = oversized_basket_df.union(make_df(spark, lines, name="string", key="bigint"))
    assert collect_sorted_rows(Baskets.of(df, "name", "key").frequent_pairs(3)) == [
        (1, 2, 3)
    ]


def test_infrequent_items_and_duplicate_baskets_add_no_pair_rows(spark, monkeypatch):
    pair_dfs, original_support = [], itemsets._support
    monkeypatch.setattr(
        itemsets, "_support", lambda df: pair_dfs.append(df) or original_support(df)
    )
    rows = [
        (order, key)
        for order in range(1, 51)
        for key in (-1, -2, *range(order, 5000, 50))
    ]
    baskets = Baskets.of(
        make_df(spark, rows, name="string", key="bigint"), "name", "key"
    )
    assert collect_sorted_rows(baskets.frequent_pairs(2)) == [(-2, -1, 50)]
    assert [pair_df.count() for pair_df in pair_dfs] == [1]


def make_random_baskets(spark):
    rng = random.Random(5)
    contents = [sorted(rng.sample(range(500), 4)) for _ in range(400)]
    rows = [(order, key) for order, items in enumerate(contents) for key in items]
    return contents, Baskets.of(
        make_df(spark, rows, name="string", key="bigint"), "name", "key"
    )


def test_frequent_itemsets_limit_rows_per_task(spark, task_rows, no_broadcasts):
    contents, baskets = make_random_baskets(spark)
    itemset_counts = (
        entry for size in (2, 3, 4) for entry in supports(contents, size, 1)
    )
    itemsets_df = baskets.frequent_sets(1)
    assert collect_sorted_rows(itemsets_df) == in_order(
        (list(items), count) for items, count in itemset_counts
    )
    assert (
        max(largest_file(baskets.members), largest_file(itemsets_df)) < 1.5 * task_rows
    )


@pytest.mark.parametrize("narrow_width", [3, 256], ids=["wide", "narrow"])
def test_frequent_pairs_limit_rows_per_task(spark, task_rows, narrow_width):
    contents, baskets = make_random_baskets(spark)
    pairs_df = Baskets(baskets.members, baskets.supports, narrow_width).frequent_pairs(
        1
    )
    assert collect_sorted_rows(pairs_df) == in_order(
        (*pair, count) for pair, count in supports(contents, 2, 1)
    )
    assert largest_file(pairs_df) < 1.5 * task_rows
    assert baskets.count() == len(contents)
