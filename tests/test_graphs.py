"""Tests for graph operators against a pure-Python breadth-first search."""

import random
from itertools import pairwise

import pyarrow.dataset as ds

from tallymill.operators import hierarchies
from tallymill.operators.graphs import connected_components, shortest_paths
from tallymill.operators.hierarchies import roll_up
from tallymill.scratch import materialize
from tests.support import make_df, in_order, collect_sorted_rows


def compute_shortest_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        next_distance = distances[next(iter(frontier))] + 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, next_distance)
    return distances


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    edges = [*pairwise(range(120)), *((500, n) for n in range(501, 700))]
    edges += [(800, 801), (801, 800), (802, 802), (803, None), (-1, 2**63 - 1)]
    components = {}
    for node, component_id in collect_sorted_rows(
        connected_components(make_df(spark, edges, a="bigint", b="bigint"))
    ):
        components.setdefault(component_id, []).append(node)
    expected = [[-1, 2**63 - 1], list(range(120)), list(range(500, 700)), [800, 801]]
    assert sorted(components.values()) == expected
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_shortest_paths_have_no_depth_limit(spark):
    paths = shortest_paths(make_df(spark, pairwise(range(150)), start="int", end="int"))
    assert collect_sorted_rows(paths) == [
        (a, b, b - a) for a in range(150) for b in range(a + 1, 150)
    ]


def test_roll_up_counts_each_member_once_with_overlapping_cycles(spark):
    rng = random.Random(3)
    amounts = {node: rng.choice([None, rng.randint(-5, 50)]) for node in range(90)}
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(130)]
    edges += [(leaf, rng.randrange(leaf)) for leaf in range(40, 85)]
    edges += [(84, 0), (85, 85), (86, 999), (3, 999), *edges[:5]]
    assert_hierarchy_rollup(spark, amounts, edges)


def test_roll_up_handles_small_cycles_with_branches_and_multiple_parents(spark):
    rng = random.Random(8)
    amounts = {node: rng.randint(1, 1000) for node in range(600)}
    child_nodes = [
        node for node in amounts for _ in range(rng.choices([0, 1, 2], [1, 30, 2])[0])
    ]
    edges = [(node, node // 15 * 15 + rng.randrange(15)) for node in child_nodes]
    assert_hierarchy_rollup(spark, amounts, edges)


def test_long_chain_and_cycle_materialize_at_most_one_row_per_node_per_step(
    spark, monkeypatch
):
    materialized_dfs, size = [], 250

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(hierarchies, "materialize", materialize_and_record)
    edges = [*pairwise(range(size)), *pairwise([*range(size, 2 * size), size])]
    nodes = make_df(spark, zip(range(2 * size)), node="int")
    result = roll_up(nodes, make_df(spark, edges, start="int", end="int"), [])
    expected_chain_rows = [(node, node + 1, node) for node in range(size)]
    assert collect_sorted_rows(result) == expected_chain_rows + [
        (node, size, size - 1) for node in range(size, 2 * size)
    ]
    files_by_step = [
        [file.removeprefix("file://") for file in df.inputFiles()]
        for df in materialized_dfs
    ]
    assert max(ds.dataset(files).count_rows() for files in files_by_step) <= 2 * size


def assert_hierarchy_rollup(spark, amounts, edges):
    result = roll_up(
        make_df(spark, amounts.items(), node="int", amount="int"),
        make_df(spark, [*edges, (87, None)], start="int", end="int"),
        ["amount"],
    )
    distances_by_root = {
        root: compute_shortest_distances(root, [(b, a) for a, b in edges])
        for root in amounts
    }
    assert collect_sorted_rows(
        result, "node", "amount", "members", "depth"
    ) == in_order(
        (
            root,
            sum(amounts[member] or 0 for member in distances),
            len(distances),
            max(distances.values()),
        )
        for root, distances in distances_by_root.items()
    )
