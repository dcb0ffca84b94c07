"""Roll up totals over each node's descendants in hierarchies with multiple parents and cycles.

The graph is split into trees, rooted at nodes with no parent, nodes with multiple parents, and one
node of each cycle that contains neither. Within each tree, totals are propagated upwards by pointer
doubling: every iteration materializes one row per node and doubles the distance covered, so a chain
or cycle of 100,000 nodes takes 17 iterations. Paths are computed only from roots with outgoing
edges, and each such root contributes the totals of its whole tree.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import zero_if_null, sum_or_zero
from tallymill.operators.columns import union_by_name
from tallymill.operators.graphs import shortest_paths
from tallymill.operators.joins import lookup_join, star_join
from tallymill.operators.ranking import top_per_group
from tallymill.scratch import materialize


def roll_up(
    nodes: DataFrame, edges: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Sum ``amount_cols`` over each node and all nodes that can reach it through ``edges``.

    ``nodes`` has one row per ``node``. An edge's ``start`` must be in ``nodes``; its ``end`` need
    not be. Each member is counted once, even with multiple paths or cycles. The result has
    ``node``, the sums, ``members``, and ``depth``, the distance to the farthest member.
    """
    sum_cols = [*amount_cols, "members"]
    amount_exprs = (zero_if_null(name).alias(name) for name in amount_cols)
    nodes = materialize(
        nodes.select("node", *amount_exprs, F.lit(1).cast("long").alias("members"))
    )
    valid_edges = lookup_join(
        edges.filter("start != end"), nodes.selectExpr("node AS end"), "end", "inner"
    )
    parents, root_edges = _build_spanning_forest(materialize(valid_edges.distinct()))
    trees, root_paths, jump_tables = _propagate_to_roots(
        lookup_join(nodes, parents, "node"), root_edges, sum_cols
    )
    if root_paths.isEmpty():
        return trees.select("node", *sum_cols, F.col("height").alias("depth"))

    roots = trees.filter("level = 0").selectExpr("node AS origin", *sum_cols, "height")
    node_roots = trees.selectExpr("node", "up AS root", "height AS own_height")
    paths = star_join(
        _shortest_paths_from_roots(root_paths, roots),
        [(roots, "origin"), (node_roots, "node")],
    )
    paths = materialize(paths.filter("origin != node"))
    cross_tree_paths = paths.filter("origin != root").withColumn(
        "height", F.expr("height + steps")
    )
    # A node reachable from its own root is on a cycle, so use the whole tree instead of its subtree.
    cycle_nodes = paths.filter("origin = root").drop("height")
    cycle_depths = lookup_join(
        cycle_nodes,
        _max_depth_outside_subtree(cycle_nodes, trees, parents, jump_tables),
        "node",
    )
    partial_totals = (
        trees.join(cycle_nodes, "node", "left_anti"),
        cycle_depths.withColumn(
            "height", F.expr("greatest(own_height, outside + steps)")
        ),
        cross_tree_paths,
    )
    contributions = union_by_name(
        df.select("node", *sum_cols, "height") for df in partial_totals
    )
    return contributions.groupBy("node").agg(
        *_sum_columns(sum_cols), F.max("height").alias("depth")
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in names]


def _build_spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``parent`` of each non-root ``node``, and the outgoing edges of the roots."""
    parent_counts = edges.groupBy("start").agg(
        F.min("end").alias("parent"), F.count("*").alias("count")
    )
    single_parent = materialize(
        parent_counts.filter("count = 1").selectExpr("start AS node", "parent")
    )
    parents = materialize(
        single_parent.join(_find_cycle_min_nodes(single_parent), "node", "left_anti")
    )
    edges_with_parent = lookup_join(
        edges, parents.withColumnRenamed("node", "start"), "start"
    )
    return parents, edges_with_parent.filter("parent IS NULL")


def _find_cycle_min_nodes(parents: DataFrame) -> DataFrame:
    """Find the minimum node of each cycle by pointer doubling.

    Each node tracks the minimum node on its path; reaching that node again proves a cycle. Nodes
    that jump past a root, or that no pointer targets, cannot be on a cycle and are dropped.
    """
    pointers = parents.selectExpr("node", "parent AS up", "node AS least")
    while True:
        targets = pointers.selectExpr("up AS node").distinct()
        next_pointers = pointers.selectExpr(
            "node AS up", "up AS further", "least AS next_least"
        )
        visited = pointers.join(targets, "node", "left_semi")
        pointers = materialize(
            lookup_join(
                visited, next_pointers, "up", "inner", keys_like=pointers
            ).selectExpr(
                "node",
                "further AS up",
                "least(least, next_least) AS least",
                "least = next_least AS is_closed",
            )
        )
        if pointers.filter("NOT is_closed").isEmpty():
            return pointers.selectExpr("least AS node").distinct()


def _propagate_to_roots(
    nodes: DataFrame, root_edges: DataFrame, sum_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Propagate totals and the targets of ``root_edges`` up each tree by pointer doubling.

    Returns each node's subtree totals, ``height``, root (``up``) and depth in its tree (``level``);
    the distance (``steps``) from each root (``origin``) to its edges' targets and their ancestors;
    and the jump tables that map nodes to their ancestors 1, 2, 4, ... levels up.
    """
    trees = materialize(
        nodes.selectExpr(
            "node",
            *sum_cols,
            "0 AS height",
            "coalesce(parent, node) AS up",
            "int(parent IS NOT NULL) AS level",
        )
    )
    root_paths = materialize(
        root_edges.selectExpr("end AS node", "start AS origin", "1 AS steps")
    )
    has_root_paths = not root_paths.isEmpty()
    jump_tables = []
    stride = 1
    while not (active_nodes := trees.filter(F.col("level") == stride)).isEmpty():
        jump_tables.append(active_nodes.select("node", "up"))
        if has_root_paths:
            extended = lookup_join(root_paths, jump_tables[-1], "node", "inner")
            all_paths = root_paths.union(
                extended.select("up", "origin", F.col("steps") + stride)
            )
            root_paths = materialize(
                all_paths.groupBy("node", "origin").agg(F.min("steps").alias("steps"))
            )
        next_pointers = trees.selectExpr("node AS up", "up AS further", "level AS more")
        contributions = active_nodes.selectExpr(
            "up AS node", *sum_cols, f"height + {stride} AS height"
        )
        trees = materialize(
            union_by_name([lookup_join(trees, next_pointers, "up"), contributions])
            .groupBy("node")
            .agg(
                *_sum_columns(sum_cols),
                F.max("height").alias("height"),
                F.max("further").alias("up"),
                F.max(F.col("level") + F.col("more")).alias("level"),
            )
        )
        stride *= 2
    return trees, root_paths, jump_tables


def _shortest_paths_from_roots(root_paths: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the shortest distance (``steps``) from each root ``origin`` to each ``node``.

    Includes paths that pass through other roots.
    """
    between_roots = lookup_join(
        root_paths, roots.selectExpr("origin AS node"), "node", "inner"
    )
    edges = between_roots.filter("origin != node").selectExpr(
        "origin start", "node end", "steps"
    )
    paths = shortest_paths(edges, "steps").selectExpr(
        "start", "end AS origin", "steps AS before"
    )
    indirect_paths = lookup_join(paths, root_paths, "origin", "inner").selectExpr(
        "node", "start", "before + steps"
    )
    shortest = (
        root_paths.union(indirect_paths)
        .groupBy("node", "origin")
        .agg(F.min("steps").alias("steps"))
    )
    return materialize(shortest)


def _max_depth_outside_subtree(
    target_nodes: DataFrame,
    trees: DataFrame,
    parents: DataFrame,
    jump_tables: Sequence[DataFrame],
) -> DataFrame:
    """Compute ``outside``, the maximum level in each target node's tree excluding its subtree.

    That level belongs to an ancestor or to a sibling branch along the path to the root.
    ``target_nodes`` must include every non-root ancestor of each of its nodes.
    """
    children = trees.join(parents, "node").withColumn(
        "bottom", F.expr("level + height")
    )
    deepest_two = top_per_group(children, ["parent"], [F.desc("bottom")], 2, "place")
    branch_depths = deepest_two.groupBy("parent").agg(
        F.max("bottom").alias("first"),
        F.expr("max(bottom) FILTER (WHERE place = 2) AS second"),
    )
    target_children = materialize(children.join(target_nodes, "node", "left_semi"))
    sibling_depth = F.expr(
        "greatest(level - 1, if(bottom = first, second, first)) AS outside"
    )
    depths = materialize(
        lookup_join(target_children, materialize(branch_depths), "parent").select(
            "node", sibling_depth
        )
    )
    max_hops = (target_children.agg(F.max("level")).first()[0] or 1) - 1
    for jump_table in jump_tables[: max_hops.bit_length()]:
        ancestor_depths = lookup_join(
            jump_table, depths.toDF("up", "above"), "up", "inner"
        )
        max_depth = F.greatest("outside", "above").alias("outside")
        depths = materialize(
            depths.join(ancestor_depths, "node", "left").select("node", max_depth)
        )
    return depths
