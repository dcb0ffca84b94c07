"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to scratch space, so query plans stay short and losing an executor
only loses its part of the current iteration. There is no limit on depth or iteration count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.money import sum_or_zero
from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import lookup_join, star_join
from tallymill.scratch import materialize

# Paths are self-joined only if the join produces at most this many rows per known path.
_MAX_JOIN_GROWTH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge ``(a, b)`` to another node.

    A component is identified by one of its nodes. Each iteration contracts every node into its
    leader: the first of itself and its neighbours in a new pseudo-random order. The leaders are the
    nodes of the next iteration. The graph shrinks by a constant fraction each time, even if it is
    one long chain (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_to_undirected_edges(edges))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        leader_lookups = (
            (leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
            for endpoint in ("a", "b")
        )
        contracted_edges = star_join(edges, leader_lookups).selectExpr(
            "leader_a AS a", "leader_b AS b"
        )
        edges = materialize(_to_undirected_edges(contracted_edges))

    components = contractions.pop().toDF("node", "component")
    for leaders in reversed(contractions):
        with_component = lookup_join(
            leaders, components.toDF("leader", "component"), "leader"
        )
        components = materialize(
            with_component.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def shortest_paths(edges: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return ``start``, ``end`` and shortest distance ``steps`` for all distinct, connected nodes.

    ``edges`` holds unique directed edges ``(start, end)`` without self-loops, weighted by
    ``weight_col`` or 1 by default. Each iteration extends the paths with the most hops by all known
    paths. This doubles the hop count, so a chain of 1,000 edges takes ten iterations. If many
    parallel paths would make that join produce too many duplicates, the iteration extends by a
    single edge instead.
    """
    paths = materialize(
        edges.selectExpr("start", "end", f"{weight_col or 1} AS steps", "1 AS hops")
    )
    max_hops = 1
    while True:
        frontier = paths.filter(F.col("hops") == max_hops).selectExpr(
            "start", "end via", "steps before"
        )
        suffixes = paths.withColumnRenamed("start", "via")
        join_row_count, path_count = _count_join_rows(frontier, suffixes, "via")
        if not join_row_count:
            return paths.drop("hops")
        stride = max_hops if join_row_count <= _MAX_JOIN_GROWTH * path_count else 1
        extended = lookup_join(
            frontier, suffixes.filter(F.col("hops") <= stride), "via", "inner"
        )
        candidates = extended.selectExpr(
            "start", "end", "before + steps", f"hops + {max_hops}"
        )
        by_endpoints = paths.union(candidates.filter("start != end")).groupBy(
            "start", "end"
        )
        shortest = by_endpoints.agg(F.min(F.struct("steps", "hops")).alias("best"))
        paths = materialize(shortest.select("start", "end", "best.*"))
        max_hops += stride


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_edges.distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, select whichever of itself and its neighbours has the lowest seeded hash."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )


def _count_join_rows(
    left: DataFrame, right: DataFrame, join_key: str
) -> tuple[int, int]:
    """Return the row counts of the inner join and of ``right``, without running the join."""
    combined = union_by_name(
        [left.selectExpr(join_key, "true AS is_left"), right.select(join_key)]
    )
    counts = combined.groupBy(join_key).agg(
        F.count("is_left").alias("lefts"), F.count("*").alias("both")
    )
    right_count = F.col("both") - F.col("lefts")
    return tuple(
        counts.agg(
            sum_or_zero(F.col("lefts") * right_count), sum_or_zero(right_count)
        ).first()
    )
