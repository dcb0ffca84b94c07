"""Connected components of a document graph, each labelled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

# A single task processes this many edges in about a second, using about 100 MB.
MAX_EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` for every node in the materialized ``edges (a, b)``.

    Graphs with more than ``max_edges_per_task`` edges use distributed graph contraction.
    """
    if edges.count() <= max_edges_per_task:
        return materialize(
            edges.repartition(1).mapInArrow(_union_find, "id long, component long")
        )
    components = connected_components(edges)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labelled = lookup_join(components, min_ids, "component")
    return materialize(labelled.selectExpr("node AS id", "smallest AS component"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    ids, node_indices = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    parents = list(range(len(ids)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in zip(node_indices[0::2].tolist(), node_indices[1::2].tolist()):
        a, b = find_root(a), find_root(b)
        parents[max(a, b)] = min(a, b)
    yield pa.record_batch(
        {"id": ids, "component": ids[list(map(find_root, range(len(ids))))]}
    )
