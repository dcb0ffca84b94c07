"""Exact top-k inner-product search over a bit-sliced index.

Vectors are quantised and hash-partitioned into blocks, so duplicate vectors do not cause skew.
Query blocks are cross joined with index blocks. Each pair (a tile) is scored by summing bit slices
and emits only the top-k rows per query. Spark applies the limit again per task before merging.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm import bitslices
from tallymill.operators.ranking import top_per_group
from tallymill.scratch import materialize

# Queries per accumulator, sized so the sums stay in the CPU cache while a dimension is added.
_QUERIES_PER_SUM = 16
# Vectors longer than this count as multiple rows, which bounds the memory used per block.
_COMPONENTS_PER_ROW = 256
_TILES_PER_TASK = 64
_MAX_TASKS = 1 << 17
# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**61


def quantise_vectors(
    vectors: DataFrame,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``values``, with each component ``x`` quantised to ``floor(scale * x)``.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    norm is large enough for scores to overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(named(vector_col), lambda x: x.cast("double") * scale)
    scaled_df = vectors.select(
        named(id_col).cast("long").alias("id"), scaled.alias("values")
    )
    squared_norm = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(F.isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.withColumn("values", F.transform("values", lambda x: F.floor(x)))


def build_index(quantised_df: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialize the index, one row per block. Duplicate rows are indexed once."""

    def build_block(key: tuple, table: pa.Table) -> pa.Table:
        ids, values = _to_sorted_arrays(table)
        slices = bitslices.to_bit_slices(values.T)
        block = {
            "block": key[0].as_py(),
            "ids": ids.tobytes(),
            "dimensions": values.shape[1],
            "norm": _max_norm(values),
            "slices": slices.tobytes(),
        }
        return pa.Table.from_pylist([block])

    schema = "block long, ids binary, dimensions long, norm double, slices binary"
    return materialize(
        _group_by_block(quantised_df, block_rows).applyInArrow(build_block, schema)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 1024
) -> DataFrame:
    """Return the top ``k`` matches for each quantised query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the exact inner product, and ties go to the smaller id. Rows with the query's own id are
    excluded. If fewer than ``k`` remain, all are returned. The shorter of two vectors is
    zero-padded. Queries with the same id are ranked together.
    """

    def build_query_bundle(key: tuple, table: pa.Table) -> pa.Table:
        ids, values = _to_sorted_arrays(table)
        bundle = {
            "bundle": key[0].as_py(),
            "query_ids": ids.tobytes(),
            "weights": values.tobytes(),
        }
        return pa.Table.from_pylist([bundle])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile.as_py(), k)

    schema = "bundle long, query_ids binary, weights binary"
    bundles = materialize(
        _group_by_block(queries, block_rows).applyInArrow(build_query_bundle, schema)
    )
    candidates = _build_search_tiles(index, bundles).mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _group_by_block(quantised_df: DataFrame, block_rows: int) -> GroupedData:
    distinct_df = materialize(quantised_df.distinct())
    num_components = distinct_df.agg(
        F.sum(F.greatest(F.size("values"), F.lit(_COMPONENTS_PER_ROW)))
    ).first()[0]
    num_blocks = (num_components or 0) // (_COMPONENTS_PER_ROW * block_rows) + 1
    block_id = F.pmod(F.xxhash64("id", "values"), num_blocks)
    return distinct_df.withColumn("block", block_id).groupBy("block")


def _build_search_tiles(index: DataFrame, bundles: DataFrame) -> DataFrame:
    """Cross join index blocks with query bundles, distributing the pairs evenly across tasks."""

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stop - 1)))

    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_bundles = (bundles.agg(F.max("bundle")).first()[0] or 0) + 1
    num_tiles = num_blocks * num_bundles
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_tiles, max(4 * num_cores, num_tiles // _TILES_PER_TASK), _MAX_TASKS
    )
    join_keys = ["block", "bundle"]
    left = index.withColumn("bundle", explode_range(num_bundles)).repartition(
        num_partitions, *join_keys
    )
    right = bundles.withColumn("block", explode_range(num_blocks)).repartition(
        num_partitions, *join_keys
    )
    return left.join(right.hint("merge"), join_keys)


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    lengths = pc.list_value_length(table["values"]).to_numpy()
    values = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["values"]
    )
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], values[order]


def _max_norm(values: np.ndarray) -> float:
    return float(np.linalg.norm(values.astype(float), axis=1).max())


def _search_tile(tile: dict, k: int) -> Iterator[pa.RecordBatch]:
    ids, query_ids = (
        np.frombuffer(tile[name], np.int64) for name in ("ids", "query_ids")
    )
    num_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(tile["slices"], bitslices.WORD_DTYPE).reshape(
        -1, tile["dimensions"], num_words
    )
    weights = np.frombuffer(tile["weights"], np.int64).reshape(len(query_ids), -1)
    # Scores are bounded by the product of the norms. Wraparound in partial sums is harmless.
    bit_depth = math.ceil(1.001 * tile["norm"] * _max_norm(weights)).bit_length() + 1

    query_groups = np.array_split(
        np.arange(len(weights)), math.ceil(len(weights) / _QUERIES_PER_SUM)
    )
    accumulators = [
        bitslices.CarrySaveAccumulator(bit_depth, len(group), num_words)
        for group in query_groups
    ]
    for dim_slices, dim_weights in zip(slices.swapaxes(0, 1), weights.T):
        unique_weights, weight_indices = np.unique(dim_weights, return_inverse=True)
        products = bitslices.multiply_by_weights(dim_slices, unique_weights, bit_depth)
        for group, accumulator in zip(query_groups, accumulators):
            accumulator.add(products.take(weight_indices[group], axis=1))

    for group, accumulator in zip(query_groups, accumulators):
        scores = accumulator.total()
        candidate_mask = bitslices.pack_bitmaps(ids != query_ids[group, None])
        query_indices, row_indices = bitslices.top_k_rows(scores, candidate_mask, k)
        yield pa.record_batch(
            {
                "query_id": query_ids[group][query_indices],
                "vec_id": ids[row_indices],
                "score": bitslices.values_at(scores, query_indices, row_indices),
            }
        )
