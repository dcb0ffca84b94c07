"""Tests for bit-sliced vector search against brute-force dot products."""

import math
import random

import numpy as np
import pytest

from tallymill.llm import bitslices
from tallymill.llm.vector_search import build_index, quantise_vectors, search_top_k
from tests.llm.support import table
from tests.support import get_executed_plan, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    quantised = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantised[query_id], quantised[vec_id]))
            for vec_id in quantised
        }
        top_ids = sorted(
            quantised.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("limit", [1, 3, 64, 2**30])
def test_bit_sliced_multiplication_matches_integer_multiplication(limit):
    rng = np.random.default_rng(limit)
    values = rng.integers(-limit, limit + 1, 130)
    weights = rng.integers(-limit, limit + 1, 9)
    bit_width = 2 * limit.bit_length() + 1
    products = bitslices.multiply_by_weights(
        bitslices.to_bit_slices(values[None])[:, 0], weights, bit_width
    )
    actual = bitslices.values_at(products, *np.indices((9, 130)).reshape(2, -1))
    assert (actual == np.outer(weights, values).ravel()).all()


def test_multi_block_search_handles_ties_and_edge_case_vectors(spark):
    rng = random.Random(1)
    vectors = {
        n: [rng.uniform(-0.05, 0.05) for _ in range(5)] for n in range(-100, 300)
    }
    vectors |= dict.fromkeys(range(300, 500), vectors[0])
    vectors |= {500: [], 510: [0.0] * 5, 520: [-1e6, 1e6], 530: [0.5] * 9}
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, [9.0]),
        *enumerate(invalid_vectors, start=600),
    ]
    quantised_df = quantise_vectors(
        table(spark, rows, SCHEMA).selectExpr("*", "1 id", "2 values", "3 block")
    )
    top_k_df = search_top_k(
        build_index(quantised_df, 150), quantised_df.filter("id % 10 = 0"), 20, 25
    )
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(vectors, [n for n in vectors if n % 10 == 0], 20)
    )
    assert "Cartesian" not in get_executed_plan(
        top_k_df
    ) and "NestedLoop" not in get_executed_plan(top_k_df)


@pytest.mark.parametrize("size", [1, 3])
def test_search_handles_fewer_than_k_candidates(spark, size):
    vectors = {n: [n - 1.0, -0.01] for n in range(size)}
    quantised_df = quantise_vectors(table(spark, vectors.items(), SCHEMA))
    top_k_df = search_top_k(build_index(quantised_df), quantised_df)
    assert collect_sorted_rows(top_k_df) == list(
        brute_force_top_k(vectors, vectors, 20)
    )
