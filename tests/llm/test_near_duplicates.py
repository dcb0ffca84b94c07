"""Tests for near-duplicate grouping against an all-pairs reference, and for SetSketch properties."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallymill.llm import near_duplicates, setsketch
from tallymill.llm.components import find_connected_components
from tallymill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallymill.llm.shingles import SimilarityConfig
from tests.llm.support import make_documents, random_words, table
from tests.support import collect_sorted_rows


def brute_force_groups(texts, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets, group_ids = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if is_similar and group_ids[a] != group_ids[b]:
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


def replace_random_words(words, seed, count):
    indices = random.Random(seed).sample(range(len(words)), count)
    return [f"edit{seed}" if i in indices else word for i, word in enumerate(words)]


def elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("sizes", [(0, 5), (1, 1), (3, 4000), (700, 900)])
def test_merged_sketch_equals_sketch_of_union(sizes):
    a = elements(1, sizes[0])
    b = elements(2, sizes[1])
    merged = setsketch.merge(
        setsketch.compute_sketch(a, 160), setsketch.compute_sketch(b, 160)
    )
    assert (merged == setsketch.compute_sketch(np.concatenate([b, a, b]), 160)).all()


@pytest.mark.parametrize(
    "only_a, shared, only_b", [(0, 8, 2), (50, 400, 50), (10, 300, 690)]
)
def test_register_match_rate_approximates_jaccard_and_joint_estimate_has_lower_variance(
    only_a, shared, only_b
):
    union_size = only_a + shared + only_b
    unions = [elements(seed, union_size) for seed in range(400)]
    a = np.array(
        [setsketch.compute_sketch(union[: only_a + shared], 160) for union in unions]
    )
    b = np.array([setsketch.compute_sketch(union[only_a:], 160) for union in unions])
    sizes = np.full(400, union_size - only_b), np.full(400, union_size - only_a)
    estimate = setsketch.JointEstimate(a, b, *sizes)
    match_rate = (a == b).mean(axis=1)
    jaccard = shared / union_size
    assert [match_rate.mean(), estimate.similarity().mean()] == pytest.approx(
        [jaccard] * 2, abs=0.01
    )
    assert (a == b).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        jaccard**5, abs=0.015
    )
    assert estimate.similarity().std() <= 1.02 * match_rate.std()
    assert estimate.evidence_below(jaccard).max() < 13


def test_groups_match_all_pairs_reference(spark, no_broadcasts):
    base_words = random_words(1, 160)
    shared_prefix = random_words(2, 90)
    chain_words = random_words(3, 700)
    texts = [
        *(replace_random_words(base_words, seed, 1 + seed % 7) for seed in range(150)),
        *(replace_random_words(random_words(4, 120), seed, 3) for seed in range(60)),
        *(
            shared_prefix + random_words(seed, 8 + seed % 40)
            for seed in range(100, 200)
        ),
        *(chain_words[start : start + 100] for start in range(0, 600, 10)),
        *(random_words(seed, length) for seed in range(20, 40) for length in (103, 83)),
        *(random_words(seed, length) for seed in range(40, 60) for length in (103, 82)),
        *(replace_random_words(random_words(5, 40_000), seed, 50) for seed in range(2)),
        *[base_words] * 40,
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", "", " \n", "One two", "one\tTWO ", "one two three"]
    texts += ["É", "é", "a\xa0b"]
    random.Random(0).shuffle(texts)
    docs_df = make_documents(
        spark, enumerate(texts), "id", "size", "kept", "component_id"
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs_df, SimilarityConfig(4))
    ) == brute_force_groups(texts, 4)


def test_comparison_count_is_bounded_for_shared_prefix_and_large_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_with_both_ends = near_duplicates._with_both_ends

    def with_both_ends_spy(pairs_df, features_df):
        joined_df = original_with_both_ends(pairs_df, features_df)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_duplicates, "_with_both_ends", with_both_ends_spy)
    duplicate_cluster = [
        replace_random_words(random_words(1, 200), seed, 1) for seed in range(1500)
    ]
    non_duplicates = [
        random_words(2, 100) + random_words(seed, 20) for seed in range(10, 1510)
    ]
    groups_df = near_duplicate_groups(
        make_documents(
            spark, enumerate(map(" ".join, duplicate_cluster + non_duplicates))
        )
    )
    assert collect_sorted_rows(groups_df.filter("kept"), "doc_id") == [
        (0,),
        *zip(range(1500, 3000)),
    ]
    assert sum(pair_counts) < 10 * 3000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(1, 50))
    other_text = " ".join(random_words(2, 50))
    retained_rows = [
        (None, text),
        (None, text),
        (-(2**63), text),
        (3, None),
        (4, None),
        (5, other_text),
    ]
    docs_df = make_documents(
        spark,
        [*retained_rows, *retained_rows[2:], (2**63 - 1, text + " more")],
        "id",
        "kept",
        "a.b",
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, *["extra"] * 3) for row in retained_rows
    ]


def test_hot_key_deduplication_is_deterministic(spark, no_broadcasts):
    columns = (
        "7L doc_id",
        "'one text' text",
        "id source",
        "'x' `a.b`",
        "'y' _salt",
        "'z' _position",
    )
    docs_df = spark.range(12_000, numPartitions=3).selectExpr(*columns)
    [first], [second] = (
        collect_sorted_rows(drop_near_duplicates(df))
        for df in (docs_df, docs_df.coalesce(2))
    )
    assert first == second and first[3:] == ("x", "y", "z")


@pytest.mark.parametrize("task_links", [5, 1000], ids=["contracted", "in_one_task"])
def test_component_id_is_minimum_vertex_id(spark, task_links):
    edges_df = table(
        spark, [*pairwise([7, 3, 9, 1, 8]), (20, 21), (21, 20)], "a long, b long"
    )
    expected = [(1, 1), (3, 1), (7, 1), (8, 1), (9, 1), (20, 20), (21, 20)]
    assert (
        collect_sorted_rows(find_connected_components(edges_df, task_links)) == expected
    )
