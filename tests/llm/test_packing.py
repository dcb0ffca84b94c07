"""Tests that both sequence packers preserve every token ID and match brute-force references."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import tokens
from tallymill.llm.best_fit import (
    as_matrix,
    best_fit_decreasing,
    pack_best_fit,
    write_sequence_shards,
)
from tallymill.llm.ordered_packing import find_optimal_splits, pack_in_order
from tallymill.llm.queries import ordered_packing_manifest, token_matrix_manifest
from tallymill.llm.tokens import Encoder, load_tokenizer_definition, unpack_pieces
from tests.llm.support import make_documents, random_words
from tests.support import in_order, get_executed_plan, collect_sorted_rows

END_OF_TEXT = 50256
ROWS = [
    *(
        (n, ". ".join(" ".join(random_words(n + k, 1 + k)) for k in range(n % 9)))
        for n in range(80)
    ),
    (-5, None),
    (100, "<|endoftext|> 😀\n\n  日本語。 it's"),
    (2**62, " ".join(random_words(1, 5000))),
    (101, "x" * 3000),
]
CONFLICTING_COLUMNS = "id", "section", "place", "length", "pieces"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(load_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer_definition(), 0, "<u4")


def encode_with_eos(tokenizer, text, eos_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


FRAGMENTS = [
    *" \n\t\r\xa0\u2003\x85\x1c.,'aZé×ß日😀1",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    stream = encoder.encode([(None, text.encode()) for text in texts])
    actual_ids = [
        stream.ids[start:end].tolist() for start, end in pairwise(stream.bounds)
    ]
    assert actual_ids == [encode_with_eos(tokenizer, text, 0) for text in texts]


def test_full_cache_is_evicted_when_vocabulary_shifts(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1)
    encoder = Encoder(load_tokenizer_definition(), 0, "<u4")
    cache_snapshots = []
    for text in ("one two", "one two three", "eins zwei"):
        assert encoder.encode([(1, text.encode())]).ids.tolist() == encode_with_eos(
            tokenizer, text, 0
        )
        cache_snapshots.append(b"".join(encoder._known))
    assert cache_snapshots == [b"one two", b"one two", b"eins zwei"]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = load_tokenizer_definition(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    stream = Encoder(definition, 7, "<u2").encode([(1, b"Two  Words.")])
    assert stream.ids.tolist() == encode_with_eos(
        Tokenizer.from_str(definition), "Two  Words.", 7
    )


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_tree_search_matches_linear_search(length):
    sizes, capacities = np.random.default_rng(length).integers(1, length + 1, 400), []
    for size in sorted(sizes, reverse=True):
        capacities += [length] * all(capacity < size for capacity in capacities)
        capacities[
            capacities.index(
                min(capacity for capacity in capacities if capacity >= size)
            )
        ] -= size
    assert sorted(
        length - np.bincount(best_fit_decreasing(sizes, length), sizes)
    ) == sorted(capacities)


@pytest.mark.parametrize("seed", range(30))
def test_optimal_splits_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    offsets = [0, *accumulate(rng.randint(1, 10) for _ in range(11))]
    penalties = {offset: rng.choice([0, 2, 7, 30]) for offset in offsets}

    def compute_cost(splits):
        sizes = np.diff(splits)
        return (
            sum(16 - sizes) + sum(map(penalties.get, splits))
            if max(sizes) <= 16
            else np.inf
        )

    candidates = (
        inner_splits
        for count in range(11)
        for inner_splits in combinations(offsets[1:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_splits, offsets[-1]]) for inner_splits in candidates
    )
    assert (
        compute_cost(find_optimal_splits(offsets, list(penalties.values()), 16))
        == min_cost
    )


def test_written_shards_contain_all_documents_with_lengths_and_position_ids(
    spark, tmp_path, tokenizer
):
    rows = [*ROWS, (None, "no key"), ROWS[4]]
    packed_df = pack_best_fit(
        make_documents(spark, rows, *CONFLICTING_COLUMNS), 64, pool_bytes=3000
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    write_sequence_shards(packed_df, str(tmp_path / "matrices"))
    shard = pq.read_table(tmp_path / "matrices")
    input_ids = as_matrix(shard)
    position_ids = as_matrix(shard, "position_ids")
    assert input_ids.dtype == np.uint16 and input_ids.shape == position_ids.shape == (
        shard.num_rows,
        64,
    )
    assert len(shard["sequence_id"].unique()) == shard.num_rows

    actual_pieces = []
    for row_index, sequence in enumerate(
        shard.select(["cu_seqlens", "pieces"]).to_pylist()
    ):
        for (start, end), piece in zip(
            pairwise(sequence["cu_seqlens"]), sequence["pieces"]
        ):
            assert (piece["offset"], piece["length"]) == (start, end - start)
            assert position_ids[row_index, start:end].tolist() == list(
                range(end - start)
            )
            actual_pieces.append(
                (
                    piece["doc_id"],
                    piece["start"],
                    input_ids[row_index, start:end].tolist(),
                )
            )
        assert (input_ids[row_index, end:] == END_OF_TEXT).all()
    encoded_docs = [
        (doc_id, encode_with_eos(tokenizer, text, END_OF_TEXT)) for doc_id, text in rows
    ]
    expected_pieces = [
        (doc_id, i, ids[i : i + 64])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 64)
    ]
    assert in_order(actual_pieces) == in_order(expected_pieces)


def test_ordered_packing_preserves_token_order_regardless_of_partitioning(
    spark, tokenizer
):
    rows = [*ROWS, ROWS[4], (4, "A second text under one key")]
    docs_df = make_documents(spark, rows, *CONFLICTING_COLUMNS)
    first, second = (
        collect_sorted_rows(
            unpack_pieces(packed_df), "sequence_id", "offset", "length", "ids"
        )
        for df in (docs_df, docs_df.repartition(5))
        for packed_df in [pack_in_order(df, 50, end_id=0, pool_bytes=3000)]
    )
    assert (
        first == second and max(offset + length for _, offset, length, _ in first) <= 50
    )
    stream = np.frombuffer(b"".join(ids for *_, ids in first), "<u4").tolist()
    assert stream == [
        token_id
        for _, text in in_order(rows)
        for token_id in encode_with_eos(tokenizer, text, 0)
    ]


def test_hot_key_rows_are_distributed_across_sections(spark):
    rows = [(1, "first"), *((2, f"row {n}") for n in range(2000)), (3, "last")]
    pieces_df = unpack_pieces(
        pack_in_order(make_documents(spark, rows), pool_bytes=3000)
    )
    assignments = collect_sorted_rows(pieces_df, "sequence_id", "offset", "doc_id")
    assert [doc_id for *_, doc_id in assignments] == [doc_id for doc_id, _ in rows]
    assert (
        max(Counter(sequence_id >> 40 for sequence_id, *_ in assignments).values())
        < 200
    )


def test_partitions_hold_balanced_contiguous_section_ranges(spark):
    packed_df = pack_in_order(
        make_documents(spark, [(n, "row") for n in range(9000)]), pool_bytes=3000
    )
    assignments = collect_sorted_rows(
        packed_df.selectExpr("sequence_id >> 40", "spark_partition_id()")
    )
    partition_ids = list(dict(assignments).values())
    section_counts = Counter(partition_ids).values()
    assert (
        partition_ids == sorted(partition_ids)
        and len(section_counts) > 1
        and max(section_counts) - min(section_counts) <= 1
    )


def test_splits_at_sentence_boundaries_and_skips_padding_for_power_of_two_lengths(
    spark, tokenizer
):
    text = "One two three four five six seven. Eight nine ten one two three four five."
    packed_df = pack_in_order(make_documents(spark, [(None, text)]), 12, end_id=0)
    rows = collect_sorted_rows(packed_df, "sequence_id", "input_ids")
    sequences = (np.frombuffer(ids, "<u4") for _, ids in rows)
    assert [tokenizer.decode(ids.tolist()) for ids in sequences] == [
        text[:34],
        text[34:] + "!!!",
    ]


@pytest.mark.parametrize(
    "query, length, end_id, dtype",
    [
        (ordered_packing_manifest, 1024, 0, "<u4"),
        (token_matrix_manifest, 2048, END_OF_TEXT, "<u2"),
    ],
)
def test_manifests_cover_all_sample_tokens_with_low_padding_overhead(
    spark, samples, tokenizer, query, length, end_id, dtype
):
    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    encoded_docs = {
        doc["doc_id"]: np.array(encode_with_eos(tokenizer, doc["text"], end_id), dtype)
        for doc in docs
    }
    manifest = query(spark, samples / "sf0.01").toArrow()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for doc_id, start, size, checksum, doc_tokens, *_ in collect_sorted_rows(manifest):
        assert (start, doc_tokens) == (
            tokens_per_doc[doc_id],
            len(encoded_docs[doc_id]),
        )
        assert checksum == zlib.crc32(encoded_docs[doc_id][start : start + size])
        tokens_per_doc[doc_id] += size
    for sequence_id, offset, size in collect_sorted_rows(
        manifest, "sequence_id", "offset", "length"
    ):
        assert offset == tokens_per_sequence[sequence_id] <= length - size
        tokens_per_sequence[sequence_id] += size
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in encoded_docs.items()}
    assert sum(tokens_per_sequence.values()) > 0.96 * length * len(tokens_per_sequence)
