"""Tests for chunking, best-fit packing, its lower bound and cross-partition repacking."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from silverpay.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    bin_count_lower_bound,
    pack_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    unpack_token_ids,
    with_clashing_columns,
)
from tests.support import collect_tuples


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_sequences(packed_chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    return sequences


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == reference_best_fit(lengths, capacity)
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(10, 51), 100) == 10
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark, vocabulary):
    docs_df = documents(spark, [(1, " a" * 3), (2, " a" * 4), (3, " a" * 7), (4, None)])
    chunks_df = chunk_documents(docs_df, vocabulary, capacity=4)
    assert collect_tuples(chunks_df, "doc_id", "piece", "start", "length") == [
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
        (4, 0, 0, 1),
    ]


def test_packing_round_trips_edge_case_documents(spark, vocabulary, plain_ids):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_chunks(chunk_documents(docs_df, vocabulary, 512), 512)
    chunks = packed_df.collect()
    validate_sequences(chunks, 512)
    tokens_by_sequence = {
        row.sequence_id: unpack_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start + i,
            tokens_by_sequence[chunk.sequence_id][chunk.offset + i],
        )
        for chunk in chunks
        for i in range(chunk.length)
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for token in enumerate(plain_ids(text))
    )


def test_repacking_reduces_sequence_count_and_keeps_partition_stats_correct(spark):
    rng = random.Random(1)
    rows = [(name, rng.randint(15, 70)) for name in range(800)]
    chunks_df = make_df(spark, rows, "name long, length long")
    sequence_counts = []
    for rounds in (0, 3):
        packed_chunks = pack_chunks(
            chunks_df, 100, partition_size=100, rounds=rounds
        ).collect()
        assert sorted((chunk.name, chunk.length) for chunk in packed_chunks) == rows
        sequence_counts.append(len(validate_sequences(packed_chunks, 100)))
        for partition in {chunk.partition for chunk in packed_chunks}:
            partition_chunks = [
                chunk for chunk in packed_chunks if chunk.partition == partition
            ]
            num_sequences = len({chunk.sequence_id for chunk in partition_chunks})
            lower_bound = bin_count_lower_bound(
                np.array([chunk.length for chunk in partition_chunks]), 100
            )
            partition_stats = {
                (chunk.partition_sequences, chunk.partition_lower_bound)
                for chunk in partition_chunks
            }
            assert (
                partition_stats == {(num_sequences, lower_bound)}
                and len(partition_chunks) < 200
            )
    assert sequence_counts[1] < sequence_counts[0]


def test_isolates_unpackable_lengths_and_overwrites_existing_offsets(spark):
    rows = [(length, "old", "mine") for length in (None, 0, 3, 3, 4, 10, 11)]
    packed_df = pack_chunks(
        make_df(spark, rows, "length int, offset string, item string"), 10
    )
    assert packed_df.select("sequence_id").distinct().count() == 5
    assert collect_tuples(
        packed_df.filter("partition = 0"), "length", "offset", "item"
    ) == [
        (3, 4, "mine"),
        (3, 7, "mine"),
        (4, 0, "mine"),
    ]


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), vocabulary, 8), 8).collect()
        == []
    )
