"""Test that packing includes every token exactly once, leaves no gaps and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm import jobs, packing, patterns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan, records


def split_into_chunks(ids, capacity):
    ids = np.array([*ids, 0], "<u4")
    boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    return [
        (n, start, end - start, ids[start:end].tobytes())
        for n, (start, end) in enumerate(pairwise(boundaries))
    ]


def sequence_lengths(packed_df, capacity):
    lengths = defaultdict(int)
    for row in packed_df.orderBy("sequence_id", "offset").collect():
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert list(lengths) == list(range(len(lengths)))
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 30, 10**12]), min_size=1, max_size=40))
def test_plan_has_one_slot_per_piece(counts):
    slot_counts = Counter()
    for slots, repeats in patterns.plan_layouts(np.array([0, *counts])):
        assert 0 < sum(length * copies for length, copies in slots) <= len(counts)
        for length, copies in slots:
            slot_counts[length] += copies * repeats
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([51, 26, 23] * 600 + [40, 30, 30] * 300, minlength=101)
    assert (
        sum(layout.repeats for layout in patterns.best_fit_decreasing(histogram)) > 1000
    )
    assert sum(layout.repeats for layout in patterns.plan_layouts(histogram)) == 900


def count_sequences(plan):
    return sum(layout.repeats for layout in plan)


def min_sequence_count(lengths, capacity):
    """Find the minimum sequence count by trying each piece in every open sequence and in a new one."""
    states = {()}
    for length in lengths:
        candidates = (
            (*state[:i], used + length, *state[i + 1 :])
            for state in states
            for i, used in enumerate((*state, 0))
        )
        states = {
            tuple(sorted(state)) for state in candidates if max(state) <= capacity
        }
    return min(map(len, states))


def test_small_plans_are_within_one_sequence_of_optimum():
    rng = np.random.default_rng(1)
    excess_counts = Counter()
    for lengths in rng.integers(2, 14, (200, 9)).tolist():
        plan = patterns.plan_layouts(np.bincount(lengths, minlength=21))
        excess_counts[count_sequences(plan) - min_sequence_count(lengths, 20)] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 195


def test_fit_reaches_least_squares_optimum_over_all_triples():
    for histogram in np.random.default_rng(2).integers(1, 90, (8, 10)) * (
        np.arange(10) > 1
    ):
        triples = [
            triple[::-1]
            for triple in combinations_with_replacement(range(2, 10), 3)
            if sum(triple) == 9
        ]
        columns = [
            np.bincount(pattern, minlength=10)
            for pattern in {*patterns.generate_paired_patterns(histogram), *triples}
        ]
        submatrices = (
            np.transpose(subset)
            for size in range(len(columns))
            for subset in combinations(columns, size + 1)
        )
        min_error = min(
            np.sum(
                (matrix @ np.linalg.lstsq(matrix, histogram)[0].clip(0) - histogram)
                ** 2
            )
            for matrix in submatrices
        )
        fitted = sum(
            repeats * np.bincount(pattern, minlength=10)
            for pattern, repeats in zip(*patterns.fit_patterns(histogram))
        )
        assert np.sum((fitted - histogram) ** 2) == pytest.approx(
            min_error, rel=patterns.TOLERANCE, abs=0.01
        )


def test_plan_uses_no_more_sequences_than_best_fit():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 2049, 10**6))
    assert count_sequences(patterns.plan_layouts(histogram)) <= count_sequences(
        patterns.best_fit_decreasing(histogram)
    )


def test_packing_does_not_shuffle_token_ids(spark):
    assert "Exchange" not in physical_plan(
        packing.pack_pieces(
            packing.tokenize_into_pieces(make_documents_df(spark, [(1, "a b")]))
        )
    )


def test_edge_case_duplicate_and_long_documents_round_trip_through_sequences(
    spark, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(1, 9))] * 60,
        (None, generate_text(2, 20_000)),
    ]
    rows += [(100 + n, generate_text(n, n)) for n in range(80)] + [
        (200 + n, " a" * n) for n in (62, 63, 64, 127, 128)
    ]
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_chunks(library_ids(text), 64)
    ]
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), 64
    )
    packed_df = packing.pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert_rows(packed_df.select(pieces_df.columns), expected)
    sequence_lengths(packed_df, 64)

    unpacked = Counter()
    for _, ids, offsets, doc_ids in packing.assemble_sequences(packed_df).collect():
        for doc_id, (start, end) in zip(doc_ids, pairwise([*offsets, len(ids) // 4])):
            unpacked[doc_id, bytes(ids[4 * start : 4 * end])] += 1
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


def test_sample_packing_efficiency_is_at_least_99_percent(
    spark, sample_dir, library_ids
):
    packed_df = jobs.packed_documents(spark, sample_dir)
    expected = [
        (row["doc_id"], *metadata, zlib.crc32(ids))
        for row in records(sample_dir, "documents")
        for *metadata, ids in split_into_chunks(library_ids(row["text"]), 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert np.mean(sequence_lengths(packed_df, 2048)) >= 0.99 * 2048


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        packing.pack_pieces(frame(spark, [(5,), (length,)], length="int64"), 10)
