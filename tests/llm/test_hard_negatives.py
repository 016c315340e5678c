"""Test hard negative mining against brute-force pairwise scoring in pure Python. All vectors are synthetic."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthstat.llm.hard_negatives import mine_hard_negatives
from hearthstat.llm.vertical_scan import VerticalBlock
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    frame,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan


def make_embeddings_df(spark, rows, label_type="int32"):
    return frame(
        spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()), label=label_type
    )


def brute_force_triplets(rows, anchor_every, num_positives=5, num_negatives=3):
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows_desc = sorted(valid_rows, key=lambda row: (row[2], row[1]), reverse=True)
    vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows_desc
    }
    triplets = []
    for anchor_id, (anchor, anchor_label) in vectors.items():
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, (vector, label) in vectors.items()
            if anchor_id % anchor_every == 0
            and vec_id != anchor_id
            and len(vector) == len(anchor)
        ]
        ranked = sorted(
            (row for row in scored if -(2**63) <= row[0] < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:num_positives]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 50 * positive_score <= 100 * row[0] <= 95 * positive_score
            ]
            for rank, (score, vec_id, _) in enumerate(negatives[:num_negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triplets)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(0, 20),
    st.sampled_from([1, 3, 100, 457, 5000, 2**40]),
    st.integers(1, 4),
)
def test_scan_returns_top_k_rows_per_score_range(seed, dims, max_value, k):
    rng = np.random.default_rng(seed)
    rows, anchors = (
        rng.integers(-max_value, max_value + 1, (size, dims)) for size in (60, 1)
    )
    scores = (rows.astype(object) @ anchors[0].astype(object)).tolist()
    eligible = rng.random(60) < 0.8
    score_ranges = [
        (-(2**200), 2**200),
        (2**199, 2**200),
        *((scores[i], scores[i + 1]) for i in range(4)),
    ]

    ranked = sorted(
        ((row, scores[row]) for row in np.flatnonzero(eligible)),
        key=lambda hit: (-hit[1], hit[0]),
    )
    expected = [
        [hit for hit in ranked if low <= hit[1] <= high][:k]
        for low, high in score_ranges
    ]
    assert (
        VerticalBlock(rows.astype(float), anchors.astype(float)).best(
            0, eligible, score_ranges, k
        )
        == expected
    )


@pytest.mark.parametrize("largest", [2**10, 2**10 - 1, 2**13, 2**24, 2**25])
@pytest.mark.parametrize("eligible_every", [1, 9])
def test_consecutive_scores_stay_distinct_in_every_dtype(largest, eligible_every):
    rows = np.array(
        [[largest, largest, -largest, offset] for offset in range(-45, 45)], float
    )
    block = VerticalBlock(rows, np.array([[largest, largest, -largest, 1]], float))
    eligible = np.arange(90) % eligible_every == 0
    base_score = 3 * largest**2
    expected = [
        (45 - step * eligible_every, base_score - step * eligible_every)
        for step in range(3)
    ]
    assert block.best(0, eligible, [(base_score - 40, base_score)], 3) == [expected]


def test_scan_prunes_rows_that_cannot_reach_top_k():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(5000, 64)) * 256 * 0.9 ** rng.permutation(64))
    block = VerticalBlock(rows, rows[:1])
    block.best(0, np.ones(5000, bool), [(0, 2**40)], 5)
    assert block.values_read < rows.size / 3


@pytest.mark.parametrize("block_values", [300, 1 << 20])
def test_handles_ties_duplicates_and_edge_cases(spark, without_broadcast, block_values):
    rng = Random(3)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 300 for _ in range(6)], vec_id % 3)
        for vec_id in range(-20, 150)
    ]
    rows += [(vec_id, [0.01] * 6, vec_id % 2) for vec_id in range(200, 280)]
    rows += [
        (vec_id, [rng.gauss(0, 1) for _ in range(3)], vec_id % 4)
        for vec_id in range(300, 360)
    ]
    rows += [
        (400 + 3 * i + copy, vector, copy // 2)
        for i, vector in enumerate(EDGE_CASE_VECTORS)
        for copy in range(3)
    ]
    rows += [
        (None, [0.01] * 6, 0),
        (500, [0.01] * 6, None),
        (504, [0.01] * 6, 77),
        (0, [0.5] * 6, 2),
        *rows[:30],
    ]

    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows)
    ).repartition(5)
    triplets_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 4 == 0, block_values=block_values
    )
    expected = brute_force_triplets(rows, 4)
    assert len(expected) > 800
    assert sorted(collect_tuples(triplets_df)) == expected


def test_score_range_is_inclusive_and_string_labels_are_supported(spark):
    scores = {
        1: ("cat", 100),
        2: ("dog", 96),
        3: ("dog", 95),
        4: ("dog", 50),
        5: ("dog", 49),
        6: ("cat", -10),
    }
    rows = [
        (0, [1 / 256], "cat"),
        *((vec_id, [score / 256], label) for vec_id, (label, score) in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, [*rows, (7, [-7 / 256], "dog")], "string"),
        F.col("vec_id") == 0,
    )
    assert sorted(collect_tuples(triplets_df)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_plan_uses_partial_top_k_without_broadcast_or_cross_join(spark):
    plan = physical_plan(
        mine_hard_negatives(make_embeddings_df(spark, [(1, [1.0], 1)]), F.lit(True))
    )
    assert "row_number(), 5, Partial" in plan and "row_number(), 3, Partial" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(2, None, 1)]])
def test_returns_no_rows_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, rows), F.col("vec_id") == 2
        ).collect()
        == []
    )
