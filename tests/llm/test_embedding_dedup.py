"""Test embedding deduplication against brute-force pairwise cosine similarity. All vectors are synthetic."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthstat.catalog import load_reference_sql
from hearthstat.llm import embedding_dedup, jobs, subspaces
from hearthstat.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import EDGE_CASE_VECTORS, frame, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows


def make_embeddings_df(spark, rows):
    return frame(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))


def generate_clustered_vectors(seed, count, dims):
    """Generate clustered vectors of varying magnitude, with many pairwise cosine similarities near 0.9."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 12, dims))[
        rng.integers(0, count // 12, count)
    ]
    return (centroids + 0.35 * rng.normal(size=(count, dims))) * 10.0 ** rng.integers(
        -3, 4, (count, 1)
    )


def cosine_similarity(left, right):
    if not (
        left
        and right
        and len(left) == len(right)
        and all(x is not None and math.isfinite(x) for x in left + right)
    ):
        return -math.inf
    norms = math.hypot(*left), math.hypot(*right)
    return (
        math.fsum(a / norms[0] * (b / norms[1]) for a, b in zip(left, right))
        if all(norms)
        else -math.inf
    )


def brute_force_dedup(rows, threshold=0.9):
    degrees = Counter()
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if cosine_similarity(rows[left][1], rows[right][1]) >= threshold:
            degrees.update((left, right))
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (vec_id, degrees[i], group_ids[i], vec_id == group_ids[i])
        for i, (vec_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "length, block_dims", [(64, 16), (64, 4), (24, 8), (3, 16), (2, 1), (1, 16)]
)
@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.99])
def test_each_similar_pair_is_found_in_exactly_one_block_and_cell(
    monkeypatch, length, block_dims, threshold
):
    monkeypatch.setattr(subspaces, "TILE_ROWS", 8)
    monkeypatch.setattr(subspaces, "PARTNERS_AT_ONCE", 50)
    vectors = generate_clustered_vectors(length, 240, length)
    geometry = subspaces.Subspaces(length, threshold, block_dims)
    pairs = []
    for block, points in enumerate(geometry.rotate(vectors)):
        point_indices, cells, is_replica = geometry.cells_within_reach(points, bits=4)
        for cell in set(cells):
            members = point_indices[cells == cell]
            for rows, candidates, is_match in geometry.links(
                vectors[members], block, ~is_replica[cells == cell], True
            ):
                pairs += [
                    sorted((members[rows[i]], members[candidates[j]]))
                    for i, j in np.argwhere(is_match)
                ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        sorted(pairs)
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    )


def test_rotation_is_independent_of_batching():
    vectors = generate_clustered_vectors(1, 5000, 50)
    geometry = subspaces.Subspaces(50, 0.9, 16)
    batched = geometry.rotate(vectors)
    assert all(
        np.array_equal(geometry.rotate(vectors[i : i + 1])[:, 0], batched[:, i])
        for i in range(0, 5000, 7)
    )
    assert np.allclose(
        np.sqrt(np.square(batched).sum(axis=(0, 2))),
        subspaces.QUANTIZATION_SCALE,
        atol=4,
    )


def test_fine_grid_prunes_most_pairs():
    geometry = subspaces.Subspaces(64, 0.98, 16)
    points = geometry.rotate(np.random.default_rng(2).normal(size=(300, 64)))[0]
    assert len(geometry.cells_within_reach(points, bits=14)[0]) < 0.02 * 300 * 2**14


@pytest.mark.parametrize("slab_values", [1500, 1 << 22])
def test_handles_duplicates_transitive_matches_and_edge_cases(
    spark, without_broadcast, slab_values
):
    rows = list(enumerate(generate_clustered_vectors(5, 180, 24).tolist()))
    rows += [
        (200 + step, [math.cos(step / 3), math.sin(step / 3)]) for step in range(12)
    ]
    rows += [(300 + copy, rows[7][1]) for copy in range(90)]
    rows += [
        (400 + 2 * i + copy, vector)
        for i, vector in enumerate(EDGE_CASE_VECTORS)
        for copy in range(2)
    ]
    rows += [
        (None, rows[3][1]),
        (None, [5.0] * 7),
        (None, None),
        (-1, [1e300, 2e300, -1e299]),
        *rows[:5],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows)
    ).repartition(5)
    assert_rows(
        find_near_duplicate_vectors(embeddings_df, slab_values=slab_values),
        brute_force_dedup(rows),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [9, -3, -3, -1.000001])]
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_large_near_duplicate_cluster_is_split_into_bounded_tasks(spark, monkeypatch):
    cluster = 1 + np.random.default_rng(4).normal(size=(900, 8)) / 1000
    assign_tasks = embedding_dedup._meetings
    task_sizes = []

    def record_task_sizes(*args):
        tasks_df = assign_tasks(*args)
        task_sizes.extend(
            row["count"]
            for row in tasks_df.groupBy("block", "cell", "slab", "other_slab")
            .count()
            .collect()
        )
        return tasks_df

    monkeypatch.setattr(embedding_dedup, "_meetings", record_task_sizes)
    groups_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(cluster.tolist()))), slab_values=800
    )
    assert_rows(groups_df, [(vec_id, 899, 0, vec_id == 0) for vec_id in range(900)])
    assert max(task_sizes) < 300


def test_job_matches_reference_sql_with_near_duplicates(spark, tmp_path):
    vectors = pa.array(
        generate_clustered_vectors(9, 200, 64).tolist() + [None, [0.0] * 64],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"vec_id": range(202), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    groups_df = jobs.near_duplicate_embeddings(spark, str(tmp_path))
    assert not groups_df.filter("NOT kept").isEmpty()
    assert_matches_sql(
        groups_df, load_reference_sql(jobs.near_duplicate_embeddings), tmp_path
    )
