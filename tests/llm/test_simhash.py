"""Test SimHash grouping against bit-by-bit reference fingerprints and brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from hearthstat.llm import jobs, simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan, records


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(values, radius):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    components = connected_components(fingerprints, brute_force_edges(fingerprints, 3))
    min_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, f"{fingerprint:016x}", min_ids.get(components[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


def random_walk_fingerprints(count):
    """Generate random walks of up to five bit flips per step, some within one block to skew a bucket."""
    rng, values = Random(2), [0, 2**64 - 1]
    while len(values) < count:
        flipped_bits = rng.sample(range(rng.choice([16, 64])), rng.randint(1, 5))
        values.append(
            rng.choice([rng.getrandbits(64), *values[-9:]])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize(
    "radius, lane_rows, slab_rows",
    [(3, 4096, 1 << 16), (3, 200, 30), (6, 10, 7), (0, 50, 20)],
)
def test_spanning_edges_match_brute_force_components(
    spark, without_broadcast, radius, lane_rows, slab_rows
):
    values = random_walk_fingerprints(900).view(np.int64).tolist()
    fingerprints_df = frame(spark, [(value,) for value in values], fingerprint="int64")
    edges = simhash.find_spanning_edges(
        fingerprints_df, radius, lane_rows, slab_rows
    ).collect()
    assert connected_components(values, edges) == connected_components(
        values, brute_force_edges(values, radius)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_within_radius_match_on_at_least_one_mask(radius):
    masks = simhash.build_bucket_masks(radius)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(difference & mask == 0 for mask in masks)


def test_masks_are_wide_enough_for_a_hundred_billion_fingerprints():
    min_mask_bits = min(
        (mask % 2**64).bit_count() for mask in simhash.build_bucket_masks(3)
    )
    assert 2**min_mask_bits * simhash.MAX_BUCKET_ROWS > 10**11


def test_distant_tiles_are_pruned_without_missing_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    values = random_walk_fingerprints(640)
    all_indices = np.arange(len(values))
    tile_matches = list(
        simhash.find_pairs_within_radius(values, all_indices, all_indices, 3)
    )
    pairs = (pair for matches in tile_matches for pair in zip(*matches))
    actual_edges = {
        frozenset(values[[left, right]].tolist())
        for left, right in pairs
        if left != right
    }
    assert actual_edges == set(map(frozenset, brute_force_edges(values.tolist(), 3)))
    assert len(tile_matches) < 0.6 * 40 * 41 / 2


def test_deduplicates_edge_case_repeated_and_long_documents(spark, without_broadcast):
    base_text = generate_text(1, 700)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 - n, f"{base_text} {generate_text(n, 2)}") for n in range(40)),
        (200, generate_text(2, 80_000)),
    ]
    rows += [
        (300, "Twice Over"),
        (None, "twice  over"),
        (None, "no id at all"),
    ] * 30 + [(300, "same id, other text")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = reference_groups(rows)
    assert_rows(simhash.find_near_duplicate_groups(docs_df), expected)
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert "Exchange" not in physical_plan(deduplicated_df)
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in canonical_rows]
    )


def test_sample_data_groups_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    assert_rows(
        jobs.near_duplicate_documents(spark, sample_dir), reference_groups(rows)
    )
