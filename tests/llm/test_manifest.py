"""Test the Merkle manifest against a reference tree built level by level, using synthetic documents and edits."""

import pytest

from hearthstat.llm.manifest import MerkleManifest, compute_root_from_witness
from hearthstat.llm.witnesses import IncrementalMerkleTree, compute_tree_height
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.merkle_by_hand import (
    digest,
    build_proofs,
    build_merkle_tree,
    expected_verification_results,
)
from tests.support.compare import assert_rows


def make_documents_df(spark, rows):
    return frame(
        spark,
        rows,
        doc_id="int64",
        source="string",
        lang="string",
        n_chars="int64",
        text="string",
    )


def make_edge_case_rows():
    doc_counts = {
        "en": 130,
        "de": 64,
        "Z": 65,
        "é": 8,
        "": 9,
        None: 3,
        "￿": 1,
        "🙂": 2,
        "a": 1,
        "b": 1,
        "c": 1,
    }
    languages = [lang for lang, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i * 37 % 1009 - 50, "web", lang, i, generate_text(i, 3))
        for i, lang in enumerate(languages)
    ]
    rows += [
        (2000 + i, None, "en", None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    return rows + [
        (None,) * 5,
        (None, "-", "en", 0, "1:x"),
        (2000, "web", "en", 1, "same id"),
        *[rows[0]] * 150,
    ]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_incremental_tree_matches_reference_root_and_witnesses(arity):
    for num_leaves in range(1, 80):
        nodes, tree = [
            digest(str(i)) for i in range(num_leaves)
        ], IncrementalMerkleTree(arity)
        witnesses = [tree.append(node) for node in nodes]
        assert (
            tree.close(compute_tree_height(num_leaves, arity)),
            witnesses,
        ) == build_merkle_tree(nodes, arity)


def test_witness_grows_when_sibling_subtree_is_complete():
    tree = IncrementalMerkleTree(2)
    witness, lengths = tree.append("a"), []
    for node in "bcdefgh":
        tree.append(node)
        lengths.append(len(witness))
    assert lengths == [1, 1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize("arity, block_levels", [(8, 4), (8, 1), (2, 3)])
def test_proofs_are_independent_of_block_size_and_partitioning(
    spark, without_broadcast, arity, block_levels
):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).repartition(5)
    proofs_df = MerkleManifest(docs, arity=arity, block_levels=block_levels).proofs()
    expected = [
        (
            row[0],
            leaf,
            subroot,
            root,
            [{"left": left, "right": right} for left, right in path],
            root,
        )
        for row, leaf, subroot, root, path in build_proofs(make_edge_case_rows(), arity)
    ]
    assert_rows(
        proofs_df.withColumn("folded", compute_root_from_witness("leaf")), expected
    )


def test_modified_missing_and_added_rows_fail_verification(spark, without_broadcast):
    def apply_changes(row):
        changes = {
            2001: (*row[:4], None),
            2002: None,
            2004: (*row[:4], "X"),
            2005: (row[0], "", *row[2:]),
        }
        return changes.get(row[0], row)

    rows = make_edge_case_rows()
    modified_df = make_documents_df(
        spark,
        [*filter(None, map(apply_changes, rows)), *[(9999, "web", "en", 3, "new")] * 2],
    )
    result_df = MerkleManifest(make_documents_df(spark, rows)).verify(
        with_conflicting_columns(modified_df)
    )
    assert_rows(
        result_df,
        [
            *expected_verification_results(rows, apply_changes),
            (9999, *[None] * 5, False),
        ],
    )


def test_root_equals_leaf_hash_for_single_row(spark):
    docs = make_documents_df(spark, [(7, None, "en", 2, "né")])
    leaf = digest("1:7-2:en1:23:né")
    assert_rows(
        MerkleManifest(docs).verify(docs), [(7, leaf, leaf, leaf, digest(), leaf, True)]
    )
