"""Pure-Python reference implementation of the Merkle tree, built level by level."""

from hashlib import sha256
from itertools import groupby


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    """Return the leaf hash of a (doc_id, source, lang, n_chars, text) row."""
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the root and each node's proof path: its (left, right) siblings at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, path in enumerate(paths):
            node_idx = leaf_idx // span
            start = node_idx - node_idx % arity
            path.append(
                (
                    "".join(nodes[start:node_idx]),
                    "".join(nodes[node_idx + 1 : start + arity]),
                )
            )
        nodes, span = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], paths


def compute_root_from_proof(leaf, path):
    for left, right in path:
        leaf = digest(left, leaf, right)
    return leaf


def build_proofs(rows, arity=8):
    """Return a (row, leaf, subroot, root, path) tuple for every row."""

    def language_key(row):
        return row[2] is not None, (row[2] or "").encode()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            language_key(row),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(row),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, language_key)]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in group], arity) for group in groups
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, hash_leaf(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    ]


def expected_verification_results(rows, transform):
    """Return the expected results of verifying ``transform(row)`` for each row, where None means a missing row."""
    results = []
    for row, leaf, subroot, root, path in build_proofs(rows):
        computed_root = transform(row) and compute_root_from_proof(
            hash_leaf(transform(row)), path
        )
        results.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                digest(*map("".join, path)),
                computed_root,
                computed_root == root,
            )
        )
    return results
