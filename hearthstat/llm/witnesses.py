"""An append-only Merkle tree that incrementally builds an inclusion proof (witness) for each leaf."""

from collections import defaultdict
from hashlib import sha256
from typing import NamedTuple

# One (left, right) pair of concatenated sibling digests per level, ordered from leaf to root.
Witness = list[tuple[str, str]]


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[Witness]


def compute_tree_height(num_leaves: int, arity: int) -> int:
    """Return the number of hashing levels needed to reduce ``num_leaves`` nodes to a single root."""
    return (
        0
        if num_leaves <= 1
        else 1 + compute_tree_height(-(-num_leaves // arity), arity)
    )


class IncrementalMerkleTree:
    """A Merkle tree that stores only its frontier: the subtrees at each level that have no parent yet.

    Each subtree holds the partial witnesses of its leaves. Once a sibling group is complete,
    those witnesses are extended by one level and moved to the parent.
    """

    def __init__(self, arity: int):
        self._arity = arity
        self._waiting: dict[int, list[_Subtree]] = defaultdict(list)

    def append(self, digest: str) -> Witness:
        """Append a leaf and return its witness, which starts empty and is extended in place as the tree grows."""
        witness = []
        self._add(0, _Subtree(digest, [witness]))
        return witness

    def close(self, height: int) -> str:
        """Hash all incomplete sibling groups, including single nodes, up to ``height`` and return the root digest."""
        for level in range(height):
            if self._waiting[level]:
                self._complete(level)
        (root,) = self._waiting[height]
        return root.digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        self._waiting[level].append(subtree)
        if len(self._waiting[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings = self._waiting.pop(level)
        digests = [subtree.digest for subtree in siblings]
        leaf_witnesses = []
        for i, subtree in enumerate(siblings):
            proof_step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in subtree.witnesses:
                witness.append(proof_step)
            leaf_witnesses += subtree.witnesses
        self._add(
            level + 1,
            _Subtree(sha256("".join(digests).encode()).hexdigest(), leaf_witnesses),
        )
