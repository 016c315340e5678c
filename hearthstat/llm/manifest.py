"""Merkle manifest for a dataset: a single root hash covering all rows, and a short inclusion proof per row.

Each group of rows has its own tree, and the groups' subroots form a top-level tree. Nodes are
appended to an `IncrementalMerkleTree` in aligned blocks, one block at a time per task. Block roots are
hashed the same way, tier by tier, and their witnesses then extend those of the nodes below them.
Only digests are shuffled, and no single task has to process a large group or a large number of groups.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hearthstat.llm.rows import sort_and_index_partitions, exclusive_running_sum
from hearthstat.llm.witnesses import IncrementalMerkleTree, Witness, compute_tree_height
from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.sources.workspace import materialize, ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
BLOCK_LEVELS = 3

# ``position`` is a node's index among the ``width`` nodes in one tier of its ``tree``.
_NODE_SCHEMA = "tree long, position long, width long, digest string"
_PROOF_SCHEMA = (
    "subroot string, root string, witness array<struct<left: string, right: string>>"
)
_WITNESS_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_witness(leaf_col: str, witness_col: str = "witness") -> Column:
    """Recompute the Merkle root from a leaf and its witness, which is sufficient to verify a single row."""
    return F.aggregate(
        witness_col,
        leaf_col,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(witness_col: str = "witness") -> Column:
    """Return the SHA-256 of a witness's sibling digests, concatenated bottom-up and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(
                witness_col, lambda step: F.concat(step["left"], step["right"])
            ),
            "",
        ),
        256,
    )


class MerkleManifest:
    """Merkle tree over the `leaf_digest` of every row in ``docs``. The input is read only once.

    Within each ``group``, leaves are sorted by ``key``. Each run of ``arity`` nodes, including a shorter
    final run, is replaced by the SHA-256 of its concatenated hex digests until one node remains: the
    group's subroot. The subroots, sorted by group in byte order, are combined the same way into the
    root. ``block_levels`` only controls the size of the blocks that a task processes.

    Null groups and keys sort first, ties are broken by leaf digest, and duplicate rows each get a leaf.
    Null and empty fields hash differently, and texts are hashed in full. Columns other than ``fields``,
    ``group`` and ``key`` are ignored. With a single row the leaf is the root, and empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        group_col: str = "lang",
        key: str = "doc_id",
        arity: int = ARITY,
        block_levels: int = BLOCK_LEVELS,
    ):
        if arity < 2 or block_levels < 1:
            raise ValueError("arity must be at least 2, and block_levels at least 1")
        ship_package(docs.sparkSession)
        self._fields = fields
        self._key = key
        self._tiers = _TieredTrees(arity, block_levels)
        # Materialize first, because sorting samples its input and would otherwise hash the texts twice.
        hashed_df = materialize(
            docs.select(F.struct(group_col).alias("group"), *self._id_and_digest()),
            "leaves",
        )
        sorted_df = sort_and_index_partitions(
            hashed_df, ["group", "id", "digest"], "leaves"
        )
        offsets_df = materialize(_compute_group_offsets(sorted_df), "leaf-runs")
        position = F.col("earlier") + F.col("place") - F.col("first_place")
        indexed_df = sorted_df.join(offsets_df, ["part", "group"]).withColumn(
            "position", position
        )
        self._leaves = indexed_df.select("tree", "position", "width", "digest", "id")

        max_width, num_groups = (
            value or 0
            for value in offsets_df.agg(F.max("width"), F.max("tree") + 1).first()
        )
        self._blocks_proved = self._prove_blocks(max_width, num_groups)

    def proofs(self) -> DataFrame:
        """Return each row's key, ``leaf``, ``subroot``, ``root`` and ``witness``, for `compute_root_from_witness`."""
        proofs_df = self._tiers.descend(self._leaves, self._blocks_proved)
        return proofs_df.select(
            "id.*", F.col("digest").alias("leaf"), "subroot", "root", "witness"
        )

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a dataset copy row by row, returning key, leaf, subroot, root, proof_sha256, folded_root, verified.

        Each manifest leaf is compared with the row in ``copy_df`` that has the same key, preferring an
        exact match and falling back to the smallest leaf digest. ``folded_root`` is recomputed from that
        row and the manifest's witness, and is null if the row is missing. A key found only in the copy is
        returned once, unverified and with null digests. Duplicate counts in the copy are not checked.
        """
        copy_leaves_df = materialize(
            copy_df.select(self._id_and_digest()).distinct(), "offered-leaves"
        )
        min_digests_df = copy_leaves_df.groupBy("id").agg(
            F.min("digest").alias("least")
        )
        hot_ids = HotKeys(self._leaves, ["id"])
        joined_df = salted_join(
            self._leaves,
            copy_leaves_df.withColumn("same", F.col("digest")),
            ["id", "digest"],
            "left",
        )
        joined_df = salted_join(
            joined_df, min_digests_df, ["id"], "left", hot_left=hot_ids
        )
        leaves_df = joined_df.select(
            *self._leaves.columns, F.coalesce("same", "least").alias("offered")
        )
        recomputed_df = self._tiers.descend(leaves_df, self._blocks_proved).select(
            "id.*",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            proof_digest().alias("proof_sha256"),
            compute_root_from_witness("offered").alias("folded_root"),
        )
        ids_df = copy_leaves_df.select("id", F.lit(False).alias("listed")).union(
            self._leaves.select("id", F.lit(True))
        )
        unmatched_df = (
            ids_df.groupBy("id")
            .agg(F.bool_or("listed").alias("listed"))
            .filter("NOT listed")
            .select("id.*")
        )
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return recomputed_df.unionByName(
            unmatched_df, allowMissingColumns=True
        ).withColumn("verified", is_verified)

    def _id_and_digest(self) -> list[Column]:
        """Return the id and leaf digest columns. The key is wrapped in a struct to make joins null-safe."""
        return [
            F.struct(self._key).alias("id"),
            leaf_digest(self._fields).alias("digest"),
        ]

    def _prove_blocks(self, max_width: int, num_groups: int) -> DataFrame:
        """Compute the subroot, root and witness for the root of each leaf block."""
        tiers = self._tiers
        *group_tiers, subroots_df = tiers.climb(
            tiers.block_roots(self._leaves), tiers.blocks_in(max_width)
        )
        top_leaves_df = subroots_df.selectExpr(
            "0L AS tree", "tree AS position", f"{num_groups}L AS width", "digest"
        )
        *top_tiers, root_df = tiers.climb(top_leaves_df, num_groups)

        empty_witness = F.array().cast("array<struct<left: string, right: string>>")
        proofs_df = root_df.withColumns(
            {
                "subroot": F.col("digest"),
                "root": F.col("digest"),
                "witness": empty_witness,
            }
        )
        for nodes in reversed(top_tiers):
            proofs_df = tiers.descend(nodes, proofs_df)
        proofs_df = proofs_df.selectExpr(
            "position AS tree", "0L AS position", "digest AS subroot", "root", "witness"
        )
        for nodes in reversed(group_tiers):
            proofs_df = tiers.descend(nodes, proofs_df)
        return materialize(proofs_df, "block-witnesses")


def _compute_group_offsets(sorted_df: DataFrame) -> DataFrame:
    """Return the leaf offset (``earlier``), group size (``width``) and group index (``tree``) per partition and group.

    Each window holds at most one row per partition, or the groups of a single partition.
    """
    group_window = Window.partitionBy("group")
    runs_df = (
        sorted_df.groupBy("part", "group")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("rows"))
        .withColumns(
            {
                "earlier": exclusive_running_sum("rows", group_window.orderBy("part")),
                "width": F.sum("rows").over(group_window),
            }
        )
        .withColumn(
            "begun",
            F.count_if(F.col("earlier") == 0).over(
                Window.partitionBy("part").orderBy("first_place")
            ),
        )
    )
    group_counts_df = runs_df.groupBy("part").agg(F.max("begun").alias("begun"))
    offsets_df = group_counts_df.select(
        "part",
        exclusive_running_sum("begun", Window.orderBy("part")).alias("begun_before"),
    )
    return runs_df.join(F.broadcast(offsets_df), "part").withColumn(
        "tree", F.col("begun_before") + F.col("begun") - 1
    )


class _TieredTrees:
    """Merkle trees split into tiers of ``block_levels`` levels, where each block of nodes is a whole subtree."""

    def __init__(self, arity: int, block_levels: int):
        self._arity = arity
        self._levels = block_levels
        self._block_size = arity**block_levels

    def blocks_in(self, width: int) -> int:
        """Return the number of blocks needed to hold ``width`` nodes."""
        return -(-width // self._block_size)

    def block_roots(self, nodes: DataFrame) -> DataFrame:
        """Compute and materialize the root of each block of ``nodes``, forming the next tier up."""

        def compute_block_root(block: pa.Table) -> pa.Table:
            tree, position, width = (
                block[name][0].as_py() for name in ("tree", "block", "width")
            )
            digest, _ = self._append_all(block.sort_by("position"))
            root = {
                "tree": tree,
                "position": position,
                "width": self.blocks_in(width),
                "digest": digest,
            }
            return pa.Table.from_pylist([root])

        blocks = self._blocks(nodes.select("tree", "position", "width", "digest"))
        return materialize(
            blocks.applyInArrow(compute_block_root, _NODE_SCHEMA), "block-roots"
        )

    def climb(self, nodes: DataFrame, max_width: int) -> list[DataFrame]:
        """Return ``nodes`` and every tier above it, ending with the tier that has one node per tree."""
        return (
            [nodes]
            if max_width <= 1
            else [
                nodes,
                *self.climb(self.block_roots(nodes), self.blocks_in(max_width)),
            ]
        )

    def descend(self, nodes: DataFrame, parent_proofs_df: DataFrame) -> DataFrame:
        """Compute each node's witness within its block and append the block root's from ``parent_proofs_df``."""

        def extend_witnesses(block: pa.Table, parents: pa.Table) -> pa.Table:
            block, (parent,) = block.sort_by("position"), parents.to_pylist()
            _, witnesses = self._append_all(block)
            parent_witness = [
                (step["left"], step["right"]) for step in parent["witness"]
            ]
            for name in ("subroot", "root"):
                block = block.append_column(name, pa.repeat(parent[name], len(block)))
            full_witnesses = pa.array(
                [witness + parent_witness for witness in witnesses], _WITNESS_TYPE
            )
            return block.drop_columns("block").append_column("witness", full_witnesses)

        parents = parent_proofs_df.withColumnRenamed("position", "block").groupBy(
            "tree", "block"
        )
        return (
            self._blocks(nodes)
            .cogroup(parents)
            .applyInArrow(extend_witnesses, f"{nodes.schema.toDDL()}, {_PROOF_SCHEMA}")
        )

    def _blocks(self, nodes: DataFrame) -> GroupedData:
        return nodes.withColumn(
            "block", F.expr(f"position DIV {self._block_size}")
        ).groupBy("tree", "block")

    def _append_all(self, block: pa.Table) -> tuple[str, list[Witness]]:
        """Return a block's root and witnesses.

        A tree's last block is hashed to the same height as its full blocks. If it is the tree's only
        block, hashing stops as soon as a single node remains.
        """
        tree = IncrementalMerkleTree(self._arity)
        witnesses = [tree.append(digest) for digest in block["digest"].to_pylist()]
        return (
            tree.close(
                min(
                    compute_tree_height(block["width"][0].as_py(), self._arity),
                    self._levels,
                )
            ),
            witnesses,
        )
