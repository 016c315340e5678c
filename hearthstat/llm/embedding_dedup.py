"""Group near-duplicate embeddings using an exact subspace pigeonhole join.

Identical vectors are deduplicated first. The distinct vectors are rotated, split into blocks of a
few dimensions, and range-joined block by block: each vector is assigned to its own cell of the
block's grid (as a resident) and probes the other cells within range (as a visitor). Each task
verifies its candidates on the full vectors and returns a count and at most one link per vector,
rather than every pair. Large cells are split into chunks (slabs), so task size stays bounded
regardless of the number of near-duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.forests import union_pairs
from hearthstat.llm.subspaces import Subspaces
from hearthstat.llm.vectors import as_matrix, group_by_vector_length, is_finite
from hearthstat.operators.components import connected_components
from hearthstat.operators.joins import salted_join
from hearthstat.operators.sizes import shuffle_partitions
from hearthstat.sources.workspace import materialize, ship_package

THRESHOLD = 0.9
BLOCK_DIMS = 16
# Each task holds two slabs of about this many vector components. The grid is sized for about half a slab per cell.
SLAB_VALUES = 1 << 22
MAX_CELL_ASSIGNMENTS_PER_BATCH = 1 << 20

_CELL_KEY_COLUMNS = ["length", "block", "cell"]
_CELL_ASSIGNMENT_TYPE = pa.struct(
    {"block": pa.int32(), "cell": pa.int64(), "is_visit": pa.bool_()}
)
# Probe slabs are numbered -1, -2, etc. A resident slab paired with the first one is also compared with itself.
_FIRST_PROBE_SLAB = -1


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_dims: int = BLOCK_DIMS,
    slab_values: int = SLAB_VALUES,
) -> DataFrame:
    """Return vec_id, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings`` (vec_id, embedding).

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``; no
    link is missed. Each connected component is identified by its smallest vec_id, and that row is
    kept. ``block_dims`` (a power of two) and ``slab_values`` only affect how the work is partitioned.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other and are all returned.
    A component's id is null only if all its ids are null. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 <= threshold <= 1 or block_dims < 1 or block_dims.bit_count() > 1:
        raise ValueError("threshold must be a cosine, and block_dims a power of two")
    ship_package(embeddings.sparkSession)
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    digest = F.when(is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256)))
    hashed = materialize(
        embeddings.select("vec_id", "embedding", digest.alias("digest")), "vectors"
    )
    vector_counts = (
        hashed.dropna(subset="digest")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    distinct_vectors = materialize(
        vector_counts.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    make_subspaces = partial(Subspaces, threshold=threshold, block_dims=block_dims)
    linked_nodes = materialize(
        _find_linked_nodes(
            distinct_vectors.select("node", "copies", "embedding"),
            make_subspaces,
            slab_values,
        ),
        "links",
    )
    grouped = salted_join(
        hashed.drop("embedding"),
        _build_duplicate_groups(distinct_vectors.drop("embedding"), linked_nodes),
        ["digest"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return grouped.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _build_duplicate_groups(
    distinct_vectors: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Return the link count and component id of each distinct vector that has an exact or near duplicate."""
    components = connected_components(
        linked_nodes.filter("node != root"), "node", "root"
    )
    links = linked_nodes.select("node", "links").unionByName(
        components, allowMissingColumns=True
    )
    node_stats = links.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("component").alias("component")
    )
    vector_stats = distinct_vectors.join(node_stats, "node", "left").select(
        "digest",
        "first_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    members = materialize(vector_stats.filter("n_links > 0"), "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return materialize(
        salted_join(members, component_ids, ["component"]).drop(
            "first_id", "component"
        ),
        "groups",
    )


def _find_linked_nodes(
    vectors: DataFrame, make_subspaces: Callable[[int], Subspaces], slab_values: int
) -> DataFrame:
    """Run the similarity join and return (node, links, root) rows.

    A node's ``links`` sum to its number of linked rows, and the (node, root) edges span each component.
    """
    length = F.size("embedding")
    bits = (
        2 * (vectors.agg(F.sum(length)).first()[0] or 0) // slab_values
    ).bit_length()

    def assign_batches_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in group_by_vector_length(batch, "embedding"):
                yield from _assign_cells(
                    rows, make_subspaces(len(rows["embedding"][0])), bits
                )

    def compare_slab_pair(slab_pair: pa.Table) -> pa.Table:
        return _compare_slabs(slab_pair, make_subspaces(slab_pair["length"][0].as_py()))

    schema = f"{vectors.schema.toDDL()}, places array<struct<block: int, cell: long, is_visit: boolean>>"
    assignments = materialize(
        vectors.mapInArrow(assign_batches_to_cells, schema).withColumn(
            "length", length
        ),
        "places",
    )
    slab_pairs = _meetings(
        assignments.select("*", F.inline("places")).drop("places"), slab_values
    )
    # Slab pairs are CPU-heavy for their size, so set the partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(vectors.sparkSession)
    keys = [*_CELL_KEY_COLUMNS, "slab", "other_slab"]
    return (
        slab_pairs.repartition(num_partitions, *keys)
        .groupBy(keys)
        .applyInArrow(compare_slab_pair, "node long, links long, root long")
    )


def _assign_cells(
    rows: pa.RecordBatch, subspaces: Subspaces, bits: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``places`` column listing each vector's resident and probe cells across all blocks."""
    batch_size = (MAX_CELL_ASSIGNMENTS_PER_BATCH >> bits) // subspaces.count + 1
    for start in range(0, len(rows), batch_size):
        batch = rows.slice(start, batch_size)
        cells_by_block = [
            subspaces.cells_within_reach(coords, bits)
            for coords in subspaces.rotate(as_matrix(batch["embedding"]))
        ]
        blocks = np.repeat(
            np.arange(subspaces.count, dtype=np.int32),
            [len(row_indices) for row_indices, _, _ in cells_by_block],
        )
        row_indices, cells, is_probe = map(np.concatenate, zip(*cells_by_block))
        assignments = pa.StructArray.from_arrays(
            [blocks, cells, is_probe], fields=list(_CELL_ASSIGNMENT_TYPE)
        ).take(np.argsort(row_indices))
        yield batch.append_column(
            "places",
            pa.ListArray.from_arrays(
                np.append(0, np.bincount(row_indices).cumsum()), assignments
            ),
        )


def _meetings(dealt: DataFrame, slab_values: int) -> DataFrame:
    """Pair each resident slab with every other slab in its cell. Two probe slabs are never paired."""

    def count_slabs(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) * F.col("length") / slab_values)

    is_probe = F.col("is_visit")
    node_hash = F.xxhash64("node")
    slab_counts = dealt.groupBy(_CELL_KEY_COLUMNS).agg(
        count_slabs(~is_probe).alias("resident_slabs"),
        F.greatest(count_slabs(is_probe), F.lit(1)).alias("visitor_slabs"),
    )
    with_slab_counts = salted_join(
        dealt,
        materialize(slab_counts.filter("resident_slabs > 0"), "cells"),
        _CELL_KEY_COLUMNS,
    )
    slab_id = F.when(
        is_probe, _FIRST_PROBE_SLAB - F.pmod(node_hash, "visitor_slabs")
    ).otherwise(F.pmod(node_hash, "resident_slabs"))
    candidate_slabs = F.sequence(
        F.when(is_probe, 0).otherwise(-F.col("visitor_slabs")),
        F.col("resident_slabs") - 1,
    )
    return with_slab_counts.withColumns(
        {"own": slab_id, "other": F.explode(F.array_remove(candidate_slabs, slab_id))}
    ).select(
        *_CELL_KEY_COLUMNS,
        F.greatest("own", "other").alias("slab"),
        F.least("own", "other").alias("other_slab"),
        (F.col("own") > F.col("other")).alias("is_resident"),
        "node",
        "copies",
        "embedding",
    )


def _compare_slabs(slab_pair: pa.Table, subspaces: Subspaces) -> pa.Table:
    nodes, copies, is_resident = (
        slab_pair[name].to_numpy() for name in ("node", "copies", "is_resident")
    )
    block = slab_pair["block"][0].as_py()
    self_join_residents = slab_pair["other_slab"][0].as_py() == _FIRST_PROBE_SLAB
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, candidates, is_linked in subspaces.links(
        as_matrix(slab_pair["embedding"]), block, is_resident, self_join_residents
    ):
        link_counts[rows] += is_linked @ copies[candidates]
        link_counts[candidates] += copies[rows] @ is_linked
        left, right = np.nonzero(is_linked & (roots[rows, None] != roots[candidates]))
        union_pairs(roots, rows[left], candidates[right])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
