"""Connected components by random contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.sources.workspace import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` in ``links``. Nodes share a ``component`` if and only if they are connected.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. This removes a constant fraction of the nodes regardless of graph shape or id
    order, so a chain of length n takes about log n iterations over a shrinking edge set.
    """
    both_directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in [(src_col, dst_col), (dst_col, src_col)]
    ]
    edges = links.select(F.inline(F.array(*both_directions)))
    contractions = []
    while not contractions or not edges.isEmpty():
        mapping = _merge_into_neighbour(edges, seed=len(contractions))
        hot_nodes = HotKeys(edges, ["node"])
        edges = materialize(_contract_edges(edges, mapping, hot_nodes), "components")
        contractions.append((mapping, hot_nodes))

    components, _ = contractions.pop()
    for mapping, hot_nodes in reversed(contractions):
        joined = salted_join(
            mapping,
            components.toDF("component", "later"),
            ["component"],
            "left",
            hot_left=hot_nodes,
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("node", "neighbour")
    )
    min_hash_node = F.when(neighbour_hash < node_hash, F.col("neighbour")).otherwise(
        F.col("node")
    )
    return edges.groupBy("node").agg(
        F.min_by(min_hash_node, F.least(node_hash, neighbour_hash)).alias("component")
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    edges = salted_join(
        edges, mapping.toDF("node", "start"), ["node"], hot_left=hot_nodes
    )
    edges = salted_join(
        edges, mapping.toDF("neighbour", "end"), ["neighbour"], hot_left=hot_nodes
    )
    return (
        edges.filter(F.col("start") != F.col("end"))
        .select("start", "end")
        .distinct()
        .toDF("node", "neighbour")
    )
