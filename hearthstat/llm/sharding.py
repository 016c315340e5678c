"""Split rows into contiguous, size-balanced shards using global prefix sums and only native Spark operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.rows import (
    null_to_empty,
    sort_and_index_partitions,
    exclusive_running_sum,
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
    *,
    keep_copies_together: bool = False,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return ``columns`` for every row of ``docs``, with its ``size``, ``shard`` and gapless ``slot`` in that shard.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 1. Rows are sorted by
    ``order_by`` and split at evenly spaced byte offsets, with each row assigned to the shard containing
    its midpoint. A shard's size therefore differs from the mean by at most the largest row, and a shard
    can only be empty if a row is larger than the mean.

    With ``keep_copies_together``, rows are first sorted by text digest (treating null as empty), and
    duplicate texts are assigned as a unit. Only groups larger than the mean shard size are still split.

    Null keys sort first, ties are broken by text hash, and duplicate rows each get a slot. Existing
    ``size``, ``shard`` and ``slot`` columns are replaced. Empty input gives empty output. The ``columns``
    are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = docs.select(
        (
            F.unhex(F.sha2(null_to_empty(text_col), 256))
            if keep_copies_together
            else F.lit(b"")
        ).alias("group"),
        F.struct(*order_by, F.xxhash64(text_col)).alias("key"),
        (F.octet_length(null_to_empty(text_col)).cast("long") + 1).alias("size"),
        F.struct(*columns).dropFields("size", "shard", "slot").alias("row"),
    )
    indexed = sort_and_index_partitions(keyed, ["group", "key"], "sorted-documents")
    # Small enough to broadcast: at most one range per partition plus one per shard boundary.
    ranges = F.broadcast(
        _compute_shard_ranges(
            indexed.select("part", "place", "size", "group"), num_shards
        )
    )
    assigned = indexed.join(ranges, "part").filter(
        F.col("place").between(F.col("first_place"), F.col("last_place"))
    )
    slot = F.col("first_slot") + F.col("place") - F.col("first_place")
    return assigned.select("row.*", "size", "shard", slot.alias("slot"))


def _compute_shard_ranges(sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return the row index range and starting slot for each (partition, shard) pair."""
    partition_sizes = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    # These unpartitioned windows and the broadcast below hold only one row per partition.
    offsets = partition_sizes.select(
        "part",
        exclusive_running_sum("size", Window.orderBy("part")).alias("part_start"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    start = F.col("part_start") + exclusive_running_sum(
        "size", Window.partitionBy("part").orderBy("place")
    )
    doubled_midpoint = (2 * F.col("start") + F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, 2 * F.col("total")
    ).cast("int")
    row_shards = (
        sizes.join(F.broadcast(offsets), "part")
        .withColumn("start", start)
        .withColumn("shard", shard)
    )
    # At most one group spans each shard boundary.
    boundary_groups = (
        row_shards.groupBy("group", "total")
        .agg(
            F.min("start").alias("start"),
            F.sum("size").alias("size"),
            (F.min("shard") < F.max("shard")).alias("cut"),
        )
        .filter(F.col("cut") & (F.col("size") <= F.col("total") / num_shards))
        .select("group", shard.alias("common_shard"))
    )
    return (
        row_shards.join(F.broadcast(boundary_groups), "group", "left")
        .withColumn("shard", F.coalesce("common_shard", "shard"))
        .groupBy("part", "shard")
        .agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "first_slot",
            exclusive_running_sum("rows", Window.partitionBy("shard").orderBy("part")),
        )
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
