"""Joins that keep partitions balanced when the join keys are skewed."""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthstat.operators.dealing import Dealing
from hearthstat.operators.frequent import find_frequent_values
from hearthstat.operators.sizes import (
    is_broadcastable,
    has_unsafe_broadcast_estimate,
    tasks_per_stage,
)


class HotKeys:
    """The values of ``keys`` that account for more than one task's share of ``rows``.

    There are fewer hot keys than ``tasks``, which defaults to `tasks_per_stage`. They are detected
    lazily with a frequent-items sketch, in one pass that does not shuffle the rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], tasks: int | None = None):
        self._hashes = rows.select(F.xxhash64(*keys).alias("key"))
        self._tasks = tasks

    @cached_property
    def _pieces(self) -> dict[int, int]:
        tasks = self._tasks or tasks_per_stage(self._hashes.sparkSession)
        row_count, key_counts = find_frequent_values(
            self._hashes, "key", tasks
        ).first() or (0, [])
        rows_per_bucket = max(row_count / tasks, 1)
        return {
            key: math.ceil(count / rows_per_bucket)
            for key, count in key_counts
            if count > rows_per_bucket
        }

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def with_pieces(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_pieces``, the key's salt bucket count: proportional to its frequency if it is hot, otherwise 1."""
        bucket_counts = pa.table(
            {"_hot_key": list(self._pieces), "_pieces": list(self._pieces.values())}
        )
        lookup = F.broadcast(rows.sparkSession.createDataFrame(bucket_counts))
        joined = rows.join(lookup, F.xxhash64(*keys) == F.col("_hot_key"), "left")
        return joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1))).drop(
            "_hot_key"
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    *,
    hot_left: HotKeys | None = None,
    right_repeats: bool = False,
    dealing: Dealing | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting the hot keys of ``left`` to spread them across tasks.

    A side is broadcast if its files are small enough. Otherwise hot-key rows are salted and only
    their matching rows are replicated, so all other keys are shuffled once, as in a plain join.
    ``hot_left`` lets several joins share one sketch. ``right_repeats`` also salts the hot keys of
    ``right``, in an inner or left join. A ``dealing`` with multiple tasks sets the join's partition
    count and disables broadcasting, since small files can still contain many rows.
    """
    tasks = dealing.tasks if dealing else 1
    if tasks == 1 and is_broadcastable(right):
        return left.join(F.broadcast(right), list(keys), how)
    if tasks == 1 and not right_repeats and is_broadcastable(left):
        return left.hint("broadcast" if how == "inner" else "merge").join(
            right, list(keys), how
        )

    hot_left = HotKeys(left, keys) if hot_left is None else hot_left
    # Equal keys only hash equally if their types match. Keys that are null or fail the cast can never match.
    right = right.withColumns(
        {key: F.col(key).try_cast(left.schema[key].dataType) for key in keys}
    )
    right = right.dropna(subset=list(keys))
    hot_right = right_repeats and HotKeys(right, keys)

    salt_cols = []
    if hot_left:
        left, right = salt_hot_keys(left, right, hot_left, keys, "_left_salt")
        right = right.drop("_pieces")
        salt_cols.append("_left_salt")
    if not hot_right:
        return _shuffle_join(left, right, [*keys, *salt_cols], how, tasks).drop(
            *salt_cols
        )

    right, left = salt_hot_keys(
        right.withColumn("_matched", F.lit(True)), left, hot_right, keys, "_right_salt"
    )
    joined = _shuffle_join(left, right, [*keys, *salt_cols, "_right_salt"], how, tasks)
    # A key that is hot on the right always has a match, so drop left replicas that hit an empty salt bucket.
    return joined.filter("_matched OR _pieces = 1").drop(
        *salt_cols, "_right_salt", "_matched", "_pieces"
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tasks: int
) -> DataFrame:
    """Join without letting Spark broadcast a side whose size may be severely underestimated."""
    if tasks > 1:
        return left.repartition(tasks, *keys).hint("merge").join(right, keys, how)
    return (
        left.hint("merge")
        if has_unsafe_broadcast_estimate(left) or has_unsafe_broadcast_estimate(right)
        else left
    ).join(right, keys, how)


def salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: HotKeys,
    keys: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate matching ``other_df`` rows once per salt value.

    The salt is a hash of the row's integer columns and input partition id, so it also spreads identical
    rows and is deterministic across task retries. The replicated side keeps the bucket count in ``_pieces``.
    """
    integer_cols = [
        field.name
        for field in skewed_df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    skewed_df, other_df = (
        hot_keys.with_pieces(side, keys) for side in (skewed_df, other_df)
    )
    return (
        skewed_df.withColumn(
            salt_col,
            F.pmod(F.hash(F.spark_partition_id(), *integer_cols), F.col("_pieces")),
        ).drop("_pieces"),
        other_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        ),
    )


def balanced_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, splitting the hot keys of ``left`` without scanning either side twice.

    Adaptive query execution (AQE) splits skewed partitions by their measured size, provided that
    the next step shuffles by other keys or not at all, and that both sides are shuffled for this join.
    A side that was just grouped by ``keys`` must therefore be materialized first. Falls back to
    `salted_join` if AQE or its skew join optimization is disabled.
    """
    aqe_settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if all(left.sparkSession.conf.get(name).lower() == "true" for name in aqe_settings):
        return left.join(right, list(keys), "left")
    return salted_join(left, right, keys, "left")


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe key equality, so that a group with a null key keeps its total."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )
