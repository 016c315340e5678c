"""Deduplication, upsert and aggregate merge operators for incremental loads."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.dealing import Dealing


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    version: str,
    partitioner: Dealing | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``: insert new keys and update matches unless the target ``version`` is greater.

    ``source`` must have one row per key and integer version. The merge is idempotent and
    independent of batch order. Using a numeric precedence, rather than a struct as in
    `get_latest_per_key`, lets Spark use hash aggregation instead of sort aggregation. Large tables
    need a ``partitioner`` that suits both inputs to keep the hash tables small.
    """
    candidates = source.withColumn("_precedence", F.col(version) + 0.5)
    if target is not None:
        candidates = candidates.unionByName(
            target.withColumn("_precedence", F.col(version))
        )
    latest_values = [
        F.max_by(name, "_precedence").alias(name)
        for name in source.columns
        if name not in keys
    ]
    return (
        (partitioner.by(candidates, *keys) if partitioner else candidates)
        .groupBy(*keys)
        .agg(*latest_values)
    )


def merge_totals(
    target: DataFrame | None,
    source: DataFrame,
    combiners: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge two tables of totals. ``combiners`` maps each total to its aggregate function; other columns are keys."""
    if target is None:
        return source
    keys = [name for name in source.columns if name not in combiners]
    unioned = target.select(*source.columns).unionByName(source)
    return unioned.groupBy(*keys).agg(
        *(combine(name).alias(name) for name, combine in combiners.items())
    )
