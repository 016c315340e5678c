"""Distributed ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.operators import exact
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import salted_join
from hearthstat.sources.workspace import materialize

# Values are bucketed into log-scale bands, with about this many per power of two on either side of zero.
BANDS_PER_DOUBLING = 64
# Overflow band for infinity and NaN. All finite doubles fall in lower bands.
_LAST_BAND = 1025 * BANDS_PER_DOUBLING


def with_total_and_rank(
    df: DataFrame, keys: Sequence[str], value: str, error: str | None = None
) -> DataFrame:
    """Add each group's ``total`` of ``value`` and each row's descending ``rank``, with SQL ``RANK`` tie handling.

    The group keys and the value must be non-null. To avoid shuffling a whole group into one
    partition, rows are counted per distinct value, ranked within their band, and offset by the row
    count of higher bands. The total is exact and therefore independent of row order. If ``error``
    gives each value's error bound, a total within the summed bounds of zero is reported as 0.
    """
    group_window = Window.partitionBy(*keys)
    band_keys = [*keys, "band"]
    df = materialize(df, "ranked-rows")
    partitioner = Dealing.of(df, keys)
    # Avoid double-typed keys: a join or window on one makes Spark reshuffle to its fixed partition count.
    raw_band = F.rint(F.signum(value) * F.log2(1 + F.abs(value)) * BANDS_PER_DOUBLING)
    band = (
        F.greatest(F.least(raw_band, F.lit(_LAST_BAND)), F.lit(-_LAST_BAND))
        .cast("int")
        .alias("band")
    )
    value_key = (F.col(value) + 0).cast("string").alias("_numeral")

    counts = partitioner.counted(df.select(*keys, band, value), band_keys, "size")
    band_sizes = partitioner.by(
        counts.groupBy(band_keys).agg(F.sum("size").alias("size")), *keys
    )
    addends = df.select(
        *keys, value, (F.col(error) if error else F.lit(0.0)).alias("error")
    )
    sums = exact.finalize_sums(
        partitioner.partial_sums(addends, keys, [value, "error"]).groupBy(*keys),
        [value, "error"],
    )
    totals = sums.select(
        *keys,
        F.when(F.abs(value) <= F.col("error"), 0.0)
        .otherwise(F.col(value))
        .alias("total")
    )
    bands = band_sizes.withColumn(
        "offset", _count_rows_above(group_window, "band")
    ).join(totals.hint("merge"), list(keys))
    rank = (
        F.col("offset") + _count_rows_above(Window.partitionBy(*band_keys), value) + 1
    ).cast("int")
    ranks = (
        counts.hint("merge")
        .join(bands.drop("size"), band_keys)
        .select(*keys, value_key, "total", rank.alias("rank"))
    )
    ranked = salted_join(
        df.select("*", value_key), ranks, [*keys, "_numeral"], dealing=partitioner
    )
    return ranked.select(*df.columns, "total", "rank")


def _count_rows_above(window: WindowSpec, order_col: str) -> Column:
    return F.sum("size").over(window.orderBy(F.desc(order_col))) - F.col("size")
