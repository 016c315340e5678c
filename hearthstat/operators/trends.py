"""Period-over-period changes and shares of change."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.functions.numeric import safe_divide, bround_optional


def year_window(*series_keys: str) -> WindowSpec:
    """Return a window over each series, ordered by year. Assumes one row per year, which keeps partitions small."""
    return Window.partitionBy(*series_keys).orderBy("year")


def with_changes(
    df: DataFrame,
    series_keys: Sequence[str],
    measures: Iterable[str],
    decimals: int | None,
) -> DataFrame:
    """Add ``<measure>_chg``: the change since the previous available year in the series, skipping gaps."""
    window = year_window(*series_keys)
    return df.withColumns(
        {
            f"{name}_chg": bround_optional(
                F.col(name) - F.lag(name).over(window), decimals
            )
            for name in measures
        }
    )


def year_over_year_change(series_keys: Sequence[str], measure: str) -> Column:
    """Return the change since the previous calendar year, or null if that year is missing from the series."""
    window = year_window(*series_keys)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1,
        F.col(measure) - F.lag(measure).over(window),
    )


def with_shares(df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Add ``<part>_per`` for each part in ``totals``: its change divided by the change in the total it maps to.

    A share is negative or greater than 1 when the parts move in opposite directions.
    """
    return df.withColumns(
        {
            f"{part}_per": safe_divide(f"{part}_chg", f"{total}_chg")
            for part, total in totals.items()
        }
    )


def with_growth_fraction(df: DataFrame, measure: str) -> DataFrame:
    """Add ``<measure>_per``: the change divided by the current value, not the previous one."""
    return df.withColumn(f"{measure}_per", safe_divide(f"{measure}_chg", measure))


def with_lag(
    df: DataFrame,
    value: str,
    series_keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the series, ordered by ``block``, then ``order``.

    This is a distributed ``lag`` for series that may be too long for a single task. Each block is
    sorted independently, which resolves the lag for all but its first row. Only the first and last
    rows of each block are then shuffled to one partition per series, where each first row takes its
    lag from the last row of the preceding block.
    """
    within_block = Window.partitionBy(*series_keys, *block).orderBy(*order)
    is_first, is_last = (
        offset_func(F.lit(True)).over(within_block).isNull()
        for offset_func in (F.lag, F.lead)
    )
    sorted_blocks = df.withColumns(
        {
            "previous": F.lag(value).over(within_block),
            "_is_first": is_first,
            "_inside_of": F.when(~(is_first | is_last), F.hash(*block)),
        }
    )
    across_blocks = Window.partitionBy(*series_keys, "_inside_of").orderBy(
        *block, *order
    )
    previous = F.when(F.col("_is_first"), F.lag(value).over(across_blocks)).otherwise(
        F.col("previous")
    )
    return sorted_blocks.withColumn("previous", previous).drop(
        "_is_first", "_inside_of"
    )


def interpolate_missing_years(
    df: DataFrame, series_keys: Sequence[str], measure: str
) -> DataFrame:
    """Linearly interpolate gaps between each series' first and last year, flagging the new rows with ``is_filled``."""
    window = year_window(*series_keys)
    spans = df.withColumns(
        {
            "span": F.coalesce(F.lead("year").over(window) - F.col("year"), F.lit(1)),
            "rise": F.lead(measure).over(window) - F.col(measure),
        }
    )
    step = F.col("step")
    interpolated = F.col(measure) + F.col("rise") * step / F.col("span")
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *series_keys,
        (F.col("year") + step).alias("year"),
        F.when(step > 0, interpolated).otherwise(F.col(measure)).alias(measure),
        (step > 0).alias("is_filled"),
    )
