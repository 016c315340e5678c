"""Rollups over geographic hierarchies in a single aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.places import TOTAL_LABEL
from hearthstat.operators import summaries


def aggregate_with_region_total(
    df: DataFrame, keys: Sequence[str], geo_col: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``keys`` and ``geo_col``, adding a region total row per ``keys``.

    ``is_region`` flags the total rows, distinguishing them from groups whose ``geo_col`` is null.
    """
    grouped = df.groupingSets([[*keys, geo_col], list(keys)], *keys, geo_col)
    return grouped.agg((F.grouping(geo_col) == 1).alias("is_region"), *aggregates)


def duplicate_for_region(df: DataFrame, geo_cols: Sequence[str]) -> DataFrame:
    """Return every row plus a copy that is flagged ``is_region`` and has ``geo_cols`` set to null."""
    duplicated = df.withColumn("is_region", F.explode(F.lit([False, True])))
    return duplicated.withColumns(
        {name: F.when(~F.col("is_region"), F.col(name)) for name in geo_cols}
    )


def with_exact_region_total(
    df: DataFrame,
    keys: Sequence[str],
    geo_cols: Sequence[str],
    measures: Sequence[str],
    sum_func: Callable[[str, Column], summaries.Total] = summaries.total,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Append an exact total row per ``keys``, flagged ``is_region``.

    ``df`` must be unique by ``keys`` and ``geo_cols``, and is scanned once. Only the totals are
    rounded; the ``measures`` of the input rows pass through.
    """
    is_region = F.col("is_region")
    details = {
        name: summaries.max_value(F.when(~is_region, F.col(name) + 0.0))
        for name in measures
    }
    totals = {f"region_{name}": sum_func(name, is_region) for name in measures}
    summary = summaries.summarize(
        duplicate_for_region(df, geo_cols),
        [*keys, "is_region", *geo_cols],
        details | totals,
        dealt_by,
    )
    return summary.withColumns(
        {name: F.coalesce(name, f"region_{name}") for name in measures}
    ).drop(*totals)


def geography_label(geo_col: str, total_label: str = TOTAL_LABEL) -> Column:
    """Return the geography name, or ``total_label`` for the total rows from `aggregate_with_region_total`."""
    return F.when(F.col("is_region"), total_label).otherwise(F.col(geo_col))


def rollup_hierarchy(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``keys`` at every level of a hierarchy, recording the level name in ``geo_level``.

    ``levels`` maps level names to columns, from coarsest to finest. The level above them all is ``region``.
    """
    columns = list(levels.values())
    grouping_sets = [[*keys, *columns[:depth]] for depth in range(len(columns) + 1)]
    level_labels = [
        F.when(F.grouping(column) == 0, name)
        for name, column in reversed(levels.items())
    ]
    level = F.coalesce(*level_labels, F.lit("region")).alias("geo_level")
    return df.groupingSets(grouping_sets, *keys, *columns).agg(level, *aggregates)
