"""Iterative proportional fitting (raking) of many tables at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.joins import HotKeys, salted_join
from hearthstat.sources.workspace import materialize


def rake(
    df: DataFrame,
    weights: DataFrame,
    group: str,
    categories: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Fit each group's distribution over ``categories`` to its ``weights`` while preserving row totals.

    Both inputs have one column per category. ``df`` holds positive amounts or nulls, and ``weights``
    has one row per group. Each iteration scales the categories to their target share of the group
    total, then rescales every row to its original total. A group is left unchanged if any of its
    categories lacks a positive weight.

    Row scales are derived from the category factors, so only the per-group factors are carried
    between iterations. ``df`` is scanned once per iteration and should be materialized.
    """
    targets = _compute_targets(df, weights, group, categories)
    row_total = sum(F.zeroifnull(name) for name in categories)
    row_scale = F.try_divide(
        row_total,
        sum(F.zeroifnull(F.col(name) * F.col(f"{name}_factor")) for name in categories),
    )
    next_factors = [
        (F.col(f"{name}_target") / F.sum(F.col(name) * row_scale)).alias(
            f"{name}_factor"
        )
        for name in categories
    ]

    factors = targets.withColumns({f"{name}_factor": F.lit(1.0) for name in categories})
    hot_keys = HotKeys(df, [group])
    for _ in range(iterations):
        # Materialized factors have a known size, so Spark can broadcast them instead of shuffling a large table.
        scaled = salted_join(
            df, materialize(factors, "raking"), [group], hot_left=hot_keys
        )
        factors = scaled.groupBy(*targets.columns).agg(*next_factors)

    fitted = {
        name: F.coalesce(F.col(name) * F.col(f"{name}_factor") * row_scale, name)
        for name in categories
    }
    with_factors = salted_join(
        df, materialize(factors, "raking"), [group], "left", hot_left=hot_keys
    )
    return with_factors.withColumns(fitted).select(*df.columns)


def _compute_targets(
    df: DataFrame, weights: DataFrame, group: str, categories: Sequence[str]
) -> DataFrame:
    """Allocate each group's total by weight across its categories, dropping groups where any lacks a positive weight."""
    sums = df.groupBy(group).agg(
        *(F.sum(name).alias(f"{name}_sum") for name in categories)
    )
    groups = sums.join(weights, group)
    for name in categories:
        groups = groups.filter(F.col(f"{name}_sum").isNull() | (F.col(name) > 0))
    total = sum(F.zeroifnull(f"{name}_sum") for name in categories)
    total_weight = sum(F.nvl2(f"{name}_sum", name, F.lit(0.0)) for name in categories)
    return groups.select(
        group,
        *(
            (total * F.col(name) / total_weight).alias(f"{name}_target")
            for name in categories
        ),
    )
