"""Grouped aggregates that are bit-for-bit reproducible regardless of partitioning and row order.

Use `summarize` in place of ``groupBy().agg()`` when summing doubles::

    summarize(facts, ["year"], {"facts": count(), "first_load": min_value("loaded_at"), "pop": total("total_pop")})

Aggregation runs in two phases. The first reduces each group to `exact` partial sums, starting
map-side so that a hot key shuffles few rows. The second merges each group's partial sums and rounds.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.columns import ColumnOrName, as_column
from hearthstat.operators import exact


class Total(NamedTuple):
    """An exact sum of ``value`` over the rows matching ``where``."""

    value: Column
    where: Column


class Reduction(NamedTuple):
    """An associative, commutative aggregate of ``value`` that can be reapplied to its own partial results."""

    value: Column
    combine: Callable[[str], Column]


def total(value: ColumnOrName, where: Column | None = None) -> Total:
    """Sum the rows matching ``where``. The result is null if no rows match or any matching value is null."""
    return Total(as_column(value), F.lit(True) if where is None else where)


def sum_or_null(value: ColumnOrName, where: Column | None = None) -> Total:
    """Sum the non-null values in the rows matching ``where``. The result is null if there are none."""
    value, where = total(value, where)
    return Total(value, where & value.isNotNull())


def total_or_zero(value: ColumnOrName, where: Column | None = None) -> Total:
    """Sum like `sum_or_null`, but default to 0 when there are no values."""
    value, where = sum_or_null(value, where)
    return total(F.when(where, value).otherwise(0.0))


def integer_sum(value: ColumnOrName) -> Reduction:
    """Sum integer values, which requires no rounding."""
    return Reduction(as_column(value).cast("long"), F.sum)


def count(where: Column | None = None) -> Reduction:
    """Count the rows matching ``where``."""
    return integer_sum(F.lit(1) if where is None else where.eqNullSafe(True))


def min_value(value: ColumnOrName) -> Reduction:
    """Aggregate to the minimum non-null value."""
    return Reduction(as_column(value), F.min)


def max_value(value: ColumnOrName) -> Reduction:
    """Aggregate to the maximum non-null value."""
    return Reduction(as_column(value), F.max)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Total | Reduction],
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys`` and compute the named ``aggregates``, at least one of which must be a `Total`.

    ``dealt_by`` is the subset of keys that a downstream window or join partitions by. The second
    phase is repartitioned by these keys so that both operations share one shuffle.
    """
    addends, reductions, sums = {}, {}, {}
    for name, aggregate in aggregates.items():
        if isinstance(aggregate, Total):
            addends[name] = F.when(aggregate.where, aggregate.value).otherwise(0.0)
            reductions[f"{name}_has_rows"] = Reduction(aggregate.where, F.bool_or)
            sums[name] = exact.Sum(name, f"{name}_has_rows")
        else:
            reductions[name] = aggregate
    inputs = addends | {name: reduction.value for name, reduction in reductions.items()}
    reduction_exprs = [
        reduction.combine(name).alias(name) for name, reduction in reductions.items()
    ]

    partials = exact.split(
        df.select(*keys, *(value.alias(name) for name, value in inputs.items())),
        list(addends),
    )
    merged = partials.groupBy(*keys, *exact.band_columns(partials)).agg(
        *exact.limb_sums(partials), *reduction_exprs
    )
    partitioned = merged.repartition(*dealt_by) if dealt_by else merged
    return exact.finalize_sums(
        partitioned.groupBy(*keys), sums, others=reduction_exprs
    ).select(*keys, *aggregates)
