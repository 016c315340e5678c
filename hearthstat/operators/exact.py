"""Exact summation of doubles in Spark expressions, independent of order, partitioning and batching.

Floating-point addition rounds at every step, so a sum of tenths can land on either side of a rounding
tie. This module encodes each value as a base-2^20 integer: four *limbs* and an exponent, called
the *band*. Integer addition is exact, so *partial sums* can be merged in any order, multiplied
by counts and stored between runs. Only `finalize_sums` rounds, once, as ``math.fsum`` does.

A measure ``pop`` becomes the columns ``pop_band`` and ``pop_limb0`` to ``pop_limb3``. The band is a
grouping key, so four limbs cover the full range of doubles, and typical values, which all fall in
band 0, need one row per group. Null, infinity and NaN are stored in the band column with zero limbs.
A limb can sum 2^43 values, about nine trillion, without overflowing.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthstat.functions.numeric import bround_optional

LIMB_BITS, LIMBS = 20, 4
PACKED_SUMS_COLUMN = "exact_sums"

_BASE = 1 << LIMB_BITS
_INFINITY_SQL = "double('Infinity')"
# Smallest magnitude at which all 53 significand bits fit in band 0, whose top limb has a place value of 1.
_MIN_DEFAULT_BAND_VALUE = 2.0 ** (52 - (LIMBS - 1) * LIMB_BITS)
# Lowest band whose scale factor is representable as a double. Its limbs extend below the smallest double.
_MIN_BAND = -(1074 // LIMB_BITS)

# Propagate carries to turn the limbs into a hexadecimal float literal, which Spark parses with correct rounding.
# A negative sum leaves a nonzero final carry, so try both signs and keep the one whose carry is zero.
_DIGITS_TO_DOUBLE_SQL = f"""
    array_max(transform(array(1, -1), sign -> aggregate(
        transform(
            sequence(int(array_min(parts.band)), int(array_max(parts.band)) + {2 * LIMBS}),
            place -> aggregate(parts, 0L, (so_far, part) ->
                so_far + sign * coalesce(get(part.limbs, place - int(part.band)), 0L))),
        named_struct('carry', 0L, 'digits', ''),
        (number, limb) -> named_struct(
            'carry', shiftright(number.carry + limb, {LIMB_BITS}),
            'digits', lpad(hex((number.carry + limb) & {_BASE - 1}), {LIMB_BITS // 4}, '0') || number.digits),
        number -> CASE WHEN number.carry = 0 THEN 0D + sign * double(
            '0x' || number.digits || 'p' || string({LIMB_BITS} * (int(array_min(parts.band)) - {LIMBS - 1}))) END)))"""
# Small groups can be numerous and get a fast path: both halves of the sum are exact doubles, so one addition rounds it.
_NEAREST_DOUBLE_SQL = f"""
    CASE WHEN size(parts) = 0 THEN NULL
         WHEN aggregate(parts, 0D, (so_far, part) -> so_far + if(
             part.band = 0, greatest(array_max(part.limbs), -array_min(part.limbs)), {_INFINITY_SQL})) < {2**51 // _BASE}
         THEN aggregate(parts.limbs, 0L, (so_far, limbs) -> so_far + limbs[2] + limbs[3] * {_BASE}) / {_BASE}
            + aggregate(parts.limbs, 0L, (so_far, limbs) -> so_far + limbs[0] + limbs[1] * {_BASE}) / {_BASE**3}
         WHEN forall(parts.band, band -> abs(band) < {_INFINITY_SQL}) THEN {_DIGITS_TO_DOUBLE_SQL}
         ELSE aggregate(parts.band, 0D, (so_far, band) -> so_far + band) END"""


class Sum(NamedTuple):
    """A measure to sum per group, optionally filtered by the SQL predicate ``where``."""

    measure: str
    where: str | None = None


def split(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Encode ``measures`` as partial sums, replacing each with its band and limb columns."""
    band_exprs, scaled_exprs, limb_exprs = {}, {}, {}
    for name in measures:
        value, band = f"double({name})", f"{name}_band"
        # The limbs have spare bits at both ends, so the logarithm need not be exact.
        band_exprs[band] = f"""
            CASE WHEN abs({value}) < {_BASE} AND (abs({value}) >= {_MIN_DEFAULT_BAND_VALUE}D OR {value} = 0) THEN 0D
                 WHEN abs({value}) < {_INFINITY_SQL}
                 THEN greatest(floor((log2(abs({value})) + 1) / {LIMB_BITS}), {_MIN_BAND})
                 ELSE {value} END"""
        scaled_exprs[name] = f"""
            CASE WHEN {band} = 0 THEN {value}
                 WHEN abs({band}) < {_INFINITY_SQL} THEN {value} / pow(2, {LIMB_BITS} * {band})
                 ELSE 0D END * {_BASE}"""
        halves = (f"bigint(({name} - bigint({name})) * {_BASE**2})", f"bigint({name})")
        digits = (
            digit
            for half in halves
            for digit in (f"({half} & {_BASE - 1})", f"shiftright({half}, {LIMB_BITS})")
        )
        limb_exprs |= zip(_limb_column_names(name), digits)
    for exprs in (band_exprs, scaled_exprs, limb_exprs):
        df = df.withColumns(
            {name: F.expr(expression) for name, expression in exprs.items()}
        )
    return df.drop(*measures)


def multiply_partials(partials: DataFrame, factor: Column) -> DataFrame:
    """Multiply each row's partial sums by an integer ``factor``.

    To avoid overflow when the product would be large, as for a key that is hot on both sides of a
    join, the row is first exploded into one row per limb digit, in consecutive bands.
    """
    limb_cols = _find_limb_columns(partials)
    needs_split = (factor > 1) & (
        F.expr(f"greatest({', '.join(f'abs({name})' for name in limb_cols)})")
        > _BASE**2 / factor
    )
    exploded = partials.withColumn(
        "_digit", F.explode_outer(F.when(needs_split, F.lit(list(range(LIMBS)))))
    )
    # The most significant digit keeps the sign.
    mask = f"if(_digit < {LIMBS - 1}, {_BASE - 1}, -1)"
    products = {
        name: factor
        * F.expr(f"shiftright({name}, {LIMB_BITS} * nvl(_digit, 0)) & {mask}")
        for name in limb_cols
    }
    shifted_bands = {
        name: F.expr(f"{name} + nvl(_digit, 0)") for name in band_columns(partials)
    }
    return exploded.withColumns(products | shifted_bands).drop("_digit")


def band_columns(partials: DataFrame) -> list[str]:
    """Return the band columns, which must be added to the grouping keys when aggregating with `limb_sums`."""
    return [name for name in partials.columns if name.endswith("_band")]


def limb_sums(partials: DataFrame) -> list[Column]:
    """Return aggregate expressions that sum each limb column, keeping its name."""
    return [F.expr(f"sum({name}) AS {name}") for name in _find_limb_columns(partials)]


def count_sums(counts: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that sum each integer column in ``counts``, keeping its name."""
    return [F.sum(name).alias(name) for name in counts]


def merge(
    partials: DataFrame, keys: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Merge partial sums into one row per ``keys`` and band combination, also summing the integer ``counts``."""
    return partials.groupBy(*keys, *band_columns(partials)).agg(
        *limb_sums(partials), *count_sums(counts)
    )


def finalize_sums(
    grouped: GroupedData,
    sums: Mapping[str, Sum] | Sequence[str],
    decimals: int | None = None,
    others: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's keys, the extra aggregates in ``others``, and the totals for ``sums``.

    ``sums`` either maps output names to `Sum` specs or lists measures to sum without a filter.
    Each total is the double nearest to the exact sum, rounded to ``decimals`` if given. It is null if
    no rows match or any value is null; infinities and NaN follow floating-point addition. Each group's
    partial sums are collected into an array, so merge them first to keep it small.
    """
    sums = (
        sums
        if isinstance(sums, Mapping)
        else {measure: Sum(measure) for measure in sums}
    )
    # Share one rounding expression across all sums to keep query planning fast for wide reports.
    totals = F.expr(
        f"transform(array({', '.join(map(_gathered, sums.values()))}), parts -> {_NEAREST_DOUBLE_SQL})"
    )
    aggregated = grouped.agg(*others, totals.alias("_totals"))
    total_cols = {
        name: bround_optional(F.expr(f"_totals[{index}]"), decimals)
        for index, name in enumerate(sums)
    }
    return aggregated.withColumns(total_cols).drop("_totals")


def pack_partials(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` with plain totals for any reader and packed partial sums for `unpack_partials`."""
    merged = merge(partials, keys, counts)
    packed = F.collect_list(
        F.struct(*(name for name in merged.columns if name not in keys))
    ).alias(PACKED_SUMS_COLUMN)
    return finalize_sums(
        merged.groupBy(*keys), measures, others=[*count_sums(counts), packed]
    )


def unpack_partials(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restore the partial sums stored by `pack_partials`, so that incremental updates match a full recompute."""
    return packed.select(*keys, F.inline(PACKED_SUMS_COLUMN))


def _limb_column_names(measure: str) -> list[str]:
    return [f"{measure}_limb{index}" for index in range(LIMBS)]


def _find_limb_columns(partials: DataFrame) -> list[str]:
    return [name for name in partials.columns if re.search(r"_limb\d$", name)]


def _gathered(wanted: Sum) -> str:
    struct_sql = f"named_struct('band', {wanted.measure}_band, 'limbs', array({', '.join(_limb_column_names(wanted.measure))}))"
    return f"collect_list({struct_sql}) FILTER (WHERE {wanted.where or 'true'})"
