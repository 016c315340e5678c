"""Numeric cell parsing and the arithmetic rules shared by all reports.

Spark's defaults would hide problems in published figures: ``sum`` skips nulls,
``round`` is biased upward, ``/`` raises on a year with zero change and ``cast`` accepts ``12f``.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthstat.functions.columns import ColumnOrName, as_column

NUMERIC_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
CELL_COUNT_COLUMNS = ("cell_count", "blank_cells", "coerced_cells")
# Cell parse states: a valid number, blank, or non-numeric text.
NUMBER, BLANK, COERCED = range(3)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a cell as a double, returning null unless it is in plain decimal or scientific notation."""
    text = as_column(text)
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def parse_error_bound(number: ColumnOrName) -> Column:
    """Return an upper bound on the floating-point error of a parsed number: about one ULP, or 0 for an integer."""
    number = as_column(number)
    return F.when(
        number != F.rint(number), F.abs(number) * sys.float_info.epsilon
    ).otherwise(0.0)


def parse_whole_count(text: ColumnOrName) -> Column:
    """Parse a cell as a number after replacing dots, the sheets' placeholder, with spaces.

    ``12.`` still parses as 12, but ``.`` and ``12.5`` return null.
    """
    return parse_number(F.replace(as_column(text), F.lit("."), F.lit(" ")))


def parse_number_or_zero(text: ColumnOrName, *, keep_decimals: bool = False) -> Column:
    """Parse a housing unit count, treating placeholders and unparseable cells as zero."""
    parse = parse_number if keep_decimals else parse_whole_count
    return F.coalesce(parse(text), F.lit(0.0))


def classify_cell(text: ColumnOrName, parsed_value: ColumnOrName) -> Column:
    """Return `NUMBER` if the cell was parsed, `BLANK` if its text is null or only spaces, and `COERCED` otherwise."""
    has_text = F.trim(as_column(text)) != ""
    return (
        F.when(as_column(parsed_value).isNotNull(), NUMBER)
        .when(has_text, COERCED)
        .otherwise(BLANK)
    )


def cell_counts(*states: Column) -> dict[str, Column]:
    """Build the `CELL_COUNT_COLUMNS` expressions from a row's cell states. Null states are not counted."""

    def count_cells(*target_states: int) -> Column:
        return sum(
            state.isin(*target_states).eqNullSafe(True).cast("int") for state in states
        )

    return dict(
        zip(
            CELL_COUNT_COLUMNS,
            (
                count_cells(NUMBER, BLANK, COERCED),
                count_cells(BLANK),
                count_cells(COERCED),
            ),
        )
    )


def strict_sum(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``, returning null if no rows match or any matching value is null.

    The aggregation is associative, so partial sums can be computed in stages and merged
    into stored totals. Decimal input gives an exact decimal sum.
    """
    value = as_column(value)
    is_null = value.isNull()
    if where is not None:
        value = F.when(where, value)
        is_null = F.when(where, is_null)
    return F.when(~F.bool_or(is_null), F.sum(value))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values in the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return F.coalesce(
        F.sum(value if where is None else F.when(where, value)), F.lit(0.0)
    )


def bround_optional(value: ColumnOrName, decimals: int | None = 0) -> Column:
    """Round half to even. ``decimals=None`` returns the value unchanged."""
    value = as_column(value)
    if decimals == 0:
        # Much cheaper than bround, which uses BigDecimal. Adding zero normalizes -0.0 to 0.0.
        return F.rint(value) + 0.0
    return value if decimals is None else F.bround(value, decimals)


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, *, null_on_zero: bool = False
) -> Column:
    """Divide, returning infinity with the sign of x for x/0 and NaN for 0/0, or null for both if ``null_on_zero``.

    Adding zero normalizes the negative zero from cases such as ``0 / -5`` to 0.0.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = F.try_divide(numerator, denominator) + 0.0
    if null_on_zero:
        return quotient
    return F.when(denominator == 0, numerator * float("inf")).otherwise(quotient)
