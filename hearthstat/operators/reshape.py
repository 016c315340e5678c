"""Operators that unpivot wide sheets to one row per cell and pivot categories back to columns."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from hearthstat.functions.columns import ColumnOrName, as_column
from hearthstat.functions.headings import HeadingPatterns


def format_as_text(name: str, data_type: DataType) -> Column:
    """Format a column as spreadsheet text. Whole numbers omit ``.0``, which would be parsed as a placeholder."""
    value = as_column(name)
    if isinstance(data_type, StringType):
        return value
    if not isinstance(data_type, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return F.when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )


def pack_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` of any type with a single ``cells`` array of (heading, cell_text) structs."""
    texts = F.array(
        *(format_as_text(name, df.schema[name].dataType) for name in columns)
    )
    cells = F.arrays_zip(F.lit(list(columns)), texts).cast(
        "array<struct<heading: string, cell_text: string>>"
    )
    return df.select(
        *(as_column(name) for name in df.columns if name not in columns),
        cells.alias("cells")
    )


def explode_cells(sheet: DataFrame) -> DataFrame:
    """Explode ``cells``, including empty ones, into rows with cell_no (1-based), heading and cell_text."""
    other_cols = [as_column(name) for name in sheet.columns if name != "cells"]
    cells = sheet.select(*other_cols, F.posexplode("cells").alias("offset", "cell"))
    return cells.select(
        *other_cols,
        (F.col("offset") + 1).alias("cell_no"),
        "cell.heading",
        "cell.cell_text"
    )


def explode_valid_cells(sheet: DataFrame, patterns: HeadingPatterns) -> DataFrame:
    """Return one row per cell under a valid heading, with its parsed ``year`` and ``measure``.

    The parsed heading is emitted through ``inline``. Spark copies a plain projection into every
    downstream filter on year or measure, which would parse each heading several times.
    """
    cells = explode_cells(sheet).withColumn("heading", patterns.normalize("heading"))
    parsed = cells.select("*", F.inline(F.array(patterns.parse("heading")))).drop(
        "heading"
    )
    return parsed.filter("year IS NOT NULL AND measure IS NOT NULL")


def first_in_sheet(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate to the ``value``, even if null, of the first cell in row-major order that matches ``where``."""
    position = F.struct("row_id", "cell_no")
    return F.min_by(
        as_column(value), position if where is None else F.when(where, position)
    )


def pivot_aggregates(
    pivot_col: str,
    values: Iterable[str],
    aggregate: Callable[[Column], Column],
    alias_template: str = "{}",
) -> list[Column]:
    """Build ``aggregate(pivot_col == value)`` for each value, aliased using ``alias_template``.

    Unlike ``GroupedData.pivot``, these expressions can be combined with other aggregates and used in a rollup.
    """
    return [
        aggregate(F.col(pivot_col) == value).alias(alias_template.format(value))
        for value in values
    ]
