"""Clean the published sheets and unpivot them into long-format tables of estimates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions import headings
from hearthstat.functions.headings import (
    HOUSING_HEADINGS,
    INTERCENSAL_HEADINGS,
    POSTCENSAL_HEADINGS,
)
from hearthstat.functions.numeric import (
    cell_counts,
    classify_cell,
    parse_number_or_zero,
    parse_number,
)
from hearthstat.functions.places import (
    COUNTY_TOTAL,
    PART_SUFFIX,
    SUMMARY_LEVELS,
    strip_part_suffix,
)
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.reshape import (
    format_as_text,
    explode_cells,
    first_in_sheet,
    pack_cells,
    explode_valid_cells,
)
from hearthstat.sources.workbooks import LABEL_COLUMNS

# The year published in both population series. The intercensal series takes precedence.
OVERLAP_YEAR = 2020

_YEAR_COLUMN = re.compile(
    f"({'|'.join(INTERCENSAL_HEADINGS.measures)})[0-9]{{4}}".replace(" ", "[ ._]"),
    re.IGNORECASE,
)


def sheet_from_wide(wide_df: DataFrame) -> DataFrame:
    """Convert a DataFrame with one column per heading, such as a CSV export of a sheet, to a sheet table.

    Rows are numbered in read order unless ``wide_df`` already has a ``row_id`` column.
    """
    if "row_id" not in wide_df.columns:
        wide_df = wide_df.withColumn("row_id", F.monotonically_increasing_id())
    labels = {
        label: name for label, name in LABEL_COLUMNS.items() if label in wide_df.columns
    }
    packed = pack_cells(
        wide_df,
        [name for name in wide_df.columns if name != "row_id" and name not in labels],
    )
    label_cols = [
        format_as_text(label, wide_df.schema[label].dataType).alias(name)
        for label, name in labels.items()
    ]
    return packed.select("row_id", *label_cols, "cells")


def align_to_all_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Expand each `WideParquetFolder` row to one row per year in ``years``, with ``population`` and ``cell_state``.

    The state is ``number`` for a numeric cell, ``missing`` for any other cell, or ``absent`` if the
    source file has no column for that year. Rows with the same ID and labels are merged across files.
    Where their years overlap, numbers take precedence over missing values and the largest is used.
    """
    label_cols = ["filter_code", "county", "jurisdiction"]
    year_col = F.explode(F.lit(list(years)).cast("array<int>")).alias("year")
    cells = df.withColumn("cells", F.map_from_entries("cells")).select("*", year_col)
    merged = cells.groupBy("row_id", "year", *label_cols).agg(
        F.bool_or(F.map_contains_key("cells", F.col("year"))).alias("has_column"),
        F.max(parse_number(F.try_element_at("cells", "year"))).alias("population"),
    )
    state = (
        F.when(F.isnotnull("population"), "number")
        .when(F.col("has_column"), "missing")
        .otherwise("absent")
    )
    return merged.select(
        "row_id", "year", *label_cols, state.alias("cell_state"), "population"
    )


def is_place(levels: Sequence[str] = SUMMARY_LEVELS) -> Column:
    """Return a predicate matching place rows at the given summary ``levels``, excluding separators and footnotes."""
    return F.col("filter_code").isin(*levels)


def is_named_place(levels: Sequence[str] = SUMMARY_LEVELS) -> Column:
    """Return a predicate matching place rows at the given summary ``levels`` with non-null county and jurisdiction."""
    return (
        is_place(levels)
        & F.col("county").isNotNull()
        & F.col("jurisdiction").isNotNull()
    )


def filter_county_rows(sheet: DataFrame) -> DataFrame:
    """Return the county total rows with a non-null county."""
    return sheet.filter(is_place([COUNTY_TOTAL]) & F.col("county").isNotNull())


def distinct_region_counties(region_counties: DataFrame) -> DataFrame:
    """Return the distinct (region_id, county) pairs."""
    return region_counties.select("region_id", "county").distinct()


def require_year_columns(intercensal: DataFrame) -> list[str]:
    """Return the year columns of the wide intercensal sheet, raising ValueError if there are none.

    Columns are matched by name, so new years need no code change.
    """
    names = [name for name in intercensal.columns if _YEAR_COLUMN.fullmatch(name)]
    if not names:
        raise ValueError("the intercensal sheet has no year columns")
    return names


def intercensal_cells(intercensal: DataFrame) -> DataFrame:
    """Unpivot the intercensal sheet (wide or packed into ``cells``) to one ``population`` per county row and year."""
    if "cells" in intercensal.columns:
        cells = explode_valid_cells(intercensal, INTERCENSAL_HEADINGS)
    else:
        year = F.right("heading", F.lit(4)).cast("int")
        cells = explode_cells(
            pack_cells(intercensal, require_year_columns(intercensal))
        ).withColumn("year", year)
    return cells.withColumn("population", parse_number("cell_text"))


def postcensal_cells(postcensal: DataFrame) -> DataFrame:
    """Unpivot the postcensal sheet to one row per cell with a valid heading, and parse its ``population``."""
    return explode_valid_cells(postcensal, POSTCENSAL_HEADINGS).withColumn(
        "population", parse_number("cell_text")
    )


def housing_total_cells(housing: DataFrame) -> DataFrame:
    """Return one row per cell holding the ``total`` housing units for a place and year, preserving decimals."""
    cells = explode_valid_cells(housing, HOUSING_HEADINGS).filter(
        F.col("measure") == "total"
    )
    return cells.withColumn("total", parse_number("cell_text"))


def splice_population(
    intercensal: DataFrame,
    postcensal: DataFrame,
    overlap_year: int = OVERLAP_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union both county series into one long-format table with `cell_counts` columns.

    Postcensal rows for the overlap year are dropped. All other duplicates are preserved.
    """
    counts = (
        count.alias(name)
        for name, count in cell_counts(classify_cell("cell_text", "population")).items()
    )
    columns = [*keep, "row_id", "cell_no", "county", "year", "population", *counts]
    intercensal_long = intercensal_cells(intercensal)
    postcensal_long = postcensal_cells(
        postcensal.filter(is_place([COUNTY_TOTAL]))
    ).filter(F.col("year") != overlap_year)
    return intercensal_long.select(
        F.lit("intercensal").alias("series"), *columns
    ).unionByName(postcensal_long.select(F.lit("postcensal").alias("series"), *columns))


def county_population(
    intercensal: DataFrame,
    postcensal: DataFrame,
    overlap_year: int = OVERLAP_YEAR,
    dealing: Dealing | None = None,
    dealt_by: Sequence[str] = ("county", "year"),
) -> DataFrame:
    """Return one ``population`` per county and year, preferring the intercensal series, then the first in sheet order.

    ``dealt_by`` sets the partition keys (county, year or both), so a downstream window or join on them avoids a shuffle.
    """
    estimates = splice_population(intercensal, postcensal, overlap_year).filter(
        F.col("county").isNotNull()
        & ((F.col("series") == "intercensal") | (F.col("year") > overlap_year))
    )
    cells = estimates.select(
        "county",
        "year",
        "population",
        F.struct("series", "row_id", "cell_no").alias("position"),
    )

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        grouped = df.groupBy(*dict.fromkeys(["county", "year", *keys]))
        return grouped.agg(
            F.min_by("population", "position").alias("population"),
            F.min("position").alias("position"),
        )

    return (
        (dealing or Dealing.of(cells, dealt_by))
        .reduce(cells, dealt_by, deduplicate)
        .drop("position")
    )


def published_population(postcensal: DataFrame) -> DataFrame:
    """Return one postcensal ``population`` per county and year, keeping the first in sheet order."""
    cells = postcensal_cells(filter_county_rows(postcensal))
    return cells.groupBy("county", "year").agg(
        first_in_sheet("population").alias("population")
    )


def published_housing(housing: DataFrame) -> DataFrame:
    """Return one ``housing_units`` total per county and year, keeping the first in sheet order."""
    cells = housing_total_cells(filter_county_rows(housing))
    return cells.groupBy("county", "year").agg(
        first_in_sheet("total").alias("housing_units")
    )


def _heading_contains(heading: Column, keyword: str) -> Column:
    return heading.rlike(f"(?i){keyword}")


def _filter_cells_by_heading(sheet: DataFrame, keyword: str) -> DataFrame:
    """Return the cells in place rows whose heading contains ``keyword`` (ASCII case-insensitive)."""
    return explode_cells(sheet.filter(is_place())).filter(
        _heading_contains(F.col("heading"), keyword)
    )


def find_excluded_rows(sheet: DataFrame, keyword: str) -> DataFrame:
    """Return the full sheet rows excluded from the place table for ``keyword``, with the exclusion ``reason``."""
    has_matching_cell = F.exists(
        "cells", lambda cell: _heading_contains(cell["heading"], keyword)
    )
    reason = F.when(~is_place().eqNullSafe(True), "not_a_place").when(
        ~has_matching_cell.eqNullSafe(True), "no_figures"
    )
    return sheet.withColumn("reason", reason).filter("reason IS NOT NULL")


def place_population(postcensal: DataFrame) -> DataFrame:
    """Return the population cells for all places. Cells with an invalid heading are kept with a null year."""
    return _filter_cells_by_heading(postcensal, "population").select(
        "row_id",
        "cell_no",
        F.col("filter_code").cast("int").alias("summary_level"),
        "county",
        strip_part_suffix("jurisdiction").alias("place"),
        F.col("jurisdiction").contains(PART_SUFFIX).alias("is_split"),
        POSTCENSAL_HEADINGS.year("heading").alias("year"),
        parse_number("cell_text").alias("population"),
    )


def place_housing(housing: DataFrame) -> DataFrame:
    """Return the housing cells for all places. For unrecognized headings, ``variable`` is the heading text."""
    return _filter_cells_by_heading(housing, "housing").select(
        "row_id",
        "cell_no",
        "county",
        "jurisdiction",
        headings.extract_leading_year("heading").alias("year"),
        headings.parse_housing_variable("heading").alias("variable"),
        parse_number_or_zero("cell_text").alias("estimate"),
    )
