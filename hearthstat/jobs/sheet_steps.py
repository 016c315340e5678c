"""Intermediate stages of the population and housing reports for all places, to trace a value to its source cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions import headings
from hearthstat.functions.columns import find_columns_containing
from hearthstat.functions.numeric import (
    CELL_COUNT_COLUMNS,
    parse_number_or_zero,
    parse_number,
)
from hearthstat.functions.places import extract_county_name, strip_part_suffix
from hearthstat.operators import summaries
from hearthstat.operators.joins import salted_join
from hearthstat.operators.reshape import explode_cells, pack_cells
from hearthstat.operators.rollup import duplicate_for_region, geography_label
from hearthstat.plans import housing, population, sheets
from hearthstat.sources.tables import read_population_sheets, read_table

CELL_KEY_COLUMNS = ["row_id", "cell_no"]


def _read_population_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_cells(read_table(spark, data_dir, "postcensal_sheet"))


def _read_housing_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = explode_cells(read_table(spark, data_dir, "housing_sheet"))
    return cells.groupBy("heading").agg(F.count("*").alias("cell_count"))


def _read_regional_population(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = read_table(spark, data_dir, "region_counties")
    return population.population_by_region(
        *read_population_sheets(spark, data_dir), regions
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the row labels of all three sheets, filling missing columns with null."""

    def read_labels(series: str, *columns: str) -> DataFrame:
        return read_table(spark, data_dir, f"{series}_sheet").select(
            F.lit(series).alias("series"), "row_id", *columns
        )

    return (
        read_labels("postcensal", "filter_code", "county", "jurisdiction")
        .unionByName(read_labels("housing", "filter_code", "county", "jurisdiction"))
        .unionByName(read_labels("intercensal", "county"), allowMissingColumns=True)
    )


def summary_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the postcensal sheet to the total rows of counties that belong to a region."""
    county_totals = sheets.filter_county_rows(
        read_table(spark, data_dir, "postcensal_sheet")
    )
    member_counties = (
        read_table(spark, data_dir, "region_counties").select("county").distinct()
    )
    return salted_join(county_totals, member_counties, ["county"], "left_semi").select(
        "row_id", "county", "jurisdiction"
    )


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each housing row's jurisdiction with the normalized place name used in reports."""
    place = F.coalesce(
        extract_county_name("jurisdiction"), strip_part_suffix("jurisdiction")
    )
    return read_table(spark, data_dir, "housing_sheet").select(
        "row_id", "jurisdiction", place.alias("place")
    )


def unpivot_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the intercensal sheet to one row per cell, including empty cells."""
    wide_df = read_table(spark, data_dir, "intercensal_sheet")
    cells = explode_cells(
        pack_cells(wide_df, find_columns_containing(wide_df, "population"))
    )
    return cells.select("row_id", "county", "heading", "cell_text")


def header_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year from each postcensal cell's heading; the year is null if the heading is invalid."""
    year = headings.POSTCENSAL_HEADINGS.year("heading")
    return _read_population_cells(spark, data_dir).select(
        *CELL_KEY_COLUMNS, "heading", year.alias("year")
    )


def header_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each housing heading into a year and a label."""
    parsed_columns = {
        "year": headings.extract_leading_year("heading"),
        "label": headings.strip_year_prefix("heading"),
    }
    return _read_housing_headings(spark, data_dir).withColumns(parsed_columns)


def label_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each housing heading's year and label, with dots replaced by spaces."""
    return header_split(spark, data_dir).withColumn(
        "label", headings.dots_to_spaces("label")
    )


def label_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the counting method and footnote markers from the labels returned by `label_spacing`."""
    return label_spacing(spark, data_dir).withColumn(
        "label", headings.strip_count_method("label")
    )


def label_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each housing heading's year and type code; unrecognized labels pass through unchanged."""
    return label_strip(spark, data_dir).withColumn(
        "label", headings.encode_housing_types("label")
    )


def lenient_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each postcensal cell as a number; unparseable values become null."""
    return _read_population_cells(spark, data_dir).select(
        *CELL_KEY_COLUMNS, "cell_text", parse_number("cell_text").alias("number")
    )


def placeholder_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct housing cell value, both as the count used in the report and with decimals preserved."""
    cells = explode_cells(read_table(spark, data_dir, "housing_sheet"))
    value_counts = cells.groupBy("cell_text").agg(F.count("*").alias("cell_count"))
    return value_counts.withColumns(
        {
            "estimate": parse_number_or_zero("cell_text"),
            "with_decimals": parse_number_or_zero("cell_text", keep_decimals=True),
        }
    )


def period_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postcensal estimates for all rows, excluding the overlap year taken from the intercensal series."""
    cells = sheets.postcensal_cells(read_table(spark, data_dir, "postcensal_sheet"))
    return cells.filter(F.col("year") != sheets.OVERLAP_YEAR).select(
        *CELL_KEY_COLUMNS, "jurisdiction", "year", "population"
    )


def series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the intercensal county series with the postcensal one. Duplicates are kept, as in the report."""
    return sheets.splice_population(*read_population_sheets(spark, data_dir)).drop(
        *CELL_COUNT_COLUMNS
    )


def period_change(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Return each county's spliced population with its change from the previous row."""
    return growth_fraction(spark, data_dir, decimals).drop("population_per")


def growth_fraction(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Return each county's spliced population with its change as a fraction of the current value."""
    return population.with_change_and_growth(
        series_splice(spark, data_dir), decimals=decimals
    )


def period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum population by region, series and year; the total is null if any county's value is missing."""
    aggregations = {"population": summaries.total("population")}
    return summaries.summarize(
        _read_regional_population(spark, data_dir),
        ["region_id", "series", "year"],
        aggregations,
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each region's population into county subtotals and a Region total."""
    group_keys = ["region_id", "series", "year"]
    expanded_df = duplicate_for_region(
        _read_regional_population(spark, data_dir), ["county"]
    )
    totals = summaries.summarize(
        expanded_df,
        [*group_keys, "is_region", "county"],
        {"population": summaries.total("population")},
    )
    return totals.select(
        *group_keys, geography_label("county").alias("geography"), "population"
    )


def pivot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing units by county and year, pivoted to one column per structure type."""
    stock = housing.county_stock(read_table(spark, data_dir, "housing_sheet"))
    return stock.select("county", "year", *housing.TYPES_AND_TOTAL)


def component_share(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Compute each structure type's change and its share of total housing change, by county."""
    shares = housing.with_type_shares(
        pivot_categories(spark, data_dir), ["county"], decimals
    )
    return shares.select("county", "year", *housing.TREND_COLUMNS)


def period_category_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum housing units by region, year and structure type."""
    regions = read_table(spark, data_dir, "region_counties")
    stock = housing.stock_by_region(
        read_table(spark, data_dir, "housing_sheet"), regions
    )
    long_df = stock.unpivot(
        ["region_id", "year"], list(housing.TYPES_AND_TOTAL), "variable", "estimate"
    ).dropna()
    return summaries.summarize(
        long_df,
        ["region_id", "year", "variable"],
        {"estimate": summaries.total("estimate")},
    )
