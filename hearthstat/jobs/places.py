"""County and city analyses based on the published sheets."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans import housing, population
from hearthstat.sources.tables import read_population_sheets, read_table


def city_population_trend(
    spark: SparkSession, data_dir: str, decimals: int = 0
) -> DataFrame:
    """Compute each city's population trend, combining the parts of cities that span multiple counties."""
    return population.city_trend(
        read_table(spark, data_dir, "postcensal_sheet"), decimals
    )


def city_housing_trend(
    spark: SparkSession, data_dir: str, decimals: int = 0
) -> DataFrame:
    """Compute each city's housing units by structure type, with each type's share of the change."""
    return housing.city_trend(read_table(spark, data_dir, "housing_sheet"), decimals)


def county_share_of_regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's share of its region's annual population change and its rank within the region."""
    regions_df = read_table(spark, data_dir, "region_counties")
    return population.share_of_regional_growth(
        *read_population_sheets(spark, data_dir), regions_df
    )


def county_decade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's growth between censuses, with its annual growth rate and peak growth year."""
    return population.decade_growth(read_table(spark, data_dir, "intercensal_sheet"))


def persons_per_housing_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's persons per housing unit and housing units added per new resident."""
    housing_df = read_table(spark, data_dir, "housing_sheet")
    return population.persons_per_housing_unit(
        *read_population_sheets(spark, data_dir), housing_df
    )


def housing_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual housing totals for every place, interpolating missing years."""
    return housing.interpolate_annual_totals(
        read_table(spark, data_dir, "housing_sheet")
    )


def housing_change_outliers(
    spark: SparkSession, data_dir: str, spreads: float = 5.0
) -> DataFrame:
    """Find outliers in each place's annual housing change, such as those caused by annexations or data entry errors."""
    return housing.find_change_outliers(
        read_table(spark, data_dir, "housing_sheet"), spreads=spreads
    )
