"""Forecasting, imputation and clustering jobs."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.models import (
    county_forecast,
    households,
    parcel_growth,
    small_area,
    structure_types,
    tract_clusters,
)
from hearthstat.plans.sheets import county_population
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.tables import (
    read_parcel_tables,
    read_population_sheets,
    read_table,
)


def county_population_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 5
) -> DataFrame:
    """Forecast each county's population from its trend since 2010."""
    population_df = county_population(*read_population_sheets(spark, data_dir))
    return county_forecast.project_population(population_df, horizon=horizon)


def county_forecast_backtest(
    spark: SparkSession, data_dir: str, fitted_through: int = 2019
) -> DataFrame:
    """Backtest the linear population forecast, reporting the error for each year after ``fitted_through``."""
    return county_forecast.backtest(
        county_population(*read_population_sheets(spark, data_dir)), fitted_through
    )


def _read_optional_permits(spark: SparkSession, data_dir: str) -> DataFrame | None:
    has_permits = "building_permits.parquet" in Folder(spark, data_dir)
    return read_table(spark, data_dir, "building_permits") if has_permits else None


def small_area_housing_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 5, coverage: float = 0.9
) -> DataFrame:
    """Forecast housing units per tract and zone with prediction intervals, reconciled to county and Region totals.

    If ``data_dir`` contains a ``building_permits`` table, the forecasts incorporate the permit data.
    """
    facts_df, parcels_df = read_parcel_tables(spark, data_dir)
    housing_df = read_table(spark, data_dir, "housing_sheet")
    permits_df = _read_optional_permits(spark, data_dir)
    return small_area.forecast_dwellings(
        facts_df, parcels_df, housing_df, horizon, coverage, permits=permits_df
    )


def small_area_forecast_backtest(
    spark: SparkSession, data_dir: str, held_out_years: int = 3
) -> DataFrame:
    """Backtest the housing unit forecast on the latest years, reporting accuracy by level, zone class and horizon."""
    facts_df, parcels_df = read_parcel_tables(spark, data_dir)
    housing_df = read_table(spark, data_dir, "housing_sheet")
    permits_df = _read_optional_permits(spark, data_dir)
    return small_area.backtest(
        facts_df, parcels_df, housing_df, held_out_years, permits_df
    )


def tract_housing_type_raking(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Estimate each tract's housing units by structure type, raked to its county's published distribution."""
    facts_df, parcels_df = read_parcel_tables(spark, data_dir)
    return structure_types.rake_tract_types(
        facts_df, parcels_df, read_table(spark, data_dir, "housing_sheet"), year
    )


def parcel_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each parcel's probability of gaining housing units within five years."""
    return parcel_growth.predict_growth_scores(*read_parcel_tables(spark, data_dir))


def household_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing household counts in the facts, since a single null makes a county's total null."""
    return households.impute_households(*read_parcel_tables(spark, data_dir))


def tract_growth_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster tracts by housing growth, household size and share of housing units near transit."""
    return tract_clusters.cluster_tracts(
        tract_clusters.build_tract_features(*read_parcel_tables(spark, data_dir)),
        clusters,
    )
