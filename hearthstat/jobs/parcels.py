"""Parcel-level analyses of change over time."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans import lineage, parcels
from hearthstat.sources.tables import read_parcel_tables, read_table, read_tables


def parcel_annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change in population, housing units and households per parcel, across both snapshots."""
    return parcels.annual_change(*read_parcel_tables(spark, data_dir))


def top_growth_parcels(
    spark: SparkSession, data_dir: str, per_county: int = 25
) -> DataFrame:
    """Return the parcels in each county that added the most housing units from 2018 to 2023."""
    return parcels.find_top_growth_parcels(
        *read_parcel_tables(spark, data_dir), per_county=per_county
    )


def gross_housing_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split annual net housing change into units gained and lost, inside and outside station areas."""
    return parcels.gross_flows(*read_parcel_tables(spark, data_dir))


def parcel_control_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale parcel populations to sum to each county's published control total."""
    postcensal_df = read_table(spark, data_dir, "postcensal_sheet")
    return parcels.scale_to_controls(
        *read_parcel_tables(spark, data_dir), postcensal_df
    )


def parcel_lineage_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels into lineage families: the connected components of the split and merge graph."""
    return lineage.build_parcel_families(
        *read_tables(spark, data_dir, "parcel_links", "parcel_dim")
    )


def lineage_family_change(
    spark: SparkSession, data_dir: str, before: int = 2017, after: int = 2018
) -> DataFrame:
    """Compute housing unit change across split or merged parcels, which no single parcel's history captures."""
    links_df = read_table(spark, data_dir, "parcel_links")
    return lineage.compute_family_change(
        *read_parcel_tables(spark, data_dir), links_df, before, after
    )


def parcel_lineage_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate 2017 housing units through all splits and merges to the final successor parcels."""
    return lineage.propagate_dwellings(
        *read_tables(spark, data_dir, "parcel_facts", "parcel_dim", "parcel_links")
    )
