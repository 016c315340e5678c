"""Data quality jobs: reconcile, audit and profile the input tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans import audits, permits, releases, sketches
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.tables import (
    read_parcel_tables,
    read_population_sheets,
    read_table,
    read_tables,
)


def parcel_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile parcel aggregates against the published county totals for population and housing units."""
    published_sheets = read_table(spark, data_dir, "postcensal_sheet"), read_table(
        spark, data_dir, "housing_sheet"
    )
    return audits.reconcile_parcels_to_counties(
        *read_parcel_tables(spark, data_dir), *published_sheets
    )


def permit_estimate_reconciliation(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Check whether and when each permit's new housing units appear in the parcel estimates."""
    permits_df = read_table(spark, data_dir, "building_permits")
    return permits.permit_outcomes(
        permits_df, *read_parcel_tables(spark, data_dir), min_share
    )


def housing_type_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places and years where the three structure types do not sum to the published total."""
    return audits.reconcile_types_to_total(read_table(spark, data_dir, "housing_sheet"))


def place_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each county's cities and unincorporated area sum to its published population."""
    return audits.reconcile_places_to_county(
        read_table(spark, data_dir, "postcensal_sheet")
    )


def splice_overlap_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two population series in their overlap year, including counties present in only one."""
    return audits.compare_overlap_year(*read_population_sheets(spark, data_dir))


def sheet_heading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet heading with its parsed year and a profile of its cells."""
    return audits.profile_headings(
        *read_tables(spark, data_dir, "postcensal_sheet", "housing_sheet")
    )


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table by release and year, showing which ones the transit report uses or is missing."""
    return releases.profile_coverage(read_table(spark, data_dir, "parcel_facts"))


def orphan_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan parcel keys, whose facts count toward the Region total but no county, and report the cause."""
    return audits.find_orphan_keys(*read_parcel_tables(spark, data_dir))


def blank_total_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fact rows that cause null totals in the transit report, with the measure missing from each."""
    return audits.find_facts_with_null_measures(*read_parcel_tables(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate parcel keys within a snapshot and measure how much they inflate the transit report."""
    return audits.find_duplicate_listings(*read_parcel_tables(spark, data_dir))


def vintage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's county totals with those of the previous release."""
    return releases.county_revisions(*read_parcel_tables(spark, data_dir))


def parcel_release_diff(
    spark: SparkSession, data_dir: str, old: int = 2022, new: int = 2023
) -> DataFrame:
    """Return the parcel estimates that were added, removed or changed between two releases."""
    return releases.diff_releases(read_table(spark, data_dir, "parcel_facts"), old, new)


def approx_inhabited_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate inhabited parcel counts from stored sketches that can be merged across years and releases."""
    table = OutputFolder(spark, output_dir, "inhabited-parcels").table(
        "inhabited_parcel_sketches"
    )
    table.replace(
        sketches.build_inhabited_parcel_sketches(
            read_table(spark, data_dir, "parcel_facts")
        )
    )
    return sketches.estimate_inhabited_parcel_counts(table.read())


def approx_household_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate household size quantiles inside and outside station areas, by year."""
    return sketches.household_size_quantiles(*read_parcel_tables(spark, data_dir))


def approx_catch_all_parcels(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find catch-all parcel keys (heavy hitters) that account for a large share of a release's rows."""
    return sketches.find_heavy_hitter_keys(
        read_table(spark, data_dir, "parcel_facts"), share
    )
