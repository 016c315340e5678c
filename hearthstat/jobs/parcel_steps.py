"""Intermediate stages of the transit report, for tracing a figure back to its source parcels and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.columns import (
    as_column,
    find_columns_containing,
    require_columns,
)
from hearthstat.functions.numeric import safe_divide
from hearthstat.functions.places import HOME_REGION
from hearthstat.functions.versions import ALL_YEARS, RELEASES, REPORT_YEARS
from hearthstat.functions.zones import PLANNED_STATION_AREAS
from hearthstat.operators import exact
from hearthstat.operators.joins import null_safe_left_join
from hearthstat.operators.rollup import geography_label
from hearthstat.plans import panel, transit
from hearthstat.plans.panel import MEASURES, MEASURE_ALIASES
from hearthstat.sources.tables import read_parcel_tables, read_table
from hearthstat.sources.workspace import materialize


def period_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the report years, across all releases."""
    facts_df = read_table(spark, data_dir, "parcel_facts")
    is_report_year = F.col("estimate_year").isin(*REPORT_YEARS.years)
    return facts_df.filter(is_report_year).select(
        "fact_id", "ofm_vintage", "estimate_year"
    )


def vintage_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter facts to the release assigned to their year."""
    facts_df = read_table(spark, data_dir, "parcel_facts")
    return facts_df.filter(ALL_YEARS.selects_fact()).select(
        "fact_id", "ofm_vintage", "estimate_year"
    )


def fact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact rows and columns used by the report."""
    facts_df = read_table(spark, data_dir, "parcel_facts")
    return facts_df.filter(REPORT_YEARS.selects_fact()).select(
        "parcel_dim_id", "estimate_year", *MEASURE_ALIASES
    )


def dimension_scan(
    spark: SparkSession, data_dir: str, zone_column: str = PLANNED_STATION_AREAS.column
) -> DataFrame:
    """Select the parcel dimension rows and columns used by the report, aliasing ``zone_column`` as ``hct``."""
    parcels_df = read_table(spark, data_dir, "parcel_dim")
    require_columns(parcels_df, [zone_column], "parcel_dim")
    labels = [F.col("county_name").alias("county"), as_column(zone_column).alias("hct")]
    return parcels_df.filter(REPORT_YEARS.selects_listing()).select(
        "parcel_dim_id", "parcel_id", "base_year", *labels
    )


def dynamic_columns(
    spark: SparkSession, data_dir: str, containing: str = "hct"
) -> DataFrame:
    """Select the parcel dimension key and the columns whose name contains a substring (zone columns by default)."""
    parcels_df = read_table(spark, data_dir, "parcel_dim")
    return parcels_df.select(
        *panel.LISTING_KEY,
        *map(as_column, find_columns_containing(parcels_df, containing)),
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report's facts with columns renamed to their short aliases."""
    facts_df = panel.select_timeline_facts(
        read_table(spark, data_dir, "parcel_facts"), REPORT_YEARS
    )
    return facts_df.select("fact_id", "year", *MEASURES)


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact with the release and snapshot assigned to its year."""
    facts_df = panel.normalize_facts(read_table(spark, data_dir, "parcel_facts"))
    prescribed_vintage = RELEASES.version("year").alias("prescribed_vintage")
    return facts_df.select(
        "fact_id", "year", "ofm_vintage", prescribed_vintage, "base_year"
    )


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join county and zone label to the report's facts. Unmatched facts are kept, and duplicate keys fan out."""
    return panel.build_parcel_panel(*read_parcel_tables(spark, data_dir)).select(
        "fact_id", "year", "county", "hct"
    )


def snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's annual contribution, with the county and zone class from that year's snapshot."""
    facts_df, parcels_df = read_parcel_tables(spark, data_dir)
    listings_df = panel.aggregate_listings(
        parcels_df, panel.county_and_zone(parcels_df, PLANNED_STATION_AREAS)
    )
    keys = ["parcel_dim_id", "year", "base_year", "county", "zone_class"]
    return panel.parcel_contributions(facts_df, listings_df).select(
        *keys, "fact_rows", *MEASURES
    )


def zone_totals(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Compute rounded totals by year and zone class for each county and the Region."""
    return _totals(
        panel.sum_by_zone_class(*read_parcel_tables(spark, data_dir)),
        ["year", "zone_class"],
        decimals,
    )


def area_totals(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Compute rounded annual totals across all zones for each county and the Region."""
    return _totals(
        panel.sum_by_zone_class(*read_parcel_tables(spark, data_dir)),
        ["year"],
        decimals,
    )


def _totals(
    zone_sums_df: DataFrame, group_keys: list[str], decimals: int = 0
) -> DataFrame:
    totals_df = exact.finalize_sums(
        panel.group_by_county_and_region(zone_sums_df, group_keys), MEASURES, decimals
    )
    return totals_df.select(
        geography_label("county").alias("geography"), *group_keys, *MEASURES
    )


def totals_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join zone class totals to their geography's totals, using a null-safe join so that null counties also match."""
    zone_sums_df = materialize(
        panel.sum_by_zone_class(*read_parcel_tables(spark, data_dir)), "zone-totals"
    )
    area_totals_df = _totals(zone_sums_df, ["year"]).withColumnsRenamed(
        {name: f"all_{name}" for name in MEASURES}
    )
    return null_safe_left_join(
        _totals(zone_sums_df, ["year", "zone_class"]),
        area_totals_df,
        ["geography", "year"],
    )


def pivot_multi_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot unrounded annual county totals into one column per measure and zone."""
    zone_sums_df = panel.sum_by_zone_class(*read_parcel_tables(spark, data_dir))
    return exact.finalize_sums(
        zone_sums_df.groupBy("year", "county"), transit.zone_sums()
    )


def zone_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's growth shares inside and outside station areas. Unincorporated land forms one null city."""
    growth_df = transit.growth_by_area(
        *read_parcel_tables(spark, data_dir), "city_name"
    )
    return growth_df.select(
        F.col("city_name").alias("city"),
        "year",
        *(f"{part}_per" for part in transit.ZONE_PARTS),
    )


def round_half_even(spark: SparkSession, data_dir: str, decimals: int = 0) -> DataFrame:
    """Compute each parcel's annual totals, rounded half to even as in the reports."""
    return panel.parcel_totals(
        read_table(spark, data_dir, "parcel_facts"), decimals=decimals
    )


def ieee_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute persons per housing unit by parcel and year: NaN if both are zero, infinite if only units are zero."""
    totals_df = panel.parcel_totals(
        read_table(spark, data_dir, "parcel_facts"), ["pop", "hu"]
    )
    return totals_df.select(
        "parcel_dim_id",
        "year",
        "pop",
        "hu",
        safe_divide("pop", "hu").alias("persons_per_unit"),
    )


def member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the parcel dimension to rows whose county name exactly matches one of the report's counties."""
    parcels_df = read_table(spark, data_dir, "parcel_dim")
    return parcels_df.filter(F.col("county_name").isin(*HOME_REGION.counties)).select(
        *panel.LISTING_KEY, "county_name"
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel dimension row's report geography and sort position; both are null for unlisted counties."""
    return read_table(spark, data_dir, "parcel_dim").select(
        *panel.LISTING_KEY,
        "county_name",
        HOME_REGION.level("county_name").alias("geography"),
        HOME_REGION.position("county_name").alias("position"),
    )


def category_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the annual totals in report order: listed counties, the Region, then unlisted counties as nulls."""
    totals_df = area_totals(spark, data_dir).withColumn(
        "geography", HOME_REGION.level("geography")
    )
    return totals_df.orderBy(HOME_REGION.report_order())
