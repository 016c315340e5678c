"""Detailed analyses of growth near transit. Years, zone column and decimals default to those of the transit report.

``rules`` names a file or table of release and snapshot rules that override the defaults.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.columns import require_columns
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.plans import boundaries, permits, restatement, transit
from hearthstat.sources import rules as rule_source
from hearthstat.sources.rules import choose_timeline
from hearthstat.sources.stored import OutputFolder, StoredTable
from hearthstat.sources.tables import (
    read_parcel_tables,
    read_report_tables,
    read_table,
    read_tables,
)
from hearthstat.sources.workspace import materialize, new_folder

DEFAULT_YEARS = REPORT_YEARS.years
DEFAULT_ZONE_COLUMN = PLANNED_STATION_AREAS.column


def _load_inputs(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int],
    zone_column: str,
    rules: str | None,
) -> dict:
    facts, parcels = read_report_tables(spark, data_dir)
    require_columns(parcels, [zone_column], "parcel_dim")
    timeline = choose_timeline(spark, years, rules)
    return {
        "facts": facts,
        "parcels": parcels,
        "timeline": timeline,
        "zone": Zone(zone_column),
    }


def transit_growth_by_tract(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
    decimals: int = 0,
    rules: str | None = None,
) -> DataFrame:
    """Compute the transit report's measures for each tract."""
    return transit.growth_by_area(
        **_load_inputs(spark, data_dir, years, zone_column, rules), decimals=decimals
    )


def transit_growth_all_zone_definitions(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    decimals: int = 0,
    rules: str | None = None,
) -> DataFrame:
    """Compute the share of housing growth near transit for each zone definition in the parcel table."""
    timeline = choose_timeline(spark, years, rules)
    return boundaries.growth_by_zone_definition(
        *read_report_tables(spark, data_dir), timeline, decimals
    )


def zone_label_totals(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
    decimals: int = 0,
    rules: str | None = None,
) -> DataFrame:
    """Return totals by zone label alongside county totals, showing what falls outside both reported zones."""
    return transit.zone_label_totals(
        **_load_inputs(spark, data_dir, years, zone_column, rules), decimals=decimals
    )


def geography_rollup(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
    decimals: int = 0,
    rules: str | None = None,
) -> DataFrame:
    """Roll up yearly totals at the region, county, city and tract levels into one table."""
    return transit.geography_rollup(
        **_load_inputs(spark, data_dir, years, zone_column, rules), decimals=decimals
    )


def occupancy_by_zone(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
    rules: str | None = None,
) -> DataFrame:
    """Compute the occupancy rate and persons per household inside and outside station areas."""
    return transit.occupancy_by_zone(
        **_load_inputs(spark, data_dir, years, zone_column, rules)
    )


def cumulative_transit_share(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
    decimals: int = 0,
    rules: str | None = None,
) -> DataFrame:
    """Compute the station areas' share of housing growth since the first year and over a five-year window."""
    return transit.cumulative_transit_share(
        **_load_inputs(spark, data_dir, years, zone_column, rules), decimals=decimals
    )


def transit_rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    rules: str | None = None,
    output_dir: str | None = None,
    years: Iterable[int] = (*DEFAULT_YEARS, 2024),
    zone_column: str = DEFAULT_ZONE_COLUMN,
    decimals: int = 0,
    old_rules: str | None = None,
) -> DataFrame:
    """Show how new release and snapshot rules would restate the transit report, and how many facts they would orphan.

    ``rules`` defaults to adopting release 2024 and snapshot 2023, and ``old_rules`` to the report's default
    rules. Rules that overlap or leave a year uncovered are rejected before anything is written. The full
    report under the new rules is written to ``transit_area_growth``, together with ``rules_used``.
    """
    years = list(years)
    raw_rules = (
        rule_source.read_rules(spark, rules)
        if rules
        else rule_source.rule_table(spark, rule_source.PROPOSED_RULES)
    )
    new_rules = rule_source.checked_rules(raw_rules)
    timelines = {
        "old": choose_timeline(spark, years, old_rules),
        "new": rule_source.timeline_under(new_rules, years),
    }
    combined_growth = restatement.growth_by_timeline(
        *read_report_tables(spark, data_dir), timelines, Zone(zone_column), decimals
    )
    growth = materialize(combined_growth, "restated-growth")

    output = OutputFolder(spark, output_dir, "rule-change")
    report = transit.as_report(growth.filter("side = 'new'"))
    StoredTable.replace_together(
        {
            output.table("transit_area_growth"): report,
            output.table("rules_used"): new_rules,
        }
    )
    return restatement.compare_old_and_new(growth)


def permits_near_transit(
    spark: SparkSession, data_dir: str, zone_column: str = DEFAULT_ZONE_COLUMN
) -> DataFrame:
    """Return yearly permitted units net of demolitions, with the station areas' share, as a leading growth indicator."""
    permits_df, parcels = read_tables(spark, data_dir, "building_permits", "parcel_dim")
    return permits.permits_near_transit(permits_df, parcels, Zone(zone_column))


def snapshot_zone_transitions(
    spark: SparkSession,
    data_dir: str,
    earlier: int = 2014,
    later: int = 2018,
    zone_column: str = DEFAULT_ZONE_COLUMN,
) -> DataFrame:
    """Count the parcels that entered or left station areas, or were added or removed, between two snapshots."""
    return boundaries.count_zone_transitions(
        read_table(spark, data_dir, "parcel_dim"), earlier, later, Zone(zone_column)
    )


def constant_boundary_growth(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] = DEFAULT_YEARS,
    zone_column: str = DEFAULT_ZONE_COLUMN,
) -> DataFrame:
    """Restate station-area housing on the 2018 boundaries to separate construction from boundary changes."""
    facts, parcels = read_parcel_tables(spark, data_dir)
    require_columns(parcels, [zone_column], "parcel_dim")
    return boundaries.constant_boundary_growth(
        facts, parcels, timeline=ALL_YEARS.only(years), zone=Zone(zone_column)
    )


def zone_definition_overlap(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Compute the population in the overlap of each pair of zone definitions."""
    return boundaries.zone_definition_overlap(
        *read_report_tables(spark, data_dir), year
    )


def tract_year_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Iterable[int] = DEFAULT_YEARS,
    decimals: int = 0,
) -> DataFrame:
    """Export housing units per tract to CSV with one column per year, and return the exported data.

    ``output_dir`` must not already exist. Each file is capped to fit within spreadsheet row limits.
    """
    matrix = transit.tract_year_matrix(
        *read_report_tables(spark, data_dir), ALL_YEARS.only(years), decimals
    )
    output_path = output_dir or new_folder(spark, "tract-year-matrix")
    matrix.write.option("maxRecordsPerFile", 1_000_000).csv(output_path, header=True)
    return spark.read.csv(output_path, matrix.schema, header=True)
