"""Jobs that update stored tables incrementally instead of rebuilding them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.plans import history, incremental
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.tables import read_parcel_tables, read_table


def latest_estimate_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    releases: Iterable[int] | None = None,
) -> DataFrame:
    """Upsert releases into a table of the latest estimate per parcel and year.

    The given ``releases`` are merged sequentially. By default, all earlier releases are merged as
    one batch, so their shared year partitions are rewritten once, followed by the latest release.
    """
    facts = read_table(spark, data_dir, "parcel_facts")
    release_col = F.col("ofm_vintage")
    if releases is None:
        latest_release = facts.agg(F.max(release_col)).first()[0]
        batch_filters = [release_col < latest_release, release_col == latest_release]
    else:
        batch_filters = [release_col == release for release in releases]
    table = OutputFolder(spark, output_dir, "latest-estimates").table(
        "latest_estimates", ["estimate_year"]
    )
    for batch_filter in batch_filters:
        incremental.merge_releases(table, facts.filter(batch_filter))
    return table.read()


def parcel_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshots: Iterable[int] | None = None,
    complete_snapshots: Iterable[int] = history.COMPLETE_SNAPSHOTS,
) -> DataFrame:
    """Merge snapshots into an SCD Type 2 history of each parcel's county, tract, land use and transit zone.

    A version is valid from the snapshot that introduced it until one that changes the parcel's attributes,
    or until a complete snapshot that omits the parcel. ``snapshots`` are merged in the given order,
    which does not affect the result. By default, all snapshots are merged, oldest first.
    """
    parcels = read_table(spark, data_dir, "parcel_dim").filter("parcel_id IS NOT NULL")
    available_years = parcels.agg(F.collect_set("base_year")).first()[0]
    states = history.build_parcel_states(parcels)
    output = OutputFolder(spark, output_dir, "parcel-history")
    complete_years = set(complete_snapshots)
    history_table = output.table("parcel_history", ["valid_to"])
    states_table = output.table("parcel_states", ["base_year"])
    for base_year in sorted(available_years) if snapshots is None else snapshots:
        if base_year not in available_years:
            raise ValueError(f"parcel_dim has no snapshot {base_year}")
        history.merge_snapshot(
            history_table, states_table, states, base_year, complete_years
        )
    return (
        history_table
        if history_table.exists()
        else history_table.replace(history.create_empty_history(states))
    ).read()


def transit_backfill_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years_per_run: int = 7,
    years: Iterable[int] = REPORT_YEARS.years,
    zone_column: str = PLANNED_STATION_AREAS.column,
    decimals: int = 0,
) -> DataFrame:
    """Backfill the transit report's yearly totals in runs of at most ``years_per_run`` years.

    Each run determines the pending years from the stored table alone, so the backfill
    resumes correctly whether the previous run completed or was killed.
    """
    if years_per_run < 1:
        raise ValueError("years_per_run must be at least 1")
    facts, parcels = read_parcel_tables(spark, data_dir)
    table = OutputFolder(spark, output_dir, "transit-backfill").table(
        "yearly_totals", ["year"]
    )
    timeline = ALL_YEARS.only(years)
    while True:
        incremental.backfill_yearly_totals(
            table, facts, parcels, timeline, Zone(zone_column), decimals, years_per_run
        )
        if not incremental.get_pending_years(table, timeline):
            return table.read()


def transit_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_build_before: str = "2024-01-01",
    years: Iterable[int] | None = None,
    zone_column: str = PLANNED_STATION_AREAS.column,
    decimals: int = 0,
) -> DataFrame:
    """Add late-arriving facts and new years to the stored county housing totals, and report which rows changed.

    If the table does not exist, it is initialized from the facts loaded before ``first_build_before``.
    Totals are stored for all years; ``years`` only filters the report.
    """
    facts, parcels = read_parcel_tables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "transit-refresh")
    totals = output.table("zone_dwellings")
    if not totals.exists():
        initial_facts = facts.filter(
            F.col("loaded_at") < F.lit(first_build_before).cast("timestamp_ntz")
        )
        incremental.refresh_zone_totals(
            totals, initial_facts, parcels, Zone(zone_column)
        )
    incremental.refresh_zone_totals(totals, facts, parcels, Zone(zone_column))
    report_totals = (
        totals.read()
        if years is None
        else totals.read().filter(F.col("year").isin(list(years)))
    )
    return (
        output.table("county_dwellings")
        .replace(incremental.build_refreshed_report(report_totals, decimals))
        .read()
    )
