"""Incremental updates to stored tables. Any step can be interrupted or rerun without losing or duplicating rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import null_safe_left_join
from hearthstat.operators.merge import get_latest_per_key, upsert
from hearthstat.operators.trends import with_changes
from hearthstat.plans import panel, releases, transit
from hearthstat.plans.editions import (
    ESTIMATE_KEY,
    PLACE_SERIES,
    extract_place_estimates,
)
from hearthstat.sources import workbooks
from hearthstat.sources.stored import BucketedTable, StoredTable

_REFRESH_KEYS = ["year", "county", "zone_class", "is_earlier"]


def merge_releases(table: StoredTable, facts: DataFrame) -> None:
    """Upsert complete releases into a table of each parcel's latest estimates, partitioned by ``estimate_year``.

    Only the years that the releases cover are read and rewritten.
    """
    existing = None
    partitioning = Dealing.of(facts, ["fact_id"])
    if table.exists():
        years = facts.agg(F.collect_set("estimate_year")).first()[0]
        existing = table.read().filter(F.col("estimate_year").isin(years))
        partitioning |= Dealing.of(existing)
    latest_estimates = upsert(
        existing,
        releases.parcel_estimates(facts, partitioning),
        releases.PARCEL_YEAR,
        "ofm_vintage",
        partitioning,
    )
    table.replace_partitions(latest_estimates, tasks=partitioning.tasks)


def merge_editions(table: BucketedTable, blocks: DataFrame) -> None:
    """Upsert stored workbook blocks into the current estimates per place, year and measure, bucketed by region.

    Precedence is by latest edition, then highest workbook id, then topmost and leftmost cell, so the
    result is independent of arrival order. A non-numeric cell that takes precedence nulls the older value.
    """
    candidates = reduce(
        DataFrame.unionByName,
        (extract_place_estimates(blocks, series) for series in PLACE_SERIES),
    )
    if table.exists():
        affected_buckets = table.buckets_of(blocks.filter(workbooks.is_usable()))
        candidates = candidates.unionByName(
            table.read(affected_buckets), allowMissingColumns=True
        )
    precedence = ["edition_year", "workbook_id", -F.col("row_id"), -F.col("cell_no")]
    table.replace_buckets(
        get_latest_per_key(candidates, ESTIMATE_KEY, precedence).drop(
            "row_id", "cell_no"
        )
    )


def _require_same_settings(table: StoredTable, **settings) -> dict:
    """Return ``settings``, raising ``ValueError`` if the table was built with different ones."""
    if (stored := table.progress().get("settings", settings)) != settings:
        raise ValueError(
            f"{table.path} was built with {stored}; use another output folder for {settings}"
        )
    return settings


def get_pending_years(
    table: StoredTable, timeline: Timeline = REPORT_YEARS
) -> list[int]:
    """Return the timeline's years that `backfill_yearly_totals` has not yet committed to ``table``."""
    finished_years = table.progress().get("finished_years", [])
    return [year for year in timeline.years if year not in finished_years]


def backfill_yearly_totals(
    table: StoredTable,
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
    decimals: int = 0,
    max_years: int | None = None,
) -> None:
    """Backfill transit totals for all pending years, or the first ``max_years``, into a table partitioned by ``year``.

    The partitions are committed atomically with the progress metadata, so the next run skips
    finished years and ignores any partial output from a failed run.
    """
    pending_years = get_pending_years(table, timeline)[:max_years]
    settings = _require_same_settings(table, zone_column=zone.column, decimals=decimals)
    if pending_years or not table.exists():
        finished_years = sorted(
            [*table.progress().get("finished_years", []), *pending_years]
        )
        totals = transit.yearly_totals(
            facts, parcels, timeline.only(pending_years), zone, decimals
        )
        table.replace_partitions(
            totals, pending_years, finished_years=finished_years, settings=settings
        )


def refresh_zone_totals(
    table: StoredTable,
    facts: DataFrame,
    parcels: DataFrame,
    zone: Zone = PLANNED_STATION_AREAS,
) -> None:
    """Add facts loaded since the last run to the stored, unrounded dwelling totals per year, county and zone class.

    The first run builds the table; later runs also retain the previous sums, flagged ``is_earlier``.
    The ``loaded_at`` high watermark and per-year fact counts are committed with the sums, so no
    fact is added twice and the refresh is idempotent. A late-arriving fact behind the watermark
    is detected by a count mismatch for its year, and only that year is recomputed.
    """
    progress = table.progress()
    settings = _require_same_settings(table, zone_column=zone.column)
    committed_counts = dict(progress.get("facts_per_year", []))
    is_new = ~_loaded_by(progress.get("loaded_through"))
    year_stats = (
        facts.filter(ALL_YEARS.selects_fact())
        .groupBy("estimate_year")
        .agg(F.count("*"), F.count_if(is_new), F.max("loaded_at").cast("string"))
        .collect()
    )
    current_counts = {year: row_count for year, row_count, _, _ in year_stats}
    old_fact_counts = {
        year: row_count - new_count for year, row_count, new_count, _ in year_stats
    }
    stale_years = [
        year
        for year in old_fact_counts | committed_counts
        if old_fact_counts.get(year, 0) != committed_counts.get(year, 0)
    ]
    if (
        current_counts == old_fact_counts
        and not stale_years
        and progress.get("refreshed")
    ):
        return

    watermark = max((loaded_at for *_, loaded_at in year_stats), default=None)
    pending_facts = facts.filter(
        (is_new | F.col("estimate_year").isin(stale_years)) & _loaded_by(watermark)
    )
    sums = panel.sum_by_attributes(
        pending_facts, parcels, panel.county_and_zone(parcels, zone), ALL_YEARS, ["hu"]
    )
    sums = (
        panel.fill_unmatched_zone_class(sums)
        .drop(*panel.ROW_COUNTS)
        .withColumn("is_earlier", F.lit(False))
    )
    if table.exists():
        previous_sums = exact.unpack_partials(
            table.read().filter("NOT is_earlier"), _REFRESH_KEYS
        )
        valid_sums = previous_sums.filter(~F.col("year").isin(stale_years))
        sums = sums.unionByName(valid_sums).unionByName(
            previous_sums.withColumn("is_earlier", F.lit(True))
        )
    totals = exact.pack_partials(sums, _REFRESH_KEYS, ["hu"])
    counts = sorted(current_counts.items())
    table.replace(
        totals,
        loaded_through=watermark,
        facts_per_year=counts,
        refreshed=table.exists(),
        settings=settings,
    )


def _loaded_by(watermark: str | None) -> Column:
    return (
        F.col("loaded_at") <= F.lit(watermark).cast("timestamp_ntz")
        if watermark
        else F.lit(False)
    )


def build_refreshed_report(totals: DataFrame, decimals: int = 0) -> DataFrame:
    """Report county dwellings and changes from `refresh_zone_totals`, with each row's outcome in the last refresh.

    Changes are derived from the whole series, so a late-arriving fact also corrects the following year.
    """
    metric_columns = ["hu", "hu_in_hct", "hu_chg", "hu_in_hct_chg"]
    partials = exact.unpack_partials(totals, _REFRESH_KEYS)
    sums = exact.finalize_sums(
        partials.groupBy("is_earlier", "year", "county"),
        transit.zone_sums(["hu"], ["in"]),
        decimals,
    )
    reports = with_changes(
        sums, ["is_earlier", "county"], ["hu", "hu_in_hct"], decimals
    )
    previous_report = reports.filter("is_earlier").select(
        "year", "county", F.struct(*metric_columns).alias("earlier")
    )
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == F.struct(*metric_columns), "unchanged")
        .otherwise("updated")
    )
    joined = null_safe_left_join(
        reports.filter("NOT is_earlier"), previous_report, ["year", "county"]
    )
    return joined.select("year", "county", *metric_columns, outcome.alias("outcome"))
