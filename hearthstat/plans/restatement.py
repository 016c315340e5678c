"""Restatements of the transit report under alternative release and snapshot rules."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.versions import Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact
from hearthstat.operators.rollup import geography_label
from hearthstat.plans import panel, transit
from hearthstat.plans.panel import MEASURES

SIDES = ("old", "new")


def growth_by_timeline(
    facts: DataFrame,
    parcels: DataFrame,
    timelines: Mapping[str, Timeline],
    zone: Zone = PLANNED_STATION_AREAS,
    decimals: int = 0,
) -> DataFrame:
    """Compute transit metrics and ``unmatched_rows`` for every county and the region under each named timeline.

    Each table is scanned once for all timelines, and a fact is joined once per distinct snapshot assigned to it.
    """
    snapshot_exprs = [
        F.when(
            timeline.selects_fact(), timeline.snapshots.version("estimate_year")
        ).alias(f"snapshot_{index}")
        for index, timeline in enumerate(timelines.values())
    ]
    snapshots = [F.col(f"snapshot_{index}") for index in range(len(timelines))]
    selected_facts = facts.filter(
        reduce(
            operator.or_, (timeline.selects_fact() for timeline in timelines.values())
        )
    )
    exploded_facts = panel.normalize_facts(
        selected_facts.select("*", *snapshot_exprs)
    ).withColumn("base_year", F.explode(F.array_distinct(F.array(*snapshots))))
    flags = {
        f"counts_{index}": snapshot == F.col("base_year")
        for index, snapshot in enumerate(snapshots)
    }
    listings = parcels.filter(
        reduce(
            operator.or_,
            (timeline.selects_listing() for timeline in timelines.values()),
        )
    )
    sums = panel.sum_facts_by_listing(
        exploded_facts.filter("base_year IS NOT NULL").withColumns(flags),
        panel.aggregate_listings(listings, panel.county_and_zone(parcels, zone)),
        [*flags, "year", "county", "zone_class"],
    )

    side = F.explode(
        F.array_compact(
            F.array(
                *(F.when(F.col(flag), name) for flag, name in zip(flags, timelines))
            )
        )
    )
    grouped = panel.group_by_county_and_region(
        sums.withColumn("side", side), ["side", "year"]
    )
    totals = exact.finalize_sums(
        grouped, transit.zone_sums(), decimals, exact.count_sums(["unmatched_rows"])
    )
    return transit.with_zone_growth(totals, ["side", "is_region", "county"], decimals)


def compare_old_and_new(growth: DataFrame) -> DataFrame:
    """Pivot the ``old`` and ``new`` sides of `growth_by_timeline` into one row per year, geography and measure.

    If a side has no row, its metrics are null and its unmatched count is 0.
    """

    def get_side_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    def compare_sides(measure: str) -> Column:
        metrics = {
            "total": measure,
            "in_hct": f"{measure}_in_hct",
            "in_hct_per": f"{measure}_in_hct_per",
        }
        pairs = (
            get_side_value(side, name).alias(f"{side}_{key}")
            for key, name in metrics.items()
            for side in SIDES
        )
        unmatched = (
            F.zeroifnull(get_side_value(side, "unmatched_rows")).alias(
                f"{side}_unmatched"
            )
            for side in SIDES
        )
        return F.struct(F.lit(measure).alias("measure"), *pairs, *unmatched)

    pivoted = growth.groupBy("year", "is_region", "county").agg(
        F.array(*map(compare_sides, MEASURES)).alias("measures")
    )
    return pivoted.select(
        "year", geography_label("county").alias("geography"), F.inline("measures")
    )
