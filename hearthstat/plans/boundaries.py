"""Sensitivity of the reported metrics to transit zone definitions and to boundary changes between snapshots."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.numeric import safe_divide
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone, discover_zones
from hearthstat.operators import exact
from hearthstat.operators.joins import salted_join
from hearthstat.operators.trends import with_changes, with_shares
from hearthstat.plans.panel import sum_by_attributes


def _inside_flags(zones: list[Zone]) -> dict[Zone, str]:
    return {zone: f"inside_{index}" for index, zone in enumerate(zones)}


def _rows(structs: list[Column], fields: str) -> Column:
    """Build an array of structs with the schema ``fields``, cast so that it keeps its type when empty."""
    struct_type = f"struct<{fields}>"
    return (
        F.array(*(struct.cast(struct_type) for struct in structs))
        .cast(f"array<{struct_type}>")
        .alias("rows")
    )


def growth_by_zone_definition(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    decimals: int = 0,
) -> DataFrame:
    """Compute each county's share of housing growth near transit under every zone definition.

    All definitions are aggregated as separate columns in one pass; only the totals are unpivoted.
    """
    flags = _inside_flags(discover_zones(parcels))
    attributes = {
        "county": F.col("county_name"),
        **{flag: zone.is_inside() for zone, flag in flags.items()},
    }
    partials = sum_by_attributes(facts, parcels, attributes, timeline, ["hu"])
    sums = {"hu": exact.Sum("hu")} | {
        f"hu_{flag}": exact.Sum("hu", flag) for flag in flags.values()
    }
    zone_structs = [
        F.struct(F.lit(zone.column), f"hu_{flag}") for zone, flag in flags.items()
    ]
    totals = (
        exact.finalize_sums(partials.groupBy("year", "county"), sums, decimals)
        .select("*", _rows(zone_structs, "zone_column: string, hu_in_hct: double"))
        .select("year", "county", "hu", F.inline("rows"))
        .select("zone_column", "year", "county", "hu", "hu_in_hct")
    )
    changes = with_changes(
        totals, ["zone_column", "county"], ["hu", "hu_in_hct"], decimals
    )
    return with_shares(changes, {"hu_in_hct": "hu"})


def zone_definition_overlap(
    facts: DataFrame, parcels: DataFrame, year: int = 2023
) -> DataFrame:
    """For each pair of zone definitions, compute the population covered by both and by each one alone."""
    flags = _inside_flags(discover_zones(parcels))
    attributes = {flag: zone.is_inside() for zone, flag in flags.items()}
    partials = sum_by_attributes(
        facts, parcels, attributes, ALL_YEARS.only([year]), ["pop"], strict=False
    )
    filters = {
        "pop_both": "{} AND {}",
        "pop_only_a": "{} AND NOT {}",
        "pop_only_b": "NOT {} AND {}",
    }
    sums, rows = {"pop": exact.Sum("pop")}, []
    for (zone_a, in_a), (zone_b, in_b) in combinations(flags.items(), 2):
        pair_sums = {
            f"{name}_{len(rows)}": exact.Sum("pop", expr.format(in_a, in_b))
            for name, expr in filters.items()
        }
        rows.append(F.struct(F.lit(zone_a.column), F.lit(zone_b.column), *pair_sums))
        sums |= pair_sums

    fields = "zone_a: string, zone_b: string, pop_both: double, pop_only_a: double, pop_only_b: double"
    pairs = (
        exact.finalize_sums(partials.groupBy(), sums)
        .fillna(0)
        .select(_rows(rows, fields))
        .select(F.inline("rows"))
    )
    union_pop = F.col("pop_both") + F.col("pop_only_a") + F.col("pop_only_b")
    return pairs.withColumn(
        "overlap_share", safe_divide("pop_both", union_pop, null_on_zero=True)
    )


def count_zone_transitions(
    parcels: DataFrame,
    from_year: int = 2014,
    to_year: int = 2018,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Count parcels per county by their zone state in two snapshots: ``in``, ``out``, ``unclear`` or ``absent``."""

    def in_snapshot(base_year: int, value: Column) -> Column:
        return F.when(F.col("base_year") == base_year, value)

    def classify_state(base_year: int) -> Column:
        inside, outside = (
            F.bool_and(in_snapshot(base_year, cond))
            for cond in (zone.is_inside(), zone.is_outside())
        )
        state = (
            F.when(inside.isNull(), "absent")
            .when(inside, "in")
            .when(outside, "out")
            .otherwise("unclear")
        )
        return state.alias(f"state_{base_year}")

    county = F.coalesce(
        *(
            F.min(in_snapshot(base_year, F.col("county_name")))
            for base_year in (to_year, from_year)
        )
    )
    states = (
        parcels.filter(
            F.col("parcel_id").isNotNull() & F.col("base_year").isin(from_year, to_year)
        )
        .groupBy("parcel_id")
        .agg(county.alias("county"), classify_state(from_year), classify_state(to_year))
    )
    return states.groupBy("county", f"state_{from_year}", f"state_{to_year}").agg(
        F.count("*").alias("parcel_count")
    )


def constant_boundary_growth(
    facts: DataFrame,
    parcels: DataFrame,
    reference_year: int = 2018,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Compute housing units in the zone, both as reported and restated on a reference snapshot's boundaries.

    A boundary change appears in the transit report as a spike in growth, which the restated series
    excludes. Parcels missing from the reference snapshot keep their reported zone state.
    """
    is_reference = F.col("base_year") == reference_year
    listings = parcels.filter(timeline.selects_listing()).select(
        "parcel_dim_id",
        "base_year",
        "parcel_id",
        "county_name",
        zone.is_inside().alias("reported"),
    )
    reference = (
        parcels.filter(is_reference)
        .groupBy("parcel_id")
        .agg(F.bool_or(zone.is_inside()).alias("redrawn"))
    )
    attributes = {
        "county": F.col("county_name"),
        "reported": F.col("reported"),
        "restated": F.coalesce(F.when(~is_reference, F.col("redrawn")), "reported"),
    }
    with_both_states = salted_join(listings, reference, ["parcel_id"], "left")
    partials = sum_by_attributes(
        facts, with_both_states, attributes, timeline, ["hu"], strict=False
    )
    sums = {f"hu_{state}": exact.Sum("hu", state) for state in ("reported", "restated")}
    totals = exact.finalize_sums(partials.groupBy("year", "county"), sums).fillna(
        0, list(sums)
    )
    effect = totals.withColumn(
        "boundary_effect", F.col("hu_restated") - F.col("hu_reported")
    )
    return with_changes(effect, ["county"], ["hu_restated"], None).withColumnRenamed(
        "hu_restated_chg", "restated_chg"
    )
