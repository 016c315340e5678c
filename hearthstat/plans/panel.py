"""Parcel facts joined to the parcel snapshots: the basis of all parcel analyses.

The data is skewed: a catch-all parcel key can hold a large share of all facts, and a snapshot can
list a key many times. Duplicate listings are therefore counted before the join, sums are multiplied
by that count to avoid fan-out, and the facts of a hot key are spread across many tasks. Totals are
`exact` sums, so published figures never depend on how the data is partitioned.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthstat.functions.columns import require_columns
from hearthstat.functions.numeric import strict_sum
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact, summaries
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import balanced_left_join, salted_join
from hearthstat.operators.rollup import aggregate_with_region_total
from hearthstat.sources.warehouse import BUCKET_KEY, COPIES, SALT

# The fact columns for persons, dwellings and households, mapped to their aliases in reports.
MEASURE_ALIASES = {
    "total_pop": "pop",
    "housing_units": "hu",
    "occupied_housing_units": "hh",
}
MEASURES = tuple(MEASURE_ALIASES.values())
# The number of facts in a sum (counted once per listing), and the number with no matching listing.
ROW_COUNTS = ("fact_rows", "unmatched_rows")
LISTING_KEY = ["parcel_dim_id", "base_year"]


def normalize_facts(facts: DataFrame, timeline: Timeline = ALL_YEARS) -> DataFrame:
    """Rename fact columns to their report names and add the ``base_year`` of the matching snapshot."""
    renamed = facts.withColumnsRenamed({"estimate_year": "year", **MEASURE_ALIASES})
    return renamed.withColumn("base_year", timeline.snapshots.version("year"))


def select_timeline_facts(facts: DataFrame, timeline: Timeline) -> DataFrame:
    """Filter facts to the timeline's years and the release configured for each, then apply `normalize_facts`."""
    return normalize_facts(facts.filter(timeline.selects_fact()), timeline)


def deduplicate_facts(
    facts: DataFrame,
    *columns: str,
    dealing: Dealing | None = None,
    dealt_by: Sequence[str] = ("fact_id",),
) -> DataFrame:
    """Select ``fact_id`` and ``columns`` and drop redelivered facts, which are exact duplicates."""
    return (dealing or Dealing.of(facts, dealt_by)).distinct(
        facts.select("fact_id", *columns), dealt_by
    )


def strict_sums(*names: str) -> list[Column]:
    """Return a strict (null-propagating) sum expression for each column, aliased to the column's name."""
    return [strict_sum(name).alias(name) for name in names]


def partial_sum_distinct_facts(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str], dealing: Dealing
) -> DataFrame:
    """Compute partial ``fact_count`` and strict sums of the distinct facts per ``keys``, for the caller to combine.

    The salt is a hash of ``fact_id``, so a single shuffle both co-locates duplicates and spreads a hot key.
    """
    salted_facts = facts.withColumn(
        "piece", F.pmod(F.xxhash64("fact_id"), F.lit(dealing.tasks))
    )
    salted_keys = [*keys, "piece"]
    distinct_facts = deduplicate_facts(
        salted_facts, *salted_keys, *measures, dealing=dealing, dealt_by=salted_keys
    )
    return (
        distinct_facts.groupBy(salted_keys)
        .agg(F.count("*").alias("fact_count"), *strict_sums(*measures))
        .drop("piece")
    )


def pack_yearly_sums(
    df: DataFrame, keys: Sequence[str], timeline: Timeline, measures: Sequence[str]
) -> DataFrame:
    """Pack the strict sums of ``measures`` per ``keys`` and year into an array column ``years`` for `explode_years`.

    A timeline with explicit years yields one row per key, so that a downstream join or window on
    the keys needs no second shuffle. Otherwise the result has one row per key and year.
    """
    if not timeline.years:
        sums = F.struct("year", *strict_sums(*measures))
        return df.groupBy(*keys, "year").agg(F.array(sums).alias("years")).drop("year")

    years_by_snapshot = defaultdict(list)
    for year in timeline.years:
        # If the key includes the snapshot, no group spans snapshots, so their years can share array slots.
        years_by_snapshot[
            "base_year" in keys and timeline.snapshots.version_of(year)
        ].append(year)
    # To keep the rows narrow, one bit field per slot encodes the year and a null flag for each measure.
    null_bits = [
        F.when(F.isnull(name), 1 << bit).otherwise(0)
        for bit, name in enumerate(measures)
    ]
    with_bitmask = df.withColumn(
        "mark", sum(null_bits, F.shiftleft(F.col("year").cast("long"), len(measures)))
    )

    def aggregate_slot(slot_years: Sequence[int | None]) -> Column:
        year_filter = f"FILTER (WHERE year IN ({', '.join(str(year) for year in slot_years if year is not None)}))"
        bitmask = f"bit_or(mark) {year_filter}"
        sums = [
            f"if({bitmask} & {1 << bit} = 0, sum({name}) {year_filter}, NULL) AS {name}"
            for bit, name in enumerate(measures)
        ]
        return F.expr(
            f"struct(int(shiftright({bitmask}, {len(measures)})) AS year, {', '.join(sums)})"
        )

    return with_bitmask.groupBy(*keys).agg(
        F.array(*map(aggregate_slot, zip_longest(*years_by_snapshot.values()))).alias(
            "years"
        )
    )


def explode_years(packed_sums: DataFrame) -> DataFrame:
    """Explode the ``years`` array from `pack_yearly_sums` into one row per year that has data."""
    return (
        packed_sums.select("*", F.inline("years"))
        .drop("years")
        .filter("year IS NOT NULL")
    )


def pack_distinct_fact_sums(
    facts: DataFrame, timeline: Timeline, *measures: str, dealing: Dealing | None = None
) -> DataFrame:
    """Return the strict sums of the timeline's deduplicated facts, packed and partitioned by parcel key."""
    timeline_facts = select_timeline_facts(facts, timeline)
    dealing = dealing or Dealing.of(timeline_facts, ["fact_id"])
    partials = partial_sum_distinct_facts(
        timeline_facts, [*LISTING_KEY, "year"], measures, dealing
    )
    return pack_yearly_sums(
        dealing.by(partials, *LISTING_KEY), LISTING_KEY, timeline, measures
    )


def yearly_sums(facts: DataFrame, timeline: Timeline, *measures: str) -> DataFrame:
    """Return `pack_distinct_fact_sums` exploded to one row per parcel key and year."""
    return explode_years(pack_distinct_fact_sums(facts, timeline, *measures))


def county_and_zone(parcels: DataFrame, zone: Zone) -> dict[str, Column]:
    """Return the county and zone class grouping expressions. Raise an error naming the zone column if it is missing."""
    require_columns(parcels, [zone.column], "the parcel table")
    return {"county": F.col("county_name"), "zone_class": zone.classify()}


def _select_listing_attributes(
    parcels: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    return parcels.select(
        *LISTING_KEY, *(value.alias(name) for name, value in attributes.items())
    )


def aggregate_listings(
    parcels: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Count ``listings`` per key and ``attributes``, preserving the salt column of warehouse tables."""
    attribute_columns = (value.alias(name) for name, value in attributes.items())
    if SALT in parcels.columns:
        return parcels.groupBy(*LISTING_KEY, SALT, *attribute_columns).agg(
            F.sum(COPIES).alias("listings")
        )
    return parcels.groupBy(*LISTING_KEY, *attribute_columns).agg(
        F.count("*").alias("listings")
    )


def _join_listings(facts: DataFrame, listings: DataFrame) -> DataFrame:
    if SALT not in listings.columns:
        return balanced_left_join(facts, listings, LISTING_KEY)
    aliases = {name: f"listed_{name}" for name in (*BUCKET_KEY, "base_year")}
    same_bucket = [F.col(name) == F.col(aliases[name]) for name in BUCKET_KEY]
    # Use a range predicate: equality would add a third join key, and Spark would shuffle both tables by all three.
    snapshot_year = F.col(aliases["base_year"])
    in_snapshot = F.col("base_year").between(snapshot_year, snapshot_year)
    return facts.join(
        listings.withColumnsRenamed(aliases), [*same_bucket, in_snapshot], "left"
    )


def sum_facts_by_listing(
    facts: DataFrame,
    listings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute partial sums and `ROW_COUNTS` of normalized ``facts`` per ``keys``.

    The keys may include attributes from `aggregate_listings`. A fact is counted once per listing
    of its parcel, or once with null attributes if no listing matches.
    """
    counts = dict(zip(ROW_COUNTS, (F.lit(1), F.isnull("listings").cast("int"))))
    joined = (
        _join_listings(facts, listings)
        .withColumns(counts)
        .select(*keys, "listings", *measures, *counts)
    )
    return _weight_by_listing_count(
        exact.merge(exact.split(joined, measures), [*keys, "listings"], ROW_COUNTS)
    )


def _weight_by_listing_count(sums: DataFrame) -> DataFrame:
    weight = F.coalesce("listings", F.lit(1))
    return (
        exact.multiply_partials(sums, weight)
        .withColumn("fact_rows", F.col("fact_rows") * weight)
        .drop("listings")
    )


def sum_by_attributes(
    facts: DataFrame,
    parcels: DataFrame,
    attributes: Mapping[str, Column],
    timeline: Timeline = REPORT_YEARS,
    measures: Sequence[str] = MEASURES,
    strict: bool = True,
) -> DataFrame:
    """Compute partial sums of the timeline's facts, including duplicates, per year and listing ``attributes``.

    If ``strict``, a null value makes its total null; otherwise nulls are treated as 0.
    """
    timeline_facts = select_timeline_facts(facts, timeline)
    listings = aggregate_listings(
        parcels.filter(timeline.selects_listing()), attributes
    )
    prepared_facts = (
        timeline_facts
        if strict
        else timeline_facts.withColumns({name: F.zeroifnull(name) for name in measures})
    )
    return sum_facts_by_listing(
        prepared_facts, listings, ["year", *attributes], measures
    )


def fill_unmatched_zone_class(sums: DataFrame) -> DataFrame:
    """Assign the zone class ``other`` to facts with no matching listing."""
    return sums.fillna({"zone_class": "other"})


def sum_by_zone_class(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Apply `sum_by_attributes` per year, county and zone class (``in``, ``out`` or ``other``)."""
    return fill_unmatched_zone_class(
        sum_by_attributes(facts, parcels, county_and_zone(parcels, zone), timeline)
    )


def group_by_county_and_region(sums: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group zone class sums by ``keys`` and county, with a rollup per ``keys`` over all counties (``is_region``).

    The groups are partitioned by geography, so that year-over-year changes need no further shuffle.
    """
    group_keys = list(dict.fromkeys([*keys, "zone_class", *exact.band_columns(sums)]))
    with_region_total = aggregate_with_region_total(
        sums,
        group_keys,
        "county",
        [*exact.limb_sums(sums), *exact.count_sums(ROW_COUNTS)],
    )
    return with_region_total.repartition("is_region", "county").groupBy(
        *keys, "is_region", "county"
    )


def parcel_totals(
    facts: DataFrame, measures: Sequence[str] = MEASURES, decimals: int | None = None
) -> DataFrame:
    """Sum the facts selected by `ALL_YEARS`, including duplicates, per parcel key and year."""
    keys = ["parcel_dim_id", "year"]
    timeline_facts = select_timeline_facts(facts, ALL_YEARS).select(*keys, *measures)
    sums = Dealing.of(timeline_facts, keys).partial_sums(timeline_facts, keys, measures)
    return exact.finalize_sums(sums.groupBy(keys), measures, decimals)


def parcel_contributions(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute totals and ``fact_rows`` of the `ALL_YEARS` facts per parcel key, year and `aggregate_listings` row.

    The result retains the parcel key, so hot keys are pre-aggregated before the join rather than salted.
    """
    keys = [*LISTING_KEY, "year"]
    timeline_facts = select_timeline_facts(facts, ALL_YEARS).select(
        *keys, *MEASURES, F.lit(1).alias("fact_rows")
    )
    partitioning = Dealing.of(timeline_facts, LISTING_KEY) | Dealing.of(listings)
    sums = partitioning.partial_sums(
        timeline_facts, LISTING_KEY, MEASURES, ["fact_rows"]
    )
    # The sums are already partitioned by the join keys, and a broadcast would send all listings to every task.
    joined = sums.hint("merge").join(listings, LISTING_KEY, "left")
    groups = _weight_by_listing_count(joined).groupBy(
        "year", *listings.drop("listings").columns
    )
    return exact.finalize_sums(groups, MEASURES, others=exact.count_sums(["fact_rows"]))


def join_facts_to_listings(
    facts: DataFrame, parcels: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Left join normalized ``facts`` to every listing of their parcel; unmatched facts get null ``attributes``."""
    return salted_join(
        facts,
        _select_listing_attributes(parcels, attributes),
        LISTING_KEY,
        "left",
        right_repeats=True,
    )


def build_parcel_panel(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Return the unaggregated facts behind the transit report, enriched with their parcel, county and zone label."""
    attributes = {
        "parcel_id": F.col("parcel_id"),
        "county": F.col("county_name"),
        "hct": zone.label(),
    }
    columns = ["fact_id", "year", "ofm_vintage", "base_year", "parcel_dim_id"]
    timeline_facts = select_timeline_facts(facts, timeline).select(*columns, *MEASURES)
    joined = join_facts_to_listings(
        timeline_facts, parcels.filter(timeline.selects_listing()), attributes
    )
    return joined.select(
        *columns,
        *attributes,
        *(F.col(alias).alias(name) for name, alias in MEASURE_ALIASES.items()),
    )


def build_parcel_profiles(
    parcels: DataFrame, timeline: Timeline, zone: Zone = PLANNED_STATION_AREAS
) -> DataFrame:
    """Return one row per listing key with its minimum ``county`` and whether any listing is in the zone (``in_hct``)."""
    return (
        parcels.filter(timeline.selects_listing())
        .groupBy(*LISTING_KEY)
        .agg(
            F.min("county_name").alias("county"),
            F.bool_or(zone.is_inside()).alias("in_hct"),
        )
    )


def single_snapshot_timeline(*years: int) -> Timeline:
    """Return the timeline for ``years``, which must share a snapshot so that parcels are comparable by key."""
    timeline = ALL_YEARS.only(years)
    if len({timeline.snapshots.version_of(year) for year in years}) > 1:
        raise ValueError(
            f"the years {years} use different parcel snapshots, whose keys don't correspond"
        )
    return timeline


def parcel_stocks(facts: DataFrame, timeline: Timeline) -> DataFrame:
    """Pivot each parcel's dwellings into one ``hu_<year>`` column per timeline year, null where there are no facts.

    The sums are exact, so summation order cannot introduce floating-point differences that look like growth.
    """
    distinct_facts = deduplicate_facts(
        select_timeline_facts(facts, timeline), *LISTING_KEY, "year", "hu"
    )
    aggregates = {
        f"hu_{year}": summaries.total("hu", F.col("year") == year)
        for year in timeline.years
    }
    return summaries.summarize(distinct_facts, LISTING_KEY, aggregates)
