"""Single-pass approximate profiling of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.versions import REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators.frequent import find_frequent_values
from hearthstat.plans import panel
from hearthstat.plans.releases import RELEASE_YEAR

# 2**14 registers give a standard error below 1 percent.
HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_inhabited_parcel_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the inhabited parcels per release and year."""
    inhabited = facts.filter("parcel_dim_id IS NOT NULL AND total_pop > 0")
    return inhabited.groupBy(*RELEASE_YEAR).agg(
        F.hll_sketch_agg("parcel_dim_id", HLL_LOG_REGISTERS).alias("sketch")
    )


def estimate_inhabited_parcel_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches to estimate distinct parcel counts per release and year, per release, and overall."""
    return sketches.rollup(*RELEASE_YEAR).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("parcel_count")
    )


def household_size_quantiles(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Compute approximate quantiles of persons per household across the facts in each year and zone class."""
    sizes = (
        panel.select_timeline_facts(facts, timeline)
        .filter("pop IS NOT NULL AND hh > 0")
        .select(*panel.LISTING_KEY, "year", (F.col("pop") / F.col("hh")).alias("size"))
    )
    joined = panel.join_facts_to_listings(
        sizes,
        parcels.filter(timeline.selects_listing()),
        {"zone_class": zone.classify()},
    )
    quantiles = F.percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        joined.fillna({"zone_class": "other"})
        .groupBy("year", "zone_class")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def find_heavy_hitter_keys(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all parcel keys that account for at least ``min_share`` of their release's rows.

    The result may include false positives, but none below half of ``min_share``.
    """
    cutoff = 0.75 * min_share
    keyed_facts = facts.filter("parcel_dim_id IS NOT NULL")
    return (
        find_frequent_values(
            keyed_facts,
            "parcel_dim_id",
            how_many=int(1 / cutoff) + 1,
            by=["ofm_vintage"],
        )
        .select("ofm_vintage", F.inline("frequent"), "row_count")
        .toDF("ofm_vintage", "parcel_dim_id", "key_rows", "release_rows")
        .filter(F.col("key_rows") >= cutoff * F.col("release_rows"))
    )
