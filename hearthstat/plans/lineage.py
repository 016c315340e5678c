"""Parcel lineage across splits and merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.numeric import strict_sum
from hearthstat.functions.versions import ALL_YEARS, Timeline
from hearthstat.operators.components import connected_components
from hearthstat.operators.flows import propagate_amounts
from hearthstat.operators.joins import salted_join
from hearthstat.plans import panel
from hearthstat.sources.workspace import materialize


def _find_parcel_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links, "parent_parcel_id", "child_parcel_id"
    ).withColumnRenamed("node", "parcel_id")


def build_parcel_families(
    links: DataFrame, parcels: DataFrame, snapshot_years: Sequence[int] = (2014, 2018)
) -> DataFrame:
    """Assign each linked parcel to a family: its connected component in the graph of splits and merges.

    A family covers the same land in every snapshot, so its totals are comparable across snapshots.
    """
    snapshot_flags = (
        parcels.filter(F.col("base_year").isin(*snapshot_years))
        .groupBy("parcel_id")
        .agg(
            *(
                F.bool_or(F.col("base_year") == year).alias(f"in_{year}")
                for year in snapshot_years
            )
        )
    )
    members = materialize(_find_parcel_components(links), "family-members")
    family_stats = (
        members.join(snapshot_flags, "parcel_id", "left")
        .groupBy("component")
        .agg(
            F.min("parcel_id").alias("family_id"),
            F.count("*").alias("family_size"),
            *(
                F.count_if(f"in_{year}").alias(f"parcels_{year}")
                for year in snapshot_years
            ),
        )
    )
    return salted_join(members, family_stats, ["component"]).drop("component")


def _resolve_parcel_ids(parcels: DataFrame, timeline: Timeline) -> DataFrame:
    """Map each ``parcel_dim_id`` in the timeline's snapshot to its minimum non-null ``parcel_id``."""
    listings = parcels.filter(
        timeline.selects_listing() & F.col("parcel_id").isNotNull()
    )
    return listings.groupBy("parcel_dim_id").agg(F.min("parcel_id").alias("parcel_id"))


def dwellings_by_parcel(
    facts: DataFrame, parcels: DataFrame, year: int, how: str = "left"
) -> DataFrame:
    """Sum one year's dwellings (``hu``) per listed ``parcel_id``; the sum is null if any of its keys has no value.

    With ``how="inner"``, keys without facts are dropped instead.
    """
    timeline = ALL_YEARS.only([year])
    distinct_facts = panel.deduplicate_facts(
        panel.select_timeline_facts(facts, timeline), "parcel_dim_id", "hu"
    )
    sums_by_key = distinct_facts.groupBy("parcel_dim_id").agg(*panel.strict_sums("hu"))
    with_parcel_ids = _resolve_parcel_ids(parcels, timeline).join(
        sums_by_key, "parcel_dim_id", how
    )
    return with_parcel_ids.groupBy("parcel_id").agg(*panel.strict_sums("hu"))


def compute_family_change(
    facts: DataFrame,
    parcels: DataFrame,
    links: DataFrame,
    first_year: int = 2017,
    last_year: int = 2018,
) -> DataFrame:
    """Compare dwellings in two years per family, which covers the same land even when its parcels change.

    A year's total is null if its snapshot lists no family member, or lists one without a value,
    so that missing estimates are never mistaken for demolition.
    """
    members = _find_parcel_components(links)
    year_by_column = {"hu_before": first_year, "hu_after": last_year}
    for name, year in year_by_column.items():
        dwellings = dwellings_by_parcel(facts, parcels, year).select(
            "parcel_id", F.struct("hu").alias(name)
        )
        members = members.join(dwellings, "parcel_id", "left")
    totals = members.groupBy("component").agg(
        F.min("parcel_id").alias("family_id"),
        F.count("*").alias("family_size"),
        *(
            strict_sum(F.col(name)["hu"], F.isnotnull(name)).alias(name)
            for name in year_by_column
        ),
    )
    return totals.drop("component").withColumn(
        "hu_chg", F.col("hu_after") - F.col("hu_before")
    )


def propagate_dwellings(
    facts: DataFrame, parcels: DataFrame, links: DataFrame, year: int = 2017
) -> DataFrame:
    """Propagate the dwellings of ``year`` through all dated links to successor parcels, weighted by area share."""
    positive_dwellings = dwellings_by_parcel(
        facts.filter("housing_units > 0"), parcels, year, "inner"
    )
    initial_dwellings = materialize(positive_dwellings, "starting-dwellings")
    transfers = links.filter("recorded_on IS NOT NULL AND area_share > 0").select(
        F.col("parent_parcel_id").alias("holder"),
        F.col("child_parcel_id").alias("receiver"),
        F.unix_date("recorded_on").alias("day"),
        F.col("area_share").alias("weight"),
    )
    final_dwellings = propagate_amounts(
        initial_dwellings.toDF("holder", "amount"), transfers.distinct()
    ).toDF("parcel_id", "housing_units")
    return (
        final_dwellings.filter("housing_units > 0")
        .join(initial_dwellings, "parcel_id", "left")
        .select(
            "parcel_id",
            F.coalesce("hu", F.lit(0.0)).alias("start_units"),
            "housing_units",
        )
    )
