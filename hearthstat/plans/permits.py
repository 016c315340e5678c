"""Building permit analyses: where growth is permitted, and whether it appears in the parcel estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.columns import require_columns
from hearthstat.functions.numeric import safe_divide
from hearthstat.functions.versions import ALL_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import salted_join
from hearthstat.operators.rollup import geography_label, aggregate_with_region_total
from hearthstat.plans.parcels import sum_by_parcel

# Offset in months from the start of the year to the estimate date, 1 April.
ESTIMATE_MONTHS = 3


def permit_outcomes(
    permits: DataFrame,
    facts: DataFrame,
    parcels: DataFrame,
    min_share: float = 0.5,
    timeline: Timeline = ALL_YEARS,
) -> DataFrame:
    """Determine whether and when the dwellings of each new-construction permit appear on its parcel.

    ``start_hu`` is the parcel's latest known stock as of the issue date, and ``built_year`` is the first
    later year that exceeds it by at least ``min_share`` of the permitted dwellings. The ``status`` is
    ``no_baseline``, ``built`` or ``not_seen``. Permits on the same parcel are evaluated independently.
    """
    stocks = sum_by_parcel(facts, parcels, timeline, "hu").filter("hu IS NOT NULL")
    stock_series = stocks.groupBy("parcel_id").agg(
        F.sort_array(F.collect_list(F.struct("year", "hu"))).alias("stocks")
    )
    columns = ["permit_id", "parcel_id", "issued_on", "dwellings"]
    new_permits = permits.filter("permit_type = 'new' AND dwellings > 0").select(
        *columns
    )
    partitioning = Dealing.of(new_permits, ["permit_id"]) | Dealing.of(parcels)

    last_estimate_year = F.year(F.add_months("issued_on", -ESTIMATE_MONTHS))
    baseline = F.try_element_at(
        F.filter("stocks", lambda stock: stock["year"] <= last_estimate_year), F.lit(-1)
    )
    later_stocks = F.filter("stocks", lambda stock: stock["year"] > last_estimate_year)
    qualifying_stocks = F.filter(
        later_stocks,
        lambda stock: stock["hu"] - F.col("start_hu") >= min_share * F.col("dwellings"),
    )
    status = (
        F.when(F.isnull("start_hu"), "no_baseline")
        .when(F.isnull("built_year"), "not_seen")
        .otherwise("built")
    )
    return (
        salted_join(
            partitioning.distinct(new_permits),
            stock_series,
            ["parcel_id"],
            "left",
            dealing=partitioning,
        )
        .withColumn("start_hu", baseline["hu"])
        .withColumn("built_year", F.get(qualifying_stocks, 0)["year"])
        .select(*columns, "start_hu", "built_year", status.alias("status"))
    )


def permits_near_transit(
    permits: DataFrame, parcels: DataFrame, zone: Zone = PLANNED_STATION_AREAS
) -> DataFrame:
    """Sum permitted new and demolished dwellings per issue year, county and region, with the zone's share of the net.

    A permit is located by its parcel's listings in the snapshot for its year, falling back to the other
    snapshot in use. It takes their minimum county and is in the zone if any listing is. Unmatched permits
    count toward the region total and a null county. Permits are pre-aggregated per parcel and year,
    so a catch-all parcel does not skew the join to the listings.
    """
    require_columns(parcels, [zone.column], "the parcel table")

    def sum_units(permit_type: str) -> Column:
        return F.zeroifnull(
            F.sum(
                F.when(
                    F.col("permit_type") == permit_type,
                    F.abs(F.col("dwellings").cast("long")),
                )
            )
        )

    permit_totals = (
        permits.filter("issued_on IS NOT NULL AND permit_type IN ('new', 'demolition')")
        .select(
            "permit_id",
            "parcel_id",
            "permit_type",
            "dwellings",
            F.year("issued_on").alias("year"),
        )
        .distinct()
        .groupBy("parcel_id", "year")
        .agg(
            F.count("*").alias("permits"),
            sum_units("new").alias("new"),
            sum_units("demolition").alias("demolished"),
        )
    )
    parcel_locations = (
        parcels.filter(ALL_YEARS.selects_listing())
        .groupBy("parcel_id", "base_year")
        .agg(
            F.struct(
                F.min("county_name").alias("county"),
                F.bool_or(zone.is_inside()).alias("inside"),
            ).alias("place")
        )
        .groupBy("parcel_id")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("base_year", "place")))
            ).alias("places")
        )
    )
    location = F.coalesce(
        F.try_element_at("places", ALL_YEARS.snapshots.version("year")),
        F.map_values("places")[0],
    )
    with_location = (
        permit_totals.join(parcel_locations, "parcel_id", "left")
        .withColumn("place", location)
        .select("*", "place.*")
    )

    net_units = F.col("new") - F.col("demolished")
    measures = {
        "permit_count": F.col("permits"),
        "new_units": F.col("new"),
        "demolished_units": F.col("demolished"),
        "net_units": net_units,
        "net_in_hct": F.when(F.col("inside"), net_units).otherwise(0),
    }
    totals = aggregate_with_region_total(
        with_location,
        ["year"],
        "county",
        [F.sum(value).alias(name) for name, value in measures.items()],
    )
    share = safe_divide("net_in_hct", "net_units").alias("in_hct_per")
    return totals.select(
        "year", geography_label("county").alias("geography"), *measures, share
    )
