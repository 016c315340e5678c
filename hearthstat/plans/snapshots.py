"""Clean raw parcel snapshots and deduplicate them to one listing per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.columns import as_column, require_columns
from hearthstat.functions.places import HOME_REGION, Region
from hearthstat.functions.zones import PLANNED_STATION_AREAS, discover_zones
from hearthstat.operators.joins import salted_join
from hearthstat.plans.panel import LISTING_KEY

PLACE_ATTRIBUTES = (
    "parcel_id",
    "county_name",
    "city_name",
    "tract_id",
    "land_use",
    "lot_sqft",
)
ZONE_COLUMNS = (
    PLANNED_STATION_AREAS.column,
    "hct_station_area_current",
    "hct_frequent_bus_area",
)


def normalize_label(col_name: str, labels: Sequence[str]) -> Column:
    """Map values to their canonical label, ignoring ASCII case and surrounding spaces. Other values are unchanged."""
    value = as_column(col_name)
    return F.coalesce(
        *(
            F.when(value.rlike(rf"(?i)^ *{re.escape(label)} *\z"), label)
            for label in labels
        ),
        value,
    )


def resolve_listings(parcels: DataFrame, region: Region = HOME_REGION) -> DataFrame:
    """Normalize county and zone labels and deduplicate to one row per key. Raise if a required column is missing.

    Each attribute takes the single non-null value among the key's ``listings``, or null if there is none
    or the values conflict. The ``status`` is ``conflict`` if any attribute conflicts, ``incomplete`` if the
    county or default zone label is missing, and ``accepted`` otherwise. Additional zone columns are
    cleaned the same way.
    """
    require_columns(
        parcels, [*LISTING_KEY, *PLACE_ATTRIBUTES, *ZONE_COLUMNS], "parcel_dim"
    )
    labels = {
        zone.column: (zone.inside_label, zone.outside_label)
        for zone in discover_zones(parcels)
    }
    normalized = {
        name: normalize_label(name, valid)
        for name, valid in (labels | {"county_name": region.counties}).items()
    }
    was_normalized = F.greatest(
        *(~value.eqNullSafe(as_column(name)) for name, value in normalized.items())
    )

    attributes = dict.fromkeys([*PLACE_ATTRIBUTES, *ZONE_COLUMNS, *labels])
    bounds = {
        name: (F.min(as_column(name)), F.max(as_column(name))) for name in attributes
    }
    resolved = (
        parcels.withColumns(normalized | {"was_mended": was_normalized})
        .groupBy(*LISTING_KEY)
        .agg(
            *(
                F.when(min_val == max_val, min_val).alias(name)
                for name, (min_val, max_val) in bounds.items()
            ),
            F.count("*").alias("listings"),
            F.count_if("was_mended").alias("mended_rows"),
            F.greatest(
                *(min_val != max_val for min_val, max_val in bounds.values())
            ).alias("disagrees"),
        )
    )
    is_complete = F.isnotnull("county_name") & (
        PLANNED_STATION_AREAS.is_inside() | PLANNED_STATION_AREAS.is_outside()
    )
    status = (
        F.when(F.col("disagrees"), "conflict")
        .when(is_complete, "accepted")
        .otherwise("incomplete")
    )
    return resolved.withColumn("status", status).drop("disagrees")


def get_conflicting_rows(parcels: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the raw parcel rows whose keys appear in ``conflicts``."""
    return salted_join(parcels, conflicts.select(LISTING_KEY), LISTING_KEY, "left_semi")
