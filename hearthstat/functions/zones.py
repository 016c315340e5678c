"""High-capacity transit zone definitions: the source column and its inside and outside labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.columns import as_column, find_columns_containing


@dataclass(frozen=True)
class Zone:
    """A transit zone definition. Labels are matched exactly; any other value is neither inside nor outside."""

    column: str
    inside_label: str = "in station area"
    outside_label: str = "not in station area"

    def label(self) -> Column:
        """Return the raw label column of the parcel table."""
        return as_column(self.column)

    def is_inside(self) -> Column:
        """Return whether a parcel is labelled as inside the zone; never null."""
        return self.label().eqNullSafe(self.inside_label)

    def is_outside(self) -> Column:
        """Return whether a parcel is labelled as outside the zone; never null."""
        return self.label().eqNullSafe(self.outside_label)

    def classify(self) -> Column:
        """Classify each parcel as ``in``, ``out`` or ``other``."""
        return (
            F.when(self.is_inside(), "in")
            .when(self.is_outside(), "out")
            .otherwise("other")
        )


# The default zone for reports.
PLANNED_STATION_AREAS = Zone("hct_station_area_vision_2050")


def discover_zones(parcels_df: DataFrame) -> list[Zone]:
    """Return a zone for each column whose name contains ``hct``, sorted by name in code point order."""
    return [Zone(name) for name in sorted(find_columns_containing(parcels_df, "hct"))]
