"""Place name parsing, summary levels of sheet rows, and region definitions for reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthstat.functions.columns import ColumnOrName, as_column

# Valid values of a sheet row's filter code.
COUNTY_TOTAL, UNINCORPORATED, ALL_CITIES, CITY = SUMMARY_LEVELS = ("1", "2", "3", "4")

# Name suffixes that the sheets use for counties and for cities that span multiple counties.
COUNTY_SUFFIX = " County"
PART_SUFFIX = " (part)"

TOTAL_LABEL = "Region"


def strip_part_suffix(jurisdiction: ColumnOrName) -> Column:
    """Remove the first `` (part)`` from a jurisdiction so that all parts of a city have the same name."""
    jurisdiction = as_column(jurisdiction)
    start = F.instr(jurisdiction, PART_SUFFIX)
    return F.when(
        start > 0, F.overlay(jurisdiction, F.lit(""), start, len(PART_SUFFIX))
    ).otherwise(jurisdiction)


def extract_county_name(jurisdiction: ColumnOrName) -> Column:
    """Extract the county name (``King`` from ``King County``), returning null if there is no county suffix."""
    jurisdiction = as_column(jurisdiction)
    name = F.left(jurisdiction, F.length(jurisdiction) - len(COUNTY_SUFFIX))
    return F.when(jurisdiction.endswith(COUNTY_SUFFIX), name)


@dataclass(frozen=True)
class Region:
    """A report's counties in display order, and the label of the total row that follows them."""

    counties: tuple[str, ...]
    label: str = TOTAL_LABEL

    def level(self, geography: ColumnOrName) -> Column:
        """Return the geography if it is one of the region's counties or its total label, otherwise null."""
        geography = as_column(geography)
        return F.when(geography.isin(*self.counties, self.label), geography)

    def position(self, geography: ColumnOrName) -> Column:
        """Return the geography's 1-based position in the display order, or null if it is not listed."""
        levels = F.lit([*self.counties, self.label])
        return F.nullif(F.array_position(levels, as_column(geography)), F.lit(0)).cast(
            "int"
        )

    def report_order(self) -> list[Column]:
        """Return sort keys that order by geography (listed counties, total, then unlisted) and then by year."""
        return [self.position("geography").asc_nulls_last(), F.asc_nulls_last("year")]


# The counties covered by the standard reports.
HOME_REGION = Region(("King", "Kitsap", "Pierce", "Snohomish"))
