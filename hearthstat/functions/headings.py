"""Expressions for parsing the year and measure from a sheet heading.

Words in a heading may be separated by spaces or dots; the two forms are equivalent.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthstat.functions.columns import ColumnOrName, as_column

# Published housing headings have the format "YYYY METHOD of TYPE". Each type maps to a short code.
HOUSING_METHODS = ("Census Count", "Postcensal Estimate", "Census-Based Estimate")
HOUSING_TYPES = {
    "One Unit Housing Units": "sf",
    "Two or More Housing Units": "mf",
    "Mobile Home and Special Housing Units": "mh",
    "Total Housing Units": "total",
}
FOOTNOTE_MARK = "¹"


def dots_to_spaces(text: ColumnOrName) -> Column:
    """Replace the dots in a heading with spaces."""
    return F.replace(as_column(text), F.lit("."), F.lit(" "))


def spaces_to_dots(text: ColumnOrName) -> Column:
    """Replace the spaces in a heading with dots."""
    return F.replace(as_column(text), F.lit(" "), F.lit("."))


def extract_leading_year(heading: ColumnOrName) -> Column:
    """Parse the first four characters as a year, returning null unless all four are digits."""
    prefix = F.substring(as_column(heading), 1, 4)
    return F.when(prefix.rlike("^[0-9]{4}"), prefix.try_cast("int"))


def strip_year_prefix(heading: ColumnOrName) -> Column:
    """Remove the first four characters of a heading."""
    return F.substr(as_column(heading), F.lit(5))


def strip_count_method(label: ColumnOrName) -> Column:
    """Remove count method phrases and footnote marks from a space-separated housing label."""
    label = as_column(label)
    for phrase in [*(f" {method} of " for method in HOUSING_METHODS), FOOTNOTE_MARK]:
        label = F.replace(label, F.lit(phrase))
    return label


def encode_housing_types(
    label: ColumnOrName, codes: Mapping[str, str] = HOUSING_TYPES
) -> Column:
    """Replace each structure type in a label with its code, leaving other text unchanged."""
    label = as_column(label)
    for type_name, code in codes.items():
        label = F.replace(label, F.lit(type_name), F.lit(code))
    return label


def parse_housing_variable(heading: ColumnOrName) -> Column:
    """Return a housing heading's type code, or the remaining text if the heading is not recognized."""
    return encode_housing_types(
        strip_count_method(dots_to_spaces(strip_year_prefix(heading)))
    )


@dataclass(frozen=True)
class HeadingPatterns:
    """Valid heading formats for one series: a four-digit year before or after a known label."""

    measures: Mapping[str, str]
    year_first: bool = True
    ignored_mark: str = ""

    def normalize(self, heading: ColumnOrName) -> Column:
        """Normalize a heading for matching by replacing dots with spaces and removing ``ignored_mark``."""
        spaced_heading = dots_to_spaces(heading)
        return (
            F.replace(spaced_heading, F.lit(self.ignored_mark))
            if self.ignored_mark
            else spaced_heading
        )

    def parse(self, normalized_heading: ColumnOrName) -> Column:
        """Parse a normalized heading into a ``year`` and ``measure`` struct. It is valid if neither field is null."""
        text = as_column(normalized_heading)
        if self.year_first:
            year = extract_leading_year(text)
            label = strip_year_prefix(text)
        else:
            year = extract_leading_year(F.right(text, F.lit(4)))
            label = F.left(text, F.length(text) - 4)
        measure_map = F.create_map(
            *(F.lit(part) for entry in self.measures.items() for part in entry)
        )
        return F.struct(
            year.alias("year"), F.try_element_at(measure_map, label).alias("measure")
        )

    def year(self, heading: ColumnOrName) -> Column:
        """Return the heading's year, or null if the heading is invalid."""
        parsed = self.parse(self.normalize(heading))
        return F.when(parsed["measure"].isNotNull(), parsed["year"])

    def measure(self, heading: ColumnOrName) -> Column:
        """Return the heading's measure, or null if the heading is invalid."""
        parsed = self.parse(self.normalize(heading))
        return F.when(parsed["year"].isNotNull(), parsed["measure"])


# For each published series, map the label next to the year to its measure.
INTERCENSAL_HEADINGS = HeadingPatterns(
    {
        "Census Count of Total Population ": "population",
        "Intercensal Estimate of Total Population ": "population",
    },
    year_first=False,
)
POSTCENSAL_HEADINGS = HeadingPatterns(
    {
        " Population Census": "population",
        " Population Estimate": "population",
        " Population Estimate¹": "population",
    }
)
HOUSING_HEADINGS = HeadingPatterns(
    {
        f" {method} of {type_name}": code
        for method in HOUSING_METHODS
        for type_name, code in HOUSING_TYPES.items()
    },
    ignored_mark=FOOTNOTE_MARK,
)
