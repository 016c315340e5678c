"""Rules that map each year to an estimate release and a parcel snapshot.

Neither rule simply selects the latest version: a year stays pinned to its assigned release after
newer ones are published, and years before the first snapshot use that snapshot.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthstat.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class YearRule:
    """Assigns a version to every year.

    ``before`` maps exclusive upper bounds to versions; a year uses the lowest bound above it.
    All other years use ``afterwards``, or the year itself if ``afterwards`` is None.
    """

    before: Mapping[int, int]
    afterwards: int | None = None

    @classmethod
    def of(cls, versions: Mapping[int, int]) -> "YearRule":
        """Build the minimal rule that reproduces a year-to-version mapping."""
        pairs = pairwise([*sorted(versions), None])
        return cls(
            {
                year + 1: versions[year]
                for year, next_year in pairs
                if versions[year] != versions.get(next_year)
            }
        )

    def version_of(self, year: int) -> int:
        """Return the version assigned to a single year."""
        upper_bounds = [
            upper_bound for upper_bound in self.before if year < upper_bound
        ]
        if upper_bounds:
            return self.before[min(upper_bounds)]
        return year if self.afterwards is None else self.afterwards

    def version(self, year: ColumnOrName) -> Column:
        """Return a column with the version assigned to each row's year."""
        year = as_column(year)
        cases = [
            F.when(year < upper_bound, version)
            for upper_bound, version in sorted(self.before.items())
        ]
        return F.coalesce(
            *cases, year if self.afterwards is None else F.lit(self.afterwards)
        )

    def condition(self, year_col: str, version_col: str) -> str:
        """Build a SQL predicate matching each year to its version, using plain comparisons for partition pruning."""
        predicates, lower_bound_sql = [], ""
        for upper_bound, version in sorted(self.before.items()):
            predicates.append(
                f"{lower_bound_sql}{year_col} < {upper_bound} AND {version_col} = {version}"
            )
            lower_bound_sql = f"{year_col} >= {upper_bound} AND "
        predicates.append(
            f"{lower_bound_sql}{version_col} = {year_col if self.afterwards is None else self.afterwards}"
        )
        return " OR ".join(predicates)

    def holds(self, year_col: str, version_col: str) -> Column:
        """Return `condition` as a filter expression."""
        return F.expr(self.condition(year_col, version_col))


# The release and parcel snapshot assigned to each estimate year.
RELEASES = YearRule(before={2020: 2020, 2023: 2022})
SNAPSHOTS = YearRule(before={2018: 2014}, afterwards=2018)


@dataclass(frozen=True)
class Timeline:
    """The years that a job covers (None for all) and the rules that select their releases and snapshots."""

    years: tuple[int, ...] | None = None
    releases: YearRule = RELEASES
    snapshots: YearRule = SNAPSHOTS

    def only(self, years: Iterable[int]) -> "Timeline":
        """Return a copy that covers the given years, deduplicated and sorted."""
        return replace(self, years=tuple(sorted(set(years))))

    def fact_condition(self, quote: str = "`") -> str:
        """Build a SQL predicate that selects the facts of each covered year from its assigned release.

        Explicit years are expanded to literal (release, years) pairs, which can be pushed down to
        Parquet and SQL sources. Comparing the release with a CASE on the year would prevent pushdown.
        """
        year_col = f"{quote}estimate_year{quote}"
        release_col = f"{quote}ofm_vintage{quote}"
        if self.years is None:
            return self.releases.condition(year_col, release_col)
        years_by_release = defaultdict(list)
        for year in self.years:
            years_by_release[self.releases.version_of(year)].append(year)
        return (
            " OR ".join(
                f"{release_col} = {release} AND {_build_in_predicate(year_col, years)}"
                for release, years in years_by_release.items()
            )
            or "1 = 0"
        )

    def listing_condition(self, quote: str = "`") -> str:
        """Build a SQL predicate that selects parcel dimension rows from the snapshots used by the covered years."""
        if self.years is not None:
            snapshots = {self.snapshots.version_of(year) for year in self.years}
        elif self.snapshots.afterwards is not None:
            snapshots = {*self.snapshots.before.values(), self.snapshots.afterwards}
        else:
            return "1 = 1"
        return _build_in_predicate(f"{quote}base_year{quote}", sorted(snapshots))

    def selects_fact(self) -> Column:
        """Return `fact_condition` as a filter expression."""
        return F.expr(self.fact_condition())

    def selects_listing(self) -> Column:
        """Return `listing_condition` as a filter expression."""
        return F.expr(self.listing_condition())


def _build_in_predicate(column: str, values: list[int]) -> str:
    return (
        f"{column} IN ({', '.join(f'{value:d}' for value in values)})"
        if values
        else "1 = 0"
    )


ALL_YEARS = Timeline()
REPORT_YEARS = ALL_YEARS.only(range(2010, 2024))
