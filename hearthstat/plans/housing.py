"""Dwellings by structure type for counties, regions and cities."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.headings import HOUSING_HEADINGS, dots_to_spaces
from hearthstat.functions.numeric import cell_counts, classify_cell, parse_number
from hearthstat.functions.places import (
    CITY,
    COUNTY_SUFFIX,
    HOME_REGION,
    TOTAL_LABEL,
    Region,
    extract_county_name,
    strip_part_suffix,
)
from hearthstat.operators import summaries, trends
from hearthstat.operators.joins import salted_join
from hearthstat.operators.reshape import (
    first_in_sheet,
    pivot_aggregates,
    explode_valid_cells,
)
from hearthstat.operators.rollup import geography_label, aggregate_with_region_total
from hearthstat.plans import sheets

STRUCTURE_TYPES = ("sf", "mf", "mh")
TYPES_AND_TOTAL = (*STRUCTURE_TYPES, "total")
TREND_COLUMNS = [
    *(kind + suffix for kind in STRUCTURE_TYPES for suffix in ("", "_chg", "_per")),
    "total",
    "total_chg",
]
PLACE_KEY = ["county", "jurisdiction"]


def stock_by_type(
    housing: DataFrame, place_keys: Sequence[str], *, keep_decimals: bool = False
) -> DataFrame:
    """Pivot to one row per ``place_keys`` and year, with a column per type (null if the sheet has no such cell).

    Duplicate cells resolve to the first in sheet order; ``<type>_cells`` holds the count before deduplication.
    Non-numeric cells are treated as 0, and the row's `cell_counts` report how many retained cells are non-numeric.
    """
    text = F.col("cell_text") if keep_decimals else dots_to_spaces("cell_text")
    cells = explode_valid_cells(housing, HOUSING_HEADINGS).withColumn(
        "number", parse_number(text)
    )
    cell_states = [
        first_in_sheet("state", F.col("measure") == kind) for kind in TYPES_AND_TOTAL
    ]
    return (
        cells.withColumns(
            {"units": F.zeroifnull("number"), "state": classify_cell(text, "number")}
        )
        .groupBy(*place_keys, "year")
        .agg(
            *pivot_aggregates(
                "measure", TYPES_AND_TOTAL, partial(first_in_sheet, "units")
            ),
            *pivot_aggregates("measure", TYPES_AND_TOTAL, F.count_if, "{}_cells"),
            *(count.alias(name) for name, count in cell_counts(*cell_states).items()),
        )
    )


def county_stock(
    housing: DataFrame, counties: Sequence[str] | None = None
) -> DataFrame:
    """Return `stock_by_type` for the rows named ``<county> County``, optionally filtered to ``counties``."""
    if counties is not None:
        housing = housing.filter(
            F.col("jurisdiction").isin([county + COUNTY_SUFFIX for county in counties])
        )
    return stock_by_type(_filter_county_rows(housing), ["county"])


def stock_by_region(housing: DataFrame, region_counties: DataFrame) -> DataFrame:
    """Return `county_stock` for each region's counties. A county shared by several regions is parsed only once.

    Sheet rows with a ``region_id``, such as those from workbooks, apply only to that region.
    """
    join_keys = (
        ["region_id", "county"] if "region_id" in housing.columns else ["county"]
    )
    members = sheets.distinct_region_counties(region_counties)
    county_rows = salted_join(
        _filter_county_rows(housing),
        members.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return salted_join(members, stock_by_type(county_rows, join_keys), join_keys)


def _filter_county_rows(housing: DataFrame) -> DataFrame:
    return housing.withColumn("county", extract_county_name("jurisdiction")).filter(
        "county IS NOT NULL"
    )


def find_duplicate_cells(stock: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each geography, year and type in a `county_stock` result that has more than one source cell."""
    counts = [F.col(f"{kind}_cells").alias(kind) for kind in TYPES_AND_TOTAL]
    keys = [*group_keys, F.col("county").alias("geography"), "year"]
    return stock.unpivot(keys, counts, "housing_type", "cell_count").filter(
        "cell_count > 1"
    )


def with_type_shares(
    stock: DataFrame, series_keys: Sequence[str], decimals: int = 0
) -> DataFrame:
    """Add each type's change and its share of the total change. The total is read from the source, never derived."""
    changes = trends.with_changes(stock, series_keys, TYPES_AND_TOTAL, decimals)
    return trends.with_shares(changes, dict.fromkeys(STRUCTURE_TYPES, "total"))


def trend_with_total(
    stock: DataFrame,
    group_keys: Sequence[str] = (),
    decimals: int = 0,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Compute changes and shares for each county in a `county_stock` result and for the region total."""
    totals = aggregate_with_region_total(
        stock,
        [*group_keys, "year"],
        "county",
        [F.sum(kind).alias(kind) for kind in TYPES_AND_TOTAL],
    )
    shares = with_type_shares(totals, [*group_keys, "is_region", "county"], decimals)
    return shares.select(
        *group_keys,
        "year",
        geography_label("county", total_label).alias("geography"),
        *TREND_COLUMNS,
    )


def build_housing_report(
    stock: DataFrame, decimals: int = 0, region: Region = HOME_REGION
) -> DataFrame:
    """Build the housing report from the `county_stock` of a region's counties."""
    return trend_with_total(stock, decimals=decimals, total_label=region.label).orderBy(
        region.report_order()
    )


def housing_stock_trend(
    housing: DataFrame, decimals: int = 0, region: Region = HOME_REGION
) -> DataFrame:
    """Build the housing report: dwellings by type for a region's counties and their total, in report order.

    Duplicate cells resolve to the first in sheet order; use `find_duplicate_cells` to list them.
    """
    return build_housing_report(
        county_stock(housing, region.counties), decimals, region
    )


def city_trend(housing: DataFrame, decimals: int = 0) -> DataFrame:
    """Compute dwellings by type per city, summing the parts of multi-county cities and preserving decimal cells."""
    city_parts = stock_by_type(
        housing.filter(sheets.is_named_place([CITY])), PLACE_KEY, keep_decimals=True
    )
    aggregates = {kind: summaries.sum_or_null(kind) for kind in TYPES_AND_TOTAL}
    with_city = city_parts.withColumn("city", strip_part_suffix("jurisdiction"))
    cities = summaries.summarize(
        with_city, ["city", "year"], aggregates, dealt_by=["city"]
    )
    return with_type_shares(cities, ["city"], decimals).select(
        "city", "year", *TREND_COLUMNS
    )


def get_non_null_totals(housing: DataFrame) -> DataFrame:
    """Return the first numeric ``total`` in sheet order per place and year, omitting years that have none."""
    cells = sheets.housing_total_cells(housing.filter(sheets.is_named_place())).filter(
        "total IS NOT NULL"
    )
    return cells.groupBy(*PLACE_KEY, "year").agg(first_in_sheet("total").alias("total"))


def interpolate_annual_totals(housing: DataFrame) -> DataFrame:
    """Return each place's annual totals with gaps interpolated, so that ``total_chg`` always spans one year."""
    return trends.with_changes(
        trends.interpolate_missing_years(
            get_non_null_totals(housing), PLACE_KEY, "total"
        ),
        PLACE_KEY,
        ["total"],
        None,
    )


def find_change_outliers(
    housing: DataFrame, min_changes: int = 10, spreads: float = 5.0
) -> DataFrame:
    """Return years whose change is more than ``spreads`` median absolute deviations (MAD) from the place's median.

    The MAD has a lower bound of one dwelling, so that very stable places are not flagged for noise.
    """
    change = trends.year_over_year_change(PLACE_KEY, "total").alias("total_chg")
    changes = (
        get_non_null_totals(housing)
        .select(*PLACE_KEY, "year", change)
        .filter("total_chg IS NOT NULL")
    )
    place_window = Window.partitionBy(*PLACE_KEY)
    abs_deviation = F.abs(F.col("total_chg") - F.col("median_chg"))
    return (
        changes.withColumns(
            {
                "median_chg": F.median("total_chg").over(place_window),
                "changes": F.count("*").over(place_window),
            }
        )
        .filter(F.col("changes") >= min_changes)
        .withColumn("spread", F.median(abs_deviation).over(place_window))
        .filter(abs_deviation > spreads * F.greatest("spread", F.lit(1.0)))
        .drop("changes")
    )
