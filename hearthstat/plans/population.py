"""Population trends for counties, regions and cities."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.numeric import safe_divide, parse_error_bound, bround_optional
from hearthstat.functions.places import (
    CITY,
    HOME_REGION,
    TOTAL_LABEL,
    Region,
    strip_part_suffix,
)
from hearthstat.operators import summaries, trends
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.joins import salted_join
from hearthstat.operators.ranking import with_total_and_rank
from hearthstat.operators.reshape import first_in_sheet
from hearthstat.operators.rollup import geography_label, with_exact_region_total
from hearthstat.plans import sheets
from hearthstat.plans.sheets import OVERLAP_YEAR

# To handle skew, each county's rows are sorted in runs of this many sheet rows.
ROWS_PER_RUN = 1 << 20
_RUN_KEY = ["year", "series", "run"]


def trend_with_total(
    estimates: DataFrame,
    by: Sequence[str] = (),
    decimals: int = 0,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Compute the change and growth fraction for each `sheets.splice_population` row and for the yearly totals.

    Duplicate county rows are preserved in sheet order, and all of them count toward the total.
    """
    cell_key = ["county", "run", "row_id", "cell_no"]
    series_key = [*by, "is_region", "county"]
    with_totals = with_exact_region_total(
        _with_run_id(estimates),
        [*by, "series", "year"],
        cell_key,
        ["population"],
        dealt_by=[*series_key, *_RUN_KEY],
    )
    geography = geography_label("county", total_label).alias("geography")
    return _changes_across_runs(with_totals, series_key, decimals).select(
        *by, "year", geography, "population", "population_chg", "population_per"
    )


def with_change_and_growth(
    estimates: DataFrame, by: Sequence[str] = (), decimals: int = 0
) -> DataFrame:
    """Add the change and growth fraction since the county's previous row to `sheets.splice_population` output."""
    return _changes_across_runs(_with_run_id(estimates), [*by, "county"], decimals)


def _with_run_id(estimates: DataFrame) -> DataFrame:
    return estimates.withColumn("run", F.expr(f"row_id DIV {ROWS_PER_RUN}"))


def _changes_across_runs(
    df: DataFrame, series_key: Sequence[str], decimals: int
) -> DataFrame:
    lagged = trends.with_lag(
        df, "population", series_key, block=_RUN_KEY, order=["row_id", "cell_no"]
    )
    changes = lagged.withColumn(
        "population_chg",
        bround_optional(F.col("population") - F.col("previous"), decimals),
    )
    return trends.with_growth_fraction(changes.drop("run", "previous"), "population")


def population_trend(
    intercensal: DataFrame,
    postcensal: DataFrame,
    decimals: int = 0,
    region: Region = HOME_REGION,
    overlap_year: int = OVERLAP_YEAR,
) -> DataFrame:
    """Splice both series and build the population report for a region's counties and their total, in report order."""
    return build_population_report(
        get_region_estimates(intercensal, postcensal, region, overlap_year),
        decimals,
        region,
    )


def get_region_estimates(
    intercensal: DataFrame,
    postcensal: DataFrame,
    region: Region = HOME_REGION,
    overlap_year: int = OVERLAP_YEAR,
) -> DataFrame:
    """Return the `sheets.splice_population` output for a region's counties."""
    in_region = F.col("county").isin(*region.counties)
    return sheets.splice_population(
        intercensal.filter(in_region), postcensal.filter(in_region), overlap_year
    )


def build_population_report(
    estimates: DataFrame, decimals: int = 0, region: Region = HOME_REGION
) -> DataFrame:
    """Build the population report from the output of `get_region_estimates`."""
    trend = trend_with_total(estimates, decimals=decimals, total_label=region.label)
    return trend.orderBy(*region.report_order(), "series", "row_id", "cell_no")


def population_by_region(
    intercensal: DataFrame, postcensal: DataFrame, region_counties: DataFrame
) -> DataFrame:
    """Join each county's spliced series to every region that includes the county."""
    estimates = sheets.splice_population(intercensal, postcensal)
    return salted_join(
        estimates,
        sheets.distinct_region_counties(region_counties),
        ["county"],
        right_repeats=True,
    )


def trend_for_all_regions(
    intercensal: DataFrame,
    postcensal: DataFrame,
    region_counties: DataFrame,
    decimals: int = 0,
) -> DataFrame:
    """Build the population report for every region from sheets shared by all regions."""
    return trend_with_total(
        population_by_region(intercensal, postcensal, region_counties),
        ["region_id"],
        decimals,
    )


def splice_region_sheets(
    intercensal: DataFrame, postcensal: DataFrame, region_counties: DataFrame
) -> DataFrame:
    """Splice the series for each region's counties, using sheet rows that each belong to one ``region_id``."""
    members = sheets.distinct_region_counties(region_counties)
    filtered = (
        salted_join(sheet, members, members.columns, "left_semi")
        for sheet in (intercensal, postcensal)
    )
    return sheets.splice_population(*filtered, keep=["region_id"])


def city_trend(postcensal: DataFrame, decimals: int = 0) -> DataFrame:
    """Compute population, change and growth fraction per city, summing the parts of cities that span counties."""
    city_parts = (
        sheets.postcensal_cells(postcensal.filter(sheets.is_named_place([CITY])))
        .groupBy("county", "jurisdiction", "year")
        .agg(first_in_sheet("population").alias("population"))
    )
    aggregates = {
        "pieces": summaries.count(),
        "population": summaries.total("population"),
    }
    named_parts = city_parts.withColumn("city", strip_part_suffix("jurisdiction"))
    cities = summaries.summarize(
        named_parts, ["city", "year"], aggregates, dealt_by=["city"]
    )
    return trends.with_growth_fraction(
        trends.with_changes(cities, ["city"], ["population"], decimals), "population"
    )


def share_of_regional_growth(
    intercensal: DataFrame, postcensal: DataFrame, region_counties: DataFrame
) -> DataFrame:
    """Compute each county's share of its region's year-over-year change, and its rank. Ties share a rank.

    Changes that cancel out in the published decimal values sum to 0, regardless of floating-point error.
    """
    error_bound = parse_error_bound("population")
    dealing = Dealing.of(
        sheets.splice_population(intercensal, postcensal), ["county"]
    ) | Dealing.of(region_counties)
    changes = sheets.county_population(
        intercensal, postcensal, dealing=dealing, dealt_by=["county"]
    ).select(
        "county",
        "year",
        trends.year_over_year_change(["county"], "population").alias("population_chg"),
        (error_bound + F.lag(error_bound).over(trends.year_window("county"))).alias(
            "error"
        ),
    )
    members = salted_join(
        sheets.distinct_region_counties(region_counties),
        changes.dropna(),
        ["county"],
        dealing=dealing,
    )
    return with_total_and_rank(
        members, ["region_id", "year"], "population_chg", "error"
    ).select(
        "region_id",
        "county",
        "year",
        "population_chg",
        F.col("total").alias("region_chg"),
        safe_divide("population_chg", "total").alias("growth_share"),
        F.col("rank").alias("growth_rank"),
    )


def decade_growth(
    intercensal: DataFrame, start_years: Iterable[int] = range(1960, 2020, 10)
) -> DataFrame:
    """Compute each county's growth between censuses, compound annual growth rate and peak growth year."""
    yearly = (
        sheets.intercensal_cells(intercensal.filter("county IS NOT NULL"))
        .groupBy("county", "year")
        .agg(first_in_sheet("population").alias("population"))
        .withColumn("change", trends.year_over_year_change(["county"], "population"))
    )
    window = trends.year_window("county")
    peak_sort_key = F.when(
        F.col("change").isNotNull(), F.struct("change", -F.col("year"))
    )
    decades = yearly.select(
        "county",
        F.col("year").alias("start_year"),
        F.col("population").alias("start_pop"),
        F.first("population").over(window.rangeBetween(10, 10)).alias("end_pop"),
        F.max_by("year", peak_sort_key)
        .over(window.rangeBetween(1, 10))
        .alias("peak_year"),
    )
    start, end = F.col("start_pop"), F.col("end_pop")
    return decades.filter(F.col("start_year").isin(*start_years)).select(
        "county",
        "start_year",
        start,
        end,
        (end - start).alias("population_chg"),
        F.when((start > 0) & (end > 0), F.pow(end / start, 0.1) - 1).alias(
            "annual_rate"
        ),
        "peak_year",
    )


def persons_per_housing_unit(
    intercensal: DataFrame, postcensal: DataFrame, housing: DataFrame
) -> DataFrame:
    """Compute persons per housing unit and units added per new resident, where a county has both estimates."""
    # Both sides are already partitioned by the join keys. Spark underestimates unpivoted sheets and would broadcast one.
    population = sheets.county_population(intercensal, postcensal).hint("merge")
    joined = population.join(sheets.published_housing(housing), ["county", "year"])
    changes = trends.with_changes(
        joined.dropna(), ["county"], ["population", "housing_units"], None
    )
    return changes.select(
        "county",
        "year",
        "population",
        "housing_units",
        safe_divide("population", "housing_units").alias("persons_per_unit"),
        "population_chg",
        F.col("housing_units_chg").alias("housing_chg"),
        safe_divide("housing_units_chg", "population_chg").alias(
            "units_per_new_resident"
        ),
    )
