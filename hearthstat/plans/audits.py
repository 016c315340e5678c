"""Data quality checks for issues that would distort the reports, such as inconsistent totals and unmatched keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.headings import (
    HOUSING_HEADINGS,
    POSTCENSAL_HEADINGS,
    HeadingPatterns,
)
from hearthstat.functions.numeric import NUMERIC_PATTERN, parse_whole_count
from hearthstat.functions.places import CITY, COUNTY_TOTAL, UNINCORPORATED
from hearthstat.functions.versions import ALL_YEARS, REPORT_YEARS, Timeline
from hearthstat.functions.zones import PLANNED_STATION_AREAS, Zone
from hearthstat.operators import exact, summaries
from hearthstat.operators.joins import salted_join
from hearthstat.operators.reshape import (
    explode_cells,
    first_in_sheet,
    pivot_aggregates,
    explode_valid_cells,
)
from hearthstat.plans import panel, sheets
from hearthstat.plans.housing import STRUCTURE_TYPES, TYPES_AND_TOTAL
from hearthstat.plans.panel import LISTING_KEY
from hearthstat.plans.releases import has_null_measure
from hearthstat.sources.workbooks import best_status, is_usable

# Published values are integers, so a smaller difference is only rounding error.
MIN_DISCREPANCY = 0.5


def reconcile_parcels_to_counties(
    facts: DataFrame,
    parcels: DataFrame,
    postcensal: DataFrame,
    housing: DataFrame,
    first_year: int = 2020,
) -> DataFrame:
    """Compare each county's parcel-level population and housing unit sums with its published totals."""
    recent_facts = facts.filter(F.col("estimate_year") >= first_year)
    sums = panel.sum_by_attributes(
        recent_facts,
        parcels,
        {"county": F.col("county_name")},
        ALL_YEARS,
        ["pop", "hu"],
    )
    joined = (
        exact.finalize_sums(
            sums.filter("county IS NOT NULL").groupBy("county", "year"), ["pop", "hu"]
        )
        .join(sheets.published_population(postcensal), ["county", "year"], "left")
        .join(sheets.published_housing(housing), ["county", "year"], "left")
    )
    comparison_cols = []
    for name, published in (
        ("pop", F.col("population")),
        ("hu", F.col("housing_units")),
    ):
        parcel_sum = F.col(name)
        comparison_cols += [
            parcel_sum.alias(f"parcel_{name}"),
            published.alias(f"published_{name}"),
        ]
        comparison_cols.append((parcel_sum - published).alias(f"{name}_gap"))
    return joined.select("year", "county", *comparison_cols)


def reconcile_types_to_total(housing: DataFrame) -> DataFrame:
    """Find sheet rows and years whose structure types don't sum to the total, parsed as in the housing report."""
    cells = explode_valid_cells(housing, HOUSING_HEADINGS).withColumn(
        "units", parse_whole_count("cell_text")
    )
    pivoted = cells.groupBy("row_id", "year", "jurisdiction").agg(
        *pivot_aggregates(
            "measure",
            TYPES_AND_TOTAL,
            lambda cond: F.min_by("units", F.when(cond, F.col("cell_no"))),
        )
    )
    total = F.zeroifnull("total")
    type_sum = sum(F.zeroifnull(name) for name in STRUCTURE_TYPES)
    return pivoted.select(
        "row_id",
        "year",
        "jurisdiction",
        total.alias("total"),
        type_sum.alias("type_sum"),
        (total - type_sum).alias("gap"),
        sum(F.col(name).isNull().cast("int") for name in TYPES_AND_TOTAL).alias(
            "filled_cells"
        ),
    ).filter(F.abs("gap") >= MIN_DISCREPANCY)


def reconcile_places_to_county(postcensal: DataFrame) -> DataFrame:
    """Compare each county's published population with the sum of its cities and unincorporated area.

    Places are deliberately not deduplicated, so duplicate rows show up as a discrepancy.
    """
    places = postcensal.filter(
        sheets.is_place([COUNTY_TOTAL, UNINCORPORATED, CITY])
        & F.col("county").isNotNull()
    )
    is_total = sheets.is_place([COUNTY_TOTAL])
    aggregates = {
        "first_total": summaries.min_value(
            F.when(is_total, F.struct("row_id", "cell_no", "population"))
        ),
        "place_pop": summaries.total_or_zero("population", ~is_total),
        "missing_cells": summaries.count(~is_total & F.col("population").isNull()),
    }
    per_county = summaries.summarize(
        sheets.postcensal_cells(places), ["county", "year"], aggregates
    )
    sums = per_county.withColumn("county_pop", F.col("first_total.population"))
    gap = F.col("county_pop") - F.col("place_pop")
    status = (
        F.when(gap.isNull(), "no_total")
        .when(F.abs(gap) < MIN_DISCREPANCY, "ok")
        .otherwise("mismatch")
    )
    return sums.select(
        "county",
        "year",
        "county_pop",
        "place_pop",
        gap.alias("gap"),
        "missing_cells",
        status.alias("status"),
    )


def compare_overlap_year(
    intercensal: DataFrame,
    postcensal: DataFrame,
    overlap_year: int = sheets.OVERLAP_YEAR,
) -> DataFrame:
    """Compare both series' county populations in the overlap year to expose discontinuities hidden by splicing."""

    def get_overlap_population(cells: DataFrame, series: str) -> DataFrame:
        overlap_cells = cells.filter(
            F.col("county").isNotNull() & (F.col("year") == overlap_year)
        )
        first_population = first_in_sheet("population").alias(f"{series}_pop")
        return overlap_cells.groupBy("county").agg(
            first_population, F.lit(True).alias(f"in_{series}")
        )

    intercensal_pop = get_overlap_population(
        sheets.intercensal_cells(intercensal), "intercensal"
    )
    postcensal_pop = get_overlap_population(
        sheets.postcensal_cells(sheets.filter_county_rows(postcensal)), "postcensal"
    )
    gap = F.col("postcensal_pop") - F.col("intercensal_pop")
    status = (
        F.when(F.col("in_postcensal").isNull(), "intercensal_only")
        .when(F.col("in_intercensal").isNull(), "postcensal_only")
        .when(gap.isNull(), "not_numeric")
        .when(gap == 0, "equal")
        .otherwise("different")
    )
    joined = intercensal_pop.join(postcensal_pop, "county", "full")
    return joined.select(
        "county",
        "intercensal_pop",
        "postcensal_pop",
        gap.alias("gap"),
        status.alias("status"),
    )


def profile_headings(postcensal: DataFrame, housing: DataFrame) -> DataFrame:
    """Profile each heading's parsed year, measure and cell counts by type to detect format changes."""
    return _profile_sheet_headings(
        postcensal, "postcensal", POSTCENSAL_HEADINGS
    ).unionByName(_profile_sheet_headings(housing, "housing", HOUSING_HEADINGS))


def _profile_sheet_headings(
    sheet: DataFrame, series: str, patterns: HeadingPatterns
) -> DataFrame:
    text = F.trim(F.coalesce("cell_text", F.lit("")))
    kind = (
        F.when(text == "", "blank")
        .when(text == ".", "placeholder")
        .when(text.rlike(NUMERIC_PATTERN), "numeric")
    )
    counts = (
        explode_cells(sheet)
        .withColumn("kind", kind.otherwise("other"))
        .groupBy("heading")
        .agg(
            F.count("*").alias("cell_count"),
            *pivot_aggregates(
                "kind",
                ["blank", "placeholder", "numeric", "other"],
                F.count_if,
                "{}_cells",
            ),
            F.count_if((F.col("kind") == "numeric") & text.contains(".")).alias(
                "dotted_numbers"
            ),
        )
    )
    parsed_cols = [
        patterns.year("heading").alias("year"),
        patterns.measure("heading").alias("measure"),
    ]
    return counts.select(
        F.lit(series).alias("series"), "heading", *parsed_cols, *counts.columns[1:]
    )


def find_orphan_keys(
    facts: DataFrame, parcels: DataFrame, timeline: Timeline = REPORT_YEARS
) -> DataFrame:
    """Find parcel keys that are missing from their snapshot, with the reason for each.

    Their facts count toward the region total but not toward any county.
    """
    aggregates = {
        "fact_rows": summaries.count(),
        "first_year": summaries.min_value("year"),
        "last_year": summaries.max_value("year"),
        "housing_units": summaries.sum_or_null("hu"),
    }
    keys = summaries.summarize(
        panel.select_timeline_facts(facts, timeline),
        LISTING_KEY,
        aggregates,
        ["parcel_dim_id"],
    )
    snapshots = parcels.groupBy("parcel_dim_id").agg(
        F.collect_set("base_year").alias("listed_in")
    )
    reason = (
        F.when(F.col("parcel_dim_id").isNull(), "null_key")
        .when(F.col("listed_in").isNull(), "unknown_key")
        .when(~F.array_contains("listed_in", F.col("base_year")), "other_snapshot")
    )
    classified = keys.join(snapshots, "parcel_dim_id", "left").select(
        *LISTING_KEY, reason.alias("reason"), *aggregates
    )
    return classified.filter("reason IS NOT NULL")


def find_facts_with_null_measures(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Return one row per fact and null ``measure``, with the county and zone class whose total becomes null."""
    incomplete_facts = panel.select_timeline_facts(
        facts.filter(has_null_measure()), timeline
    )
    joined = panel.join_facts_to_listings(
        panel.deduplicate_facts(
            incomplete_facts, *LISTING_KEY, "year", *panel.MEASURES
        ),
        parcels.filter(timeline.selects_listing()),
        panel.county_and_zone(parcels, zone),
    )
    id_cols = ["year", "county", "zone_class", "parcel_dim_id", "fact_id"]
    unpivoted = joined.fillna({"zone_class": "other"}).unpivot(
        id_cols, list(panel.MEASURES), "measure", "value"
    )
    return unpivoted.filter("value IS NULL").drop("value").distinct()


def find_duplicate_listings(
    facts: DataFrame,
    parcels: DataFrame,
    timeline: Timeline = REPORT_YEARS,
    zone: Zone = PLANNED_STATION_AREAS,
) -> DataFrame:
    """Find duplicate keys within a snapshot, with the housing units that the transit report overcounts."""
    variants = F.count_distinct(F.struct("county_name", zone.label())).alias("variants")
    duplicates = (
        parcels.groupBy(*LISTING_KEY)
        .agg(F.count("*").alias("listings"), variants)
        .filter("listings > 1")
    )
    aggregates = {"fact_rows": summaries.count(), "hu": summaries.sum_or_null("hu")}
    fact_totals = summaries.summarize(
        panel.select_timeline_facts(facts, timeline), LISTING_KEY, aggregates
    )
    return duplicates.join(fact_totals, LISTING_KEY, "left").select(
        *duplicates.columns,
        F.zeroifnull("fact_rows").alias("fact_rows"),
        (F.zeroifnull("hu") * (F.col("listings") - 1)).alias("excess_housing_units"),
    )


def audit_workbooks(inventory: DataFrame) -> DataFrame:
    """Report each workbook's status, row count and year range.

    ``duplicate_of`` identifies the first usable file with the same content hash.
    """
    originals = (
        inventory.filter(is_usable())
        .groupBy("digest")
        .agg(F.min("workbook_id").alias("original"))
    )
    duplicate_of = F.when(
        is_usable() & (F.col("original") < F.col("workbook_id")), F.col("original")
    )
    files = inventory.groupBy("workbook_id", "digest").agg(
        best_status(),
        F.sum("data_rows").alias("data_rows"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    return salted_join(files, originals, ["digest"], "left").select(
        "workbook_id",
        "status",
        "data_rows",
        "first_year",
        "last_year",
        duplicate_of.alias("duplicate_of"),
    )
