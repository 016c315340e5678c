"""Estimates of dwellings by structure type at tract level, where no published breakdown exists."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.headings import HOUSING_HEADINGS
from hearthstat.functions.numeric import parse_number
from hearthstat.functions.versions import ALL_YEARS
from hearthstat.operators import exact
from hearthstat.operators.raking import rake
from hearthstat.operators.reshape import (
    first_in_sheet,
    pivot_aggregates,
    explode_valid_cells,
)
from hearthstat.plans import panel, sheets
from hearthstat.plans.housing import STRUCTURE_TYPES
from hearthstat.sources.workspace import materialize


def rake_tract_types(
    facts: DataFrame,
    parcels: DataFrame,
    housing: DataFrame,
    year: int = 2023,
    iterations: int = 20,
) -> DataFrame:
    """Rake dwelling counts by parcel land use toward the county's published mix, preserving tract totals."""
    residential = parcels.filter(F.col("land_use").isin(*STRUCTURE_TYPES)).dropna(
        subset=["county_name", "tract_id"]
    )
    attributes = {
        "county": F.col("county_name"),
        "tract_id": F.col("tract_id"),
        "land_use": F.col("land_use"),
    }
    facts_with_units = facts.filter("housing_units > 0")
    partials = panel.sum_by_attributes(
        facts_with_units, residential, attributes, ALL_YEARS.only([year]), ["hu"]
    )
    sum_specs = {
        land_use: exact.Sum("hu", f"land_use = '{land_use}'")
        for land_use in STRUCTURE_TYPES
    }
    per_tract = partials.filter("land_use IS NOT NULL").groupBy("county", "tract_id")
    tracts = materialize(exact.finalize_sums(per_tract, sum_specs), "tract-types")
    published_mix = (
        explode_valid_cells(sheets.filter_county_rows(housing), HOUSING_HEADINGS)
        .filter(F.col("year") == year)
        .groupBy("county")
        .agg(
            *pivot_aggregates(
                "measure",
                STRUCTURE_TYPES,
                partial(first_in_sheet, parse_number("cell_text")),
            )
        )
    )

    initial = tracts.withColumns(
        {f"{land_use}_start": F.col(land_use) for land_use in STRUCTURE_TYPES}
    )
    fitted = rake(initial, published_mix, "county", STRUCTURE_TYPES, iterations)
    type_structs = [
        F.struct(
            F.lit(land_use).alias("land_use"),
            F.col(f"{land_use}_start").alias("start_units"),
            F.col(land_use).alias("fitted_units"),
        )
        for land_use in STRUCTURE_TYPES
    ]
    return fitted.select("county", "tract_id", F.inline(F.array(*type_structs))).filter(
        "start_units IS NOT NULL"
    )
