"""Test the three reports against hand-calculated results, in report order. All data is synthetic."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

import hearthstat
from hearthstat import Region, sheet_from_wide
from hearthstat.plans import boundaries, housing
from hearthstat.sources.tables import read_population_sheets, read_table
from tests.support.compare import assert_rows

_ = None
POPULATION_REPORT = [
    (2019, "King", 1000, _, _),
    (2020, "King", 1100, 100, 100 / 1100),
    (2021, "King", 1250, 150, 0.12),
    (2022, "King", 1280, 30, 30 / 1280),
    (2019, "Kitsap", 200, _, _),
    (2020, "Kitsap", 200, 0, 0),
    (2021, "Kitsap", 250, 50, 0.2),
    (2022, "Kitsap", _, _, _),
    (2019, "Pierce", 500, _, _),
    (2020, "Pierce", 480, -20, -20 / 480),
    (2021, "Pierce", 500, 20, 0.04),
    (2022, "Pierce", 500, 0, 0),
    (2019, "Snohomish", 300, _, _),
    (2020, "Snohomish", 320, 20, 0.0625),
    (2021, "Snohomish", 400, 80, 0.2),
    (2022, "Snohomish", 500, 100, 0.2),
    (2019, "Region", 2000, _, _),
    (2020, "Region", 2100, 100, 100 / 2100),
    (2021, "Region", 2400, 300, 0.125),
    (2022, "Region", _, _, _),
]
HOUSING_REPORT = [
    (1980, "King", 70, _, _, 25, _, _, 5, _, _, 100, _),
    (1990, "King", 120, 50, 0.5, 70, 45, 0.45, 10, 5, 0.05, 200, 100),
    (1991, "King", 124, 4, 0.4, 76, 6, 0.6, 10, 0, 0, 210, 10),
    (1980, "Kitsap", 30, _, _, 10, _, _, 0, _, _, 40, _),
    (1990, "Kitsap", 40, 10, 0.5, 15, 5, 0.25, 5, 5, 0.25, 60, 20),
    (1991, "Kitsap", 45, 5, inf, 15, 0, nan, 0, -5, -inf, 60, 0),
    (1980, "Region", 100, _, _, 35, _, _, 5, _, _, 140, _),
    (1990, "Region", 160, 60, 0.5, 85, 50, 50 / 120, 15, 10, 10 / 120, 260, 120),
    (1991, "Region", 169, 9, 0.9, 91, 6, 0.6, 10, -5, -0.5, 270, 10),
]


@pytest.fixture(scope="module")
def population_sheets(spark):
    intercensal_df = spark.createDataFrame(
        [
            ("King", 1000, 1100.0),
            ("Kitsap", 200, 200.0),
            ("Pierce", 500, 480.0),
            ("Snohomish", 300, 320.0),
            ("Yakima", 90, 95.0),
        ],
        [
            "County",
            "Intercensal.Estimate.of.Total.Population.2019",
            "Census Count of Total Population 2020",
        ],
    )
    postcensal_df = spark.createDataFrame(
        [
            (1.0, "King", "King County", "9999", "1250", "1280"),
            (4.0, "King", "Townsville (part)", "40", "41", "42"),
            (None, ".", ".", ".", ".", "."),
            (1.0, "Kitsap", "Kitsap County", "200", "250", "."),
            (1.0, "Pierce", "Pierce County", "480", "500", "500"),
            (1.0, "Snohomish", "Snohomish County", "320", "400", "500"),
            (1.0, "Yakima", "Yakima County", "95", "96.25", "97"),
        ],
        ["Filter", "County", "Jurisdiction"]
        + [
            "2020 Population Census",
            "2021 Population Estimate¹",
            "2022.Population.Estimate",
        ],
    )
    return sheet_from_wide(intercensal_df), sheet_from_wide(postcensal_df)


@pytest.fixture(scope="module")
def housing_sheet(spark):
    housing_types = ["Total", "One Unit", "Two or More", "Mobile Home and Special"]
    methods = {
        1980: "Census Count",
        1990: "Census-Based Estimate",
        1991: "Postcensal Estimate",
    }
    rows = {
        "King County": "100 70 25 5  200 120 70 10  210 124 76 10",
        "Kitsap County": "40 30 10 .  60 40 15 5  60 45 15 4.5",
        "Townsville": ". . . .  . . . .  . . . .",
    }
    headers = [
        f"{year} {method} of {kind} Housing Units"
        for year, method in methods.items()
        for kind in housing_types
    ]
    wide_df = spark.createDataFrame(
        [(name, *cells.split()) for name, cells in rows.items()],
        ["Jurisdiction", *headers],
    )
    return sheet_from_wide(wide_df)


@pytest.fixture(scope="module")
def parcel_tables(spark):
    facts_df = spark.createDataFrame(
        [
            (1, 2020, 2017, 10.5, 5.0, 4.0),
            (2, 2020, 2017, 20.5, 10.0, 9.0),
            (3, 2020, 2017, 7.5, 4.0, 3.0),
            (11, 2020, 2020, 999.0, 999.0, 999.0),
            (11, 2022, 2020, 16.0, 8.0, 7.0),
            (12, 2022, 2020, 23.0, 11.0, 10.0),
            (13, 2022, 2020, 8.0, 4.0, None),
            (99, 2022, 2020, 3.0, 1.0, 1.0),
            (11, 2023, 2023, 20.0, 10.0, 9.0),
            (12, 2023, 2023, 19.0, 13.0, 11.0),
            (13, 2023, 2023, 10.0, 5.0, 4.0),
        ],
        [
            "parcel_dim_id",
            "ofm_vintage",
            "estimate_year",
            "total_pop",
            "housing_units",
            "occupied_housing_units",
        ],
    )
    places = [
        ("King", "in station area"),
        ("King", "not in station area"),
        ("Kitsap", "not in station area"),
    ]
    parcels_df = spark.createDataFrame(
        [
            (key, year, *place)
            for year, start in [(2014, 1), (2018, 11)]
            for key, place in enumerate(places, start)
        ],
        ["parcel_dim_id", "base_year", "county_name", "hct_station_area_vision_2050"],
    )
    return facts_df, parcels_df


def test_population_report(population_sheets):
    assert_rows(
        hearthstat.population_trend(*population_sheets), POPULATION_REPORT, ordered=True
    )


def test_population_report_with_custom_region_overlap_and_precision(population_sheets):
    report_df = hearthstat.population_trend(
        *population_sheets, 1, Region(("Yakima", "King"), "Both"), overlap_year=2022
    )
    expected = [(2021, "Yakima", 1.2), (2021, "King", -8749), (2021, "Both", -8747.8)]
    assert_rows(
        report_df.filter("year > 2020").select("year", "geography", "population_chg"),
        expected,
        ordered=True,
    )


def test_population_report_detects_new_year_column(spark, sample_dir):
    intercensal_df, postcensal_df = read_population_sheets(spark, sample_dir)
    extended_df = intercensal_df.withColumn(
        "intercensal_estimate_of_total_population_1959", F.lit("10")
    )
    report_df = hearthstat.population_trend(extended_df, postcensal_df)
    assert_rows(
        report_df.filter("year = 1959 AND geography = 'Region'"),
        [(1959, "Region", 40, _, _)],
    )


def test_housing_report(housing_sheet):
    assert_rows(
        hearthstat.housing_stock_trend(housing_sheet), HOUSING_REPORT, ordered=True
    )


def test_duplicate_county_row_is_reported_but_not_counted(housing_sheet):
    duplicate_df = housing_sheet.filter("jurisdiction = 'Townsville'").withColumns(
        {"jurisdiction": F.lit("King County"), "cells": F.slice("cells", 1, 2)}
    )
    stock_df = housing.county_stock(housing_sheet.unionByName(duplicate_df))
    assert_rows(
        housing.find_duplicate_cells(stock_df),
        [("King", 1980, "total", 2), ("King", 1980, "sf", 2)],
    )
    assert_rows(
        stock_df.filter("county = 'King' AND year = 1980").select("total", "sf"),
        [(100, 70)],
    )


def test_zone_columns_are_detected_by_name(parcel_tables):
    facts_df, parcels_df = parcel_tables
    assert boundaries.zone_definition_overlap(facts_df, parcels_df).isEmpty()
    with_ferry_df = parcels_df.withColumn("Ferry.HCT", F.lit("in station area"))
    expected_overlap = [
        ("Ferry.HCT", "hct_station_area_vision_2050", 20, 29, 0, 20 / 49)
    ]
    assert_rows(
        boundaries.zone_definition_overlap(facts_df, with_ferry_df), expected_overlap
    )
    growth_df = boundaries.growth_by_zone_definition(facts_df, with_ferry_df).filter(
        "county = 'King' AND year = 2023"
    )
    expected_shares = [("Ferry.HCT", 1), ("hct_station_area_vision_2050", 0.5)]
    assert_rows(growth_df.select("zone_column", "hu_in_hct_per"), expected_shares)
