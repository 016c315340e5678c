"""Tests for column expressions: cell parsing, arithmetic, headings, place names and version rules."""

import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthstat import ALL_YEARS, HOME_REGION, YearRule
from hearthstat.functions import headings, numeric, places
from hearthstat.functions.columns import as_column, find_columns_containing
from hearthstat.functions.versions import RELEASES, SNAPSHOTS
from tests.support import by_hand
from tests.support.compare import assert_rows


def assert_maps(spark, expression, cases, data_type="string"):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert_rows(input_df.select("x", expression), cases.items(), ordered=True)


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    valid = {"12": 12, " 12. ": 12, ".5": 0.5, "-1.2e+03": -1200, "+7": 7}
    invalid = [
        None,
        "",
        ".",
        "1,234",
        "1 5",
        "12*",
        "NaN",
        "Infinity",
        "12f",
        "0x1A",
        "12\n",
        "\t12",
        "١٢",
    ]
    assert_maps(spark, numeric.parse_number("x"), valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.sets(st.text("01.eE+- ,d", max_size=6), min_size=60))
def test_parse_number_matches_python_reference(spark, texts):
    assert_maps(
        spark,
        numeric.parse_number("x"),
        {text: by_hand.parse_number(text) for text in texts},
    )


def test_parse_number_or_zero_handles_placeholders_and_decimals(spark):
    default_cases = {
        "12": 12,
        ".": 0,
        None: 0,
        "12.5": 0,
        "12.": 12,
        ".5": 5,
        "1,234": 0,
    }
    assert_maps(spark, numeric.parse_number_or_zero("x"), default_cases)
    assert_maps(
        spark,
        numeric.parse_number_or_zero("x", keep_decimals=True),
        {"12.5": 12.5, ".5": 0.5, ".": 0, None: 0},
    )


@pytest.mark.parametrize(
    "decimals, cases",
    [
        (0, {2.5: 2, 3.5: 4, -2.5: -2, None: None}),
        (1, {0.25: 0.2, 0.75: 0.8}),
        (-2, {1250.0: 1200}),
        (None, {2.5: 2.5}),
    ],
)
def test_bround_optional_rounds_half_to_even(spark, decimals, cases):
    assert_maps(spark, numeric.bround_optional("x", decimals), cases, "double")


def test_division_by_zero_preserves_numerator_sign(spark):
    for zero in (0.0, -0.0):
        cases = {5.0: math.inf, -5.0: -math.inf, 0.0: math.nan, None: None}
        assert_maps(spark, numeric.safe_divide("x", F.lit(zero)), cases, "double")
    assert_maps(
        spark,
        numeric.safe_divide(F.lit(1.0), "x", null_on_zero=True),
        {0.0: None, 4.0: 0.25, None: None},
        "double",
    )
    assert_maps(
        spark,
        numeric.safe_divide(F.lit(0.0), "x").cast("string"),
        {-5.0: "0.0"},
        "double",
    )


def test_strict_sum_propagates_nulls_only_from_matching_rows(spark):
    df = spark.createDataFrame(
        [("in", 1.0), ("in", 2.0), ("out", None), (None, 4.0)], "side string, x double"
    )
    sums = [
        numeric.strict_sum("x", F.col("side") == side)
        for side in ("in", "out", "absent")
    ]
    assert_rows(df.agg(numeric.strict_sum("x"), *sums), [(None, 3, None, None)])


def test_decimal_measures_are_summed_exactly(spark):
    df = spark.createDataFrame([(Decimal("0.1"),)] * 25, "x decimal(9, 1)")
    assert df.agg(numeric.bround_optional(numeric.strict_sum("x"))).first()[
        0
    ] == Decimal(2)


def test_population_heading_year_requires_full_match(spark):
    intercensal = {
        "Census.Count.of.Total.Population.1960": 1960,
        "Intercensal Estimate of Total Population 1961": 1961,
    }
    assert_maps(
        spark,
        headings.INTERCENSAL_HEADINGS.year("x"),
        intercensal | dict.fromkeys(["Population 1960", "60", None]),
    )
    postcensal = {"2020 Population Census": 2020, "2021.Population.Estimate¹": 2021}
    invalid = [
        "2020 Population Census¹",
        "2023 POPULATION ESTIMATE",
        "2023.Population.Estimate.(Revised)",
    ]
    assert_maps(
        spark,
        headings.POSTCENSAL_HEADINGS.year("x"),
        postcensal | dict.fromkeys(invalid),
    )


def test_housing_headings_map_known_types_and_pass_through_unknown_types(spark):
    valid = {
        "1990.Census-Based.Estimate.of.One.Unit.Housing.Units¹": "sf",
        "1991 Postcensal Estimate of Mobile Home and Special Housing Units": "mh",
    }
    unknown_heading = "2020 Census Count of Occupied Housing Units"
    assert_maps(
        spark, headings.HOUSING_HEADINGS.measure("x"), valid | {unknown_heading: None}
    )
    assert_maps(
        spark,
        headings.parse_housing_variable("x"),
        valid | {unknown_heading: "Occupied Housing Units"},
    )


def test_only_one_suffix_is_stripped_from_place_names(spark):
    cities = {"Elm (part)": "Elm", "Elm (part) (part)": "Elm (part)", None: None}
    assert_maps(spark, places.strip_part_suffix("x"), cities)
    assert_maps(
        spark,
        places.extract_county_name("x"),
        {"King County": "King", "Lone County County": "Lone County", "Elm": None},
    )


def test_unknown_geographies_have_null_position(spark):
    assert_maps(
        spark,
        HOME_REGION.position("x"),
        {"King": 1, "Region": 5, "KING": None, None: None},
    )


@pytest.mark.parametrize(
    "rule, versions",
    [
        (
            RELEASES,
            {2010: 2020, 2019: 2020, 2020: 2022, 2022: 2022, 2023: 2023, 2024: 2024},
        ),
        (SNAPSHOTS, {2010: 2014, 2014: 2014, 2017: 2014, 2018: 2018, 2023: 2018}),
        (
            YearRule({2030: 2025, 2025: 2015}, 2031),
            {2024: 2015, 2025: 2025, 2030: 2031},
        ),
    ],
)
def test_version_rule_is_consistent_as_scalar_column_and_predicate(
    spark, rule, versions
):
    assert {year: rule.version_of(year) for year in versions} == versions
    assert_maps(spark, rule.version("x"), versions, "int")
    candidates_df = spark.createDataFrame(
        [(y, v) for y in versions for v in range(2010, 2035)], "year int, version int"
    )
    assert_rows(candidates_df.filter(rule.holds("year", "version")), versions.items())


def test_year_selection_ignores_order_and_duplicates():
    assert ALL_YEARS.only([2020, 2011, 2020]) == ALL_YEARS.only([2011, 2020])


def test_column_lookup_ignores_case_and_escapes_special_characters(spark):
    wide_df = spark.createDataFrame(
        [(1, 2, 3)], ["County", "2020.Population.Census", "odd`POPULATION"]
    )
    assert_rows(
        wide_df.select(*map(as_column, find_columns_containing(wide_df, "population"))),
        [(2, 3)],
    )
