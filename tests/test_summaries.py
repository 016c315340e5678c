"""Test that regional, city and audit totals exactly match ``math.fsum`` under any query plan. All data is synthetic."""

import math
import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthstat import HOME_REGION
from hearthstat.jobs import places, sheet_steps
from hearthstat.operators import summaries
from hearthstat.plans import audits, housing, parcels, population, releases
from hearthstat.sources.tables import read_table
from tests.support import awkward
from tests.support.compare import physical_plan
from tests.support.sessions import session_with

# Floating-point addition gives 0.6000000000000001 left to right, but 0.6 right to left.
ORDER_SENSITIVE_VALUES = [0.1, 0.2, 0.3]
TENTHS = [tenths / 10 for tenths in Random(4).sample(range(1, 30_000_000), 300)]


def test_aggregations_handle_nulls_and_filtered_rows(spark):
    rows = [("a", x, True) for x in ORDER_SENSITIVE_VALUES] + [
        ("a", None, False),
        ("b", None, True),
        (None, math.inf, None),
    ]
    df = spark.createDataFrame(rows, "key string, x double, chosen boolean")
    condition = F.col("chosen")
    aggregations = {
        "x": summaries.total("x"),
        "of_chosen": summaries.total("x", condition),
        "known": summaries.sum_or_null("x"),
        "or_zero": summaries.total_or_zero("x", condition),
        "chosen": summaries.count(condition),
        "low": summaries.min_value("x"),
        "high": summaries.max_value("x"),
    }
    assert {
        key: values
        for key, *values in summaries.summarize(df, ["key"], aggregations).collect()
    } == {
        "a": [None, 0.6, 0.6, 0.6, 3, 0.1, 0.3],
        "b": [None, None, None, 0.0, 1, None, None],
        None: [math.inf, None, math.inf, 0.0, 0, math.inf, math.inf],
    }
    assert summaries.summarize(df.limit(0), ["key"], aggregations).isEmpty()


def make_sheet_rows(header, rows):
    return [
        (row_id, None, *place, [(header, text)])
        for row_id, (*place, text) in enumerate(rows)
    ]


def make_parcel_row(key, county):
    return key, key, 2018, county, None, 1, "sf", 1.0, None, *["in station area"] * 3


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write test tables with one row per `TENTHS` value for King, the parts of Elm and the facts of parcels 1 and 9."""
    city_parts = [
        ("4", f"County {i}", "Elm (part)", str(x)) for i, x in enumerate(TENTHS)
    ]
    king_rows = [
        (level, "King", f"Place {i}", str(x))
        for i, x in enumerate(TENTHS)
        for level in "12"
    ]
    county_rows = [
        ("1", name, f"{name} County", f"{i}e-1")
        for i, name in enumerate(HOME_REGION.counties)
    ]
    fact_values = [(key, 2023, 2023, x) for key in (1, 9) for x in TENTHS]
    fact_values += [(2, 2023, 2023, x) for x in ORDER_SENSITIVE_VALUES] + [
        (2, 2020, 2018, x) for x in reversed(ORDER_SENSITIVE_VALUES)
    ]
    tables = {
        "postcensal_sheet": make_sheet_rows(
            "2021 Population Estimate", king_rows + city_parts
        ),
        "housing_sheet": make_sheet_rows(
            "2021 Postcensal Estimate of Total Housing Units", county_rows + city_parts
        ),
        "region_counties": [(1, "Home", name) for name in HOME_REGION.counties],
        "parcel_facts": [
            (i, *keys, x, x, x, datetime(2023, 6, 1))
            for i, (*keys, x) in enumerate(fact_values)
        ],
        "parcel_dim": [
            make_parcel_row(1, "King"),
            make_parcel_row(1, "King"),
            make_parcel_row(2, "Pierce"),
        ],
    }
    return awkward.write_tables(tmp_path_factory.mktemp("decimals"), tables)


@pytest.fixture(
    params=[(1, "10m"), (7, "-1")], ids=["one task", "seven tasks without broadcast"]
)
def table(request, spark, folder):
    num_partitions, broadcast_threshold = request.param
    session = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    )
    return lambda name: read_table(session, folder, name).repartition(num_partitions)


def column(df, name):
    return sorted(row[name] for row in df.collect())


def test_region_populations_are_exact_and_counties_unchanged(table):
    population_df = population.population_trend(
        table("intercensal_sheet"), table("postcensal_sheet")
    )
    assert column(population_df, "population") == sorted([*TENTHS, math.fsum(TENTHS)])


def test_city_parts_sum_exactly(table):
    assert column(population.city_trend(table("postcensal_sheet")), "population") == [
        math.fsum(TENTHS)
    ]
    assert column(housing.city_trend(table("housing_sheet")), "total") == [
        math.fsum(TENTHS)
    ]


def test_audits_and_control_totals_are_exact(table):
    facts_df = table("parcel_facts")
    parcels_df = table("parcel_dim")
    expected = math.fsum(TENTHS)
    assert (
        column(
            audits.reconcile_places_to_county(table("postcensal_sheet")), "place_pop"
        )[-1]
        == expected
    )
    assert column(audits.find_orphan_keys(facts_df, parcels_df), "housing_units") == [
        expected
    ]
    assert column(
        audits.find_duplicate_listings(facts_df, parcels_df), "excess_housing_units"
    ) == [expected]
    load_summary_df = releases.summarize_load(releases.validate_facts(facts_df))
    assert column(load_summary_df, "housing_units") == [
        0.6,
        math.fsum(2 * TENTHS + ORDER_SENSITIVE_VALUES),
    ]
    assert column(
        parcels.scale_to_controls(facts_df, parcels_df, table("postcensal_sheet")),
        "pop",
    ) == [0.6, expected]


def test_reordered_facts_do_not_count_as_growth(table):
    assert parcels.find_top_growth_parcels(
        table("parcel_facts"), table("parcel_dim")
    ).isEmpty()


def test_sheet_step_totals_are_exact(spark, folder):
    assert column(sheet_steps.period_total(spark, folder), "population") == [
        math.fsum(TENTHS)
    ]
    assert (
        column(sheet_steps.region_rollup(spark, folder), "population")
        == [math.fsum(TENTHS)] * 2
    )
    assert column(sheet_steps.period_category_total(spark, folder), "estimate") == [0.6]


@pytest.mark.parametrize("job", [places.city_housing_trend])
def test_rounding_and_change_window_share_one_shuffle(
    spark, folder, without_broadcast, job
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", physical_plan(job(spark, folder)), re.MULTILINE
    )
    before_window = [
        name
        for name in operators[: operators.index("Window")]
        if name not in ("Project", "Sort")
    ]
    assert before_window[-3:] == [
        "Exchange",
        "ObjectHashAggregate",
        "ObjectHashAggregate",
    ]
