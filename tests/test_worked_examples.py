"""Test audits and transit analyses on a small synthetic dataset against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import inf, nan

import pytest

from hearthstat.catalog import get_all_jobs
from hearthstat.jobs import parcel_steps, places, transit
from tests.support import awkward
from tests.support.compare import assert_rows

_ = None
IN, OUT = "in station area", "not in station area"
DAY = date(2024, 1, 2)
CENSUS = "2020 Population Census"
ESTIMATE = "2023.Population.Estimate"
TOTAL, ONE_UNIT = (
    f"2023 Postcensal Estimate of {housing_type} Housing Units"
    for housing_type in ("Total", "One Unit")
)


def make_parcel_row(
    parcel_key, parcel_id, snapshot_year, county, city, tract_id, land_use, *zones
):
    return (
        parcel_key,
        parcel_id,
        snapshot_year,
        county,
        city,
        tract_id,
        land_use,
        _,
        _,
        *zones,
    )


# Parcel 1 enters the zone after a boundary change; parcel 3 has duplicate rows with conflicting zone labels.
PARCELS = [
    make_parcel_row(1, 1, 2014, "King", "X", 1, "sf", OUT, OUT, OUT),
    make_parcel_row(2, 2, 2014, "King", _, 2, "mf", IN, OUT, OUT),
    make_parcel_row(4, 4, 2014, "King", _, 2, "sf", OUT, OUT, OUT),
    make_parcel_row(11, 1, 2018, "King", "X", 1, "sf", IN, IN, OUT),
    make_parcel_row(12, 2, 2018, "King", _, 2, "mf", IN, OUT, IN),
    make_parcel_row(13, 3, 2018, "Ashby", _, 3, "mh", IN, OUT, OUT),
    make_parcel_row(13, 3, 2018, "Ashby", _, 3, _, OUT, OUT, OUT),
    make_parcel_row(21, 1, 2023, "King", "X", 1, "mf", IN, IN, OUT),
]
# Fields: fact ID, parcel key, release, year, population, housing units, households.
# Fact 8 is duplicated and references a parcel key from the wrong snapshot.
FACTS = [
    (1, 1, 2020, 2017, 4.0, 2.0, 2.0),
    (2, 2, 2020, 2017, 10.5, 6.0, 5.0),
    (3, 11, 2022, 2022, 6.0, 3.0, 3.0),
    (4, 12, 2022, 2022, 14.0, 9.0, 7.0),
    (5, 11, 2023, 2023, 8.0, 4.0, 4.0),
    (6, 12, 2023, 2023, 16.0, 12.0, 8.0),
    (7, 13, 2023, 2023, 3.0, 1.25, _),
    *[(8, 4, 2023, 2023, 1.0, 0.0, 0.0)] * 2,
    (9, 11, 2023, 2022, 7.0, 3.0, 3.0),
    (10, _, 2023, 2022, 5.0, 2.0, 2.0),
]
TABLES = {
    "parcel_dim": PARCELS,
    "parcel_facts": [(*fact, datetime(2024, 1, 2, 23)) for fact in FACTS],
    "building_permits": [
        *[(1, 2, "new", 8, date(2017, 4, 1))] * 2,
        (2, 2, "new", 6, date(2017, 3, 31)),
        (3, 2, "new", 6, date(2022, 3, 31)),
        (4, 1, "new", 3, date(2022, 4, 1)),
        (5, _, "new", 1, DAY),
        (6, 1, "New", 1, DAY),
        (7, 1, "new", 0, DAY),
    ],
    "intercensal_sheet": [
        {
            "row_id": row_id,
            "county": county,
            "census_count_of_total_population_2020": text,
        }
        for row_id, (county, text) in enumerate(
            [("King", "18"), ("King", "99"), ("Pierce", "5"), ("Kitsap", "7")]
        )
    ],
    "postcensal_sheet": [
        (1, "1", "1", "King", "King County", [(CENSUS, "19"), (ESTIMATE, "25")]),
        (2, "2", "2", "King", "Unincorporated", [(CENSUS, "19"), (ESTIMATE, "15")]),
        (3, "3", "4", "King", "X", [(CENSUS, "."), (ESTIMATE, "7.5")]),
        (4, "4", "1", "Kitsap", "Kitsap County", [(CENSUS, "n/a"), ("Land Area", " ")]),
    ],
    "housing_sheet": [
        (1, "1", "1", "King", "King County", [(TOTAL, "20"), (ONE_UNIT, "12.5")])
    ],
}

# Job name -> (selected columns, filter predicate, expected rows).
EXAMPLES = {
    "parcel_county_reconciliation": (
        "*",
        "true",
        [
            (2022, "King", 20, _, _, 12, _, _),
            (2023, "King", 24, 25, -1, 16, 20, -4),
            (2023, "Ashby", 6, _, _, 2.5, _, _),
        ],
    ),
    "housing_type_reconciliation": (
        "*",
        "true",
        [(1, 2023, "King County", 20, 0, 20, 3)],
    ),
    "place_county_reconciliation": (
        "*",
        "true",
        [
            ("King", 2020, 19, 19, 0, 1, "ok"),
            ("King", 2023, 25, 22.5, 2.5, 0, "mismatch"),
            ("Kitsap", 2020, _, 0, _, 0, "no_total"),
        ],
    ),
    "splice_overlap_gap": (
        "*",
        "true",
        [
            ("King", 18, 19, 1, "different"),
            ("Pierce", 5, _, _, "intercensal_only"),
            ("Kitsap", 7, _, _, "not_numeric"),
        ],
    ),
    "sheet_heading_audit": (
        "*",
        "true",
        [
            ("postcensal", CENSUS, 2020, "population", 4, 0, 1, 2, 1, 0),
            ("postcensal", ESTIMATE, 2023, "population", 3, 0, 0, 3, 0, 1),
            ("postcensal", "Land Area", _, _, 1, 1, 0, 0, 0, 0),
            ("housing", TOTAL, 2023, "total", 1, 0, 0, 1, 0, 0),
            ("housing", ONE_UNIT, 2023, "sf", 1, 0, 0, 1, 0, 1),
        ],
    ),
    "release_coverage": (
        "*",
        "estimate_year > 2020",
        [
            (2022, 2021, True, 0, 0, 0, 0, 0, _, _),
            (2022, 2022, True, 2, 0, 2, 0, 0, DAY, DAY),
            (2023, 2022, False, 2, 0, 1, 1, 0, DAY, DAY),
            (2023, 2023, True, 5, 1, 4, 0, 1, DAY, DAY),
        ],
    ),
    "orphan_parcels": ("*", "true", [(4, 2018, "other_snapshot", 2, 2023, 2023, 0)]),
    "blank_total_causes": (
        "*",
        "true",
        [(2023, "Ashby", zone_class, 13, 7, "hh") for zone_class in ("in", "out")],
    ),
    "dimension_key_conflicts": ("*", "true", [(13, 2018, 2, 2, 1, 1.25)]),
    "vintage_revisions": (
        "*",
        "year = 2022",
        [
            ("King", 2022, 2022, _, 20, 12, _, _),
            ("King", 2022, 2023, 2022, 7, 3, -13, -9),
            (_, 2022, 2023, _, 5, 2, _, _),
        ],
    ),
    "parcel_release_diff": (
        "*",
        "true",
        [
            (11, 2022, "changed", 6, 7, 3, 3, 3, 3),
            (12, 2022, "removed", 14, _, 9, _, 7, _),
        ],
    ),
    "permit_estimate_reconciliation": (
        "permit_id start_hu built_year status",
        "true",
        [
            (1, 6, 2023, "built"),
            (2, _, _, "no_baseline"),
            (3, 6, 2022, "built"),
            (4, 3, _, "not_seen"),
            (5, _, _, "no_baseline"),
        ],
    ),
    "parcel_history_upsert": (
        "*",
        "true",
        [
            (1, 2014, 2018, "changed", "King", 1, "sf", OUT),
            (1, 2018, 2023, "changed", "King", 1, "sf", IN),
            (1, 2023, _, _, "King", 1, "mf", IN),
            (2, 2014, _, _, "King", 2, "mf", IN),
            (3, 2018, _, _, "Ashby", 3, "mh", IN),
            (4, 2014, 2018, "delisted", "King", 2, "sf", OUT),
        ],
    ),
    "transit_growth_by_tract": (
        "tract_id year pop pop_chg hu hu_in_hct hu_out_hct hu_in_hct_per",
        "tract_id IS DISTINCT FROM 1",
        [
            (2, 2017, 10, _, 6, 6, _, _),
            (2, 2022, 14, 4, 9, 9, _, 1),
            (2, 2023, 16, 2, 12, 12, _, 1),
            (3, 2023, 6, _, 2, 1, 1, _),
            (_, 2023, 2, _, 0, _, _, _),
        ],
    ),
    "transit_growth_all_zone_definitions": (
        "zone_column hu hu_in_hct hu_chg hu_in_hct_chg hu_in_hct_per",
        "county = 'King' AND year = 2023",
        [
            ("hct_station_area_vision_2050", 16, 16, 4, 4, 1),
            ("hct_station_area_current", 16, 4, 4, 1, 0.25),
            ("hct_frequent_bus_area", 16, 12, 4, 3, 0.75),
        ],
    ),
    "zone_label_totals": (
        "*",
        "year = 2017 OR county IS NULL",
        [
            (2017, "King", OUT, 4, 2, 2, 14, 4 / 14),
            (2017, "King", IN, 10, 6, 5, 14, 10 / 14),
            (2023, _, _, 2, 0, 0, 2, 1),
        ],
    ),
    "geography_rollup": (
        "geo_level county city tract_id pop hu hh hu_in_hct",
        "year = 2023 AND county IS DISTINCT FROM 'Ashby'",
        [
            ("region", _, _, _, 32, 18, _, 17),
            ("county", "King", _, _, 24, 16, 12, 16),
            ("city", "King", "X", _, 8, 4, 4, 4),
            ("city", "King", _, _, 16, 12, 8, 12),
            ("tract", "King", "X", 1, 8, 4, 4, 4),
            ("tract", "King", _, 2, 16, 12, 8, 12),
            *((level, _, _, _, 2, 0, 0, _) for level in ("county", "city", "tract")),
        ],
    ),
    "occupancy_by_zone": (
        "county zone_class occupancy_rate persons_per_household",
        "year = 2023",
        [
            ("King", "in", 0.75, 2),
            ("Ashby", "in", _, _),
            ("Ashby", "out", _, _),
            (_, "other", nan, inf),
        ],
    ),
    "cumulative_transit_share": (
        "*",
        "true",
        [
            ("King", 2017, 2017, 8, 6, _, _),
            ("King", 2022, 2017, 12, 12, 1.5, 1.5),
            ("King", 2023, 2017, 16, 16, 1.25, _),
            ("Ashby", 2023, 2023, 2, 1, _, _),
        ],
    ),
    "snapshot_zone_transitions": (
        "*",
        "true",
        [
            ("King", "out", "in", 1),
            ("King", "in", "in", 1),
            ("King", "out", "absent", 1),
            ("Ashby", "absent", "unclear", 1),
        ],
    ),
    "constant_boundary_growth": (
        "*",
        "county IS DISTINCT FROM 'Ashby'",
        [
            (2017, "King", 6, 8, 2, _),
            (2022, "King", 12, 12, 0, 4),
            (2023, "King", 16, 16, 0, 4),
            (2023, _, 0, 0, 0, _),
        ],
    ),
    "zone_definition_overlap": (
        "*",
        "true",
        [
            ("hct_frequent_bus_area", "hct_station_area_current", 0, 16, 8, 0),
            (
                "hct_frequent_bus_area",
                "hct_station_area_vision_2050",
                16,
                0,
                11,
                16 / 27,
            ),
            (
                "hct_station_area_current",
                "hct_station_area_vision_2050",
                8,
                0,
                19,
                8 / 27,
            ),
        ],
    ),
    "tract_year_matrix": (
        "tract_id hu_2010 hu_2017 hu_2022 hu_2023",
        "true",
        [(1, _, 2, 3, 4), (2, _, 6, 9, 12), (3, _, _, _, 2)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    """Return a future for each example. They run concurrently because small jobs leave most cores idle."""

    def assert_job_output(name):
        columns, predicate, expected = EXAMPLES[name]
        assert_rows(
            get_all_jobs()[name](spark, folder)
            .filter(predicate)
            .select(columns.split()),
            expected,
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(assert_job_output, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()


def test_totals_are_sorted_in_report_order(spark, folder):
    expected = [
        (geography, year)
        for geography in ("King", "Region")
        for year in (2017, 2022, 2023)
    ] + [(_, 2023)] * 2
    assert_rows(
        parcel_steps.category_sort(spark, folder).select("geography", "year"),
        expected,
        ordered=True,
    )


@pytest.mark.parametrize(
    "job", [transit.transit_growth_by_tract, transit.geography_rollup]
)
def test_years_zone_and_decimals_are_configurable(spark, folder, job):
    result_df = job(spark, folder, [2023], "hct_frequent_bus_area", 1)
    assert_rows(result_df.select("year").distinct(), [(2023,)])
    assert_rows(result_df.filter("tract_id = 3").select("hu", "hu_in_hct"), [(2.5, _)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_growth_shares_with_zero_net_change_are_independent_of_join_strategy(
    spark, tmp_path, broadcast_limit
):
    populations = {f"County {i}": "100.1" for i in range(10)} | {"Shrinking": "99"}
    sheet_rows = [
        dict(
            zip(
                ["row_id", "county", *awkward.YEAR_COLUMNS[-2:]],
                (row_id, county, "100", text),
            )
        )
        for row_id, (county, text) in enumerate(populations.items())
    ]
    awkward.write_tables(
        tmp_path,
        {
            "intercensal_sheet": sheet_rows,
            "region_counties": [(1, _, c) for c in populations],
        },
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    shares_df = places.county_share_of_regional_growth(session, str(tmp_path))
    assert_rows(
        shares_df.select("region_chg", "growth_share", "growth_rank"),
        [(0, inf, 1)] * 10 + [(0, -inf, 11)],
    )
