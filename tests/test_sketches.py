"""Test that approximate data profiles match the exact results within their error bounds."""

import numpy as np
import pytest

from hearthstat.jobs import quality
from tests.support import awkward
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def facts_dir(request):
    return request.getfixturevalue(request.param)


def test_inhabited_parcel_counts_are_within_five_percent(spark, facts_dir):
    exact = connect_duckdb(facts_dir).sql(
        "SELECT ofm_vintage, estimate_year, count(DISTINCT parcel_dim_id) FROM parcel_facts"
        " WHERE total_pop > 0 AND parcel_dim_id IS NOT NULL GROUP BY ROLLUP (ofm_vintage, estimate_year)"
    )
    rows = quality.approx_inhabited_parcels(spark, facts_dir).collect()
    estimates = {(release, year): count for release, year, count in rows}
    assert estimates == pytest.approx(
        {(release, year): count for release, year, count in exact.fetchall()}, rel=0.05
    )


def test_household_size_quantile_rank_error_is_within_one_percent(spark, facts_dir):
    exact = connect_duckdb(facts_dir).sql("""
        SELECT estimate_year,
               CASE hct_station_area_vision_2050 WHEN 'in station area' THEN 'in' WHEN 'not in station area' THEN 'out'
                    ELSE 'other' END,
               list(total_pop / occupied_housing_units)
        FROM parcel_facts f
        LEFT JOIN parcel_dim d ON d.parcel_dim_id = f.parcel_dim_id AND base_year = if(estimate_year < 2018, 2014, 2018)
        WHERE estimate_year BETWEEN 2010 AND 2023 AND total_pop IS NOT NULL AND occupied_housing_units > 0
          AND ofm_vintage = if(estimate_year < 2020, 2020, greatest(estimate_year, 2022))
        GROUP BY ALL
        """)
    sizes = {
        (year, zone_class): np.array(values)
        for year, zone_class, values in exact.fetchall()
    }
    rows = quality.approx_household_size_quantiles(spark, facts_dir).collect()
    assert {(row.year, row.zone_class): row.value_count for row in rows} == {
        key: len(v) for key, v in sizes.items()
    }
    for row in rows:
        values = sizes[row.year, row.zone_class]
        assert row.p10 <= row.p50 <= row.p90
        for rank, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert (values < estimate).mean() <= rank + 0.01 and (
                values <= estimate
            ).mean() >= rank - 0.01


def assert_heavy_hitters(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT ofm_vintage, parcel_dim_id, count(*), sum(count(*)) OVER (PARTITION BY ofm_vintage)"
        " FROM parcel_facts WHERE parcel_dim_id IS NOT NULL GROUP BY 1, 2"
    )
    counts = {
        (release, key): (count, total)
        for release, key, count, total in exact.fetchall()
    }
    reported = {
        tuple(row[:2]): row
        for row in quality.approx_catch_all_parcels(spark, data_dir).collect()
    }
    assert reported and {
        key for key, (count, total) in counts.items() if count >= 0.01 * total
    } <= set(reported)
    for key, row in reported.items():
        count, total = counts[key]
        assert (
            row.release_rows == total
            and count >= 0.005 * total
            and abs(row.key_rows - count) <= 0.005 * total
        )


def test_detects_heavy_hitters(spark, facts_dir):
    assert_heavy_hitters(spark, facts_dir)


def test_detects_heavy_hitters_at_threshold_among_many_rare_keys(spark, tmp_path):
    keys = [-1] * 1000 + [-2] * 499 + list(range(98_501)) + [None] * 5000
    facts = [(fact_id, key, 2020, 2020) for fact_id, key in enumerate(keys)]
    assert_heavy_hitters(spark, awkward.write_tables(tmp_path, {"parcel_facts": facts}))
