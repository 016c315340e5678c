"""Tests that totals equal the exact sum rounded once, regardless of partitioning. All data is synthetic."""

import math
import sys
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthstat.jobs import parcel_steps, updates
from hearthstat.operators import exact
from hearthstat.operators.ranking import with_total_and_rank
from hearthstat.streaming.jobs import stream_zone_totals
from tests.support import awkward
from tests.support.sessions import session_with

LARGEST = sys.float_info.max
SMALLEST = math.ulp(0.0)
EDGE_CASE_GROUPS = [
    [0.1] * 10,
    [0.1] * 20_000,
    [1e-10, 3e-10],
    [1e300, 0.1, -1e300],
    [2.0**53, 1.0],
    [2.0**53, 1.0, SMALLEST],
    [-(2.0**53), -3.0, SMALLEST],
    [SMALLEST, SMALLEST, -3 * SMALLEST],
    [LARGEST, LARGEST, -LARGEST],
    [LARGEST, LARGEST],
    [1e22, -1e22, -0.0],
    [
        math.nextafter(2.0**exponent, toward)
        for exponent in range(-70, 70)
        for toward in (0, math.inf)
    ],
    [math.inf, 1.0],
    [math.inf, -math.inf],
    [math.nan, 1.0],
    [None, math.nan, 1.0],
]


def reference_exact_sum(values):
    if None in values:
        return None
    if non_finite := [value for value in values if not math.isfinite(value)]:
        return sum(non_finite)
    exact_sum = sum(map(Fraction, values))
    try:
        return float(exact_sum)
    except OverflowError:
        return math.inf if exact_sum > 0 else -math.inf


def assert_exact_sums(spark, groups):
    keys, values = zip(
        *((key, value) for key, group in enumerate(groups) for value in group)
    )
    df = spark.createDataFrame(
        pa.table({"key": keys, "x": pa.array(values, "double")})
    ).repartition(7)
    totals_df = exact.finalize_sums(
        exact.merge(exact.split(df, ["x"]), ["key"]).groupBy("key"), ["x"]
    )
    assert [repr(total) for _, total in sorted(totals_df.collect())] == [
        repr(reference_exact_sum(group)) for group in groups
    ]


def test_exact_sum_handles_ties_cancellation_and_extreme_values(spark):
    assert_exact_sums(spark, EDGE_CASE_GROUPS)


def test_powers_of_two_and_adjacent_doubles_round_trip(spark):
    powers = [math.ldexp(1.0, exponent) for exponent in range(-1074, 1024)]
    assert_exact_sums(
        spark,
        [
            [x]
            for power in powers
            for x in (power, -math.nextafter(power, 0), power + math.ulp(power))
        ],
    )


def test_exact_sum_handles_random_values_of_mixed_magnitude(spark):
    rng = Random(1)
    max_exponents = [rng.choice([0, 3, 30, 300]) for _ in range(1500)]
    assert_exact_sums(
        spark,
        [
            [rng.gauss(0, 9) * 10.0 ** rng.randint(-e, e) for _ in range(12)]
            for e in max_exponents
        ],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.floats(), min_size=1, max_size=5), min_size=30, max_size=60)
)
def test_exact_sum_handles_arbitrary_doubles(spark, groups):
    assert_exact_sums(spark, groups)


@pytest.mark.parametrize("listings", [1, 3, 10**12])
def test_multiplying_partials_by_large_counts_does_not_overflow(spark, listings):
    facts_df = exact.multiply_partials(
        exact.split(spark.sql("SELECT -999999.9D AS x"), ["x"]), F.lit(10**12)
    )
    partials_df = exact.multiply_partials(exact.merge(facts_df, []), F.lit(listings))
    assert exact.finalize_sums(partials_df.groupBy(), ["x"]).first().x == float(
        Fraction(-999999.9) * 10**12 * listings
    )


def test_ranked_totals_preserve_tiny_and_infinite_changes(spark):
    df = spark.createDataFrame(
        [(1, 1e-10), (1, 3e-10), (2, math.inf), (2, 1.0)], "region int, change double"
    )
    totals_df = (
        with_total_and_rank(df, ["region"], "change")
        .select("region", "total")
        .distinct()
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (1, math.fsum([1e-10, 3e-10])),
        (2, math.inf),
    ]


def make_parcel_row(key, zone="in station area"):
    return key, key, 2018, "King", None, 1, "sf", 1.0, None, zone, zone, zone


def make_fact_row(fact_id, key, amount, load_year=2023):
    return fact_id, key, 2023, 2023, amount, amount, amount, datetime(load_year, 6, 1)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_join_fan_out_rounds_identically_with_and_without_broadcast(
    spark, tmp_path, limit
):
    folder = awkward.write_tables(
        tmp_path,
        {
            "parcel_facts": [make_fact_row(1, 1, 0.15)],
            "parcel_dim": [make_parcel_row(1)] * 10,
        },
    )
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": limit})
    for job in (parcel_steps.zone_totals, parcel_steps.area_totals):
        assert [row["pop"] for row in job(session, folder).collect()] == [
            round(math.fsum([0.15] * 10))
        ] * 2


@pytest.fixture(scope="module")
def tenths(tmp_path_factory):
    """Return the data folder, facts (multiples of 0.1, a third on one hot key) and expected sums per zone class."""
    rng = Random(2)
    dim_counts = {key: rng.choice([0, 1, 1, 3]) for key in range(1, 200)} | {0: 7}
    keys = [
        rng.choice([0, rng.randrange(200), rng.randrange(200)]) for _ in range(9000)
    ]
    facts = [
        make_fact_row(fact_id, key, rng.randint(-9, 999) / 10, rng.choice([2023, 2024]))
        for fact_id, key in enumerate(keys)
    ]
    zones = ["in station area", "not in station area"]
    dim_rows = [
        make_parcel_row(key, zones[key % 2])
        for key, count in dim_counts.items()
        for _ in range(count)
    ]
    addends = defaultdict(list)
    for _, key, _, _, amount, *_ in facts:
        addends[["in", "out"][key % 2] if dim_counts[key] else "other"] += [
            amount
        ] * max(dim_counts[key], 1)
    addends["all"] = [amount for amounts in addends.values() for amount in amounts]
    folder = awkward.write_tables(
        tmp_path_factory.mktemp("tenths"),
        {"parcel_facts": facts, "parcel_dim": dim_rows},
    )
    return (
        folder,
        facts,
        {zone_class: math.fsum(amounts) for zone_class, amounts in addends.items()},
    )


def test_fractional_totals_match_fsum_across_batches_and_refreshes(
    spark, tenths, tmp_path
):
    folder, facts, expected = tenths
    expected_by_class = {
        zone_class: total
        for zone_class, total in expected.items()
        if zone_class != "all"
    }
    (tmp_path / "parcel_dim.parquet").symlink_to(f"{folder}/parcel_dim.parquet")
    (tmp_path / "parcel_facts.parquet").mkdir()
    for start, end in [(0, 1), (1, 700), (700, None)]:
        awkward.write_table(
            tmp_path / "parcel_facts.parquet" / f"{start}.parquet",
            "parcel_facts",
            facts[start:end],
        )
    stream_zone_totals(spark, str(tmp_path), f"{tmp_path}/stream", files_per_batch=1)
    updates.transit_report_refresh(spark, folder, f"{tmp_path}/refresh")

    refreshed_df = spark.read.parquet(f"{tmp_path}/refresh/zone_dwellings").filter(
        "NOT is_earlier"
    )
    for stored_df in (
        spark.read.parquet(f"{tmp_path}/stream/zone_totals"),
        refreshed_df,
    ):
        assert dict(stored_df.select("zone_class", "hu").collect()) == expected_by_class
