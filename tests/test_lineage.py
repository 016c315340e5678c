"""Tests for parcel families and housing unit propagation, using a daily replay and worst-case graphs for naive iteration."""

from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthstat.jobs.parcels import lineage_family_change, parcel_lineage_carry_forward
from hearthstat.operators import components, flows
from hearthstat.sources.workspace import materialize
from tests.support import awkward
from tests.support.compare import assert_rows, connect_duckdb

TRANSFERS_SCHEMA = "holder long, receiver long, day int, weight double"


def replay_transfers(amounts, transfers):
    """Apply the transfers one day at a time and return the positive balances."""
    balances = Counter(amounts)
    transfers_by_day = defaultdict(lambda: defaultdict(list))
    for holder, receiver, day, weight in transfers:
        transfers_by_day[day][holder].append((receiver, weight))
    for day in sorted(transfers_by_day):
        opening_balances = {
            holder: balances.pop(holder, 0) for holder in transfers_by_day[day]
        }
        for holder, out_edges in transfers_by_day[day].items():
            for receiver, weight in out_edges:
                balances[receiver] += (
                    opening_balances[holder]
                    * weight
                    / sum(weight for _, weight in out_edges)
                )
    return +balances


@pytest.fixture
def writes(monkeypatch):
    """Spy on ``materialize`` to count the intermediate tables and rows written by the iterative operators."""

    def materialize_and_count(df, purpose):
        materialized_df = materialize(df, purpose)
        spy.sizes[purpose].append(
            sum(
                pq.read_metadata(path).num_rows for path in materialized_df.inputFiles()
            )
        )
        return materialized_df

    spy = Mock(wraps=materialize_and_count, sizes=defaultdict(list))
    for module in (components, flows):
        monkeypatch.setattr(module, "materialize", spy)
    return spy


def test_carry_forward_matches_daily_replay(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        initial_units = conn.sql("""
            SELECT parcel_id, sum(housing_units)
            FROM (SELECT DISTINCT * FROM parcel_facts WHERE estimate_year = 2017 AND ofm_vintage = 2020)
            JOIN (SELECT parcel_dim_id, min(parcel_id) AS parcel_id FROM parcel_dim WHERE base_year = 2014 GROUP BY 1)
            USING (parcel_dim_id)
            WHERE housing_units > 0 AND parcel_id IS NOT NULL
            GROUP BY 1
            """).fetchall()
        links = conn.sql(
            "SELECT DISTINCT parent_parcel_id, child_parcel_id, recorded_on, area_share FROM parcel_links"
            " WHERE recorded_on IS NOT NULL AND area_share > 0"
        ).fetchall()
    initial_units = dict(initial_units)
    expected = [
        (parcel, initial_units.get(parcel, 0), units)
        for parcel, units in replay_transfers(initial_units, links).items()
    ]
    assert_rows(parcel_lineage_carry_forward(spark, data_dir), expected)
    assert sum(row[2] for row in expected) == pytest.approx(sum(initial_units.values()))


def test_propagation_converges_quickly_on_long_chains_and_hubs(spark, writes):
    chain = [(n, n + 1, n, 1.0) for n in range(500)]
    branching_chain = [
        (1000 + n, offset + n, n, weight)
        for n in range(60)
        for offset, weight in [(1001, 9.0), (2000, 1.0)]
    ]
    hub = [(3000 + n, 3999, 1, 1.0) for n in range(40)] + [
        (3999, 4000 + n, 2, 1.0 + n) for n in range(40)
    ]
    same_day_cycle = [(5000, 5001, 1, 1.0), (5001, 5000, 1, 1.0), (5001, 5001, 1, 3.0)]
    transfers = chain + branching_chain + hub + same_day_cycle
    amounts = {holder: 1.0 + holder % 3 for holder, *_ in transfers} | {9999: 5.0}
    result_df = flows.propagate_amounts(
        spark.createDataFrame(amounts.items(), "holder long, amount double"),
        spark.createDataFrame(transfers, TRANSFERS_SCHEMA),
    )
    assert_rows(result_df, replay_transfers(amounts, transfers).items())
    assert writes.call_count <= 22


def check_and_measure_propagation(spark, writes, transfers):
    """Check propagation against the replay, then return the iteration count and peak route rows per iteration."""
    writes.sizes.clear()
    amounts = dict.fromkeys((holder for holder, *_ in transfers), 1.0)
    amounts_df = spark.createDataFrame(amounts.items(), "holder long, amount double")
    result_df = flows.propagate_amounts(
        amounts_df, spark.createDataFrame(transfers, TRANSFERS_SCHEMA)
    )
    assert_rows(result_df, replay_transfers(amounts, transfers).items())
    return len(writes.sizes["stops"]), max(writes.sizes["routes"])


def test_doubling_branching_chain_adds_few_iterations_and_scales_routes_linearly(
    spark, writes
):
    def build_branching_chain(length):
        return [
            (n, receiver, 3 * n + 1, weight)
            for n in range(length)
            for receiver, weight in [(n + 1, 99.0), (-n - 1, 1.0)]
        ]

    base_iterations, base_rows = check_and_measure_propagation(
        spark, writes, build_branching_chain(500)
    )
    scaled_iterations, scaled_rows = check_and_measure_propagation(
        spark, writes, build_branching_chain(1000)
    )
    assert base_iterations <= scaled_iterations <= base_iterations + 2 <= 13
    assert scaled_rows <= 2.1 * base_rows


def test_propagation_converges_quickly_with_splits_and_merges_on_irregular_days(
    spark, writes
):
    days = sorted(Random(1).sample(range(16_000, 17_500), 200))
    split_merge_chain = [
        (n, n + offset, day, 1.0) for n, day in enumerate(days) for offset in (1, 2)
    ]
    hub = [(1000 + n, 2000, 4, 1.0) for n in range(300)] + [
        (2000, 3000 + n, 5, 1.0) for n in range(300)
    ]
    hub += [(4000 + n, 1000 + n, 2, 1.0) for n in range(300)]
    iterations, max_rows = check_and_measure_propagation(
        spark, writes, split_merge_chain + hub
    )
    assert iterations <= 20
    assert max_rows <= 3000


def test_family_change_is_null_for_missing_years_and_includes_negative_facts(
    spark, tmp_path
):
    splits = [(family, family + child) for family in (10, 20, 30) for child in (1, 2)]
    parcels = [(parent, parent, 2014) for parent, _ in splits] + [
        (child, child, 2018) for _, child in splits
    ]
    units_by_parcel = {
        10: 3.0,
        11: 5.0,
        12: -1.0,
        20: 2.0,
        21: 1.0,
        30: None,
        31: 1.0,
        32: 0.0,
    }
    facts = [
        (key, key, 2020, 2018 if key % 10 else 2017, 0.0, units)
        for key, units in units_by_parcel.items()
    ]
    folder = awkward.write_tables(
        tmp_path, {"parcel_facts": facts, "parcel_dim": parcels, "parcel_links": splits}
    )
    expected = [(10, 3, 3, 4, 1), (20, 3, 2, None, None), (30, 3, None, 1, None)]
    assert_rows(lineage_family_change(spark, folder), expected)


def test_connected_components_converges_quickly_on_long_chains_and_stars(spark, writes):
    ids_df = spark.range(3000)
    edges_df = (
        ids_df.selectExpr("id AS a", "id + 1 AS b")
        .union(ids_df.selectExpr("10000", "10001 + id"))
        .union(
            spark.createDataFrame(
                [(20000, 20000), (30000, 30001), (30001, 30000)], "a long, b long"
            )
        )
    )
    components_df = components.connected_components(edges_df, "a", "b")
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(
        stats_df,
        [(0, 3000, 3001), (10000, 13000, 3001), (20000, 20000, 1), (30000, 30001, 2)],
    )
    assert writes.call_count <= 16
