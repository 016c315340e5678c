"""Test that jobs with near-unique grouping keys scale their task count with input size without changing results."""

import re
from functools import cache
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthstat.catalog import get_all_jobs, load_reference_sql
from hearthstat.operators.dealing import Dealing
from hearthstat.operators.ranking import with_total_and_rank
from hearthstat.plans import panel
from tests.support import awkward
from tests.support.compare import (
    capture_plans,
    assert_matches_sql,
    assert_rows,
    records,
)
from tests.support.sessions import session_with

ROWS_PER_TASK, SHUFFLE_PARTITIONS = 200, 2


@pytest.fixture
def small_tasks(spark):
    conf = {
        "spark.hearthstat.rowsPerTask": ROWS_PER_TASK,
        "spark.sql.shuffle.partitions": SHUFFLE_PARTITIONS,
    }
    return session_with(spark, conf)


def assert_repartitioned(session, job_name, data_dir, columns, **options):
    """Assert correct results, with no scan-stage aggregation or default-sized shuffle involving ``columns``."""
    job = get_all_jobs()[job_name]
    run_job = cache(lambda: job(session, data_dir, **options))
    in_scan_stage, partition_counts = False, []
    for operator, details in re.findall(
        r"^\(\d+\) (\w+).*\n((?:.+\n)*)", capture_plans(run_job), re.MULTILINE
    ):
        in_scan_stage = operator == "Scan" or (in_scan_stage and operator != "Exchange")
        if re.search(rf"\b({'|'.join(columns)})#", details):
            assert not (in_scan_stage and operator.endswith("Aggregate")), details
            partition_counts += re.findall(
                r"(?:hash|range)partitioning\(.*, (\d+)\), [A-Z]", details
            )
    assert min(map(int, partition_counts)) > SHUFFLE_PARTITIONS
    assert_matches_sql(run_job(), load_reference_sql(job), data_dir)


@pytest.mark.parametrize("size", [2000, 6000])
def test_parcels_per_partition_stay_bounded_as_facts_grow(small_tasks, size):
    columns = (
        "id AS parcel_dim_id",
        "2020 AS ofm_vintage",
        "int(2010 + id % 5) AS estimate_year",
        "0.5D AS total_pop",
    )
    totals_df = panel.parcel_totals(
        small_tasks.range(size).selectExpr(*columns), ["pop"]
    )
    partition_sizes = [
        row_count
        for _, row_count in totals_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) <= 1.5 * ROWS_PER_TASK


def test_hot_key_is_partially_aggregated_before_final_merge(small_tasks):
    skewed_df = small_tasks.range(0, 2000, 1, 10).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key"
    )
    counts_df = Dealing.of(skewed_df, ["key"]).reduce(
        skewed_df,
        ["key"],
        lambda df, keys: df.groupBy(keys).count(),
        lambda partial_df, keys: partial_df.groupBy(keys).agg(
            F.sum("count"), F.max("count")
        ),
    )
    assert_rows(
        counts_df, [(None, 1000, 100), *((key, 1, 1) for key in range(1, 2000, 2))]
    )


def test_county_series_and_ranks_are_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(
        small_tasks, "county_share_of_regional_growth", awkward_dir, ["year"]
    )


def test_repartitioned_ranking_distinguishes_adjacent_and_extreme_values(small_tasks):
    values = [nan, inf, -inf, 1.7e308, -1.7e308, 0.0, -0.0, 5e-324, 0.3, 0.1 + 0.2]
    df = small_tasks.range(30).select(
        (F.col("id") % 2).alias("region"), F.explode(F.lit(values)).alias("change")
    )
    expected_df = df.select(
        "*", F.rank().over(Window.partitionBy("region").orderBy(F.desc("change")))
    )
    assert_rows(
        with_total_and_rank(df, ["region"], "change").drop("total"),
        expected_df.collect(),
    )


def test_estimates_and_upsert_are_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(
        small_tasks, "latest_estimate_upsert", awkward_dir, ["parcel_dim_id"]
    )


def test_permits_and_joined_housing_stocks_are_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(
        small_tasks,
        "permit_estimate_reconciliation",
        awkward_dir,
        ["parcel_dim_id", "parcel_id"],
    )


def test_persons_per_dwelling_aggregation_is_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(small_tasks, "ieee_ratio", awkward_dir, ["parcel_dim_id"])


def test_initial_and_incremental_revision_batches_are_repartitioned(
    small_tasks, awkward_dir, tmp_path
):
    facts = records(awkward_dir, "parcel_facts")
    source_dir = tmp_path / "parcel_facts.parquet"
    source_dir.mkdir()
    columns = ["fact_id", "hu_band", "step"]
    for batch in range(2):
        awkward.write_table(
            source_dir / f"{batch}.parquet", "parcel_facts", facts[batch::2]
        )
        assert_repartitioned(
            small_tasks,
            "stream_parcel_revisions",
            str(tmp_path),
            columns,
            output_dir=f"{tmp_path}/output",
        )


def test_annual_changes_are_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(
        small_tasks, "parcel_annual_change", awkward_dir, ["parcel_dim_id", "parcel_id"]
    )


def test_parcel_contributions_are_repartitioned(small_tasks, awkward_dir):
    assert_repartitioned(small_tasks, "snapshot_join", awkward_dir, ["year"])
