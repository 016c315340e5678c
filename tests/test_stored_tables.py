"""Test idempotency and failure recovery for stored tables and the jobs that load and update them."""

import logging
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from hearthstat import StoredTable
from hearthstat.catalog import load_reference_sql
from hearthstat.jobs import transit, updates
from hearthstat.plans import incremental
from hearthstat.sources import workspace
from hearthstat.sources.stored import BucketedTable, OutputFolder
from hearthstat.sources.tables import read_parcel_tables, read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    list_parquet_files,
    records,
)
from tests.support.faults import stopping_after_moves, stopping_before_commit


def read_stored_table(spark, folder, name):
    return StoredTable(spark, f"{folder}/{name}").read()


def files_outside_partition(df, partition):
    return {path for path in df.inputFiles() if partition not in path}


def test_replaces_and_clears_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "name string, year int")

    table = StoredTable(spark, str(tmp_path / "a table"), ["year"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(make_df()).read().dtypes == make_df().dtypes

    table.replace(make_df(("a", 1), ("b", 2), ("c", 3)), step=1).replace_partitions(
        make_df(("d", 2)), [3], note="late"
    )
    for result_df in (table.read(), spark.read.parquet(table.path)):
        assert_rows(result_df, [("a", 1), ("d", 2)])
    assert table.progress() == {"step": 1, "note": "late"}


def test_parquet_readers_see_each_committed_row_once(spark, tmp_path):
    table = (
        StoredTable(spark, f"{tmp_path}/numbers")
        .replace(spark.range(50))
        .replace(spark.range(2))
    )
    table.append(spark.range(2, 3))
    with stopping_before_commit("numbers"):
        table.replace(spark.range(100))
    expected = [(0,), (1,), (2,)]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(table.path), expected)
    assert (
        duckdb.sql(f"FROM '{table.path}/**/*.parquet' ORDER BY id").fetchall()
        == expected
    )
    orphaned_rows = duckdb.read_parquet(
        [str(path) for path in list_parquet_files(*table.unused_folders())]
    )
    assert len(orphaned_rows) == 50 + 100


@pytest.mark.parametrize("moves_done", range(5))
def test_commit_interrupted_between_renames_recovers_without_duplicates(
    spark, tmp_path, moves_done
):
    def make_df(name):
        return spark.range(1, 3).select(
            F.lit(name).alias("name"), F.col("id").cast("int").alias("year")
        )

    table = StoredTable(spark, f"{tmp_path}/years", ["year"]).replace(make_df("old"))
    with stopping_after_moves(moves_done):
        table.replace_partitions(make_df("new"), step=2)
    years = [row.year for row in spark.read.parquet(table.path).collect()]
    assert len(years) == len(set(years))
    assert table.progress() == {"step": 2}
    assert_rows(spark.read.parquet(table.path), [("new", 1), ("new", 2)])


def test_replace_rejects_directory_with_unmanaged_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    with pytest.raises(FileExistsError):
        StoredTable(spark, f"{tmp_path}/numbers").replace(spark.range(1))
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_writes_one_file_per_partition(spark, tmp_path):
    input_df = spark.range(0, 90, 1, 10).selectExpr("id", "id % 3 AS year")
    table = StoredTable(spark, f"{tmp_path}/numbers", ["year"]).replace(input_df)
    assert len(table.read().inputFiles()) == 3
    assert_rows(table.read(), input_df.collect())


def test_new_snapshot_does_not_rewrite_closed_versions(spark, awkward_dir, tmp_path):
    updates.parcel_history_upsert(spark, awkward_dir, str(tmp_path), [2014, 2018])
    closed_files = list_parquet_files(tmp_path / "parcel_history" / "valid_to=2018")
    updates.parcel_history_upsert(spark, awkward_dir, str(tmp_path), [2023])
    assert closed_files and closed_files == list_parquet_files(
        tmp_path / "parcel_history" / "valid_to=2018"
    )


def test_replace_partitions_rejects_unpartitioned_table(spark, tmp_path):
    df = spark.range(3).withColumn("year", F.col("id"))
    StoredTable(spark, f"{tmp_path}/table").replace(df)
    with pytest.raises(ValueError, match="not divided by year"):
        StoredTable(spark, f"{tmp_path}/table", ["year"]).replace_partitions(df)


def test_bucketed_table_defers_compaction_until_threshold(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/ids", "id", keys_per_run=1, buckets=4)
    table.add(spark.range(160))
    initial_files = list_parquet_files(table.path)
    for start in (160, 168):
        table.add(spark.range(start, start + 8))
        assert initial_files < list_parquet_files(table.path)
    table.remove(spark.range(161, 162))
    assert initial_files < list_parquet_files(table.path)
    assert_rows(
        table.read([1]), [(number,) for number in range(1, 176, 4) if number != 161]
    )
    table.add(spark.range(176, 184))
    assert sorted(path.parent.name for path in list_parquet_files(table.path)) == [
        f"bucket={number}" for number in range(4)
    ]
    assert_rows(table.read(), [(number,) for number in range(184) if number != 161])


def test_scratch_scope_deletes_only_its_own_temp_data(spark):
    outer_df = workspace.materialize(spark.range(3), "earlier")
    with workspace.scratch_scope(spark):
        result_table = (
            OutputFolder(spark, None, "job").table("result").replace(outer_df)
        )
        (scratch_file,) = workspace.materialize(
            spark.range(3, numPartitions=1), "own"
        ).inputFiles()
    assert not Path(scratch_file.removeprefix("file://")).parent.exists()
    assert outer_df.count() == result_table.read().count() == 3


def test_local_session_without_shared_folder_does_not_set_checkpoint_dir():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert Path(workspace.shared_folder(local_session)).is_dir()


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_session_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


def test_release_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    result_df = updates.latest_estimate_upsert(
        spark, awkward_dir, str(tmp_path), [2023, 2024, 2021, 2020, 2022, 2023]
    )
    assert_matches_sql(
        result_df, load_reference_sql(updates.latest_estimate_upsert), awkward_dir
    )


def test_history_upsert_is_order_independent_and_recovers_from_failure(
    spark, awkward_dir, tmp_path
):
    updates.parcel_history_upsert(spark, awkward_dir, str(tmp_path), [2023])
    with stopping_before_commit("parcel_history"):
        updates.parcel_history_upsert(spark, awkward_dir, str(tmp_path), [2014])
    for snapshots in ([2018], [2023, 2018]):
        history_df = updates.parcel_history_upsert(
            spark, awkward_dir, str(tmp_path), snapshots
        )
        assert_matches_sql(
            history_df, load_reference_sql(updates.parcel_history_upsert), awkward_dir
        )


def test_restarted_backfill_keeps_committed_years_and_discards_partial_writes(
    spark, awkward_dir, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/yearly_totals", ["year"])
    inputs = read_parcel_tables(spark, awkward_dir)
    incremental.backfill_yearly_totals(table, *inputs, max_years=5)
    committed_files = set(table.read().inputFiles())
    with stopping_before_commit("yearly_totals"):
        incremental.backfill_yearly_totals(table, *inputs, max_years=5)
    assert incremental.get_pending_years(table) == list(range(2015, 2024))

    result_df = updates.transit_backfill_restart(spark, awkward_dir, str(tmp_path))
    assert committed_files < set(result_df.inputFiles())
    assert_matches_sql(
        result_df, load_reference_sql(updates.transit_backfill_restart), awkward_dir
    )


def test_interrupted_or_repeated_refresh_does_not_double_count(
    spark, awkward_dir, tmp_path
):
    with stopping_before_commit("county_dwellings"):
        updates.transit_report_refresh(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = updates.transit_report_refresh(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            result_df, load_reference_sql(updates.transit_report_refresh), awkward_dir
        )


def test_refresh_includes_late_arriving_facts_with_old_load_time(
    spark, awkward_dir, tmp_path
):
    facts_df, parcels_df = read_parcel_tables(spark, awkward_dir)
    on_time_df = facts_df.filter("estimate_year NOT IN (2012, 2021) OR fact_id > 900")
    for _ in range(2):
        incremental.refresh_zone_totals(
            StoredTable(spark, f"{tmp_path}/zone_dwellings"), on_time_df, parcels_df
        )
    result_df = updates.transit_report_refresh(spark, awkward_dir, str(tmp_path))
    expected_sql = f"SELECT * EXCLUDE (outcome) FROM ({load_reference_sql(updates.transit_report_refresh)})"
    assert_matches_sql(result_df.drop("outcome"), expected_sql, awkward_dir)
    assert_rows(
        result_df.filter("year < 2012").select("outcome").distinct(), [("unchanged",)]
    )


@pytest.mark.parametrize(
    "first_build_before, outcome",
    [("2000-01-01", "inserted"), ("2100-01-01", "unchanged")],
)
def test_refresh_when_all_or_no_facts_are_new(
    spark, awkward_dir, first_build_before, outcome
):
    result_df = updates.transit_report_refresh(
        spark, awkward_dir, first_build_before=first_build_before
    )
    expected_sql = f"SELECT * REPLACE ('{outcome}' AS outcome) FROM ({load_reference_sql(updates.transit_report_refresh)})"
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_matrix_export_writes_header_and_does_not_overwrite(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "matrix")
    columns = transit.tract_year_matrix(spark, sample_dir, output_dir).columns
    assert {
        path.read_text().splitlines()[0] for path in Path(output_dir).glob("*.csv")
    } == {",".join(columns)}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        transit.tract_year_matrix(spark, sample_dir, output_dir)
