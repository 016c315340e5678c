"""Test that streaming jobs match batch results regardless of arrival order, micro-batch size or interruptions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hearthstat import StoredTable
from hearthstat.catalog import load_reference_sql
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.tables import FACTS_SCHEMA
from hearthstat.streaming import arrivals, jobs, sinks
from tests.support import awkward
from tests.support.compare import assert_matches_sql, list_parquet_files, records
from tests.support.faults import stopping_before_commit


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Return a function that writes a slice of the shuffled facts. Duplicates and releases span all slices."""
    facts = records(awkward_dir, "parcel_facts")
    (tmp_path / "parcel_dim.parquet").symlink_to(f"{awkward_dir}/parcel_dim.parquet")
    input_dir = tmp_path / "parcel_facts.parquet"
    input_dir.mkdir()
    return lambda start, end: awkward.write_table(
        input_dir / f"{start}-{end}.parquet", "parcel_facts", facts[start:end]
    )


@pytest.mark.parametrize(
    "job, stop_at",
    [
        (jobs.stream_zone_totals, "zone_totals"),
        (jobs.stream_release_progress, "release_progress"),
        (jobs.stream_release_progress, "delivered_facts"),
        (jobs.stream_parcel_revisions, "parcel_revisions"),
        (jobs.stream_parcel_revisions, "delivered_facts"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, deliver, job, stop_at
):
    def run_job():
        return job(spark, str(tmp_path), str(tmp_path / "output"), files_per_batch=1)

    deliver(0, 1500)
    assert_matches_sql(run_job(), load_reference_sql(job), tmp_path)
    deliver(1500, 1600)
    with stopping_before_commit(stop_at):
        run_job()
    deliver(1600, 1600)
    deliver(1600, None)
    run_job()
    assert_matches_sql(run_job(), load_reference_sql(job), tmp_path)


@pytest.mark.parametrize(
    "job, tables",
    [
        (jobs.stream_release_progress, ["delivered_facts"]),
        (
            jobs.stream_parcel_revisions,
            ["delivered_facts", "release_stocks", "parcel_revisions"],
        ),
    ],
)
def test_single_parcel_update_rewrites_one_bucket(spark, tmp_path, job, tables):
    def make_fact(parcel, release):
        return (
            parcel * 10**6 + release,
            parcel * 10**4,
            release,
            2020,
            1.0,
            release - 2000.0,
            1.0,
            datetime(2025, 1, 1),
        )

    input_dir = tmp_path / "parcel_facts.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    awkward.write_table(
        input_dir / "a.parquet",
        "parcel_facts",
        [make_fact(n, r) for n in range(5) for r in (2020, 2021)],
    )
    job(spark, str(tmp_path), str(output_dir))
    files_before = {table: list_parquet_files(output_dir / table) for table in tables}
    awkward.write_table(
        input_dir / "b.parquet",
        "parcel_facts",
        [make_fact(2, 2024), make_fact(0, 2020), make_fact(4, 2021)],
    )
    assert_matches_sql(
        job(spark, str(tmp_path), str(output_dir)), load_reference_sql(job), tmp_path
    )
    for table in tables:
        files_after = list_parquet_files(output_dir / table)
        assert (len(files_after), len(files_after & files_before[table])) == (5, 4)


def test_multi_bucket_batch_avoids_write_amplification(spark, tmp_path):
    def run_batch(batch_id, parcel_keys, release, units):
        facts = [
            (
                key * 4 + batch_id,
                key,
                release,
                2020,
                1.0,
                units,
                1.0,
                datetime(2025, 1, 1),
            )
            for key in parcel_keys
        ]
        awkward.write_table(
            tmp_path / "parcel_facts.parquet" / f"{batch_id}.parquet",
            "parcel_facts",
            facts,
        )
        files_before = list_parquet_files(*table_paths)
        result_df = jobs.stream_parcel_revisions(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        assert_matches_sql(
            result_df, load_reference_sql(jobs.stream_parcel_revisions), tmp_path
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files(*table_paths) - files_before
        )

    table_paths = [
        tmp_path / "output" / name
        for name in ("delivered_facts", "release_stocks", "parcel_revisions")
    ]
    (tmp_path / "parcel_facts.parquet").mkdir()
    sparse_keys = range(0, 20_000, 500)
    assert run_batch(0, range(20_000), 2020, 1.0) == 2 * 20_000
    assert run_batch(1, sparse_keys, 2021, 3.0) == 3 * len(sparse_keys)
    assert run_batch(2, sparse_keys[:30], 2021, -2.0) <= 3 * 30


def test_parcel_listings_are_materialized_once_per_stream(spark, tmp_path, deliver):
    deliver(0, 1000)
    jobs.stream_zone_totals(spark, str(tmp_path), f"{tmp_path}/output")
    listing_files = list_parquet_files(tmp_path / "output" / "parcel_listings")
    deliver(1000, None)
    jobs.stream_zone_totals(spark, str(tmp_path), f"{tmp_path}/output")
    assert listing_files and listing_files == list_parquet_files(
        tmp_path / "output" / "parcel_listings"
    )


def test_running_stream_processes_new_files(spark, tmp_path, deliver):
    sink = sinks.ReleaseProgress(
        OutputFolder(spark, str(tmp_path / "output"), "progress")
    )
    stream_df = arrivals.read_parquet_stream(
        spark, f"{tmp_path}/parcel_facts.parquet/", FACTS_SCHEMA
    )
    query = arrivals.start(stream_df, sink, every="100 milliseconds")
    try:
        for start, stop in [(0, 900), (700, 2000)]:
            deliver(start, stop)
            query.processAllAvailable()
            assert_matches_sql(
                sink.table.read(),
                load_reference_sql(jobs.stream_release_progress),
                tmp_path,
            )
    finally:
        query.stop()


def test_existing_table_without_checkpoint_raises(spark, awkward_dir, tmp_path):
    StoredTable(spark, f"{tmp_path}/zone_totals").replace(spark.range(1), batch_id=0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        jobs.stream_zone_totals(spark, awkward_dir, str(tmp_path))


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_release_progress(spark, str(tmp_path))
