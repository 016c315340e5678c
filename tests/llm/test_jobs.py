"""Tests for the corpus jobs: parity with reference SQL, empty inputs and physical plans."""

import re
import zlib

import pyarrow.parquet as pq
import pytest

from hearthstat import cli
from hearthstat.catalog import discover_jobs, load_reference_sql
from hearthstat.llm import jobs
from tests.llm.corpus import frame
from tests.support.compare import assert_matches_sql, assert_rows, physical_plan

JOBS = discover_jobs(jobs)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), load_reference_sql(JOBS[name]), sample_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, name):
    for table in (
        "documents",
        "benchmark",
        "labels",
        "pages",
        "conversations",
        "embeddings",
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert JOBS[name](spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job",
    [jobs.document_shards, jobs.duplicate_documents, jobs.formatted_conversations],
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        physical_plan(job(spark, sample_dir)),
    )


def test_cli_writes_shards_matching_manifest(spark, sample_dir, tmp_path):
    options = [
        "--shards",
        "3",
        "--output-dir",
        f"{tmp_path}/shards",
        "--save",
        f"{tmp_path}/manifest",
    ]
    cli.main(["document_shards", sample_dir, *options], JOBS)
    shard_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest").select(
        "doc_id", "text_crc32", "shard", "slot"
    )
    assert_rows(
        manifest_df,
        [
            (row.doc_id, zlib.crc32(row.text.encode()), row.shard, row.slot)
            for row in shard_rows
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_languages,
        jobs.packed_documents,
        jobs.contaminated_documents,
        jobs.document_token_counts,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_character(
    spark, sample_dir, tmp_path, job
):
    # The first text is intentionally invalid UTF-8.
    docs = frame(
        spark,
        [(1, b"caf\xff ok"), (2, "caf\ufffd ok".encode())],
        doc_id="int64",
        text="binary",
    )
    docs.selectExpr("doc_id", "string(text)", "'aa' AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (tmp_path / "benchmark.parquet").symlink_to(f"{sample_dir}/benchmark.parquet")
    invalid_row, replaced_row = (
        job(spark, str(tmp_path))
        .drop("doc_id", "held_out", "offset", "n_bytes")
        .collect()
    )
    assert invalid_row == replaced_row
