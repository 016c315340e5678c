"""Tests for shard ordering, size balance and slot numbering."""

from collections import defaultdict
from hashlib import sha256
from importlib import resources
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthstat.llm import jobs, sharding
from hearthstat.llm.rows import sort_and_index_partitions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, generate_text(n, n % 50)) for n in range(400)),
    *[(7, "again"), (None, "no id")] * 150,
]


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_shard_assignments_match_global_running_sum(spark, sample_dir, many_parts):
    reference_sql = (
        resources.files("hearthstat.llm") / "sql" / "shard_places.sql"
    ).read_text()
    assignments_df = jobs.document_shards(spark, sample_dir).select(
        "doc_id", "size", "shard", "slot"
    )
    assert_matches_sql(assignments_df, reference_sql, sample_dir)


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_shards_are_contiguous_balanced_and_gapless(spark, many_parts, shards):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    sharded_df = sharding.assign_shards(
        docs_df.withColumn("shard", F.lit("replaced")), shards
    )
    assert sharded_df.columns == [*docs_df.columns, "size", "shard", "slot"]
    assert_rows(sharded_df.drop("size", "shard", "slot"), collect_tuples(docs_df))

    rows = sharded_df.orderBy("shard", "slot").collect()
    sizes_by_shard = defaultdict(list)
    for row in rows:
        assert (row.size, row.slot) == (
            len((row.text or "").encode()) + 1,
            len(sizes_by_shard[row.shard]),
        )
        sizes_by_shard[row.shard].append(row.size)
    ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert ids == sorted(ids)
    assert list(sizes_by_shard) == list(range(shards))
    mean_shard_size = sum(row.size for row in rows) / shards
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(sizes) - mean_shard_size) <= max_row_size
        for sizes in sizes_by_shard.values()
    )


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_size(spark, many_parts):
    rows = [
        (-1, None),
        *ROWS[1:],
        *((1000 + n, generate_text(n % 9, 6)) for n in range(600)),
    ]
    rows += [(2000 + n, generate_text(9, 9)) for n in range(900)]

    def digest(row):
        return sha256((row[1] or "").encode()).digest()

    def row_size(row):
        return len((row[1] or "").encode()) + 1

    total_size = sum(map(row_size, rows))
    offset = 0
    rows_by_shard = defaultdict(list)
    for _, (*group,) in groupby(
        sorted(rows, key=lambda row: (digest(row), row[0] is not None, row[0])), digest
    ):
        for unit in (
            [group]
            if 8 * sum(map(row_size, group)) <= total_size
            else [[row] for row in group]
        ):
            rows_by_shard[
                (2 * offset + sum(map(row_size, unit))) * 8 // (2 * total_size)
            ] += unit
            offset += sum(map(row_size, unit))
    sharded_df = sharding.assign_shards(
        make_documents_df(spark, rows), 8, keep_copies_together=True
    )
    expected = [
        (*row, row_size(row), shard, slot)
        for shard, shard_rows in rows_by_shard.items()
        for slot, row in enumerate(shard_rows)
    ]
    assert_rows(sharded_df, expected)
    multi_shard_df = (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert_rows(multi_shard_df.select("text"), [(generate_text(9, 9),)])
    assert all(
        abs(sum(map(row_size, shard_rows)) / (total_size / 8) - 1) < 0.2
        for shard_rows in rows_by_shard.values()
    )


def test_oversized_document_is_assigned_by_byte_midpoint(spark):
    sharded_df = sharding.assign_shards(
        make_documents_df(spark, [(1, "a"), (2, "b" * 3_000_000), (3, "c")]), 5
    )
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 2, 0), (3, 4, 0)]
    )


def test_identical_rows_are_distributed_across_partitions(spark, many_parts):
    identical_df = spark.range(0, 8000, 1, 16).select(F.lit(1).alias("key"))
    assert (
        max(
            size
            for _, size in sort_and_index_partitions(identical_df, ["key"], "test")
            .groupBy("part")
            .count()
            .collect()
        )
        <= 2000
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(make_documents_df(spark, ROWS), 3), f"{tmp_path}/shards"
    )
    slots_by_shard = [
        pq.read_table(f"{tmp_path}/shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(ROWS)
