"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hearthstat.llm import exact_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan
from tests.support.sessions import session_with

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, "hot" + " " * (n % 7) + "text") for n in range(120)),
    *[(106, "hot      text"), (None, "hot      text")] * 3,
    *((300 + n, generate_text(n % 150, 5)) for n in range(200)),
    *[(600, "twice"), (None, "no id"), (None, None)] * 2,
    (600, "same id"),
    (601, "no id"),
    (602, "NO ID"),
    (603, LONG_TEXT),
    (604, LONG_TEXT + "\n"),
    (605, LONG_TEXT + "."),
]


def groups():
    rows_by_text = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        rows_by_text[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
    return rows_by_text


@pytest.mark.parametrize("counters", [2, 8, 4096])
def test_results_are_independent_of_heavy_hitter_selection(spark, counters):
    docs = with_conflicting_columns(make_documents_df(spark, ROWS))
    expected = [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups().items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_rows(exact_dedup.find_exact_duplicates(docs, counters), expected)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        [(*group[0], *CONFLICTING_COLUMNS) for group in groups().values()],
    )


def test_skew_join_splits_large_group_below_heavy_hitter_threshold(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    ids_df = session_with(spark, skew_join_conf).range(0, 90_000, 1, 9)
    docs = ids_df.selectExpr("id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text")
    result_df = exact_dedup.find_exact_duplicates(docs, counters=2)
    expected = [
        (n, n, 1, True) if n % 3 else (n, 0, 30_000, n == 0) for n in range(90_000)
    ]
    assert sorted(row[:4] for row in result_df.collect()) == expected
    plan = physical_plan(result_df)
    assert "skew=true" in plan and "Window" not in plan


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = F.expr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 4500 THEN -2 WHEN id % 20 = 1 THEN -3 ELSE id END)"
    )
    digests_df = spark.range(0, 6000, 1, 12).select(
        digest.alias("text_sha256"), F.col("id").alias("precedence")
    )
    assert_rows(
        exact_dedup.find_heavy_hitters(digests_df, counters=10),
        [("-1", 0, 2000), ("-2", 4501, 1000)],
    )
