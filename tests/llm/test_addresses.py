"""Tests for looking up row annotations by position in the source files."""

import pytest
from pyspark.sql import functions as F

from hearthstat.llm import addresses
from tests.support.compare import assert_rows, physical_plan


@pytest.mark.parametrize("copies", [1, 2])
def test_annotation_lookup_matches_rows_without_shuffle(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(addresses, "ROWS_PER_RUN", 40)
    monkeypatch.setattr(addresses, "NOTES_PER_FOLDER", 10)
    spark.range(0, 600, numPartitions=3).write.parquet(f"{tmp_path}/rows")
    addressed_df = addresses.with_row_addresses(
        spark.read.parquet(*[f"{tmp_path}/rows"] * copies)
    )
    assert addressed_df.select("address").distinct().count() == 600 * copies

    annotations_df = addressed_df.filter("row.id % 3 = 0").withColumn(
        "note", 2**62 + F.col("row.id")
    )
    annotated_df = addressed_df.select(
        "row.id", addresses.build_annotation_lookup(annotations_df, 200)
    )
    assert_rows(
        annotated_df,
        [(row_id, None if row_id % 3 else 2**62 + row_id) for row_id in range(600)]
        * copies,
    )
    assert "Exchange" not in physical_plan(annotated_df)
