"""Test the corpus pipeline on synthetic documents, each designed to be retained or dropped by a specific stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from hearthstat.sources.tables import read_table
from tests.llm.corpus import frame, generate_text, with_conflicting_columns
from tests.llm.test_packing import split_into_chunks, sequence_lengths
from tests.support.compare import assert_rows

BENCHMARK_ITEM = generate_text(99, 30)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 1500), "aa") for doc_id in range(8)]
CLEAN_ROWS += [(8, generate_text(8, 90_000), None), (None, "kalo", "aa")]
REJECTED_ROWS_BY_STAGE = {
    "language_id": [
        (10, None, "aa"),
        (11, "", None),
        (12, "12 34 !", "aa"),
        (13, "漢字のテキスト", None),
    ],
    "exact_dedup": [CLEAN_ROWS[0], (20, CLEAN_ROWS[1][1].replace(" ", ""), "aa")],
    "simhash_near_dedup": [
        (30, CLEAN_ROWS[2][1] + " end", "aa"),
        (31, CLEAN_ROWS[3][1].upper(), "aa"),
    ],
    "benchmark_decontamination": [
        (40, f"{generate_text(40, 50)} {BENCHMARK_ITEM.title()}", "aa")
    ],
}


def make_corpus(spark, data_dir, rows):
    docs = with_conflicting_columns(
        frame(spark, rows, doc_id="int64", text="string", lang="string")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, [(1, BENCHMARK_ITEM)], item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


@pytest.mark.parametrize("name", REJECTED_ROWS_BY_STAGE)
def test_stage_drops_only_expected_rows(spark, tmp_path, name):
    docs = make_corpus(spark, tmp_path, CLEAN_ROWS + REJECTED_ROWS_BY_STAGE[name])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    assert sorted((row[:3] for row in result_df.collect()), key=repr) == sorted(
        CLEAN_ROWS, key=repr
    )


EDGE_CASE_ROWS = [(1, None, None), (2, "", "aa"), (3, " \n", "aa")]
EDGE_CASE_ROWS += [(4, "kalo mi", "aa")] * 2 + [(None, "ren tu", None)] * 2


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 4, 5, 6]),
        ("exact_dedup", [2, 3, 5]),
        ("simhash_near_dedup", [0, 3, 5]),
        ("benchmark_decontamination", range(7)),
    ],
)
def test_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, kept):
    make_corpus(spark, tmp_path, [*EDGE_CASE_ROWS, CLEAN_ROWS[0]])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, tmp_path, "documents"), str(tmp_path)
    )
    assert_rows(
        result_df.select("doc_id", "text", "lang"),
        [*(EDGE_CASE_ROWS[i] for i in kept), CLEAN_ROWS[0]],
    )


def test_null_empty_and_duplicate_rows_are_all_packed(spark, tmp_path, library_ids):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_corpus(spark, tmp_path, EDGE_CASE_ROWS + CLEAN_ROWS), str(tmp_path)
    )
    expected = [
        (row[0], *piece)
        for row in EDGE_CASE_ROWS + CLEAN_ROWS
        for piece in split_into_chunks(library_ids(row[1]), 2048)
    ]
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), expected)
    sequence_lengths(packed_df, 2048)


def test_pipeline_packs_only_clean_documents(spark, tmp_path, library_ids):
    make_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + [row for rows in REJECTED_ROWS_BY_STAGE.values() for row in rows],
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "hearthstat", "scratch")
    existing_paths = set(scratch_dir.glob("*"))
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text, _ in CLEAN_ROWS
    }


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    make_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
