"""Test benchmark matching against the full edit-distance table, using synthetic items and edited copies."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm import decontamination, jobs, myers
from hearthstat.llm.texts import plain_words
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, records


def substring_edit_distances(pattern, text):
    """Return, for each text position, the minimum edit distance from the pattern to a substring ending there."""
    code_points = np.array([ord(char) for char in text])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "q", "ü"]) + text[pos + rng.randint(0, 1) :]
    return text


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance(pattern, text):
    distances = substring_edit_distances(pattern, text)
    assert myers.find_best_match(pattern, text) == (distances.min(), distances.argmin())


@pytest.mark.parametrize("min_bytes", [0, 40])
@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_filters_have_no_false_negatives_or_false_positives(
    error_rate, min_bytes, monkeypatch
):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = Random(5)
    items = tuple(
        (i, generate_text(i, num_words))
        for i, num_words in enumerate([1, 2, 4, 7, 12, 25, 25])
    )
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(150):
        item = rng.choice(items)[1]
        edited = apply_random_edits(
            rng, item, rng.randint(0, int(2 * error_rate * len(item)) + 1)
        )
        texts.append(
            f"{generate_text(100 + seed, seed % 3 * 4)} {edited} {generate_text(300 + seed, seed % 2 * 4)}"
        )

    index = decontamination.PieceIndex(items, error_rate, min_bytes)
    for text, matches in zip(texts, index.matches(texts), strict=True):
        normalized = plain_words(text).decode()
        distances = {
            i: substring_edit_distances(f" {item} ", f"^ {normalized} $").min()
            for i, item in items
        }
        eligible = [
            (i, item)
            for i, item in items
            if len(item) >= min_bytes or item == normalized
        ]
        expected = {
            i: distances[i]
            for i, item in eligible
            if distances[i] <= len(item) * error_rate
        }
        assert {match.item_id: match.distance for match in matches} == expected


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_handles_edge_case_rows_and_perturbed_items(
    spark, without_broadcast, block_chars
):
    first = "Die große Straße, " + generate_text(1, 12)
    second = generate_text(2, 15)
    reformatted = "!! \n".join(first.upper().split())
    filler = generate_text(3, 200_000, ("ba", "de", "fo"))
    items = [(1, first), (1, first), (None, second), (3, None), (4, " ... ")]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, first[:40]),
        (21, first[40:]),
        (30, "same id as a leak"),
        *[(None, "x y")] * 2,
    ]
    contaminated = {
        (30, f"¿Qué? {reformatted}."): [(1, 0, 6, 6 + len(reformatted))],
        (None, f"{second}\n{first}"): [
            (None, 0, 0, len(second)),
            (1, 0, len(second) + 1, len(second + first) + 1),
        ],
        (31, f"{filler} {second[:30]}qq{second[30:]}"): [
            (None, 2, len(filler) + 1, len(filler + second) + 3)
        ],
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, *contaminated, *contaminated])
    )
    benchmark = with_conflicting_columns(
        frame(spark, items, item_id="int64", text="string")
    )

    overlap_df = decontamination.find_benchmark_overlap(
        docs, benchmark, block_chars=block_chars
    )
    flagged_rows = [
        (row[0], True, [decontamination.Match(*match)._asdict() for match in matches])
        for row, matches in contaminated.items()
    ]
    assert_rows(
        overlap_df, [(doc_id, False, []) for doc_id, _ in clean_rows] + 2 * flagged_rows
    )
    clean_df = decontamination.drop_contaminated(
        docs, benchmark, block_chars=block_chars
    )
    assert_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_short_item_is_logged_and_only_matches_whole_text(spark, caplog):
    unspaced = "東京から大阪まで新幹線で何時間かかりますか"
    benchmark = frame(
        spark, [(1, "No."), (2, unspaced)], item_id="int64", text="string"
    )
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                ["another one", "no, thanks", " NO! ", f"質問です{unspaced}教えて"]
            )
        ),
    )

    def find_contaminated_ids(**options):
        return (
            decontamination.find_benchmark_overlap(docs, benchmark, **options)
            .filter("contaminated")
            .select("doc_id")
        )

    assert_rows(find_contaminated_ids(), [(2,), (3,)])
    assert "1 benchmark items have fewer than 40 bytes" in caplog.text
    assert_rows(find_contaminated_ids(min_bytes=0), [(1,), (2,), (3,)])


def test_corpus_is_scanned_once_with_multiple_benchmark_blocks(spark):
    benchmark = frame(
        spark,
        [(i, generate_text(i, 12)) for i in range(40)],
        item_id="int64",
        text="string",
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(
        spark,
        [(doc_id, f"see {generate_text(doc_id, 12)}") for doc_id in range(20, 60)],
    )
    overlap_df = decontamination.find_benchmark_overlap(
        docs.mapInArrow(count_rows, docs.schema), benchmark, block_chars=300
    )
    assert rows_read.value == 40
    assert_rows(
        overlap_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id < 40) for doc_id in range(20, 60)],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    empty_benchmark = frame(spark, [], item_id="int64", text="string")
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert_rows(
        decontamination.drop_contaminated(
            make_documents_df(spark, rows), empty_benchmark
        ),
        rows,
    )


def test_job_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [plain_words(row["text"]) for row in records(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: plain_words(row["text"])
        for row in records(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        jobs.contaminated_documents(spark, sample_dir).drop("matches"), expected
    )
