"""Tests for listing and reading download folders on executors with arbitrary file names. All files are synthetic."""

import errno
import os
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

import hearthstat
from hearthstat import HOME_REGION
from hearthstat.jobs import workbooks as jobs
from hearthstat.sources import task_files, workbooks, xlsx
from hearthstat.sources.downloads import list_files, read_download_folders
from hearthstat.sources.sheet_source import load_sheets, scan_sheets
from hearthstat.sources.workspace import materialize
from hearthstat.streaming.jobs import stream_workbook_ingest
from tests.support import xlsx_files
from tests.support.compare import assert_rows, physical_plan

EDGE_CASE_FILENAMES = [
    "pop 2024-04-01T10:30.xlsx",
    "100%25 [final]*?{a,b}#1",
    "_draft.xlsx",
]
EDGE_CASE_FILENAMES += [
    ".hidden/a=b/_deep/e\u0301\\\n.xlsx",
    os.fsdecode(b"latin-\xe9.xlsx"),
]
JURISDICTION_ROWS = [
    [1, 1, "King", "King County"],
    [2, 4, "King", "Elm"],
    [3, 1, "Ashby", "Ashby County"],
    [4, 1, "Pierce", "Pierce County"],
    [5, ".", None, "Kitsap County"],
]


def build_edition_workbook(year):
    header = [
        "Line",
        "Filter",
        "County",
        "Jurisdiction",
        "Land Area",
        f"{year} Population Estimate",
    ]
    return xlsx_files.build_workbook(
        "Population",
        5,
        [header, *([*row, 9, row[0] * year] for row in JURISDICTION_ROWS)],
    )


@pytest.fixture
def downloads(tmp_path):
    """Create a folder with a successively newer edition per edge-case file name, plus four non-workbook entries."""
    folder = tmp_path / "in: [2024] e\u0301"
    for year, name in enumerate(EDGE_CASE_FILENAMES, 2021):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(build_edition_workbook(year))
    (folder / "empty.xlsx").touch()
    (folder / "a:b.txt").write_text("no workbook")
    (folder / "gone.xlsx").symlink_to(folder / "nowhere")
    (folder / "again").symlink_to(folder)
    os.mkfifo(folder / "pipe")
    return folder


def test_files_are_read_or_quarantined_regardless_of_name(spark, downloads, tmp_path):
    report_df = jobs.folder_reports_publish(
        spark, [str(downloads)], output_dir=f"{tmp_path}/out"
    )
    assert_rows(
        report_df.select("geography", "estimate"),
        [("King", 2025), ("Pierce", 8100), ("Region", 10_125)],
    )
    files_df = spark.read.parquet(f"{tmp_path}/out/downloaded_files").select(
        "edition_year", "left_out"
    )
    superseded = [(year, "superseded") for year in range(2021, 2025)]
    assert_rows(files_df, [*superseded, (2025, None), *[(None, "unreadable")] * 4])
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/unusable_workbooks")
    expected = [
        ("empty.xlsx", b""),
        ("a:b.txt", b"no workbook"),
        ("gone.xlsx", None),
        ("pipe", None),
    ]
    assert_rows(
        quarantine_df.select(F.substring_index("file_name", "/", -1), "xlsx_bytes"),
        expected,
    )
    assert jobs.workbook_scan(spark, str(downloads)).select(
        "workbook_id"
    ).distinct().count() == len(EDGE_CASE_FILENAMES)


def test_file_contents_are_not_shuffled(spark, downloads, without_broadcast):
    files_df = read_download_folders(spark, [(str(downloads), 0)])
    blocks_df = workbooks.open_workbooks(files_df)
    for result_df in (
        blocks_df,
        workbooks.find_unusable_files(materialize(blocks_df, "blocks"), files_df),
    ):
        exchange_inputs = re.findall(r"\) Exchange\n(.*)", physical_plan(result_df))
        assert exchange_inputs and not any(
            "xlsx_bytes" in columns for columns in exchange_inputs
        )


def test_sheet_is_parsed_once_for_all_series(monkeypatch):
    monkeypatch.setattr(xlsx, "_sheet_rows", parse_spy := Mock(wraps=xlsx._sheet_rows))
    blocks = [
        block[0].as_py()
        for block in xlsx.read_blocks(
            build_edition_workbook(2021), workbooks.ALL_ROWS_REQUESTS
        )
    ]
    outcomes = {
        block["series"]: block["problem"] or len(block["rows"]) for block in blocks
    }
    assert (parse_spy.call_count, outcomes) == (
        1,
        {"intercensal": "bad_header", "postcensal": 5, "housing": "no_sheet"},
    )


def test_recursive_listing_deduplicates_files_and_assigns_unique_ids(spark, tmp_path):
    names = [
        f"{parent}/{subdir}/{leaf}"
        for parent in "abcdef"
        for subdir in "uvw"
        for leaf in ("7.xlsx", "x")
    ] + ["12"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    overlapping_paths = [
        (str(tmp_path), 1),
        (f"{tmp_path}/a", 1),
        (f"{tmp_path}/a/u/7.xlsx", 2),
    ]
    expected = [
        *((1, f"file:{tmp_path}/{name}", len(name)) for name in names),
        (2, f"file:{tmp_path}/a/u/7.xlsx", 10),
    ]
    assert_rows(
        list_files(spark, overlapping_paths).select("region_id", "file_name", "size"),
        expected,
    )
    ids_df = (
        read_download_folders(spark, overlapping_paths)
        .select("region_id", "workbook_id")
        .distinct()
    )
    assert ids_df.count() == len(expected)
    assert_rows(ids_df.filter("abs(workbook_id) < 1000"), [(1, 12), (2, 7)])
    assert list_files(spark, []).count() == 0
    with pytest.raises(ValueError, match="no folder"):
        list_files(spark, [(f"{tmp_path}/absent", 0)])


def test_remote_file_systems_use_pyarrow(monkeypatch, tmp_path):
    monkeypatch.setattr(
        task_files,
        "_file_system",
        lambda scheme, authority: (LocalFileSystem(), str(tmp_path)),
    )
    (tmp_path / "a b" / "c").mkdir(parents=True)
    (tmp_path / "a b" / "_1:%").write_bytes(b"12")
    file, folder = sorted(task_files.list_entries("s3a://bucket/a%20b"))
    assert (file[:3], folder[:2]) == (
        ("s3a://bucket/a%20b/_1%3A%25", False, 2),
        ("s3a://bucket/a%20b/c", True),
    )
    assert list(task_files.list_entries(file.address)) == [file]
    assert [task_files.content_of(file.address + suffix) for suffix in ("", "x")] == [
        b"12",
        None,
    ]


def test_transient_io_error_fails_task_instead_of_rejecting_file(monkeypatch):
    monkeypatch.setattr(
        task_files,
        "open_file",
        Mock(side_effect=OSError(errno.ETIMEDOUT, "made-up outage")),
    )
    with pytest.raises(OSError, match="outage"):
        task_files.content_of("file:/any")


def test_stream_counts_all_files_and_retries_incomplete_download(
    spark, downloads, tmp_path
):
    def run_ingest(**options):
        editions_df = stream_workbook_ingest(
            spark, str(downloads), f"{tmp_path}/out", **options
        )
        return editions_df.select(
            "series", "usable_files", "rejected_files", "edition_year"
        )

    assert_rows(
        run_ingest(files_per_batch=5), [("postcensal", 5, 0, 2025), (None, 0, 4, None)]
    )
    (downloads / "empty.xlsx").write_bytes(build_edition_workbook(2026))
    (downloads / EDGE_CASE_FILENAMES[0]).write_bytes(build_edition_workbook(2030))
    assert_rows(run_ingest(), [("postcensal", 6, 0, 2026), (None, 0, 4, None)])


def count_python_output_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("editions")
    (folder / "1").write_bytes(build_edition_workbook(2021))
    intercensal_rows = [
        ["County", "Census Count of Total Population 2020"],
        ["King", 2000],
        ["Ashby", 5],
    ]
    (folder / "2").write_bytes(
        xlsx_files.build_workbook("Population", 4, intercensal_rows)
    )
    (folder / "3").write_text("no workbook")
    files_df = read_download_folders(spark, [(str(folder), 0)])
    return str(folder), files_df, scan_sheets(files_df)


@pytest.mark.parametrize(
    "condition, decoded",
    [
        ("county IN ('King', 'Pierce') AND filter_code = '1'", 2),
        ("series = 'intercensal' AND county LIKE 'Ash%'", 1),
        ("jurisdiction LIKE '% County' AND county IS NOT NULL", 3),
        ("jurisdiction LIKE '%its%'", 1),
        ("county = 'Ærø'", 0),
        ("county <> 'King' AND row_id > 6", 6),
        ("county IS NULL OR county = 'King'", 7),
    ],
)
def test_filters_are_pushed_down_without_changing_results(manifest, condition, decoded):
    _, files_df, full_scan_df = manifest
    pushdown_df = load_sheets(files_df).filter(condition)
    assert count_python_output_rows(pushdown_df) == decoded
    assert sorted(pushdown_df.collect()) == sorted(
        full_scan_df.filter(condition).collect()
    )


def test_four_county_report_prunes_rows_and_columns_at_source(spark, manifest):
    folder, files_df, full_scan_df = manifest
    county_filter = F.col("county").isin(*HOME_REGION.counties)
    series_names = ("intercensal", "postcensal")
    expected = hearthstat.population_trend(
        *(full_scan_df.filter(F.col("series") == series) for series in series_names)
    ).collect()
    intercensal_df, postcensal_df = (
        hearthstat.read_sheet(spark, folder, series, county_filter, "POPULATION")
        for series in series_names
    )
    assert_rows(
        postcensal_df.select("county", F.size("cells")),
        [("King", 1), ("King", 1), ("Pierce", 1)],
    )
    assert_rows(
        hearthstat.population_trend(intercensal_df, postcensal_df),
        expected,
        ordered=True,
    )

    blocks_df = workbooks.open_workbooks(
        files_df, workbooks.county_total_requests(HOME_REGION.counties)
    )
    counts = Counter(
        text
        for row in blocks_df.select(F.inline("rows")).collect()
        for text in row.texts
    )
    assert (
        counts["King"],
        counts["Pierce"],
        counts["Ashby"],
        counts["Elm"],
        counts["9"],
    ) == (2, 1, 0, 0, 0)
    assert_rows(
        jobs.population_trend_from_workbooks(spark, folder).drop("region_id"), expected
    )
