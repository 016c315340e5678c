"""Test XLSX parsing and compare workbook jobs with pure-Python reference results. Corrupt files are synthetic."""

from collections import defaultdict
from datetime import datetime
from functools import cache
from itertools import pairwise
from types import SimpleNamespace
from zipfile import BadZipFile

import pytest
from pyspark.sql import functions as F

import hearthstat
from hearthstat import StoredTable
from hearthstat.jobs import workbooks as jobs
from hearthstat.plans.incremental import merge_editions
from hearthstat.sources import workbooks, xlsx
from hearthstat.sources.downloads import read_download_folders
from hearthstat.sources.stored import BucketedTable
from hearthstat.sources.tables import WORKBOOKS_SCHEMA, read_table
from hearthstat.sources.workspace import materialize
from hearthstat.streaming.jobs import stream_workbook_ingest
from tests.support import awkward, xlsx_files
from tests.support.by_hand import (
    rounded_difference,
    divide,
    parse_heading,
    parse_number,
)
from tests.support.compare import assert_rows, list_parquet_files, records
from tests.support.faults import stopping_before_commit

LAYOUTS = {
    "intercensal": ("Population", 4, {"County"}),
    "postcensal": ("Population", 5, {"Filter", "County", "Jurisdiction"}),
    "housing": ("Housing Units", 4, {"Line", "Filter", "County", "Jurisdiction"}),
}
HEADER = '<row r="4"><c r="A4" t="inlineStr"><is><t>County</t></is></c><c r="B4" t="str"><v>Land Area</v></c></row>'


def open_by_hand(record):
    workbook = SimpleNamespace(**record, header={}, rows={})
    sheet_name, header_row, required_headings = LAYOUTS.get(
        workbook.series, (None, None, None)
    )
    try:
        grid = xlsx_files.read_grid(workbook.xlsx_bytes, sheet_name)
    except BadZipFile:
        workbook.status = "unreadable"
        return workbook
    if grid is None or not required_headings <= set(grid.get(header_row, {}).values()):
        workbook.status = "no_sheet" if grid is None else "bad_header"
        return workbook
    workbook.status, workbook.header = "ok", grid[header_row]
    workbook.rows = {row_no: row for row_no, row in grid.items() if row_no > header_row}
    return workbook


@cache
def books_in(data_dir):
    """Return all workbooks, sorted by ascending edition year and workbook ID."""
    parsed_workbooks = map(open_by_hand, records(data_dir, "workbooks"))
    return sorted(parsed_workbooks, key=lambda wb: (wb.edition_year, wb.workbook_id))


def get_current_workbooks(data_dir):
    return {
        (wb.region_id, wb.series): wb for wb in books_in(data_dir) if wb.status == "ok"
    }


def get_region_counties(data_dir):
    return {
        (row["region_id"], row["county"])
        for row in records(data_dir, "region_counties")
    }


def unpivot_workbook(workbook):
    """Yield (row labels, year, measure, text) for each data row and valid heading, in sheet order."""
    for row in workbook.rows.values():
        labels = {
            heading: row.get(column)
            for column, heading in reversed(workbook.header.items())
        }
        for column, heading in workbook.header.items():
            if parsed := parse_heading(workbook.series, heading):
                yield labels, *parsed, row.get(column)


def expected_cells(data_dir):
    return [
        (
            wb.workbook_id,
            row_no,
            column,
            wb.header.get(column) and wb.header[column].replace(" ", "."),
            text,
        )
        for wb in books_in(data_dir)
        for row_no, row in wb.rows.items()
        for column, text in row.items()
    ]


def assert_quarantined(spark, output_dir, data_dir, series=None):
    rejected = [
        wb
        for wb in books_in(data_dir)
        if wb.status != "ok" and (not series or wb.series in series)
    ]
    quarantine_df = StoredTable(spark, f"{output_dir}/unusable_workbooks").read()
    expected = [(wb.workbook_id, wb.status, wb.xlsx_bytes) for wb in rejected]
    assert_rows(quarantine_df.select("workbook_id", "status", "xlsx_bytes"), expected)


def open_workbook_contents(spark, *contents):
    rows = [
        (i, 1, "intercensal", 2024, "a.xlsx", datetime(2024, 1, 1), content)
        for i, content in enumerate(contents)
    ]
    return workbooks.open_workbooks(spark.createDataFrame(rows, WORKBOOKS_SCHEMA))


def test_reads_raw_values_for_all_cell_types(spark):
    shared_strings = "<si><r><t>Ki</t></r><r><rPr><b/></rPr><t>ng</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="6"><c r="A6" t="s"><v>0</v></c><c r="B6"><f>1+2</f><v>3.0</v></c><c r="AA6"><v>1E-3</v></c></row>'
        '<row><c t="inlineStr"><is><t xml:space="preserve"> A &amp; Ø_x000D__x005F_x0041_ </t></is></c>'
        "<c><v>45000</v></c></row>"
        '<row r="9"><c r="A9" t="s"><v>1</v></c><c r="B9"/><c r="C9"><f>A1</f></c></row>'
    )
    blocks_df = open_workbook_contents(
        spark,
        xlsx_files.build_package(
            {"Population": HEADER + rows_xml, "Other": HEADER}, shared_strings
        ),
    )
    expected = [
        (0, 6, 1, "County", "King"),
        (0, 6, 2, "Land.Area", "3.0"),
        (0, 6, 27, None, "1E-3"),
        (0, 7, 1, "County", " A & Ø\r_x0041_ "),
        (0, 7, 2, "Land.Area", "45000"),
    ]
    assert_rows(workbooks.explode_non_empty_cells(blocks_df), expected)
    assert_rows(
        workbooks.build_inventory(blocks_df).select(
            "data_rows", "cell_count", "first_year"
        ),
        [(2, 5, None)],
    )


def test_partially_corrupt_file_is_unreadable_and_yields_no_rows(spark):
    long_sheet = HEADER + "<row><c><v>1</v></c></row>" * (2 * xlsx.CELLS_PER_BLOCK + 1)
    valid_file = xlsx_files.build_package({"Population": long_sheet})
    invalid_suffixes = ["<row>", '<row><c r="ZZZZZZ9"><v>1</v></c></row>']
    invalid_suffixes += [f'<row><c t="s"><v>{index}</v></c></row>' for index in (5, -1)]
    corrupt_files = [
        xlsx_files.build_package(
            {"Population": long_sheet + suffix}, "<si><t>a</t></si>"
        )
        for suffix in invalid_suffixes
    ]
    corrupt_files.append(
        xlsx_files.build_package(
            {"Population": HEADER}, **{"xl/workbook.xml": "<document/>"}
        )
    )
    status_df = workbooks.build_inventory(
        open_workbook_contents(spark, valid_file, *corrupt_files)
    ).select("status", "data_rows")
    assert_rows(
        status_df,
        [("ok", 2 * xlsx.CELLS_PER_BLOCK + 1)]
        + [("unreadable", None)] * len(corrupt_files),
    )


def test_rereads_oversized_sheet_without_padding_sparse_rows(spark, monkeypatch):
    monkeypatch.setattr(xlsx, "BYTES_PER_BATCH", 20_000)
    sheet = HEADER + '<row><c r="XFD"><v>1</v></c></row>' * 5000
    blocks_df = open_workbook_contents(
        spark,
        xlsx_files.build_package({"Population": sheet}),
        xlsx_files.build_package({"Population": sheet + "<"}),
    )
    assert_rows(
        workbooks.explode_non_empty_cells(blocks_df),
        [(0, row_no, 16_384, None, "1") for row_no in range(5, 5005)],
    )
    assert_rows(
        blocks_df.select(F.inline("rows")).select(F.size("texts")).distinct(), [(3,)]
    )


def test_single_byte_corruption_does_not_fail_job(spark):
    valid_file = xlsx_files.build_workbook("Population", 4, [["County"], ["King"]])
    mutations = [
        (offset, byte ^ mask)
        for offset, byte in enumerate(valid_file)
        for mask in (0x06, 0xFF)
    ]
    corrupt_files = [
        valid_file[:offset] + bytes([byte]) + valid_file[offset + 1 :]
        for offset, byte in mutations
    ]
    assert workbooks.build_inventory(
        open_workbook_contents(spark, *corrupt_files)
    ).count() == len(corrupt_files)


def test_classifies_folder_files_by_content_and_builds_reports(
    spark, tmp_path, tmp_path_factory
):
    label_headings = ["Line", "Filter", "County", "Jurisdiction"]
    label_values = [1, 1, "King", "King County"]
    files = {
        "housing.xlsx": ("Population", 4, "Census Count of Total Population 2020", 100),
        "final_2030.XLSX": ("Population", 5, "2020 Population Census", 110),
        "april1 [1980_1990-present]": (
            "Population",
            5,
            "2021 Population Estimate",
            125,
        ),
        "_no years.xlsx": ("Population", 5, "Land Area", 7),
        "postcensal_housing_2024.xlsx": (
            "Housing Units",
            4,
            "2020 Census Count of Total Housing Units",
            40,
        ),
    }
    for name, (sheet, header_row, heading, value) in files.items():
        (tmp_path / name).write_bytes(
            xlsx_files.build_workbook(
                sheet, header_row, [[*label_headings, heading], [*label_values, value]]
            )
        )
    (tmp_path / "postcensal_2025.xlsx").write_text("cut off")
    (tmp_path / "notes.txt").write_text("not a workbook")
    no_years_bytes = (tmp_path / "_no years.xlsx").read_bytes()

    output_dir = tmp_path_factory.mktemp("output")
    cells_df = jobs.workbook_scan(spark, str(tmp_path), str(output_dir))
    quarantine_df = spark.read.parquet(f"{output_dir}/unusable_workbooks").select(
        "xlsx_bytes", "status"
    )
    assert_rows(
        quarantine_df,
        [
            (b"cut off", "unreadable"),
            (b"not a workbook", "unreadable"),
            (no_years_bytes, "no_years"),
        ],
    )
    status_counts_df = (
        jobs.workbook_intake_check(spark, str(tmp_path)).groupBy("status").count()
    )
    assert_rows(status_counts_df, [("ok", 4), ("no_years", 1), ("unreadable", 2)])
    assert_rows(
        cells_df.filter("column_no = 5").select("cell_text"),
        [("100",), ("110",), ("125",), ("40",), ("7",)],
    )
    intercensal_df, postcensal_df = (
        hearthstat.read_sheet(spark, str(tmp_path), series)
        for series in ("intercensal", "postcensal")
    )
    report_df = hearthstat.population_trend(intercensal_df, postcensal_df).filter(
        "geography = 'King'"
    )
    assert_rows(
        report_df, [(2020, "King", 100, None, None), (2021, "King", 125, 25, 0.2)]
    )
    housing_df = hearthstat.read_sheet(
        spark, str(tmp_path / "postcensal_housing_2024.xlsx"), "housing"
    )
    assert_rows(
        hearthstat.housing_stock_trend(housing_df).select("geography", "total"),
        [("King", 40), ("Region", 40)],
    )
    with pytest.raises(ValueError, match="unreadable"):
        hearthstat.read_sheet(
            spark, str(tmp_path / "postcensal_2025.xlsx"), "postcensal"
        )


def test_scan(spark, data_dir):
    assert_rows(jobs.workbook_scan(spark, data_dir), expected_cells(data_dir))


def test_intake_check(spark, data_dir, tmp_path):
    expected = []
    for workbook in books_in(data_dir):
        years = [
            parsed[0]
            for heading in workbook.header.values()
            if (parsed := parse_heading(workbook.series, heading))
        ]
        same_content_ids = [
            wb.workbook_id
            for wb in books_in(data_dir)
            if wb.status == "ok" and wb.xlsx_bytes == workbook.xlsx_bytes
        ]
        original_id = min(
            (
                other_id
                for other_id in same_content_ids
                if other_id < workbook.workbook_id
            ),
            default=None,
        )
        details = (
            len(workbook.rows),
            min(years, default=None),
            max(years, default=None),
            original_id,
        )
        expected.append(
            (
                workbook.workbook_id,
                workbook.status,
                *(details if workbook.status == "ok" else [None] * 4),
            )
        )
    assert_rows(jobs.workbook_intake_check(spark, data_dir, str(tmp_path)), expected)
    assert_quarantined(spark, tmp_path, data_dir)


def expected_population_report(data_dir, current_workbooks):
    region_counties = get_region_counties(data_dir)
    time_series = defaultdict(list)
    for (region, series), workbook in sorted(current_workbooks.items()):
        values_by_year = defaultdict(list)
        for labels, year, _, text in unpivot_workbook(workbook):
            is_included = series == "intercensal" or (
                series == "postcensal" and labels["Filter"] == "1" and year != 2020
            )
            if is_included and (region, labels["County"]) in region_counties:
                time_series[region, labels["County"]].append((year, parse_number(text)))
                values_by_year[year].append(parse_number(text))
        time_series[region, "Region"] += [
            (year, None if None in values else sum(values))
            for year, values in values_by_year.items()
        ]
    expected = []
    for (region, geography), points in time_series.items():
        previous = None
        for year, current in sorted(points, key=lambda point: point[0]):
            expected.append(
                (
                    region,
                    year,
                    geography,
                    current,
                    rounded_difference(current, previous),
                    divide(rounded_difference(current, previous), current),
                )
            )
            previous = current
    assert expected
    return expected


def test_population_trend(spark, data_dir, tmp_path):
    expected = expected_population_report(data_dir, get_current_workbooks(data_dir))
    assert_rows(
        jobs.population_trend_from_workbooks(spark, data_dir, output_dir=str(tmp_path)),
        expected,
    )
    assert_quarantined(spark, tmp_path, data_dir, ["intercensal", "postcensal"])


def expected_housing_report(data_dir, current_workbooks):
    county_lookup = {
        (region, f"{county} County"): county
        for region, county in get_region_counties(data_dir)
    }
    stock = defaultdict(dict)
    for (region, series), workbook in current_workbooks.items():
        for labels, year, measure, text in (
            unpivot_workbook(workbook) if series == "housing" else []
        ):
            county = county_lookup.get((region, labels["Jurisdiction"]))
            if county is not None and measure not in stock[region, county, year]:
                units = stock[region, county, year][measure] = (
                    parse_number((text or "").replace(".", " ")) or 0
                )
                stock[region, "Region", year][measure] = (
                    stock[region, "Region", year].get(measure, 0) + units
                )
    expected = []
    previous_by_geography = defaultdict(dict)
    for (region, geography, year), current in sorted(stock.items()):
        previous = previous_by_geography[region, geography]
        changes = {
            measure: rounded_difference(current.get(measure), previous.get(measure))
            for measure in ("sf", "mf", "mh", "total")
        }
        columns = sum(
            (
                (current.get(measure), chg, divide(chg, changes["total"]))
                for measure, chg in changes.items()
            ),
            (),
        )
        expected.append((region, year, geography, *columns[:-1]))
        previous_by_geography[region, geography] = current
    assert expected
    return expected


def test_housing_trend(spark, data_dir, tmp_path):
    expected = expected_housing_report(data_dir, get_current_workbooks(data_dir))
    assert_rows(
        jobs.housing_stock_trend_from_workbooks(
            spark, data_dir, output_dir=str(tmp_path)
        ),
        expected,
    )
    assert_quarantined(spark, tmp_path, data_dir, ["housing"])


def test_publishes_folder_reports_with_complete_file_manifest(
    spark, data_dir, tmp_path
):
    files = [
        record
        for record in records(data_dir, "workbooks")
        if record["xlsx_bytes"] is not None
    ]
    editions = []
    for record in files:
        (tmp_path / str(record["region_id"])).mkdir(exist_ok=True)
        (tmp_path / str(record["region_id"]) / str(record["workbook_id"])).write_bytes(
            record["xlsx_bytes"]
        )
        for workbook in (
            open_by_hand(record | {"series": series}) for series in LAYOUTS
        ):
            if years := [
                parsed[0]
                for heading in workbook.header.values()
                if (parsed := parse_heading(workbook.series, heading))
            ]:
                editions.append(
                    (max(years), workbook.workbook_id, workbook.series, workbook)
                )
    current_workbooks = {
        (wb.region_id, series): wb for *_, series, wb in sorted(editions)
    }
    expected = [
        (*row[:3], "population", *row[3:])
        for row in expected_population_report(data_dir, current_workbooks)
    ]
    for row in expected_housing_report(data_dir, current_workbooks):
        measures = enumerate(["sf", "mf", "mh", "total"], 1)
        expected += [
            (*row[:3], measure, *(*row, None)[3 * i : 3 * i + 3])
            for i, measure in measures
        ]

    regions = {record["region_id"] for record in files}
    output_dir = f"{tmp_path}/output"
    folders = [f"{tmp_path}/{region}" for region in regions]
    counties_path = f"{data_dir}/region_counties.parquet"
    assert_rows(
        jobs.folder_reports_publish(
            spark, folders, regions, counties_path, output_dir=output_dir
        ),
        expected,
    )

    manifest_df = spark.read.parquet(f"{output_dir}/downloaded_files")
    expected_classified = [
        (*details, None if wb in current_workbooks.values() else "superseded")
        for *details, wb in editions
    ]
    assert_rows(
        manifest_df.filter("series IS NOT NULL").select(
            "edition_year", "workbook_id", "series", "left_out"
        ),
        expected_classified,
    )
    unclassified = [
        record
        for record in files
        if record["workbook_id"] not in {edition[1] for edition in editions}
    ]
    assert manifest_df.filter("series IS NULL AND left_out IS NOT NULL").count() == len(
        unclassified
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/unusable_workbooks").select(
        "workbook_id", "xlsx_bytes"
    )
    assert_rows(
        quarantine_df,
        [(record["workbook_id"], record["xlsx_bytes"]) for record in unclassified],
    )


@pytest.mark.parametrize(
    "series, counties",
    [("postcensal", None), ("housing", ["King"]), ("intercensal", None)],
)
def test_extract_includes_values_from_all_editions(
    spark, awkward_dir, tmp_path, series, counties
):
    expected = []
    for record in records(awkward_dir, "workbooks"):
        (tmp_path / str(record["workbook_id"])).write_bytes(record["xlsx_bytes"] or b"")
        for labels, year, measure, text in unpivot_workbook(
            open_by_hand(record | {"series": series})
        ):
            if (series == "intercensal" or labels["Filter"] == "1") and (
                not counties or labels["County"] in counties
            ):
                expected.append(
                    (
                        record["workbook_id"],
                        labels["County"],
                        year,
                        measure,
                        parse_number(text),
                    )
                )
    extract_df = jobs.folder_sheet_extract(
        spark, [str(tmp_path)], series=series, counties=counties
    )
    assert expected
    assert_rows(extract_df.drop("region_id", "row_id", "jurisdiction"), expected)


def extract_estimates(workbook):
    estimates = {}
    for labels, year, measure, text in (
        unpivot_workbook(workbook) if workbook.series != "intercensal" else []
    ):
        if (
            labels["Filter"] in ("1", "2", "3", "4")
            and labels["County"]
            and labels["Jurisdiction"]
        ):
            key = (
                workbook.region_id,
                labels["County"],
                labels["Jurisdiction"],
                year,
                measure,
            )
            estimates.setdefault(key, parse_number(text))
    return estimates


def expected_current_estimates(data_dir):
    latest_by_key = {
        key: (value, wb)
        for wb in books_in(data_dir)
        for key, value in extract_estimates(wb).items()
    }
    return [
        (*key, value, wb.edition_year, wb.workbook_id)
        for key, (value, wb) in latest_by_key.items()
    ]


def test_edition_revisions(spark, data_dir):
    editions = defaultdict(dict)
    for workbook in books_in(data_dir):
        if workbook.status == "ok":
            editions[workbook.region_id, workbook.series][workbook.edition_year] = (
                extract_estimates(workbook)
            )
    expected = []
    for estimates_by_edition in editions.values():
        for (old_year, old), (new_year, new) in list(
            pairwise(estimates_by_edition.items())
        )[-1:]:
            for key in old.keys() & new.keys():
                if old[key] != new[key]:
                    revision = (
                        None if None in (old[key], new[key]) else new[key] - old[key]
                    )
                    expected.append(
                        (*key, new_year, new[key], old_year, old[key], revision)
                    )
    assert expected
    assert_rows(jobs.workbook_edition_revisions(spark, data_dir), expected)


def test_edition_upsert(spark, data_dir, tmp_path):
    assert_rows(
        jobs.workbook_edition_upsert(spark, data_dir, str(tmp_path)),
        expected_current_estimates(data_dir),
    )
    assert_quarantined(spark, tmp_path, data_dir, ["postcensal", "housing"])


def test_merge_is_order_independent_idempotent_and_rewrites_only_affected_bucket(
    spark, awkward_dir, tmp_path
):
    table = BucketedTable(spark, f"{tmp_path}/estimates", "region_id", keys_per_run=1)
    blocks_df = materialize(
        workbooks.open_workbooks(read_table(spark, awkward_dir, "workbooks")), "blocks"
    )
    for edition_years in ([2024], [2022, 2023], [2023, 2024]):
        merge_editions(
            table, blocks_df.filter(F.col("edition_year").isin(edition_years))
        )
    files_before, (region_id, *_, workbook_id) = (
        list_parquet_files(table.path),
        expected_current_estimates(awkward_dir)[0],
    )
    merge_editions(table, blocks_df.filter(F.col("workbook_id") == workbook_id))
    assert len(files_before) > 1
    assert {
        path.parent.name for path in files_before ^ list_parquet_files(table.path)
    } == {f"bucket={region_id}"}
    assert_rows(table.read(), expected_current_estimates(awkward_dir))


def test_stream_ingests_files_exactly_once_across_restart(spark, data_dir, tmp_path):
    input_dir = tmp_path / "workbooks.parquet"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    files = records(data_dir, "workbooks")
    awkward.write_table(input_dir / "first.parquet", "workbooks", files[::2])
    with stopping_before_commit("current_editions"):
        stream_workbook_ingest(spark, str(tmp_path), output_dir)
    awkward.write_table(input_dir / "second.parquet", "workbooks", files[1::2])
    result_df = stream_workbook_ingest(spark, str(tmp_path), output_dir)

    validity_flags = defaultdict(list)
    for workbook in books_in(data_dir):
        validity_flags[workbook.region_id, workbook.series].append(
            workbook.status == "ok"
        )
    details = {
        key: (
            wb.workbook_id,
            wb.edition_year,
            len(wb.rows),
            sum(map(len, wb.rows.values())),
        )
        for key, wb in get_current_workbooks(data_dir).items()
    }
    expected = [
        (*key, flags.count(True), flags.count(False), *details.get(key, [None] * 4))
        for key, flags in validity_flags.items()
    ]
    assert_rows(result_df, expected)
    assert_rows(
        StoredTable(spark, f"{output_dir}/workbook_cells").read(),
        expected_cells(data_dir),
    )
    assert_quarantined(spark, output_dir, data_dir)


def test_stream_resumes_download_folder_ingestion_after_restart(spark, tmp_path):
    download_dir = tmp_path / "my downloads"
    output_dir = str(tmp_path / "output")
    (download_dir / "late").mkdir(parents=True)

    def write_workbook(name, sheet, header_row, heading, value):
        rows = [
            ["Line", "Filter", "County", "Jurisdiction", heading],
            [1, 1, "King", "King County", value],
        ]
        (download_dir / name).write_bytes(
            xlsx_files.build_workbook(sheet, header_row, rows)
        )

    def run_stream():
        return stream_workbook_ingest(
            spark, str(download_dir), output_dir, region_id=7
        ).drop("workbook_id")

    write_workbook("first.xlsx", "Population", 5, "2023 Population Estimate", 130)
    (download_dir / "notes.txt").write_text("not a workbook")
    with stopping_before_commit("current_editions"):
        run_stream()
    write_workbook(
        "late/older edition", "Population", 5, "2021 Population Estimate", 125
    )
    write_workbook(
        "population.xlsx",
        "Housing Units",
        4,
        "2020 Census Count of Total Housing Units",
        40,
    )

    expected = [
        (7, "postcensal", 2, 0, 2023, 1, 5),
        (7, "housing", 1, 0, 2020, 1, 5),
        (7, None, 0, 1, *[None] * 3),
    ]
    assert_rows(run_stream(), expected)
    cells_df = spark.read.parquet(f"{output_dir}/workbook_cells").filter(
        "column_no = 5"
    )
    assert_rows(cells_df.select("cell_text"), [("130",), ("125",), ("40",)])
    assert_rows(
        spark.read.parquet(f"{output_dir}/unusable_workbooks").select("xlsx_bytes"),
        [(b"not a workbook",)],
    )
    batch_df = read_download_folders(spark, [(str(download_dir), 7)]).select(
        "workbook_id", "file_name", "received_at"
    )
    received_df = spark.read.parquet(f"{output_dir}/received_files").select(
        batch_df.columns
    )
    assert sorted(received_df.collect()) == sorted(batch_df.collect())


def test_stream_rejects_output_dir_inside_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="its own output"):
        stream_workbook_ingest(spark, str(tmp_path), f"{tmp_path}/output")
