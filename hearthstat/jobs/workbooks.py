"""Jobs on downloaded XLSX workbooks. Files that cannot be used go to the table ``unusable_workbooks``.

``data_dir`` holds the tables ``workbooks`` and ``region_counties``, or else is itself a folder of
files, under any names. Those are taken as the downloads of one region with the given ``counties``.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.numeric import parse_number
from hearthstat.functions.places import COUNTY_TOTAL, HOME_REGION
from hearthstat.operators.reshape import explode_valid_cells
from hearthstat.plans import (
    audits,
    coercion,
    editions,
    housing,
    incremental,
    population,
)
from hearthstat.sources import workbooks
from hearthstat.sources.downloads import read_download_folders
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.sheet_source import scan_sheets
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.tables import read_table
from hearthstat.sources.workspace import materialize
from hearthstat.sources.xlsx import ReadRequest

REGIONS_PER_RUN = 16


def _has_workbooks_table(spark: SparkSession, data_dir: str) -> bool:
    return "workbooks.parquet" in Folder(spark, data_dir)


def _files(
    spark: SparkSession, data_dir: str, region_id: int = 0, series: Sequence[str] = ()
) -> DataFrame:
    if not _has_workbooks_table(spark, data_dir):
        return read_download_folders(spark, [(data_dir, region_id)])
    files = read_table(spark, data_dir, "workbooks")
    return files.filter(F.col("series").isin(*series)) if series else files


def _decode_files(
    files: DataFrame,
    output: OutputFolder,
    requests: Mapping[str, ReadRequest] = workbooks.ALL_ROWS_REQUESTS,
) -> DataFrame:
    """Decode each file once and return the materialized blocks. Quarantine unusable files with their raw bytes."""
    blocks = materialize(workbooks.open_workbooks(files, requests), "workbook-blocks")
    output.set_aside("unusable_workbooks", workbooks.find_unusable_files(blocks, files))
    return blocks


def _assign_counties_to_regions(
    spark: SparkSession, regions: Iterable[int], counties: Iterable[str]
) -> DataFrame:
    regions_df = spark.sql("SELECT 1").select(
        F.explode(F.lit(list(regions)).cast("array<long>")).alias("region_id")
    )
    return regions_df.withColumn(
        "county", F.explode(F.lit(list(counties)).cast("array<string>"))
    )


def _load_region_members(
    spark: SparkSession, data_dir: str, region_id: int, counties: Iterable[str]
) -> DataFrame:
    if _has_workbooks_table(spark, data_dir):
        return read_table(spark, data_dir, "region_counties")
    return _assign_counties_to_regions(spark, [region_id], counties)


def _build_population_estimates(
    latest_blocks: DataFrame, region_members: DataFrame
) -> DataFrame:
    intercensal, postcensal = (
        workbooks.as_sheet(latest_blocks, series)
        for series in ("intercensal", "postcensal")
    )
    return population.splice_region_sheets(intercensal, postcensal, region_members)


def _build_housing_stock(
    latest_blocks: DataFrame, region_members: DataFrame
) -> DataFrame:
    return housing.stock_by_region(
        workbooks.as_sheet(latest_blocks, "housing"), region_members
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every non-empty data cell of every usable workbook, with its position and heading.

    When reading a folder of raw files, unusable files are quarantined in ``output_dir``.
    """
    files = _files(spark, data_dir)
    if _has_workbooks_table(spark, data_dir):
        return workbooks.explode_non_empty_cells(workbooks.open_workbooks(files))
    return workbooks.explode_non_empty_cells(
        _decode_files(files, OutputFolder(spark, output_dir, "workbook-scan"))
    )


def workbook_intake_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each workbook before use: its status, its rows and years, and whether it is a duplicate download.

    The ``downloaded_files`` table maps each ID to its file name, series and edition.
    """
    files = _files(spark, data_dir)
    inventory = materialize(
        workbooks.build_inventory(workbooks.open_workbooks(files)), "inventory"
    )
    output = OutputFolder(spark, output_dir, "workbook-intake")
    output.table("downloaded_files").replace(workbooks.build_file_list(inventory))
    output.set_aside(
        "unusable_workbooks", workbooks.find_unusable_files(inventory, files)
    )
    return audits.audit_workbooks(inventory)


def population_trend_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    decimals: int = 0,
    output_dir: str | None = None,
    region_id: int = 0,
    counties: Iterable[str] = HOME_REGION.counties,
) -> DataFrame:
    """Build the population report for each region from its latest usable workbook editions."""
    files = _files(spark, data_dir, region_id, ["intercensal", "postcensal"])
    requests = workbooks.county_total_requests(
        None if _has_workbooks_table(spark, data_dir) else (counties := list(counties))
    )
    latest_blocks = workbooks.current_editions(
        _decode_files(
            files, OutputFolder(spark, output_dir, "workbook-reports"), requests
        )
    )
    estimates = _build_population_estimates(
        latest_blocks, _load_region_members(spark, data_dir, region_id, counties)
    )
    return population.trend_with_total(estimates, ["region_id"], decimals)


def housing_stock_trend_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    decimals: int = 0,
    output_dir: str | None = None,
    region_id: int = 0,
    counties: Iterable[str] = HOME_REGION.counties,
) -> DataFrame:
    """Build the housing report for each region from its latest usable workbook edition."""
    files = _files(spark, data_dir, region_id, ["housing"])
    requests = workbooks.county_total_requests(
        None if _has_workbooks_table(spark, data_dir) else (counties := list(counties))
    )
    latest_blocks = workbooks.current_editions(
        _decode_files(
            files, OutputFolder(spark, output_dir, "workbook-reports"), requests
        )
    )
    stock = _build_housing_stock(
        latest_blocks, _load_region_members(spark, data_dir, region_id, counties)
    )
    return housing.trend_with_total(stock, ["region_id"], decimals)


def folder_reports_publish(
    spark: SparkSession,
    folders: Iterable[str],
    regions: Iterable[int] | None = None,
    region_counties: str | None = None,
    counties: Iterable[str] = HOME_REGION.counties,
    decimals: int = 0,
    output_dir: str | None = None,
    max_coerced_share: float = 1.0,
) -> DataFrame:
    """Publish the population and housing reports from folders of downloaded files, and return both in long format.

    ``regions`` gives each folder's region ID, 0 by default. ``region_counties`` is the path to the region-county
    mapping table; without it, every region has the same ``counties``. The ``downloaded_files`` table lists
    every file with its series, edition and any reason for exclusion. Neither report is published if the share
    of non-numeric cells in either exceeds ``max_coerced_share``; the ``cell_counts`` table records the counts.
    """
    sources = _pair_folders_with_regions(folders, regions)
    counties = list(counties)
    coercion_threshold = coercion.to_exact_fraction(max_coerced_share)
    if region_counties:
        region_members = spark.read.parquet(region_counties)
        requests = workbooks.county_total_requests()
    else:
        region_members = _assign_counties_to_regions(
            spark, {region_id for _, region_id in sources}, counties
        )
        requests = workbooks.county_total_requests(counties)

    output = OutputFolder(spark, output_dir, "folder-reports")
    blocks = _decode_files(read_download_folders(spark, sources), output, requests)
    output.table("downloaded_files").replace(workbooks.build_file_list(blocks))
    latest_blocks = workbooks.current_editions(blocks)
    estimates, population_cell_counts = coercion.store_with_cell_counts(
        _build_population_estimates(latest_blocks, region_members), "population"
    )
    stock, housing_cell_counts = coercion.store_with_cell_counts(
        _build_housing_stock(latest_blocks, region_members), "housing"
    )
    cell_counts = {"population": population_cell_counts, "housing": housing_cell_counts}
    coercion.enforce_coercion_threshold(coercion_threshold, cell_counts)

    population_table = output.table("population_trend")
    housing_table = output.table("housing_stock_trend")
    population_table.replace(
        population.trend_with_total(estimates, ["region_id"], decimals)
    )
    housing_table.replace(housing.trend_with_total(stock, ["region_id"], decimals))
    output.table("cell_counts").replace(coercion.cell_counts_to_df(spark, cell_counts))
    return _unpivot_report(population_table.read(), ["population"]).union(
        _unpivot_report(housing_table.read(), housing.TYPES_AND_TOTAL)
    )


def _pair_folders_with_regions(
    folders: Iterable[str], regions: Iterable[int] | None
) -> list[tuple[str, int]]:
    folders = list(folders)
    regions = [0] * len(folders) if regions is None else list(regions)
    if len(regions) != len(folders):
        raise ValueError(f"there are {len(folders)} folders but {len(regions)} regions")
    return list(zip(folders, regions))


def folder_sheet_extract(
    spark: SparkSession,
    folders: Iterable[str],
    regions: Iterable[int] | None = None,
    series: str = "postcensal",
    summary_levels: Iterable[str] = (COUNTY_TOTAL,),
    counties: Iterable[str] | None = None,
    headings_with: str | None = None,
) -> DataFrame:
    """Extract estimates for selected places from every downloaded edition of a series, to compare across editions.

    Reads only rows matching ``summary_levels`` (the intercensal series has none) and ``counties``, and only
    columns whose heading contains ``headings_with``. Files outside the series produce no rows.
    """
    if series not in workbooks.LAYOUTS:
        raise ValueError(f"the series must be one of {', '.join(workbooks.LAYOUTS)}")
    layout = workbooks.LAYOUTS[series]
    predicate = F.col("series") == series
    if "Filter" in layout.labels:
        predicate &= F.col("filter_code").isin(list(summary_levels))
    if counties is not None:
        predicate &= F.col("county").isin(list(counties))
    sheet_rows = scan_sheets(
        read_download_folders(spark, _pair_folders_with_regions(folders, regions)),
        predicate,
        headings_with,
    )
    id_columns = [
        "region_id",
        "workbook_id",
        "row_id",
        "county",
        "jurisdiction",
        "year",
        "measure",
    ]
    return explode_valid_cells(sheet_rows, layout.forms).select(
        *id_columns, parse_number("cell_text").alias("estimate")
    )


def _unpivot_report(report: DataFrame, measures: Sequence[str]) -> DataFrame:
    def build_measure_struct(measure: str) -> Column:
        value_columns = (
            F.col(measure + suffix).alias("estimate" + suffix)
            for suffix in ("", "_chg", "_per")
        )
        return F.struct(F.lit(measure).alias("measure"), *value_columns)

    with_total_share = report.withColumn("total_per", F.lit(None).cast("double"))
    return with_total_share.select(
        "region_id",
        "year",
        "geography",
        F.inline(F.array(*map(build_measure_struct, measures))),
    )


def workbook_edition_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region_id: int = 0,
) -> DataFrame:
    """Find the published values revised by each region's latest edition, which restate history in its reports."""
    files = _files(spark, data_dir, region_id, editions.PLACE_SERIES)
    return editions.find_revisions(
        _decode_files(files, OutputFolder(spark, output_dir, "workbook-revisions"))
    )


def workbook_edition_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    region_id: int = 0,
) -> DataFrame:
    """Upsert workbooks, in arrival order, into a table of current estimates per place, year and measure.

    Files are processed in ``batches`` of roughly equal size, each committed before the next begins.
    """
    files = _files(spark, data_dir, region_id, editions.PLACE_SERIES)
    output = OutputFolder(spark, output_dir, "workbook-editions")
    table = output.bucketed_table("current_estimates", "region_id", REGIONS_PER_RUN)
    decoded_batches = []
    for batch in _batch_by_arrival_time(files, batches):
        decoded_batches.append(
            materialize(workbooks.open_workbooks(batch), "workbook-blocks")
        )
        incremental.merge_editions(table, decoded_batches[-1])
    output.set_aside(
        "unusable_workbooks",
        workbooks.find_unusable_files(
            reduce(DataFrame.unionByName, decoded_batches), files
        ),
    )
    return table.read()


def _batch_by_arrival_time(files: DataFrame, batches: int) -> list[DataFrame]:
    """Batch files by filtering directly on ``received_at``, so Parquet predicate pushdown can skip other files' bytes."""
    received_at = F.col("received_at")
    quantiles = F.percentile_approx(
        received_at, [i / batches for i in range(batches)]
    ).cast("array<string>")
    cutoffs = sorted(set((files.agg(quantiles).first()[0] or [])[1:]))
    cutoff_filters = [
        F.lit(False),
        *(
            received_at <= F.lit(cutoff).cast(files.schema["received_at"].dataType)
            for cutoff in cutoffs
        ),
    ]
    return [
        files.filter(~previous_filter & current_filter)
        for previous_filter, current_filter in pairwise([*cutoff_filters, F.lit(True)])
    ]
