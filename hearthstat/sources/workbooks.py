"""Read XLSX files into DataFrames.

`open_workbooks` decodes each file on an executor into *blocks*: records with the file's
metadata, status, header and a bounded chunk of data rows. The other functions derive views
from those blocks, so a job that needs several views decodes once and materializes the blocks.

Input rows come from either the workbooks table (file contents) or a manifest (file paths).
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from operator import contains, methodcaller

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions import headings
from hearthstat.functions.places import COUNTY_SUFFIX, COUNTY_TOTAL
from hearthstat.operators.joins import salted_join
from hearthstat.operators.sizes import estimate_task_count
from hearthstat.sources import task_files, xlsx
from hearthstat.sources.downloads import repartition_by_size, is_manifest, with_contents
from hearthstat.sources.workspace import materialize, ship_package

# Serialize the decoder with each task so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

BYTES_PER_TASK = 16 << 20
FILE_COLUMNS = (
    "workbook_id",
    "region_id",
    "series",
    "edition_year",
    "file_name",
    "received_at",
)
FILE_KEY = ("workbook_id", "region_id")
SHEET_KEY = [*FILE_KEY, "series"]
STATUSES = ("unreadable", "no_sheet", "bad_header", "no_years", "ok")
LABEL_COLUMNS = {
    "Line": "line_no",
    "Filter": "filter_code",
    "County": "county",
    "Jurisdiction": "jurisdiction",
}


@dataclass(frozen=True)
class WorkbookLayout:
    """The sheet and header layout shared by the workbooks of one series."""

    sheet_name: str
    header_row: int
    labels: tuple[str, ...]
    forms: headings.HeadingPatterns

    def request(
        self, headings_with: str | None = None, **predicates: Callable[[str], bool]
    ) -> xlsx.ReadRequest:
        """Build a read request for the decoder, with row predicates keyed by column label."""
        filter_args = tuple(predicates.items()), headings_with, tuple(LABEL_COLUMNS)
        return xlsx.ReadRequest(
            self.sheet_name, self.header_row, self.labels, *filter_args
        )


# Sheet name, header row and required labels of each published series.
LAYOUTS = {
    "intercensal": WorkbookLayout(
        "Population", 4, ("County",), headings.INTERCENSAL_HEADINGS
    ),
    "postcensal": WorkbookLayout(
        "Population",
        5,
        ("Filter", "County", "Jurisdiction"),
        headings.POSTCENSAL_HEADINGS,
    ),
    "housing": WorkbookLayout(
        "Housing Units",
        4,
        ("Line", "Filter", "County", "Jurisdiction"),
        headings.HOUSING_HEADINGS,
    ),
}
ALL_ROWS_REQUESTS = {series: layout.request() for series, layout in LAYOUTS.items()}
HEADER_ONLY_REQUESTS = {
    series: layout.request(County=partial(contains, ()))
    for series, layout in LAYOUTS.items()
}


def county_total_requests(
    counties: Iterable[str] | None = None,
) -> dict[str, xlsx.ReadRequest]:
    """Build requests for the total rows of ``counties`` (default: all). The filter is pushed down to the decoder."""
    is_county = bool
    is_county_jurisdiction = methodcaller("endswith", COUNTY_SUFFIX)
    if counties is not None:
        names = frozenset(counties)
        is_county = partial(contains, names)
        is_county_jurisdiction = partial(
            contains, {name + COUNTY_SUFFIX for name in names}
        )
    return {
        "intercensal": LAYOUTS["intercensal"].request("population", County=is_county),
        "postcensal": LAYOUTS["postcensal"].request(
            "population", County=is_county, Filter=COUNTY_TOTAL.__eq__
        ),
        # A footnote marker can appear anywhere in a housing heading, so columns can't be pruned by substring.
        "housing": LAYOUTS["housing"].request(Jurisdiction=is_county_jurisdiction),
    }


def _by_series(value_fn: Callable[[WorkbookLayout], object]) -> Column:
    """Apply ``value_fn`` to the layout of each row's series; null for an unknown series."""
    series = F.col("series")
    return F.coalesce(
        *(F.when(series == name, value_fn(layout)) for name, layout in LAYOUTS.items())
    )


def _header_years() -> Column:
    return F.transform(
        "header", lambda heading: _by_series(lambda layout: layout.forms.year(heading))
    )


def open_workbooks(
    files: DataFrame, requests: Mapping[str, xlsx.ReadRequest] = ALL_ROWS_REQUESTS
) -> DataFrame:
    """Decode each file into blocks, tagged with the first of `STATUSES` that applies. Corrupt files don't fail the job.

    A file with a null series is tried as every series. A null edition defaults to the latest year
    in the headings; if there is none, the status is ``no_years``.
    """
    if is_manifest(files):
        ship_package(files.sparkSession)
        partitioned = repartition_by_size(files, BYTES_PER_TASK)
        source_col = "address"
        fetch = task_files.content_of
    else:
        # Decoding a file costs about 100x more than shuffling it, so repartition first to balance the tasks.
        partitioned = files.repartition(
            estimate_task_count(files, BYTES_PER_TASK), *FILE_KEY
        )
        source_col = "xlsx_bytes"
        fetch = None
    passthrough_cols = [name for name in FILE_COLUMNS if name != "series"]
    blocks = partitioned.select(*passthrough_cols, "series", source_col).mapInArrow(
        partial(xlsx.decode_batches, requests=requests, fetch=fetch),
        f"{files.select(passthrough_cols).schema.toDDL()}, {xlsx.BLOCK_SCHEMA}",
    )
    with_edition = blocks.withColumn(
        "edition_year", F.coalesce("edition_year", F.array_max(_header_years()))
    )
    status = F.coalesce(
        "problem", F.when(F.col("edition_year").isNull(), "no_years"), F.lit("ok")
    )
    return with_edition.select(
        *FILE_COLUMNS,
        "digest",
        status.alias("status"),
        "header",
        "header_columns",
        "rows",
    )


def is_usable() -> Column:
    """Return a predicate for blocks or inventory rows whose file is readable as that series."""
    return F.col("status") == "ok"


def _status_rank() -> Column:
    return F.array_position(F.lit(list(STATUSES)), F.col("status")).cast("int")


def best_status() -> Column:
    """Aggregate a file's blocks or inventory rows to its highest-ranked status across all series."""
    return F.element_at(F.lit(list(STATUSES)), F.max(_status_rank())).alias("status")


def find_unusable_files(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``files`` that are not usable as any series, with their contents and status."""
    # Materialize so the optimizer knows the size. A small result is broadcast, which avoids shuffling file contents.
    rejected = materialize(
        blocks.groupBy(*FILE_KEY).agg(best_status()).filter(~is_usable()),
        "rejected-workbooks",
    )
    unusable = files.join(rejected, list(FILE_KEY))
    if is_manifest(files):
        unusable = with_contents(repartition_by_size(unusable, BYTES_PER_TASK))
    return unusable.select(*FILE_COLUMNS, "xlsx_bytes", "status")


def build_file_list(blocks: DataFrame) -> DataFrame:
    """List each file once per matching series (once if none match), with any reason it is excluded from reports."""
    edition = F.when(is_usable(), F.struct("series", "edition_year"))
    per_file = blocks.groupBy(*FILE_KEY, "file_name").agg(
        best_status(), F.collect_set(edition).alias("editions")
    )
    per_series = per_file.select(
        *FILE_KEY, "file_name", "status", F.inline_outer("editions")
    )
    reason = F.when(~is_usable(), F.col("status")).when(
        F.col("is_current").isNull(), "superseded"
    )
    flagged = per_series.join(
        get_latest_files(blocks).withColumn("is_current", F.lit(True)),
        SHEET_KEY,
        "left",
    )
    return flagged.select(
        *FILE_KEY, "file_name", "series", "edition_year", reason.alias("left_out")
    )


def build_inventory(blocks: DataFrame) -> DataFrame:
    """Return one row per file and attempted series, with row count, non-empty cell count and year range if usable."""
    years, usable = _header_years(), is_usable()
    return blocks.groupBy(*FILE_COLUMNS, "digest", "status").agg(
        F.sum(F.when(usable, F.size("rows"))).alias("data_rows"),
        F.sum(F.when(usable, F.size(F.array_compact(F.flatten("rows.texts"))))).alias(
            "cell_count"
        ),
        F.min(F.when(usable, F.array_min(years))).alias("first_year"),
        F.max(F.when(usable, F.array_max(years))).alias("last_year"),
    )


def get_recognized_files(blocks: DataFrame) -> DataFrame:
    """Return the usable rows of `build_inventory`, plus one row per unusable file with its original series."""
    file_window = Window.partitionBy(*FILE_KEY)
    ranked = build_inventory(blocks).withColumns(
        {
            "tries": F.count("*").over(file_window),
            "rank": F.row_number().over(
                file_window.orderBy(_status_rank().desc(), "series")
            ),
        }
    )
    series = F.when(is_usable() | (F.col("tries") == 1), F.col("series"))
    return (
        ranked.filter(is_usable() | (F.col("rank") == 1))
        .withColumn("series", series)
        .drop("tries", "rank")
    )


def get_latest_files(blocks: DataFrame) -> DataFrame:
    """Return the `SHEET_KEY` of the latest usable edition per region and series, breaking ties by highest id."""
    latest_id = F.max_by("workbook_id", F.struct("edition_year", "workbook_id"))
    return (
        blocks.filter(is_usable())
        .groupBy("region_id", "series")
        .agg(latest_id.alias("workbook_id"))
    )


def current_editions(blocks: DataFrame) -> DataFrame:
    """Return the blocks of the files selected by `get_latest_files`."""
    return filter_blocks(blocks, get_latest_files(blocks))


def filter_blocks(blocks: DataFrame, sheet_keys: DataFrame) -> DataFrame:
    """Semi-join ``blocks`` to ``sheet_keys`` on `SHEET_KEY`. The keys are materialized to avoid recomputing them."""
    # Salts are derived from numeric columns, so adding this one spreads a very large file's blocks across tasks.
    with_first_row = blocks.withColumn("first_row", F.get("rows.row_no", 0))
    return salted_join(
        with_first_row,
        materialize(sheet_keys.select(SHEET_KEY), "chosen-workbooks"),
        SHEET_KEY,
        "left_semi",
    )


def _explode_data_rows(blocks: DataFrame) -> DataFrame:
    has_header = F.col("status").isin("no_years", "ok")
    return blocks.filter(has_header).select(
        *FILE_COLUMNS, "header", "header_columns", F.inline("rows")
    )


def explode_non_empty_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header, with its position and dot-separated heading."""
    cells = _explode_data_rows(blocks).select(
        "*", F.posexplode("texts").alias("offset", "cell_text")
    )
    other_column = F.get("other_columns", F.col("offset") - F.size("header"))
    return cells.filter(F.col("cell_text").isNotNull()).select(
        "workbook_id",
        "row_no",
        F.coalesce(F.get("header_columns", "offset"), other_column).alias("column_no"),
        headings.spaces_to_dots(F.get("header", "offset")).alias("heading"),
        "cell_text",
    )


def as_sheet(blocks: DataFrame, series: str) -> DataFrame:
    """Convert one series' data rows to the sheet table schema, so that the same plans can read either source."""
    labels = [
        F.get("texts", F.array_position("header", label).cast("int") - 1).alias(name)
        for label, name in LABEL_COLUMNS.items()
    ]
    cells = F.arrays_zip(
        F.col("header").alias("heading"), F.col("texts").alias("cell_text")
    )
    rows = _explode_data_rows(blocks.filter(F.col("series") == series))
    return rows.select(
        *FILE_COLUMNS,
        F.col("row_no").cast("bigint").alias("row_id"),
        *labels,
        cells.alias("cells"),
    )
