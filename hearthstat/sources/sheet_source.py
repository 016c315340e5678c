"""Spark data source for the sheets of downloaded workbooks, with filter pushdown into the decoder.

Spark cannot push a filter through ``mapInArrow``, so every row would be converted and sent to the
JVM only to be dropped there. This source pushes down predicates on the series and label columns,
and can prune columns by heading.
"""

import operator
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.sources import task_files, workbooks, xlsx
from hearthstat.sources.downloads import repartition_by_size, read_download_folders
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.workbooks import FILE_KEY, LABEL_COLUMNS, LAYOUTS
from hearthstat.sources.workspace import materialize, scratch_folder, ship_package

_LABEL_BY_COLUMN = {(name,): label for label, name in LABEL_COLUMNS.items()}
_SHEET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(FILE_KEY, pa.int64()),
        "series": pa.string(),
        "row_id": pa.int64(),
        **dict.fromkeys(LABEL_COLUMNS.values(), pa.string()),
        "cells": pa.list_(
            pa.struct({"heading": pa.string(), "cell_text": pa.string()})
        ),
    }
)
# Supported filter types, mapped to functions that compare a non-null string with the filter's value.
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.In: lambda text, values: text in values,
    api.IsNotNull: lambda text, _: True,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def scan_sheets(
    manifest_df: DataFrame,
    condition: Column | None = None,
    headings_with: str | None = None,
) -> DataFrame:
    """Materialize the sheet rows matching ``condition``, reading each file for every series whose header it has.

    If ``headings_with`` is set, keep only the cells whose heading contains that text (case-insensitive).
    """
    return materialize(
        load_sheets(manifest_df, headings_with).where(
            F.lit(True) if condition is None else condition
        ),
        "sheets",
    )


def load_sheets(manifest_df: DataFrame, headings_with: str | None = None) -> DataFrame:
    """Load the data source as a DataFrame that is only safe to scan once. Prefer `scan_sheets`.

    Spark 4.1 keeps the filters that it last pushed into a loaded Python source, and would apply
    them to every other scan of the same DataFrame.
    """
    spark = manifest_df.sparkSession
    manifest_dir = scratch_folder(manifest_df.sparkSession, "manifest")
    repartition_by_size(manifest_df, workbooks.BYTES_PER_TASK).select(
        *FILE_KEY, "address"
    ).write.parquet(manifest_dir)
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SheetSource)
    reader = spark.read.format(SheetSource.name()).option(
        "headings_with", headings_with or ""
    )
    return reader.option("manifest", Folder(spark, manifest_dir).address()).load()


def read_sheet(
    spark: SparkSession,
    path: str,
    series: str,
    condition: Column | None = None,
    headings_with: str | None = None,
) -> DataFrame:
    """Read one XLSX file, or the latest valid edition in a directory, as a sheet table for the reports.

    All files are validated first by reading only their headers. Only the latest is then scanned with `scan_sheets`.
    """
    files_df = read_download_folders(spark, [(path, 0)]).withColumn(
        "series", F.lit(series)
    )
    headers_df = materialize(
        workbooks.open_workbooks(files_df, workbooks.HEADER_ONLY_REQUESTS),
        "workbook-headers",
    )
    statuses = headers_df.agg(F.collect_set("status")).first()[0]
    if "ok" not in statuses:
        raise ValueError(
            f"no usable {series} workbook at {path}: {', '.join(sorted(statuses)) or 'no files'}"
        )
    latest_df = files_df.join(
        workbooks.get_latest_files(headers_df), list(FILE_KEY), "left_semi"
    )
    return scan_sheets(
        latest_df,
        (F.col("series") == series) & (True if condition is None else condition),
        headings_with,
    )


class SheetSource(api.DataSource):
    """Reads the files listed in the ``manifest`` Parquet directory, with one task per manifest part file."""

    @classmethod
    def name(cls) -> str:
        return "workbook_sheets"

    def schema(self) -> StructType:
        return from_arrow_schema(_SHEET_SCHEMA)

    def reader(self, schema: StructType) -> "SheetReader":
        return SheetReader(
            self.options["manifest"], self.options.get("headings_with", "")
        )


class SheetReader(api.DataSourceReader):
    """Reads sheet rows, translating pushed-down filters into decoder requests."""

    def __init__(self, manifest_uri: str, headings_with: str):
        self._manifest = manifest_uri
        self._requests = {
            series: layout.request(headings_with=headings_with)
            for series, layout in LAYOUTS.items()
        }

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        """Push down supported filters on the series and label columns, and yield the rest for Spark to evaluate."""
        for pushed in filters:
            if type(pushed) not in _COMPARISONS or pushed.attribute not in {
                ("series",),
                *_LABEL_BY_COLUMN,
            }:
                yield pushed
                continue
            predicate = partial(_matches_filter, pushed)
            if pushed.attribute == ("series",):
                self._requests = {
                    series: request
                    for series, request in self._requests.items()
                    if predicate(series)
                }
            else:
                self._add_test(_LABEL_BY_COLUMN[pushed.attribute], predicate)

    def partitions(self) -> list[api.InputPartition]:
        return [
            api.InputPartition(address)
            for address in task_files.list_parquet_parts(self._manifest)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        for manifest_row in task_files.read_parquet_part(partition.value).to_pylist():
            for blocks in xlsx.read_blocks(
                task_files.content_of(manifest_row["address"]), self._requests
            ):
                if rows := [
                    row
                    for block in blocks.to_pylist()
                    for row in _sheet_rows(manifest_row, block)
                ]:
                    yield pa.RecordBatch.from_pylist(rows, _SHEET_SCHEMA)

    def _add_test(self, label: str, predicate: Callable[[str], bool]) -> None:
        for series, request in self._requests.items():
            self._requests[series] = request._replace(
                row_tests=(*request.row_tests, (label, predicate))
            )


def _matches_filter(pushed: api.Filter, text: str) -> bool:
    return _COMPARISONS[type(pushed)](text, getattr(pushed, "value", None))


def _sheet_rows(manifest_row: dict, block: dict) -> Iterator[dict]:
    for row in block["rows"] or ():
        cells = list(zip(block["header"], row["texts"]))
        # If a label column is duplicated, use the leftmost one.
        labels = {
            LABEL_COLUMNS[heading]: text
            for heading, text in reversed(cells)
            if heading in LABEL_COLUMNS
        }
        value_cells = [cell for cell in cells if cell[0] not in LABEL_COLUMNS]
        yield manifest_row | labels | {
            "series": block["series"],
            "row_id": row["row_no"],
            "cells": value_cells,
        }
