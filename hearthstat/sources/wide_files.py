"""Reader for directories of wide-format population Parquet files whose year columns differ between files.

Spark infers a directory's schema from one file, and so drops the other files' years. Schema merging
keeps them, but cannot distinguish a missing column from a null cell. The footers are therefore
compared first, and each row then stores the year columns of its source file as ``cells``.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthstat.functions.headings import HeadingPatterns
from hearthstat.sources.downloads import to_manifest, repartition_by_size, list_files
from hearthstat.sources.task_files import open_file
from hearthstat.sources.workbooks import LABEL_COLUMNS
from hearthstat.sources.workspace import materialize

BYTES_PER_TASK = 64 << 20
ROWS_PER_BATCH = 4096

# Words allowed alongside the year in a population column name.
_YEAR_WORDS = {
    "census",
    "count",
    "estimate",
    "intercensal",
    "of",
    "pop",
    "population",
    "postcensal",
    "total",
    "year",
}
# Non-data files left by writers: temporary directories and Parquet summary metadata.
_IGNORED_PATH_PATTERN = r"/_temporary/|/_(common_)?metadata\z"
_FOOTER_SCHEMA = "columns map<string, string>, years array<int>, first_rows array<long>"
_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "row_no": pa.int64(),
        "row_id": pa.int64(),
        **dict.fromkeys(LABEL_COLUMNS.values(), pa.string()),
        "cells": pa.list_(pa.struct({"year": pa.int32(), "cell_text": pa.string()})),
    }
)


def year_of_column(name: str) -> int | None:
    """The year of a population column such as ``2021 Population Estimate¹`` or ``pop_2021``; None for any other."""
    numbers = re.findall("[0-9]+", name)
    words = re.findall(r"[^\W0-9_¹]+", name.lower())
    return (
        int(numbers[0])
        if len(numbers) == 1 and len(numbers[0]) == 4 and _YEAR_WORDS.issuperset(words)
        else None
    )


class WideParquetFolder:
    """Reads the Parquet files under ``path`` recursively, regardless of name. ``years`` is the union of their years.

    Raises a ``ValueError`` naming a column whose type differs between files, or a file that is not Parquet.
    Hidden non-Parquet files, such as markers and checksums, are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        files_df = to_manifest(list_files(spark, [(path, 0)])).where(
            ~F.col("file_name").rlike(_IGNORED_PATH_PATTERN)
        )
        repartitioned_df = repartition_by_size(
            files_df.select("workbook_id", "file_name", "address", "size"),
            BYTES_PER_TASK,
        )
        footers_df = materialize(
            repartitioned_df.mapInArrow(
                _with_footers, f"{repartitioned_df.schema.toDDL()}, {_FOOTER_SCHEMA}"
            ),
            "footers",
        )
        if invalid_file := footers_df.where(
            F.isnull("columns") & ~F.col("file_name").rlike(r"/[._][^/]*\z")
        ).head():
            raise ValueError(f"{invalid_file.file_name} is not a Parquet file")
        self._footers = footers_df.where(F.isnotnull("columns"))
        self._refuse_clashes()
        years_df = self._footers.select(F.explode("years").alias("year"))
        self.years = sorted(years_df.agg(F.collect_set("year")).first()[0])

    def rows(self) -> DataFrame:
        """Return all rows with row_id, the four labels and ``cells``: a (year, cell_text) per year column in the file.

        Labels missing from a file are null. Missing row IDs are derived from the file ID and row position.
        """
        row_groups_df = self._footers.select(
            "workbook_id",
            "address",
            F.try_divide("size", F.size("first_rows")).cast("long").alias("size"),
            F.posexplode("first_rows").alias("row_group", "first_row"),
        )
        rows_df = repartition_by_size(
            row_groups_df, BYTES_PER_TASK, "row_group"
        ).mapInArrow(_read_row_batches, from_arrow_schema(_ROW_SCHEMA))
        fallback_id = F.shiftleft(F.shiftrightunsigned("workbook_id", 33), 32) + F.col(
            "row_no"
        )
        return rows_df.withColumn("row_id", F.coalesce("row_id", fallback_id)).drop(
            "workbook_id", "row_no"
        )

    def as_sheet(self, heading_patterns: HeadingPatterns) -> DataFrame:
        """Return `rows` as a population sheet table for the reports, with headings built from ``heading_patterns``."""
        measure_text = next(iter(heading_patterns.measures))
        template = (
            f"%04d{measure_text}"
            if heading_patterns.year_first
            else f"{measure_text}%04d"
        )
        headings = F.transform(
            "cells.year", lambda year: F.format_string(template, year)
        ).alias("heading")
        return self.rows().withColumn(
            "cells", F.arrays_zip(headings, F.col("cells.cell_text").alias("cell_text"))
        )

    def _refuse_clashes(self) -> None:
        column_types_df = self._footers.select(
            "file_name", F.explode("columns").alias("name", "type")
        )
        examples_df = column_types_df.groupBy("name", "type").agg(
            F.concat_ws(" in ", "type", F.min("file_name")).alias("example")
        )
        per_column_df = examples_df.groupBy("name").agg(
            F.sort_array(F.collect_list("example")).alias("examples")
        )
        if (
            conflict := per_column_df.where(F.size("examples") > 1)
            .orderBy("name")
            .head()
        ):
            raise ValueError(
                f"the types of the column {conflict.name!r} clash: it is {' but '.join(conflict.examples)}"
            )


def _with_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "columns": pa.map_(pa.string(), pa.string()),
        "years": pa.list_(pa.int32()),
    }
    footer_type = pa.struct(fields | {"first_rows": pa.list_(pa.int64())})
    for batch in batches:
        footers = pa.array(
            [_read_footer(address) for address in batch["address"].to_pylist()],
            footer_type,
        )
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *footers.flatten()],
            [*batch.schema.names, *footer_type.names],
        )


def _read_footer(address: str) -> dict:
    """Read the column types, years and row group offsets from a Parquet footer, or return {} if it is invalid.

    An all-null column may be untyped. Such columns are left out of the types, so they never cause a conflict.
    """
    try:
        with open_file(address) as file:
            footer = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return {}
    schema = footer.schema.to_arrow_schema()
    row_counts = [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
    return {
        "columns": {
            field.name: _type_name(field.type)
            for field in schema
            if field.type != pa.null()
        },
        "years": list(_year_columns(schema.names)),
        "first_rows": np.cumsum([0, *row_counts])[:-1],
    }


def _type_name(data_type: pa.DataType) -> str:
    """Return the logical type name, ignoring the writer's in-memory layout (dictionary, large or view)."""
    return (
        str(data_type.value_type if pa.types.is_dictionary(data_type) else data_type)
        .removeprefix("large_")
        .removesuffix("_view")
    )


def _year_columns(column_names: Sequence[str]) -> dict[int, str]:
    """Map each year to the name of its leftmost column."""
    return {
        year: name
        for name in reversed(column_names)
        if (year := year_of_column(name)) is not None
    }


def _read_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in (group for batch in batches for group in batch.to_pylist()):
        with open_file(group["address"]) as file:
            reader, row_offset = pq.ParquetFile(file), group["first_row"]
            column_names = reader.schema_arrow.names
            year_cols, label_cols = _year_columns(column_names), {
                LABEL_COLUMNS.get(name, name): name for name in column_names
            }
            label_cols = {
                alias: label_cols[alias]
                for alias in ("row_id", *LABEL_COLUMNS.values())
                if alias in label_cols
            }
            for wide_batch in reader.iter_batches(
                ROWS_PER_BATCH,
                [group["row_group"]],
                [*label_cols.values(), *year_cols.values()],
            ):
                columns = {
                    alias: wide_batch[name] for alias, name in label_cols.items()
                } | {
                    "workbook_id": pa.repeat(group["workbook_id"], len(wide_batch)),
                    "row_no": pa.array(row_offset + np.arange(len(wide_batch))),
                    "cells": _build_cells_array(wide_batch, year_cols),
                }
                arrays = [
                    columns.get(field.name, pa.nulls(len(wide_batch))).cast(field.type)
                    for field in _ROW_SCHEMA
                ]
                yield pa.record_batch(arrays, schema=_ROW_SCHEMA)
                row_offset += len(wide_batch)


def _build_cells_array(batch: pa.RecordBatch, year_cols: dict[int, str]) -> pa.Array:
    string_arrays = (batch[name].cast(pa.string()) for name in year_cols.values())
    column_major = pa.concat_arrays([pa.array([], pa.string()), *string_arrays])
    row_major = column_major.take(
        np.arange(len(column_major)).reshape(len(year_cols), len(batch)).T.ravel()
    )
    cells = pa.StructArray.from_arrays(
        [np.tile(np.int32(list(year_cols)), len(batch)), row_major],
        ["year", "cell_text"],
    )
    return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * len(year_cols), cells)
