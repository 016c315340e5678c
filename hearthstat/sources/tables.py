"""Readers for the input tables, each a Parquet file or directory ``<name>.parquet`` under a data directory."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from hearthstat.functions.headings import POSTCENSAL_HEADINGS
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.stored import StoredTable
from hearthstat.sources.warehouse import ParcelWarehouse
from hearthstat.sources.wide_files import WideParquetFolder, year_of_column

FACTS_SCHEMA = (
    StructType()
    .add("fact_id", LongType())
    .add("parcel_dim_id", LongType())
    .add("ofm_vintage", IntegerType())
    .add("estimate_year", IntegerType())
    .add("total_pop", DoubleType())
    .add("housing_units", DoubleType())
    .add("occupied_housing_units", DoubleType())
    .add("loaded_at", TimestampNTZType())
)
WORKBOOKS_SCHEMA = (
    StructType()
    .add("workbook_id", LongType())
    .add("region_id", LongType())
    .add("series", StringType())
    .add("edition_year", IntegerType())
    .add("file_name", StringType())
    .add("received_at", TimestampNTZType())
    .add("xlsx_bytes", BinaryType())
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to another job's stored table ``<name>`` if it is missing."""
    stored_table = StoredTable(spark, f"{data_dir}/{name}")
    if stored_table.exists() and f"{name}.parquet" not in Folder(spark, data_dir):
        return stored_table.read()
    path = f"{data_dir}/{name}.parquet"
    if name not in ("intercensal_sheet", "postcensal_sheet"):
        return spark.read.parquet(path)
    sheet_df = _read_with_merged_schema(spark, path)
    is_wide = (
        name == "postcensal_sheet"
        and "cells" not in sheet_df.columns
        and any(map(year_of_column, sheet_df.columns))
    )
    return (
        WideParquetFolder(spark, path).as_sheet(POSTCENSAL_HEADINGS)
        if is_wide
        else sheet_df
    )


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with schema merging, since a sheet gains a column every year."""
    try:
        return spark.read.parquet(path, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            # Spark's error omits the column and the files. Comparing the footers raises an error that names them.
            WideParquetFolder(spark, path)
        raise


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_parcel_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the parcel facts and the parcel snapshots."""
    return read_tables(spark, data_dir, "parcel_facts", "parcel_dim")


def read_report_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the parcel tables for reports that only sum by place and zone. ``data_dir`` may be a `ParcelWarehouse`."""
    warehouse = ParcelWarehouse(spark, data_dir)
    if warehouse.exists() and "parcel_facts.parquet" not in Folder(spark, data_dir):
        return warehouse.tables()
    return read_parcel_tables(spark, data_dir)


def read_population_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the intercensal and postcensal population sheets."""
    return read_tables(spark, data_dir, "intercensal_sheet", "postcensal_sheet")


def require_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Validate the schema, raising a ``ValueError`` that lists every missing, extra or differently typed column.

    TIMESTAMP and TIMESTAMP_NTZ are treated as equal, since a session setting decides which one a file is read as.
    """
    actual_types, expected_types = (
        {
            field.name: field.dataType.simpleString().removesuffix("_ntz")
            for field in schema
        }
        for schema in (df.schema, expected_schema)
    )
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but must be {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} differs from its declared schema: {'; '.join(mismatches)}"
        )
