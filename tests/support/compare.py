"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def same_value(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_key(row):
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def assert_rows(df, expected, *, ordered=False):
    """Assert that the DataFrame contains exactly the ``expected`` tuples, including duplicates."""
    double_flags = [dtype == "double" for _, dtype in df.dtypes]
    actual = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    expected = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_flags, strict=True)
        )
        for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{df.columns}: got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame's columns, types and rows match the DuckDB result for ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns} {types}"
        assert_rows(df, expected.fetchall())


def records(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def list_parquet_files(*directories) -> set[Path]:
    """Recursively list the Parquet files under the given local directories."""
    return {
        path
        for root in directories
        for path in Path(str(root).removeprefix("file:")).rglob("*.parquet")
    }


def physical_plan(df) -> str:
    """Return the initial physical plan without truncation."""
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def capture_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its Parquet writes, followed by the plan of its result."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_and_write(writer, *args):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        result_df = job()
    return "\n".join([*plans, physical_plan(result_df)])
