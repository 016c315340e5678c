"""Helpers for finding, referencing and validating columns by name."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, quoting names so that dots in a sheet heading are not parsed as struct access."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def find_columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring`` (case-insensitive), in schema order."""
    return [name for name in df.columns if substring.lower() in name.lower()]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} has no column {', '.join(map(repr, missing))}")
