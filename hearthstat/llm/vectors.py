"""Helpers for vector columns passed from Spark to Python workers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component. The result is never null."""
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return F.forall(
        vector_col, lambda component: F.abs(component) < float("inf")
    ).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def group_by_vector_length(
    batch: pa.RecordBatch, vector_col: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into one batch per distinct vector length."""
    lengths = pc.list_value_length(batch[vector_col])
    return (batch.filter(pc.equal(lengths, length)) for length in lengths.unique())
