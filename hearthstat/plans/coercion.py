"""Count cells that fail numeric parsing and reject reports that exceed a threshold.

The population report coerces unparseable cells to null, and the housing report coerces them to 0.
Both hide that the cell had a value, so a change in number format would otherwise go unnoticed.
"""

import logging
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.numeric import CELL_COUNT_COLUMNS
from hearthstat.sources.workspace import materialize

log = logging.getLogger(__name__)


class CellCounts(NamedTuple):
    """Total, blank and coerced (non-numeric) input cell counts for a report."""

    cell_count: int
    blank_cells: int
    coerced_cells: int


def store_with_cell_counts(df: DataFrame, report: str) -> tuple[DataFrame, CellCounts]:
    """Materialize ``df`` and sum its `CELL_COUNT_COLUMNS` in the same pass. Log a warning if any cells were coerced."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *_count_sums()), f"{report}-cells"
    )
    counts = CellCounts(**observation.get)
    if counts.coerced_cells:
        message = (
            "%s report: the text of %d of %d cells is no number, and became null or 0"
        )
        log.warning(message, report, counts.coerced_cells, counts.cell_count)
    return materialized, counts


def cell_counts_to_df(
    spark: SparkSession, counts_by_report: Mapping[str, CellCounts]
) -> DataFrame:
    """Convert cell counts to a DataFrame with one row per ``report``, to be stored alongside the reports."""
    rows = [
        {"report": report, **counts._asdict()}
        for report, counts in counts_by_report.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal such as 0.01 to an exact fraction, so that a count exactly at the threshold still passes."""
    if not 0 <= threshold <= 1:
        raise ValueError("the allowed share of coerced cells must be from 0 to 1")
    return Fraction(threshold).limit_denominator(10**9)


def enforce_coercion_threshold(
    threshold: Fraction, counts_by_report: Mapping[str, CellCounts]
) -> None:
    """Raise a ``ValueError`` if any report's share of coerced cells exceeds ``threshold``."""
    for report, (total, _, coerced) in counts_by_report.items():
        if coerced > threshold * total:
            detail = f"{coerced} of its {total} cells are no numbers"
            raise ValueError(
                f"the {report} report is refused: {detail}, but the allowed share is {float(threshold):g}"
            )


def evaluate_coercion_threshold(
    df: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Sum `CELL_COUNT_COLUMNS` by ``keys``. ``status`` is ``refused`` where the coerced share exceeds ``threshold``."""
    coerced, total = (
        F.col(name).cast("decimal(19, 0)") for name in ("coerced_cells", "cell_count")
    )
    status = F.when(
        coerced * threshold.denominator > total * threshold.numerator, "refused"
    ).otherwise("published")
    return df.groupBy(*keys).agg(*_count_sums()).withColumn("status", status)


def _count_sums() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in CELL_COUNT_COLUMNS]
