"""Compare estimates across successive workbook editions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.numeric import parse_number
from hearthstat.operators.reshape import first_in_sheet, explode_valid_cells
from hearthstat.plans import sheets
from hearthstat.sources import workbooks

# The series with sub-county places, and the composite key that identifies one of their estimates.
PLACE_SERIES = ("postcensal", "housing")
ESTIMATE_KEY = ["region_id", "county", "jurisdiction", "year", "measure"]


def extract_place_estimates(blocks: DataFrame, series: str) -> DataFrame:
    """Extract every place-level ``estimate`` from a series' usable workbooks, with its source cell location."""
    places = workbooks.as_sheet(blocks, series).filter(sheets.is_named_place())
    return explode_valid_cells(places, workbooks.LAYOUTS[series].forms).select(
        *ESTIMATE_KEY,
        parse_number("cell_text").alias("estimate"),
        "edition_year",
        "workbook_id",
        "row_id",
        "cell_no"
    )


def find_revisions(blocks: DataFrame) -> DataFrame:
    """Find estimates that changed between the two latest editions of each region's series.

    If an edition has several usable files, the one with the greatest ``workbook_id`` is used.
    """
    recency_window = Window.partitionBy("region_id", "series").orderBy(
        F.desc("edition_year")
    )
    latest_editions = (
        blocks.filter(workbooks.is_usable())
        .groupBy("region_id", "series", "edition_year")
        .agg(F.max("workbook_id").alias("workbook_id"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter("recency <= 2")
    )
    latest_blocks = workbooks.filter_blocks(blocks, latest_editions)
    estimates = (
        reduce(
            DataFrame.unionByName,
            (extract_place_estimates(latest_blocks, series) for series in PLACE_SERIES),
        )
        .groupBy(*ESTIMATE_KEY, "edition_year")
        .agg(first_in_sheet("estimate").alias("estimate"))
    )
    by_edition = Window.partitionBy(*ESTIMATE_KEY).orderBy("edition_year")
    with_previous = estimates.withColumns(
        {
            "previous_edition": F.lag("edition_year").over(by_edition),
            "previous": F.lag("estimate").over(by_edition),
        }
    )
    revised = with_previous.filter(
        "previous_edition IS NOT NULL AND estimate IS DISTINCT FROM previous"
    )
    return revised.withColumn("revision", F.col("estimate") - F.col("previous"))
