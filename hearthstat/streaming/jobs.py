"""Streaming jobs. Each run ingests the files that arrived since the last run with the same ``output_dir``.

To monitor a folder continuously, pass the same stream and sink to `arrivals.start` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numeric import bround_optional
from hearthstat.functions.versions import ALL_YEARS
from hearthstat.operators import exact
from hearthstat.plans.panel import MEASURES
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.stored import OutputFolder
from hearthstat.sources.tables import FACTS_SCHEMA, WORKBOOKS_SCHEMA, read_table
from hearthstat.streaming import sinks
from hearthstat.streaming.arrivals import (
    update_download_manifest,
    read_manifest_stream,
    read_parquet_stream,
    process_available,
)


def _read_facts_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return read_parquet_stream(
        spark, f"{data_dir}/parcel_facts.parquet", FACTS_SCHEMA, files_per_batch
    )


def stream_zone_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update county and zone totals as parcel facts arrive."""
    stream = _read_facts_stream(spark, data_dir, files_per_batch)
    facts = stream.filter(ALL_YEARS.selects_fact()).drop("fact_id", "loaded_at")
    sink = sinks.ZoneTotals(
        OutputFolder(spark, output_dir, "zone-totals"),
        read_table(spark, data_dir, "parcel_dim"),
    )
    return (
        process_available(facts, sink)
        .drop(exact.PACKED_SUMS_COLUMN)
        .withColumns({name: bround_optional(name) for name in MEASURES})
    )


def stream_release_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily load progress for each release, ignoring duplicate facts no matter how late they arrive."""
    sink = sinks.ReleaseProgress(OutputFolder(spark, output_dir, "release-progress"))
    return process_available(_read_facts_stream(spark, data_dir, files_per_batch), sink)


def stream_parcel_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of parcels whose housing units changed by at least 0.5 in their latest release."""
    facts = _read_facts_stream(spark, data_dir, files_per_batch).drop(
        "total_pop", "occupied_housing_units", "loaded_at"
    )
    return process_available(
        facts,
        sinks.ParcelRevisions(OutputFolder(spark, output_dir, "parcel-revisions")),
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    region_id: int = 0,
) -> DataFrame:
    """Store the cells of incoming workbooks, quarantine unusable ones, and track each series' latest edition.

    ``data_dir`` either contains the ``workbooks`` table or is the download folder of one region.
    In the latter case, files that match no series are counted under a null series.
    """
    folder = Folder(spark, data_dir)
    output = OutputFolder(spark, output_dir, "workbook-ingest")
    if "workbooks.parquet" in folder:
        files = read_parquet_stream(
            spark, f"{data_dir}/workbooks.parquet", WORKBOOKS_SCHEMA, files_per_batch
        )
    elif f"{Folder(spark, output.path)}/".startswith(f"{str(folder).rstrip('/')}/"):
        raise ValueError(
            f"{output.path} lies inside {data_dir}, so the stream would take in its own output"
        )
    else:
        update_download_manifest(data_dir, region_id, output, files_per_batch)
        files = read_manifest_stream(
            output, parts_per_batch=1 if files_per_batch else None
        )
    return process_available(files, sinks.WorkbookIngest(output))
