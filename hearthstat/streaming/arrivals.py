"""Exactly-once ingestion of incoming files.

Spark's checkpoint records which files belong to each micro-batch, and a stored table commits the
last batch id together with its rows. A batch that is replayed after a restart is therefore
skipped by the tables that already committed it and applied to the others.

There are no watermarks: a release can be corrected months later, so late rows must not be dropped.
Batches are merged with the batch operators, which split hot keys across tasks; a stream-static
join or ``dropDuplicates`` on the stream would send all rows of a hot key to one task.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from hearthstat.operators.dealing import Dealing
from hearthstat.sources.downloads import to_manifest, list_files
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.stored import OutputFolder, StoredTable
from hearthstat.sources.workspace import materialize, scratch_scope

FACT_IDS_PER_RUN = 1 << 16


class Sink(Protocol):
    """Writes micro-batches to stored tables in ``output``; ``table`` holds the result."""

    output: OutputFolder
    table: StoredTable

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Must be idempotent for a given ``batch_id``."""


def _file_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which can drop restored or copied files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which is a folder or a single file."""
    parent, _, name = path.rpartition("/")
    if name and parent and Folder(spark, parent).has_file(name):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{parent}/{{{name}}}"
    return _file_reader(spark, schema, files_per_batch).parquet(path)


def update_download_manifest(
    folder: str, region_id: int, output: OutputFolder, files_per_part: int | None = None
) -> None:
    """List a region's download folder and append new files to the ``announced_files`` manifest.

    Spark's built-in file source would skip hidden and empty files, and fail on some names. Each path is
    ingested once, unless it was rejected and has since changed, as happens with a partial download.
    """
    manifest = output.table("announced_files")
    quarantine = output.table("unusable_workbooks")
    new_files = to_manifest(list_files(output.spark, [(folder, region_id)]))
    if manifest.exists():
        attempts = manifest.read().select("workbook_id", F.lit(1).alias("pending"))
        if quarantine.exists():
            attempts = attempts.union(
                quarantine.read().select("workbook_id", F.lit(-1))
            )
        not_rejected = (
            attempts.groupBy("workbook_id")
            .agg(F.sum("pending").alias("pending"))
            .filter("pending > 0")
        )
        changed = new_files.join(
            manifest.read(), ["workbook_id", "size", "received_at"], "left_anti"
        )
        new_files = changed.join(not_rejected, "workbook_id", "left_anti")
    new_files = materialize(new_files, "new-downloads")
    if (count := new_files.count()) and files_per_part:
        new_files = new_files.repartitionByRange(
            -(-count // files_per_part), "received_at", "workbook_id"
        )
    if count or not manifest.exists():
        manifest.append(new_files)


def read_manifest_stream(
    output: OutputFolder, parts_per_batch: int | None = None
) -> DataFrame:
    """Stream the manifest that `update_download_manifest` maintains in ``output``."""
    manifest = output.table("announced_files")
    return read_parquet_stream(
        output.spark, manifest.path, manifest.read().schema, parts_per_batch
    )


def start(stream: DataFrame, sink: Sink, every: str | None = None) -> StreamingQuery:
    """Start or resume writing to ``sink``, on a trigger interval such as ``"5 minutes"`` or else until caught up."""
    if sink.table.exists() and "checkpoint" not in Folder(
        stream.sparkSession, sink.output.path
    ):
        raise RuntimeError(
            f"{sink.output.path} has tables but no checkpoint, so it is unknown which files they hold"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            sink.merge(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{sink.output.path}/checkpoint"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def process_available(stream: DataFrame, sink: Sink) -> DataFrame:
    """Write all currently available data to ``sink`` and return its result table."""
    start(stream, sink).awaitTermination()
    if not sink.table.exists():
        sink.merge(stream.sparkSession.createDataFrame([], stream.schema), batch_id=-1)
    return sink.table.read()


def holds(table: StoredTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is the last batch committed to ``table``."""
    return table.progress().get("batch_id") == batch_id


class ProcessedFactStore:
    """Tracks processed fact ids for deduplication. Each batch reads only the buckets for its ids.

    `record` must be the last step of a batch. Until then, a replay identifies the same facts as new.
    """

    def __init__(self, output: OutputFolder):
        self.table = output.bucketed_table(
            "delivered_facts", "fact_id", FACT_IDS_PER_RUN
        )

    def first_deliveries(self, batch: DataFrame) -> DataFrame:
        """Deduplicate ``batch`` by fact id and drop facts that were already processed."""
        seen_ids = None
        partitioning = Dealing.of(batch, ["fact_id"])
        if self.table.exists():
            seen_ids = self.table.read(self.table.buckets_of(batch)).withColumn(
                "known", F.lit(True)
            )
            partitioning |= Dealing.of(seen_ids)
        new_facts = partitioning.reduce(
            batch, ["fact_id"], lambda facts, keys: facts.dropDuplicates(keys)
        )
        if seen_ids is not None:
            # Spark would push an anti join below the deduplication and shuffle every copy of a fact to one task.
            new_facts = (
                new_facts.join(seen_ids, "fact_id", "left")
                .filter("known IS NULL")
                .drop("known")
            )
        return materialize(new_facts, "first-deliveries")

    def record(self, new_facts: DataFrame, batch_id: int) -> None:
        """Mark the facts returned by `first_deliveries` as processed."""
        self.table.add(
            new_facts.select("fact_id"),
            tasks=Dealing.of(new_facts).tasks,
            batch_id=batch_id,
        )
