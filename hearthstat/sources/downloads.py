"""Build manifests of downloaded files. Folders are listed and files are read on the executors."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthstat.operators.joins import balanced_left_join
from hearthstat.operators.sizes import tasks_per_stage
from hearthstat.sources import task_files
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.workspace import materialize, ship_package

ENTRIES_PER_BATCH = 10_000
FOLDERS_PER_TASK = 64
# Opening a file takes about as long as decoding this many of its bytes.
FILE_OPEN_COST_BYTES = 4096

_LISTING_SCHEMA = pa.schema(
    {
        "region_id": pa.int64(),
        "file_name": pa.string(),
        "address": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "changed_at": pa.int64(),
    }
)


def list_files(spark: SparkSession, folders: Iterable[tuple[str, int]]) -> DataFrame:
    """Recursively list the distinct files under each (folder, region_id).

    The result has columns region_id, file_name (the full path), address, size and changed_at.
    Each directory level is listed in parallel and materialized, so the listing is never collected on
    one machine and retried tasks see the same files. A path that points to a file yields that file.
    """
    roots = []
    for path, region_id in folders:
        if "." not in (folder := Folder(spark, path)):
            raise ValueError(f"there is no folder {path}")
        roots.append({"region_id": region_id, "address": folder.address()})
    ship_package(spark)

    pending = spark.createDataFrame(pa.Table.from_pylist(roots, _LISTING_SCHEMA))
    count = len(roots)
    levels = []
    while count or not levels:
        num_tasks = min(
            count,
            spark.sparkContext.defaultParallelism + count // FOLDERS_PER_TASK,
            tasks_per_stage(spark),
        )
        partitioned = pending.select("region_id", "address").repartition(
            max(num_tasks, 1), "address"
        )
        levels.append(
            materialize(
                partitioned.mapInArrow(
                    _list_entry_batches, from_arrow_schema(_LISTING_SCHEMA)
                ),
                "listing",
            )
        )
        pending = levels[-1].where("is_folder")
        count = pending.count()
    files = reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
    return files.dropDuplicates(["region_id", "address"])


def _list_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        {
            "region_id": folder["region_id"],
            "file_name": task_files.to_display_path(entry.address),
            **entry._asdict(),
        }
        for batch in batches
        for folder in batch.to_pylist()
        for entry in task_files.list_entries(folder["address"])
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def read_download_folders(
    spark: SparkSession, folders: Iterable[tuple[str, int]]
) -> DataFrame:
    """Materialize `list_files` as a manifest: workbooks table rows with ``address`` and ``size`` instead of bytes.

    Series and edition are left null and detected when the file is opened. The ``workbook_id`` is the
    file name if it is a number unique within the region, and otherwise a hash of the path.
    """
    number = F.regexp_extract("file_name", r"/(-?[0-9]+)(\.[^./]*)?\z", 1).try_cast(
        "long"
    )
    files = list_files(spark, folders).withColumn("number", number)
    join_key = ["region_id", "number"]
    numbered = files.dropna(subset="number")
    duplicates = materialize(
        numbered.groupBy(join_key).count().where("count > 1"), "repeated-numbers"
    )
    unique_number = F.when(F.isnull("count"), F.col("number"))
    resolved = balanced_left_join(numbered, duplicates, join_key).withColumn(
        "number", unique_number
    )
    # Most file names are not numeric. They bypass the join, where sharing one key per region would cause skew.
    return materialize(
        to_manifest(resolved).union(to_manifest(files.where("number IS NULL"))),
        "manifest",
    )


def to_manifest(files: DataFrame) -> DataFrame:
    """Convert `list_files` rows to manifest rows. The ID is ``number`` if available, and otherwise a path hash."""
    path_hash = F.conv(F.substring(F.sha2("file_name", 256), 1, 16), 16, -10).cast(
        "long"
    )
    return files.select(
        (
            F.coalesce("number", path_hash) if "number" in files.columns else path_hash
        ).alias("workbook_id"),
        "region_id",
        F.lit(None).cast("string").alias("series"),
        F.lit(None).cast("int").alias("edition_year"),
        "file_name",
        F.timestamp_millis("changed_at").cast("timestamp_ntz").alias("received_at"),
        "address",
        "size",
    )


def is_manifest(files: DataFrame) -> bool:
    """Return whether the rows hold file addresses rather than file contents."""
    return "address" in files.columns


def repartition_by_size(
    manifest: DataFrame, bytes_per_task: int, *extra_keys: str
) -> DataFrame:
    """Repartition by address and ``extra_keys``, using one partition per core plus one per ``bytes_per_task``."""
    count, total_bytes = manifest.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("size") + FILE_OPEN_COST_BYTES))
    ).first()
    num_tasks = (
        manifest.sparkSession.sparkContext.defaultParallelism
        + total_bytes // bytes_per_task
    )
    return manifest.repartition(max(min(num_tasks, count), 1), "address", *extra_keys)


def with_contents(manifest: DataFrame) -> DataFrame:
    """Replace each address with the file's contents in ``xlsx_bytes``, or null if the file cannot be read."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, address in enumerate(batch["address"].to_pylist()):
                content = pa.array([task_files.content_of(address)], pa.binary())
                yield batch.slice(index, 1).append_column("xlsx_bytes", content)

    ship_package(manifest.sparkSession)
    return manifest.mapInArrow(
        read_files, f"{manifest.schema.toDDL()}, xlsx_bytes binary"
    ).drop("address", "size")
