"""Web archives stored as seekable Zstandard bundles, with random access to individual records::

    archive/bundles/part-00000-0000.warc.zst
    archive/index/part-....parquet            record_id, page_id, bundle, frame, offset, length

Tasks write and read the bundles one frame at a time through Arrow's file systems, so the folder
must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthstat.llm.rows import null_to_empty
from hearthstat.llm.seekable import BundleReader, BundleWriter
from hearthstat.llm.warc_records import Capture, Record, format_record, parse_records
from hearthstat.operators.joins import salted_join
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.workspace import materialize, ship_package

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_HEADER_SCHEMA = _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))


class WebArchive:
    """A web archive stored in ``folder``. The index is written last and marks the archive as complete."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark = spark
        self.folder = folder
        self._bundles = Folder(spark, f"{folder}/bundles")

    def write(
        self,
        pages: DataFrame,
        revisit_min_bytes: int = 0,
        frame_bytes: int = 1 << 20,
        bundle_bytes: int = 256 << 20,
        date: datetime | None = None,
    ) -> "WebArchive":
        """Write one record per row of ``pages`` (page_id, url, html). The folder must be new or empty.

        The payload is the UTF-8 encoded html, or empty if html is null. Identical payloads of at least
        ``revisit_min_bytes`` are deduplicated: the row with the smallest page_id becomes the response and the
        rest become revisit records. Null ids sort last, ties are broken by url, and duplicate rows refer to
        the first copy. A null url becomes ``about:blank``, other columns are ignored, and empty input produces
        an empty archive. Frame and bundle sizes are in uncompressed bytes. ``date`` defaults to now.
        """
        if Folder(self.spark, self.folder).names():
            raise FileExistsError(f"{self.folder} is not empty")
        self._bundles.create()
        timestamp = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(
            _write_bundles, self._bundles.uri(), timestamp, frame_bytes, bundle_bytes
        )
        index = _prepare_captures(pages, revisit_min_bytes).mapInArrow(
            write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.folder}/index")
        return self

    def index(self) -> DataFrame:
        """Return each record's bundle and frame, and its offset and length within the decompressed frame."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def records(self, payloads: bool = True) -> DataFrame:
        """Read every `Record` from the bundles. Payload digests are verified even if payloads are not returned."""
        if not Folder(self.spark, f"{self.folder}/index").names():
            raise FileNotFoundError(f"no archive has been completed in {self.folder}")
        files = self.spark.read.format("binaryFile").load(
            f"{self.folder}/bundles", pathGlobFilter="*.warc.zst"
        )
        schema = _RECORD_SCHEMA if payloads else _HEADER_SCHEMA
        bundle_names = files.select(F.substring_index("path", "/", -1).alias("bundle"))
        return bundle_names.mapInArrow(
            partial(_read_bundles, self._bundles.uri(), schema),
            from_arrow_schema(schema),
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the record for each distinct ``record_id`` in ``record_ids``, reading only the required frames."""
        entries = self.index().join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
        by_frame = entries.repartition("bundle").sortWithinPartitions("bundle", "frame")
        return by_frame.mapInArrow(
            partial(_read_records_at_offsets, self._bundles.uri()),
            from_arrow_schema(_RECORD_SCHEMA),
        )

    def pages(self) -> DataFrame:
        """Return the archived pages (page_id, url, html), resolving each revisit to its response's payload."""
        revisits = self.records(payloads=False).where("record_type = 'revisit'")
        revisits = materialize(
            revisits.select("page_id", "url", "refers_to_record"), "revisits"
        )
        originals = self.fetch(
            revisits.select(F.col("refers_to_record").alias("record_id"))
        )
        payloads = originals.select(
            F.col("record_id").alias("refers_to_record"), "payload"
        )
        columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
        responses = self.records().where("record_type = 'response'")
        return responses.select(*columns).union(
            salted_join(revisits, payloads, ["refers_to_record"]).select(*columns)
        )


def _prepare_captures(pages: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """Return each distinct capture with its html, copy count and, if its payload is deduplicated, its ``original``.

    Rows are sorted within partitions so that a retried task writes identical bundles.
    """
    html = null_to_empty("html")
    capture = F.struct("page_id", "url", F.unhex(F.sha1(html)).alias("digest")).alias(
        "capture"
    )
    eligible = pages.where(F.octet_length(html) >= revisit_min_bytes).select(capture)
    counts = materialize(eligible.groupBy("capture").count(), "captures").withColumn(
        "digest", F.col("capture.digest")
    )

    first = F.min(F.struct(F.col("capture.page_id").isNull(), "capture"))["capture"]
    duplicates = (
        counts.groupBy("digest")
        .agg(first.alias("original"), F.sum("count").alias("rows"))
        .where("rows > 1")
    )
    originals = salted_join(
        counts, materialize(duplicates, "originals"), ["digest"]
    ).select("capture", "original")

    distinct_captures = pages.groupBy(capture).agg(
        F.any_value(html).alias("html"), F.count("*").alias("copies")
    )
    return distinct_captures.join(originals, "capture", "left").sortWithinPartitions(
        "capture"
    )


def _serialize_captures(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[str, int | None, bytes]]:
    for batch in batches:
        metadata = zip(
            *(batch[name].to_pylist() for name in ("capture", "original", "copies"))
        )
        for (fields, original_fields, copies), html in zip(
            metadata, batch["html"].cast(pa.large_binary())
        ):
            capture = Capture(**fields)
            original = original_fields and Capture(**original_fields)
            payload = html.as_py()
            for copy in range(copies):
                refers_to = None if (capture, copy) == (original, 0) else original
                yield capture.record_id(copy), capture.page_id, format_record(
                    capture, copy, date, payload, refers_to
                )


def _write_bundles(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    records = _serialize_captures(batches, date)
    for bundle_number, first_record in zip(count(), records):
        name = (
            f"part-{TaskContext.get().partitionId():05d}-{bundle_number:04d}.warc.zst"
        )
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        entries = []
        with fs.open_output_stream(temp_path, compression=None) as file:
            bundle = BundleWriter(file, frame_bytes)
            for record_id, page_id, record in chain([first_record], records):
                entries.append(
                    (record_id, page_id, name, *bundle.append(record), len(record))
                )
                if bundle.plain_bytes >= bundle_bytes:
                    break
            bundle.finish()
        fs.move(temp_path, f"{folder}/{name}")
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _read_bundles(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for name in chain.from_iterable(batch["bundle"].to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{name}") as file:
            bundle = BundleReader(file)
            for frame in range(bundle.frames):
                yield _to_record_batch(parse_records(bundle.frame(frame)), schema)


def _read_records_at_offsets(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    for name, group in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("bundle"),
    ):
        with fs.open_input_file(f"{folder}/{name}") as file:
            bundle = BundleReader(file)
            for frame, entries in groupby(group, itemgetter("frame")):
                frame_data = bundle.frame(frame)
                data = b"".join(
                    frame_data[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                )
                yield _to_record_batch(parse_records(data), _RECORD_SCHEMA)


def _to_record_batch(
    rows: Iterable[tuple | Record], schema: pa.Schema
) -> pa.RecordBatch:
    """Convert one or more rows to a record batch, dropping trailing fields that are not in ``schema``."""
    return pa.record_batch(
        [pa.array(column, dtype) for dtype, column in zip(schema.types, zip(*rows))],
        schema,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
