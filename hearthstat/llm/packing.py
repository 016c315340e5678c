"""Pack tokenized documents into as few training sequences as possible, splitting only those that don't fit in one.

Only the length histogram is collected to the driver. `hearthstat.llm.patterns` builds a packing plan
from it, and each piece then looks up its position in the plan using its rank by length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthstat.llm.addresses import with_row_addresses, build_annotation_lookup
from hearthstat.llm.patterns import PackingLayout, plan_layouts
from hearthstat.llm.rows import sort_and_index_partitions, exclusive_running_sum
from hearthstat.llm.texts import iter_text_blocks, positions_within_runs, release_memory
from hearthstat.llm.tokens import BLOCK_BYTES, encoder_of, broadcast_vocabulary
from hearthstat.sources.workspace import ship_package

DEFAULT_SEQUENCE_LENGTH = 2048
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and split the token ids into pieces: doc_id, piece, start, length, ids.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one piece of length 1.
    Only documents longer than ``capacity`` are split; the first piece holds the remainder and the others
    are full. ``ids`` holds little-endian unsigned 32-bit integers. Every row is treated as a document,
    even if its doc_id is null or duplicated, and other columns are ignored.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            doc_ids = batch["doc_id"]
            for texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
                token_ids, offsets = encoder_of(vocab_broadcast.value).encode(texts)
                yield _pieces(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
                doc_ids = doc_ids[len(texts) :]
        release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = positions_within_runs(piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = (end - capacity).clip(min=0)
    byte_offsets = np.append(
        0, np.cumsum(end - start) * _TOKEN_ID_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return pa.record_batch(
        {**columns, "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers)}
    )


class _Seats(NamedTuple):
    """Packing plan stored as runs of consecutive ranks. Each run fills one layout slot across successive sequences."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, layouts: list[PackingLayout]) -> "_Seats":
        runs, sequence_id = [], 0
        for slots, repeats in layouts:
            offset = 0
            for length, copies in slots:
                runs.append((length, sequence_id, offset, copies, copies * repeats))
                offset += length * copies
            sequence_id += repeats
        *columns, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(np.cumsum(run_sizes) - run_sizes, *columns)

    def find(self, ranks: np.ndarray) -> pa.Array:
        run_idx = np.searchsorted(self.first_rank, ranks, "right") - 1
        repeat_idx, copy_idx = np.divmod(
            ranks - self.first_rank[run_idx], self.copies[run_idx]
        )
        columns = [
            self.first_sequence[run_idx] + repeat_idx,
            self.first_offset[run_idx] + copy_idx * self.length[run_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, keeping all rows and columns of ``pieces``.

    Every ``length`` must be between 1 and ``capacity``. Sequences are numbered from 0 and have no internal
    gaps. Pieces of equal length are ordered by a hash of their integer columns, duplicate rows each get
    a position, and empty input yields no rows. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Only lengths are shuffled; token ids are not shuffled until `assemble_sequences` concatenates them.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = pieces.drop("sequence_id", "offset")
    addressed_df = with_row_addresses(pieces)
    row = F.col("row")
    integer_columns = [
        row[field.name]
        for field in pieces.schema
        if isinstance(field.dataType, IntegralType)
    ]
    sort_keys_df = addressed_df.select(
        "row.length", F.xxhash64(*integer_columns).alias("hash"), "address"
    )
    histogram = _compute_length_histogram(sort_keys_df, capacity)
    plan_broadcast = spark.sparkContext.broadcast(_Seats.of(plan_layouts(histogram)))

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        return plan_broadcast.value.find(ranks.to_numpy())

    sorted_df = sort_and_index_partitions(
        sort_keys_df, sort_keys_df.columns, "ranked-pieces"
    )
    # This global window and the broadcast below hold only one row per partition.
    offsets_df = (
        sorted_df.groupBy("part")
        .count()
        .withColumn(
            "first_rank", exclusive_running_sum("count", Window.orderBy("part"))
        )
    )
    ranked_df = sorted_df.join(F.broadcast(offsets_df), "part").withColumn(
        "note", F.col("first_rank") + F.col("place")
    )
    placement = lookup_placement(
        build_annotation_lookup(ranked_df, int(histogram.sum()))
    )
    return addressed_df.withColumn("seat", placement).select("row.*", "seat.*")


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have a length that is not from 1 to {capacity}"
        )
    return histogram


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to the output of `tokenize_into_pieces`, so pieces can be verified without their token ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: its ``ids``, and its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
