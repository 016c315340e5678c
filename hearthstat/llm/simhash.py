"""Near-duplicate detection by exact, tiled comparison of 64-bit SimHash fingerprints.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. Each tile
pair is compared with a single XOR and bit count. Pairs whose popcounts differ by more than the
Hamming radius cannot contain a match and are skipped.

To avoid a cross join of all tiles, fingerprints are first hashed into buckets (the ``lane`` column),
once per mask from `build_bucket_masks`. Matching fingerprints agree under at least one mask, so they
share a bucket. Buckets too large for one task are split into sub-buckets (slabs), also by popcount.
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice, pairwise, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthstat.llm.addresses import with_row_addresses, build_annotation_lookup
from hearthstat.llm.forests import union_pairs
from hearthstat.llm.rows import document_key
from hearthstat.llm.texts import iter_word_batches
from hearthstat.operators.components import connected_components
from hearthstat.operators.joins import salted_join
from hearthstat.sources.workspace import materialize, ship_package

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
TILE_ROWS = 256
MAX_BUCKET_ROWS = 4096
SLAB_ROWS = 1 << 16


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, setting each bit that is set in over half of the shingle hashes."""
    words = chain.from_iterable(iter_word_batches(text.lower()))
    head = list(islice(words, shingle_words))
    shifted = (
        islice(stream, offset, None)
        for offset, stream in enumerate(tee(chain(head, words), len(head)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def simhash(spark: SparkSession, text: str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of each full text.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words is hashed with XXH64; shorter texts form a single shingle. Null texts and texts with
    no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(spark)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint(F.col(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return doc_id, hex ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Fingerprints match if their Hamming distance is at most ``radius``. Each connected component is
    identified by its smallest doc_id, which is null only if all of its ids are null. Texts with no
    words are matched like any other. Duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    return _with_canonical_keys(docs, shingle_words, radius).select(
        "key.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each group in `find_near_duplicate_groups`.

    Ties are broken by text hash, and only one of any identical rows is kept. Text is never shuffled.
    """
    rows = with_row_addresses(docs)
    keyed = _with_canonical_keys(
        rows.select("address", "row.doc_id", "row.text"),
        shingle_words,
        radius,
        "address",
    )
    duplicates = keyed.filter(F.col("key.address") != F.col("leader.address")).select(
        "key.address", F.lit(1).alias("note")
    )
    to_drop = materialize(duplicates, "followers")
    return rows.filter(
        F.isnull(build_annotation_lookup(to_drop, to_drop.count()))
    ).select("row.*")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, radius: int, *tie_breakers: str
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key in its component as ``leader``."""
    key = document_key(*tie_breakers)
    fingerprint = simhash(docs.sparkSession, "text", shingle_words)
    rows = materialize(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint")), "fingerprints"
    )
    counts = rows.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    distinct = materialize(counts, "fingerprints")

    edges = materialize(
        find_spanning_edges(distinct.select("fingerprint"), radius).distinct(), "links"
    )
    components = connected_components(edges, "fingerprint", "root").withColumnRenamed(
        "node", "fingerprint"
    )
    matched = distinct.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(
        matched.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    min_keys = members.groupBy("component").agg(F.min("key").alias("leader"))
    canonical = materialize(
        salted_join(members, min_keys, ["component"]).select("fingerprint", "leader"),
        "leaders",
    )
    return salted_join(rows, canonical, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", "key")
    )


def build_bucket_masks(radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one.

    At least two of ``radius + 2`` bit blocks must be identical, so there is one mask per pair of blocks. At radius 3
    each has 25 or 26 bits, which keeps buckets near `MAX_BUCKET_ROWS` for tens of billions of fingerprints.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    boundaries = [64 * block // (radius + 2) for block in range(radius + 3)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    bucket_rows: int = MAX_BUCKET_ROWS,
    slab_rows: int = SLAB_ROWS,
) -> DataFrame:
    """Return (fingerprint, root) edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct. Each task compares one or two slabs and emits at most one edge per
    fingerprint, never all pairs. ``bucket_rows`` and ``slab_rows`` only affect how work is distributed.
    """
    masked = [
        F.col("fingerprint").bitwiseAND(mask) for mask in build_bucket_masks(radius)
    ]
    ship_package(fingerprints.sparkSession)
    num_buckets = fingerprints.count() // bucket_rows + 1
    bucket_ids = [
        index * num_buckets + F.pmod(F.xxhash64(bits), num_buckets)
        for index, bits in enumerate(masked)
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*bucket_ids)).alias("lane"),
    )

    ranked = salted_join(
        bucketed,
        materialize(_compute_bucket_rank_ranges(bucketed, radius), "lanes"),
        ["lane", "ones"],
    )
    rank = F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("count"))
    slab, min_slab, max_slab = (
        F.floor(pos / slab_rows)
        for pos in (rank, F.col("first_near"), F.col("last_near"))
    )
    slab_pairs = ranked.withColumn(
        "other", F.explode(F.sequence(min_slab, max_slab))
    ).select(
        "lane",
        F.least(slab, "other").alias("low_slab"),
        F.greatest(slab, "other").alias("high_slab"),
        F.signum(slab - F.col("other")).cast("byte").alias("side"),
        "fingerprint",
    )

    def compare(slabs: pa.Table) -> pa.Table:
        return _compare_slabs(slabs, radius)

    return slab_pairs.groupBy("lane", "low_slab", "high_slab").applyInArrow(
        compare, "fingerprint long, root long"
    )


def _compute_bucket_rank_ranges(bucketed: DataFrame, radius: int) -> DataFrame:
    """For each bucket and popcount, return its rank range and that of all popcounts within ``radius``."""
    window = Window.partitionBy("lane").orderBy("ones")

    def count_up_to(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    ranks = {
        "first": count_up_to(-1),
        "first_near": count_up_to(-radius - 1),
        "last_near": count_up_to(radius) - 1,
    }
    return bucketed.groupBy("lane", "ones").count().withColumns(ranks)


def _compare_slabs(slabs: pa.Table, radius: int) -> pa.Table:
    """Return spanning edges for a slab pair. ``side`` is -1 (lower slab), 1 (higher slab) or 0 (self-comparison)."""
    values = slabs["fingerprint"].to_numpy()
    side = slabs["side"].to_numpy()
    roots = np.arange(len(values))
    for left, right in find_pairs_within_radius(
        values.view(np.uint64),
        np.flatnonzero(side <= 0),
        np.flatnonzero(side >= 0),
        radius,
    ):
        union_pairs(roots, left, right)
    has_parent = roots != np.arange(len(values))
    return pa.table(
        {"fingerprint": values[has_parent], "root": values[roots[has_parent]]}
    )


def find_pairs_within_radius(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each candidate tile pair, yield the ``left`` and ``right`` indices whose values are within ``radius``."""
    popcounts = np.bitwise_count(values).astype(np.int64)

    def split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
        sorted_indices = indices[np.argsort(popcounts[indices])]
        return [
            sorted_indices[start : start + TILE_ROWS]
            for start in range(0, len(sorted_indices), TILE_ROWS)
        ]

    right_tiles = split_into_tiles(right)
    is_self_join = np.array_equal(left, right)
    for tile_index, tile in enumerate(split_into_tiles(left)):
        for other in right_tiles[tile_index if is_self_join else 0 :]:
            if (
                max(
                    popcounts[other[0]] - popcounts[tile[-1]],
                    popcounts[tile[0]] - popcounts[other[-1]],
                )
                > radius
            ):
                continue
            is_match = np.bitwise_count(values[tile, None] ^ values[other]) <= radius
            rows, columns = np.divmod(np.flatnonzero(is_match), len(other))
            yield tile[rows], other[columns]
