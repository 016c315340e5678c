"""Detect benchmark contamination in documents using approximate string matching.

If an item occurs with at most k edits, at least one of its k + 1 pieces matches exactly. Documents
are therefore searched for exact pieces, and edit distance is only computed around each hit.

Items and documents are normalized to case-folded words, so case, spacing and punctuation are
ignored. An item's edit budget k is ``error_rate`` times its normalized length, rounded down.
Starting or ending mid-word costs one edit, except in scripts written without spaces.

Short phrases often occur by chance. To avoid false positives, an item shorter than
`MIN_ITEM_BYTES` only matches a document whose entire normalized text equals it.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.myers import find_best_match, batch_min_edit_distances
from hearthstat.llm.rows import document_key, with_document_keys
from hearthstat.llm.texts import (
    WORD_PATTERN,
    iter_text_blocks,
    positions_within_runs,
    plain_words,
    iter_batch_slices,
)
from hearthstat.sources.filesystem import Folder
from hearthstat.sources.task_files import list_parquet_parts, read_parquet_part
from hearthstat.sources.workspace import materialize, scratch_folder, ship_package

log = logging.getLogger(__name__)

ERROR_RATE = 0.1
# About seven words of English, or thirteen Chinese characters.
MIN_ITEM_BYTES = 40
ITEM_BLOCK_CHARS = 2_000_000
TEXT_BLOCK_BYTES = 1 << 20
# Amount of text a task buffers while iterating over the item blocks.
TEXT_BUFFER_BYTES = 32 << 20
HITS_AT_ONCE = 1 << 13
PIECES_PER_SPAN = 3
# Spans compare code points modulo this size. Collisions can only lower a distance, so no match is missed.
_ALPHABET_SIZE = 64
_TEXT_START, _TEXT_END = "\x02 ", " \x03"
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MATCHES_DDL = "array<struct<item_id: long, distance: int, start: int, end: int>>"

Items = tuple[tuple[int | None, str], ...]


class Match(NamedTuple):
    """An item's best match in a text, with its edit distance and the code point range of the matched words."""

    item_id: int | None
    distance: int
    start: int
    end: int


_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class PieceIndex:
    """An Aho-Corasick index over the pieces of a block of (item_id, normalized text) items.

    Most exact hits are false positives. As a prefilter, adjacent pieces are grouped into spans that
    fit in a machine word, and a hit must extend to an approximate match of its span. This causes no
    false negatives: every match has a span of n pieces with fewer than n edits, so one of those
    pieces matches exactly.
    """

    def __init__(
        self, items: Items, error_rate: float, min_bytes: int = MIN_ITEM_BYTES
    ):
        self._items, self._budgets = [], []
        for item_id, text in items:
            is_short = len(text.encode()) < min_bytes
            self._items.append(
                (
                    item_id,
                    _add_text_anchors(text) if is_short else _add_word_boundaries(text),
                )
            )
            self._budgets.append(0 if is_short else int(len(text) * error_rate))
        spans = []
        span_texts = []
        postings = defaultdict(list)
        for item_idx, ((_, text), max_edits) in enumerate(
            zip(self._items, self._budgets)
        ):
            for boundaries in _split_into_spans(len(text), max_edits + 1):
                for start, end in pairwise(boundaries):
                    postings[text[start:end]].append((len(spans), end - boundaries[0]))
                span_texts.append(text[boundaries[0] : boundaries[-1]][:64])
                spans.append(
                    (item_idx, boundaries[0], len(span_texts[-1]), len(boundaries) - 2)
                )

        self._item, self._offset, self._length, self._allowed = (
            np.array(spans, np.int64).reshape(-1, 4).T
        )
        self._places = np.array(
            [_get_symbol_offsets(text) for text in span_texts], np.uint64
        )
        self._use_counts = np.array(
            [len(entries) for entries in postings.values()], np.int64
        )
        self._first_use = np.cumsum(self._use_counts) - self._use_counts
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def matches(self, texts: list[str | None]) -> list[list[Match]]:
        """Return, for each text, a match for every item that occurs within its edit budget."""
        normalized_texts = [
            _add_text_anchors(plain_words(text).decode()) for text in texts
        ]
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in normalized_texts)])
        candidates = defaultdict(set)
        for hit_ends, item_indices, item_starts in self._promising_hits(
            "\n".join(normalized_texts)
        ):
            rows = np.searchsorted(text_offsets, hit_ends) - 1
            for row, item_idx, start in zip(
                rows.tolist(),
                item_indices.tolist(),
                (item_starts - text_offsets[rows]).tolist(),
            ):
                candidates[row, item_idx].add(start)

        matches_by_row = [[] for _ in texts]
        for (row, item_idx), item_starts in candidates.items():
            if match := self._verify(
                item_idx, normalized_texts[row], sorted(item_starts)
            ):
                matches_by_row[row].append(match)
        return [
            matches and _map_matches_to_original(text, normalized, matches)
            for text, normalized, matches in zip(
                texts, normalized_texts, matches_by_row
            )
        ]

    def _promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (hit ends, item indices, implied item starts) for exact hits that pass the span prefilter."""
        symbols = (
            np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _ALPHABET_SIZE
        )
        for hit_ends, span_ids, span_starts in self._exact_hits(text):
            lengths = self._length[span_ids]
            max_edits = self._allowed[span_ids]
            offsets = np.arange((lengths + 2 * max_edits).max())[:, None]
            windows = symbols.take(span_starts - max_edits + offsets, mode="clip")
            is_candidate = (
                batch_min_edit_distances(self._places[span_ids, windows], lengths)
                <= max_edits
            )
            yield hit_ends[is_candidate], self._item[span_ids[is_candidate]], (
                span_starts - self._offset[span_ids]
            )[is_candidate]

    def _exact_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (hit ends, span ids, implied span starts), with an entry per hit and span containing its piece."""
        hits = self._automaton.iter(text) if self._items else iter(())
        while hit_batch := list(islice(hits, HITS_AT_ONCE)):
            last_char_offsets, piece_ids = np.array(hit_batch).T
            for batch_slice in iter_batch_slices(
                self._use_counts[piece_ids], HITS_AT_ONCE
            ):
                counts = self._use_counts[piece_ids[batch_slice]]
                span_ids, ends_in_span = self._uses[
                    np.repeat(self._first_use[piece_ids[batch_slice]], counts)
                    + positions_within_runs(counts)
                ].T
                hit_ends = np.repeat(last_char_offsets[batch_slice] + 1, counts)
                yield hit_ends, span_ids, hit_ends - ends_in_span

    def _verify(self, item_idx: int, text: str, starts: list[int]) -> Match | None:
        """Match the full item around its candidate ``starts``, merging overlapping windows to avoid rescanning."""
        (item_id, pattern), max_edits = self._items[item_idx], self._budgets[item_idx]
        windows = []
        for start in starts:
            if not windows or start - max_edits > windows[-1][1]:
                windows.append([max(start - max_edits, 0), 0])
            windows[-1][1] = start + len(pattern) + max_edits
        best_matches = [
            (find_best_match(pattern, text[low:high]), low) for low, high in windows
        ]
        distance, end = min(
            (distance, low + end) for (distance, end), low in best_matches
        )
        if distance > max_edits:
            return None
        _, length = find_best_match(
            pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
        )
        return Match(item_id, distance, end - length, end)


def _add_text_anchors(plain: str) -> str:
    return plain and _TEXT_START + plain + _TEXT_END


def _add_word_boundaries(plain: str) -> str:
    prefix, suffix = (
        "" if _UNSPACED_SCRIPT_PATTERN.match(character) else " "
        for character in (plain[0], plain[-1])
    )
    return prefix + plain + suffix


def _split_into_spans(length: int, pieces: int) -> Iterator[list[int]]:
    """Split an item into evenly sized pieces and return the piece boundaries of each span."""
    boundaries = [length * piece // pieces for piece in range(pieces + 1)]
    pieces_per_span = min(max(64 // -(-length // pieces), 1), PIECES_PER_SPAN)
    num_spans = -(-pieces // pieces_per_span)
    return (
        boundaries[first : last + 1]
        for first, last in pairwise(
            pieces * span // num_spans for span in range(num_spans + 1)
        )
    )


def _get_symbol_offsets(text: str) -> list[int]:
    position_masks = [0] * _ALPHABET_SIZE
    for offset, character in enumerate(text):
        position_masks[ord(character) % _ALPHABET_SIZE] |= 1 << offset
    return position_masks


def _map_matches_to_original(
    text: str, plain: str, matches: list[Match]
) -> list[Match]:
    """Map match offsets in the normalized text to the corresponding words in the original text."""

    def get_word_index(offset: int) -> int:
        return plain.count(
            " ", len(_TEXT_START), min(offset, len(plain) - len(_TEXT_END))
        )

    word_ranges = [
        (get_word_index(match.start + 1), get_word_index(match.end - 1))
        for match in matches
    ]
    word_indices = set(chain.from_iterable(word_ranges))
    word_spans = {
        i: word.span()
        for i, word in zip(range(max(word_indices) + 1), WORD_PATTERN.finditer(text))
        if i in word_indices
    }
    return [
        match._replace(start=word_spans[first][0], end=word_spans[last][1])
        for match, (first, last) in zip(matches, word_ranges)
    ]


def normalize_benchmark_items(
    benchmark: DataFrame, min_bytes: int = MIN_ITEM_BYTES
) -> DataFrame:
    """Return normalized, deduplicated items as (item_id, plain, is_short), dropping those with no words."""
    ship_package(benchmark.sparkSession)

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized_texts = pa.array(
                map(plain_words, batch["text"].to_pylist()), pa.string()
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "plain": normalized_texts}
            )

    texts = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = (
        texts.mapInArrow(normalize, "item_id long, plain string")
        .filter("plain != ''")
        .distinct()
    )
    return items.withColumn("is_short", F.octet_length("plain") < min_bytes)


def _write_item_blocks(benchmark: DataFrame, block_chars: int, min_bytes: int) -> str:
    """Write normalized items in files of about ``block_chars`` characters and return the shared folder's address."""
    items = materialize(
        normalize_benchmark_items(benchmark, min_bytes), "benchmark-items"
    )
    total_chars, num_short = items.agg(
        F.zeroifnull(F.sum(F.length("plain"))), F.count_if("is_short")
    ).first()
    if num_short:
        log.warning(
            "%d benchmark items have fewer than %d bytes, and only match whole texts",
            num_short,
            min_bytes,
        )
    folder = scratch_folder(benchmark.sparkSession, "benchmark-blocks")
    items.drop("is_short").repartition(total_chars // block_chars + 1).write.parquet(
        folder
    )
    return Folder(benchmark.sparkSession, folder).address()


@lru_cache(maxsize=1)
def _load_piece_index(block: str, error_rate: float, min_bytes: int) -> PieceIndex:
    return PieceIndex(
        tuple(zip(*read_parquet_part(block).to_pydict().values())),
        error_rate,
        min_bytes,
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= TEXT_BUFFER_BYTES:
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def _find_matches_by_key(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    block_chars: int,
    min_bytes: int,
) -> DataFrame:
    """Return the key and ``matches`` of each contaminated document.

    Documents are scanned once regardless of benchmark size. The result is materialized so Spark can
    broadcast it if it is small, or otherwise split partitions skewed by heavily duplicated rows.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    item_blocks_path = _write_item_blocks(benchmark, block_chars, min_bytes)

    def find_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_batches(batches):
            for item_block in list_parquet_parts(item_blocks_path):
                index = _load_piece_index(item_block, error_rate, min_bytes)
                for batch in buffer:
                    texts = (
                        block.to_pylist()
                        for block in iter_text_blocks(batch["text"], TEXT_BLOCK_BYTES)
                    )
                    matches = pa.array(
                        chain.from_iterable(map(index.matches, texts)),
                        pa.list_(_MATCH_TYPE),
                    )
                    yield pa.record_batch({"key": batch["key"], "matches": matches})

    keyed_docs = docs.select(
        document_key().alias("key"), F.make_valid_utf8("text").alias("text")
    )
    block_matches = keyed_docs.mapInArrow(
        find_items, f"{keyed_docs.select('key').schema.toDDL()}, matches {_MATCHES_DDL}"
    )
    exploded = block_matches.select("key", F.explode("matches").alias("match"))
    return materialize(
        exploded.groupBy("key").agg(
            F.sort_array(F.collect_set("match")).alias("matches")
        ),
        "contaminated",
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = ITEM_BLOCK_CHARS,
    min_bytes: int = MIN_ITEM_BYTES,
) -> DataFrame:
    """Return doc_id, a ``contaminated`` flag and ``matches`` for every row of ``docs`` (doc_id, text).

    ``matches`` has one `Match` per ``benchmark`` (item_id, text) item found in the text, sorted by
    item_id. Texts that are null or contain no words never match, on either side. Duplicate items
    count once, duplicate documents are all returned, ids may be null, and other columns are ignored.
    An empty benchmark flags no documents, and empty ``docs`` produces empty output. Items shorter
    than ``min_bytes`` only match whole texts. Each task loads about ``block_chars`` characters of
    the benchmark at a time.
    """
    return (
        docs.select(document_key().alias("key"))
        .join(
            _find_matches_by_key(docs, benchmark, error_rate, block_chars, min_bytes),
            "key",
            "left",
        )
        .select(
            "key.doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = ITEM_BLOCK_CHARS,
    min_bytes: int = MIN_ITEM_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that `find_benchmark_overlap` flags, returning the rest unchanged."""
    contaminated_keys = _find_matches_by_key(
        docs, benchmark, error_rate, block_chars, min_bytes
    ).select("key")
    return (
        with_document_keys(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
