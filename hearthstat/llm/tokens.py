"""Compute token ids and counts for texts of any length, exactly matching the tokenizers library.

The library uses over a hundred bytes of memory per character in a single encode call. Very long
texts are therefore encoded in overlapping chunks and joined at boundaries where both chunks provably agree.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthstat.llm.texts import iter_text_blocks, split_at_offsets, flatten_utf8
from hearthstat.sources.workspace import ship_package

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
BLOCK_BYTES = 2 << 20
LIBRARY_BYTES = 64 << 10
MAX_REMEMBERED_BYTES = 32 << 20


def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of whether a text may end in whitespace, indexed by its last two bytes."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_ENDS_IN_WHITE_SPACE = _build_white_space_suffix_table()
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PUNCTUATION = ".,"


@dataclass(frozen=True)
class _EncodedChunk:
    """An encoded chunk ending at ``end``, with each pre-token's start offset in the text and in ``ids``."""

    end: int
    ids: np.ndarray
    starts: np.ndarray
    first_ids: np.ndarray


class Encoder:
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    def __init__(self, definition: str):
        # A post-processor would only add special tokens and trim the offsets needed to join chunks.
        settings = json.loads(definition) | dict.fromkeys(
            ["post_processor", "truncation", "padding"]
        )
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        self._longest_added_token = max(
            (len(token["content"]) for token in settings["added_tokens"]), default=0
        )
        self._words_are_independent = _words_are_independent(settings)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def count(
        self,
        texts: pa.Array,
        chunk_chars: int = CHUNK_CHARS,
        overlap: int = OVERLAP_CHARS,
    ) -> np.ndarray:
        """Count the tokens in each text. Texts longer than ``chunk_chars`` are encoded in chunks."""
        is_long = pc.greater(pc.utf8_length(texts), chunk_chars).fill_null(False)
        short_blocks = iter_text_blocks(pc.if_else(is_long, "", texts), BLOCK_BYTES)
        counts = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(np.diff(self.encode(block)[1]) for block in short_blocks),
            ]
        )
        for row in pc.indices_nonzero(is_long).to_pylist():
            counts[row] = sum(
                map(len, self.spliced(texts[row].as_py(), chunk_chars, overlap))
            )
        return counts

    def spliced(
        self, text: str, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
    ) -> Iterator[np.ndarray]:
        """Yield the token ids of ``text`` in consecutive arrays, one per chunk.

        If two chunks share no stable boundary (e.g. inside a very long word), the left chunk is
        extended to double the overlap until a boundary is found or it reaches the end of the text.
        """
        start, consumed, overlap_size = 0, 0, overlap
        left = self._encode_chunk(text, start, chunk_chars)
        while left.end < len(text):
            right = self._encode_chunk(
                text, left.end - overlap_size, left.end + chunk_chars - overlap
            )
            if boundary := self._stable_boundary(left, right, consumed):
                yield left.ids[consumed : boundary[0]]
                start = left.end - overlap_size
                left = right
                consumed = boundary[1]
                overlap_size = overlap
            else:
                left = self._encode_chunk(text, start, left.end + overlap_size)
                overlap_size = 2 * overlap_size
        yield left.ids[consumed:]

    def _encode_chunk(self, text: str, start: int, end: int) -> _EncodedChunk:
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        first_ids = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        offsets = encoding.offsets
        starts = np.array([start + offsets[i][0] for i in first_ids.tolist()], np.int64)
        return _EncodedChunk(end, np.array(encoding.ids, np.uint32), starts, first_ids)

    def _stable_boundary(
        self, left: _EncodedChunk, right: _EncodedChunk, consumed: int
    ) -> tuple[int, int] | None:
        """Return the index in each chunk's ids at which the two can be safely joined, or None.

        Merges never cross pre-tokens, and pre-tokenization runs left to right, so ``left`` is
        correct except near its truncated end. Truncation may split an added token and, through regex
        lookahead, change the two preceding pre-tokens. If ``right`` also starts a pre-token at an
        earlier boundary, it matches the full text's encoding from there on. Its first two
        pre-tokens are skipped because a tokenizer may treat the start of a text specially.
        """
        num_stable = max(
            np.searchsorted(left.starts, left.end - self._longest_added_token) - 2, 0
        )
        common, left_idx, right_idx = np.intersect1d(
            left.starts[:num_stable], right.starts[2:], return_indices=True
        )
        if not len(common) or left.first_ids[left_idx[-1]] < consumed:
            return None
        return left.first_ids[left_idx[-1]], right.first_ids[2 + right_idx[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets, from 0 to the total count.

        If the vocabulary allows it, each distinct word is tokenized once and cached.
        """
        if self._words_are_independent:
            words, text_offsets = _split_at_pretoken_boundaries(texts)
            ids = self._recall(words)
        else:
            ids = self._ask_library(texts.fill_null(""))
            text_offsets = np.arange(len(texts) + 1)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Arrow would otherwise retain memory from earlier blocks for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        dict_encoded = words.dictionary_encode()
        # Look up cached words in the block's dictionary, which needs a much smaller hash table than the reverse.
        block_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[block_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            block_indices.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._ask_library(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for block in iter_text_blocks(texts, LIBRARY_BYTES):
            *short, last = block.to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    short, add_special_tokens=False
                )
            ]
            # Only the last text of a block can be longer than the block size.
            encoded.append(
                pa.array(
                    [*ids, np.concatenate(list(self.spliced(last)))],
                    self._word_ids.type,
                )
            )
        return pa.chunked_array(encoded, self._word_ids.type).combine_chunks()


def _words_are_independent(settings: dict) -> bool:
    """Check whether `_split_at_pretoken_boundaries` preserves token ids, as with the standard byte-level regex."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
    )


def _split_at_pretoken_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without breaking pre-tokens, and return the words and the per-text offsets into them.

    A word starts at a space or newline not preceded by whitespace, or at `_PUNCTUATION` after an ASCII letter.
    """
    data, offsets = flatten_utf8(texts)
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_start[spaces] = ~_ENDS_IN_WHITE_SPACE[data[spaces - 2], data[spaces - 1]]
    for char in _PUNCTUATION:
        positions = np.flatnonzero(data[1:] == ord(char)) + 1
        is_start[positions] = _IS_ASCII_LETTER[data[positions - 1]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    return split_at_offsets(data, starts), np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizers JSON file. Defaults to `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or its folder in TOKENIZER_DIR")
    ship_package(spark)
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        return spark.sparkContext.broadcast(file.read())


def token_count(
    spark: SparkSession,
    text: Column | str = "text",
    vocabulary: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> Column:
    """Return a column with the token count of each full text, or 0 for null or empty text.

    Only ``text`` is read, row by row, so other columns, duplicate rows and empty tables need no
    special handling, and there is no shuffle.

    A special token's string counts as one token. ``chunk_chars`` and ``overlap`` limit memory
    usage and never affect the result. Each count depends only on its own text.
    """
    if not 0 < overlap < chunk_chars:
        raise ValueError("overlap must be positive and shorter than a chunk")
    definition = broadcast_vocabulary(spark, vocabulary)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder_of(definition.value).count(texts, chunk_chars, overlap))

    return count_tokens(F.make_valid_utf8(text))
