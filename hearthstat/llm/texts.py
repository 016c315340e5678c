"""Helpers for processing text batches in Spark's Python workers."""

import ctypes
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")
_NON_ASCII_SEPARATOR_PATTERN = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]+")
_ASCII_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding non-empty word lists that each cover about 1 MB of text."""
    return filter(None, (match[0].split() for match in _CHUNK_PATTERN.finditer(text)))


def plain_words(text: str | None) -> bytes:
    """Return the case-folded `WORD_PATTERN` matches as UTF-8, joined by single spaces. Null is treated as empty."""
    casefolded = (text or "").casefold()
    if not casefolded.isascii():
        casefolded = _NON_ASCII_SEPARATOR_PATTERN.sub(" ", casefolded)
    return b" ".join(
        map(
            b" ".join,
            iter_word_batches(
                casefolded.encode().translate(_ASCII_SEPARATORS_AS_SPACES)
            ),
        )
    )


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose start offsets fall in the same interval of ``target_size``."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_blocks(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield whole texts in consecutive blocks of about ``target_bytes``, so memory use is independent of batch size."""
    return (
        texts[block]
        for block in iter_batch_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
        )
    )


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the text offsets, from 0 to the total length. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` into strings beginning at ``starts``, without copying it."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_string(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc would otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
