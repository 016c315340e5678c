"""Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard tool can decompress the whole file. The seek table lists frame sizes for random access.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

# Magic numbers and seek table layout: header (magic, size), entries (compressed and uncompressed size)
# and footer (frame count, flags, magic).
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class BundleWriter:
    """Writes records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self.plain_bytes = 0
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        self.plain_bytes += len(record)
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._file.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
            self._open_frame = bytearray()


class BundleReader:
    """Reads individual frames of a seekable file. Raises ``ValueError`` if the seek table is missing or invalid."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, 2)
        if file_size < _HEADER.size + _FOOTER.size:
            raise ValueError("the bundle is too short to have a seek table")
        self.frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, file_size)
        )
        table_start = file_size - _FOOTER.size - self.frames * _ENTRY.size
        if magic != _SEEKABLE_MAGIC or flags or table_start < _HEADER.size:
            raise ValueError("the bundle does not end with a seek table")
        compressed_sizes = np.frombuffer(
            self._read(table_start, file_size - _FOOTER.size), "<u4"
        )[::2]
        self._bounds = [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]
        if self._bounds[-1] != table_start - _HEADER.size:
            raise ValueError("the seek table does not match the bundle's size")

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        return zstandard.decompress(
            self._read(self._bounds[index], self._bounds[index + 1])
        )

    def _read(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)
