"""Utilities for listing and opening files with arbitrary names inside Spark tasks.

Spark's built-in readers skip hidden and empty files, treat brackets as glob patterns and fail on
colons. Here a file is identified by its *address*, a percent-encoded URI that can represent any bytes.
Shared mounts are read directly, and HDFS, S3, GCS and Azure through Arrow's file systems.
"""

import errno
import os
import stat
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, unquote_to_bytes, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType

# Maximum size of a Spark binary value.
MAX_FILE_BYTES = 2**31 - 2**20
# Non-retryable errors. Any other error fails the task, so that Spark retries it.
_PERMANENT_ERRNOS = {
    errno.ENOENT,
    errno.EACCES,
    errno.EPERM,
    errno.EISDIR,
    errno.ENOTDIR,
    errno.ELOOP,
    errno.ENAMETOOLONG,
}


class FileEntry(NamedTuple):
    """A file or directory, with its size in bytes and modification time in epoch milliseconds."""

    address: str
    is_folder: bool = False
    size: int = 0
    changed_at: int = 0


def list_entries(address: str) -> Iterator[FileEntry]:
    """List a directory non-recursively. For a file or an unlistable directory, yield only the path itself."""
    try:
        yield from (
            _list_local_entries(address)
            if _is_local(address)
            else _list_remote_entries(address)
        )
    except OSError as error:
        _raise_if_transient(error)
        yield FileEntry(address)


def open_file(address: str) -> BinaryIO:
    """Open a file for random-access reading."""
    if not _is_local(address):
        fs, path = _resolve_remote_path(address)
        return fs.open_input_file(path)
    # Opening a pipe or a device could block the task indefinitely.
    if not os.path.isfile(path := _local_path(address)):
        raise FileNotFoundError(errno.ENOENT, "there is no such regular file", address)
    return path.open("rb")


def content_of(address: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing, inaccessible, not a regular file or over `MAX_FILE_BYTES`."""
    try:
        with open_file(address) as file:
            if file.seek(0, os.SEEK_END) > MAX_FILE_BYTES:
                return None
            file.seek(0)
            return file.read()
    except OSError as error:
        _raise_if_transient(error)
        return None


def list_parquet_parts(dir_uri: str) -> list[str]:
    """Return the sorted URIs of the Parquet part files in a directory, which must be accessible from this machine."""
    entries = list(list_entries(dir_uri))
    if len(entries) == 1 and to_display_path(entries[0].address) == to_display_path(
        dir_uri
    ):
        raise FileNotFoundError(
            errno.ENOENT, "this executor sees no such folder", to_display_path(dir_uri)
        )
    return sorted(
        entry.address for entry in entries if entry.address.endswith(".parquet")
    )


def read_parquet_part(address: str) -> pa.Table:
    """Read one Parquet file into an Arrow table."""
    with open_file(address) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def to_display_path(address: str) -> str:
    """Decode a URI into a full, human-readable path. Invalid UTF-8 bytes are backslash-escaped."""
    return unquote(address, errors="backslashreplace")


def _raise_if_transient(error: OSError) -> None:
    if error.errno not in _PERMANENT_ERRNOS and not isinstance(
        error, FileNotFoundError
    ):
        raise error


def _is_local(address: str) -> bool:
    return address.startswith("file:")


def _local_path(address: str) -> Path:
    return Path(os.fsdecode(unquote_to_bytes(urlsplit(address).path)))


def _list_local_entries(address: str) -> Iterator[FileEntry]:
    base_path = _local_path(address)
    for path in base_path.iterdir() if base_path.is_dir() else [base_path]:
        entry_uri = f"file:{quote(os.fsencode(path))}"
        try:
            file_stat = path.stat()
        except OSError as error:
            # A broken symlink or a concurrently renamed download must not abort the listing.
            _raise_if_transient(error)
            yield FileEntry(entry_uri)
            continue
        is_symlink_cycle = path.is_symlink() and any(
            os.path.samestat(file_stat, parent.stat()) for parent in path.parents
        )
        if not is_symlink_cycle:
            yield FileEntry(
                entry_uri,
                stat.S_ISDIR(file_stat.st_mode),
                file_stat.st_size,
                file_stat.st_mtime_ns // 10**6,
            )


def _list_remote_entries(address: str) -> Iterator[FileEntry]:
    fs, path = _resolve_remote_path(address)
    info_by_uri = {address: fs.get_file_info(path)}
    if info_by_uri[address].type == FileType.Directory:
        children = fs.get_file_info(FileSelector(path))
        info_by_uri = {
            f"{address.rstrip('/')}/{quote(info.base_name)}": info for info in children
        }
    for entry_uri, info in info_by_uri.items():
        yield FileEntry(
            entry_uri,
            info.type == FileType.Directory,
            info.size or 0,
            (info.mtime_ns or 0) // 10**6,
        )


def _resolve_remote_path(address: str) -> tuple[FileSystem, str]:
    scheme, authority, path, *_ = urlsplit(address)
    fs, root = _file_system("s3" if scheme == "s3a" else scheme, authority)
    return fs, root.rstrip("/") + unquote(path)


@cache
def _file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")
