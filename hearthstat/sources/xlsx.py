"""Extract raw rows from XLSX sheets inside a Spark task. Interpreting the values is left to Spark.

This module imports nothing from the package, so that it can be serialized with the task.
"""

import hashlib
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

# Spark reads and caches thousands of records at a time, so blocks must stay small regardless of sheet width.
CELLS_PER_BLOCK = 2000
BYTES_PER_BATCH = 8 << 20
LAST_COLUMN, LAST_ROW = 16_384, 1_048_576

_TEXTS = pa.list_(pa.string())
_COLUMNS = pa.list_(pa.int32())
_ROWS_TYPE = pa.list_(
    pa.struct([("row_no", pa.int32()), ("texts", _TEXTS), ("other_columns", _COLUMNS)])
)
_BLOCK_TYPE = pa.struct(
    {
        "series": pa.string(),
        "problem": pa.string(),
        "header": _TEXTS,
        "header_columns": _COLUMNS,
        "rows": _ROWS_TYPE,
    }
)
# Each row's texts hold one nullable value per heading, followed by the values of columns without a heading.
BLOCK_SCHEMA = (
    "digest string, series string, problem string, header array<string>, header_columns array<int>,"
    " rows array<struct<row_no: int, texts: array<string>, other_columns: array<int>>>"
)

# Exceptions the standard library raises for truncated, corrupt or encrypted archives and XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class ReadRequest(NamedTuple):
    """The header location, required labels, and row and column filters for one series.

    A row is read if every column in ``row_tests`` is non-empty and satisfies its predicate. If
    ``headings_with`` is set, only ``kept_labels`` and headings containing it (case-insensitive) are read.
    """

    sheet_name: str | None = None
    header_row: int = 0
    labels: tuple[str, ...] = ()
    row_tests: tuple[tuple[str, Callable[[str], bool]], ...] = ()
    headings_with: str | None = None
    kept_labels: tuple[str, ...] = ()


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    requests: Mapping[str, ReadRequest],
    fetch: Callable[[str], bytes | None] | None,
) -> Iterator[pa.RecordBatch]:
    """Decode (..., series, file) records into (..., `BLOCK_SCHEMA`) records.

    The file column holds raw bytes or a path to pass to ``fetch``. A file with a null series is read for all ``requests``.
    """
    for batch in batches:
        passthrough = batch.select(range(batch.num_columns - 2))
        buffer, size = [], 0
        for index, (series, file) in enumerate(
            zip(batch.columns[-2].to_pylist(), batch.columns[-1])
        ):
            content = fetch(file.as_py()) if fetch else file.as_py()
            digest = None if content is None else hashlib.sha256(content).hexdigest()
            file_requests = (
                requests
                if series is None
                else {series: requests.get(series, ReadRequest())}
            )
            for block in read_blocks(content, file_requests):
                buffer.append((index, digest, block))
                size += block.nbytes
                if size >= BYTES_PER_BATCH:
                    yield _append_block_columns(passthrough, buffer)
                    buffer, size = [], 0
        if buffer:
            yield _append_block_columns(passthrough, buffer)


def _append_block_columns(
    passthrough: pa.RecordBatch, buffer: list[tuple[int, str | None, pa.Array]]
) -> pa.RecordBatch:
    indices, digests, blocks = map(list, zip(*buffer))
    columns = [
        *passthrough.take(indices).columns,
        pa.array(digests, pa.string()),
        *pa.concat_arrays(blocks).flatten(),
    ]
    return pa.RecordBatch.from_arrays(
        columns, [*passthrough.schema.names, "digest", *_BLOCK_TYPE.names]
    )


def read_blocks(
    content: bytes | None, requests: Mapping[str, ReadRequest]
) -> Iterator[pa.Array]:
    """Yield at least one block per requested series. Series that share a sheet are read in the same pass."""
    for sheet_name in dict.fromkeys(
        request.sheet_name for request in requests.values()
    ):
        sheet_requests = {
            series: request
            for series, request in requests.items()
            if request.sheet_name == sheet_name
        }
        yield from _read_sheet_atomically(content, sheet_name, sheet_requests)


def _read_sheet_atomically(
    content: bytes | None, sheet_name: str | None, requests: Mapping[str, ReadRequest]
) -> Iterable[pa.Array]:
    """Return a sheet's blocks, or only error blocks if any part of it is corrupt.

    The whole sheet is parsed first to validate it. If it is too large to buffer, it is then read a second time.
    """
    buffer, size = [], 0
    try:
        for block in _read_sheet_blocks(content, sheet_name, requests):
            size += block.nbytes
            if size <= BYTES_PER_BATCH:
                buffer.append(block)
    except _CORRUPT_FILE_ERRORS:
        return _error_blocks(requests, "unreadable")
    return (
        buffer
        if size <= BYTES_PER_BATCH
        else _read_sheet_blocks(content, sheet_name, requests)
    )


def _error_blocks(requests: Mapping[str, ReadRequest], problem: str) -> list[pa.Array]:
    return [
        pa.array([{"series": series, "problem": problem}], _BLOCK_TYPE)
        for series in requests
    ]


def _read_sheet_blocks(
    content: bytes | None, sheet_name: str | None, requests: Mapping[str, ReadRequest]
) -> Iterator[pa.Array]:
    with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet_name)
        if sheet_part is None:
            yield from _error_blocks(requests, "no_sheet")
            return
        builders = [
            _BlockBuilder(series, request) for series, request in requests.items()
        ]
        for row_no, texts in _sheet_rows(archive, sheet_part, strings_part):
            for builder in builders:
                builder.offer(row_no, texts)
                if builder.cells >= CELLS_PER_BLOCK:
                    yield builder.take()
        yield from (builder.take() for builder in builders)


class _BlockBuilder:
    """Buffers the rows and columns that match one request. Skips all rows if the header lacks a required label."""

    def __init__(self, series: str, request: ReadRequest):
        self._series, self._request = series, request
        self._problem = "bad_header"
        self._header = {}
        self._tests = []
        self._rows, self.cells = [], 0

    def offer(self, row_no: int, texts: dict[int, str]) -> None:
        """Parse the header row or buffer a matching data row. ``texts`` maps column numbers to non-empty values."""
        request = self._request
        if row_no == request.header_row:
            self._read_header(dict(sorted(texts.items())))
        elif (
            row_no > request.header_row
            and texts
            and not self._problem
            and self._passes_tests(texts)
        ):
            keep_all_columns = request.headings_with is None
            extra_cells = (
                {col: text for col, text in texts.items() if col not in self._header}
                if keep_all_columns
                else {}
            )
            self._rows.append(
                (
                    row_no,
                    [*map(texts.get, self._header), *extra_cells.values()],
                    list(extra_cells),
                )
            )
            self.cells += len(self._header) + len(extra_cells)

    def take(self) -> pa.Array:
        """Return the buffered rows as a block and reset the buffer."""
        block = (
            self._series,
            self._problem,
            list(self._header.values()),
            list(self._header),
            self._rows,
        )
        self._rows, self.cells = [], 0
        return pa.array([block], _BLOCK_TYPE)

    def _read_header(self, header: dict[int, str]) -> None:
        request = self._request
        substring = (self._request.headings_with or "").lower()
        first_col_by_heading = {
            heading: col for col, heading in reversed(header.items())
        }
        self._problem = (
            None if first_col_by_heading.keys() >= set(request.labels) else "bad_header"
        )
        self._tests = [
            (first_col_by_heading.get(label), predicate)
            for label, predicate in request.row_tests
        ]
        self._header = {
            col: text
            for col, text in header.items()
            if substring in text.lower() or text in request.kept_labels
        }

    def _passes_tests(self, texts: dict[int, str]) -> bool:
        return all(
            col in texts and predicate(texts[col]) for col, predicate in self._tests
        )


def _find_parts(
    archive: zipfile.ZipFile, sheet_name: str | None
) -> tuple[str | None, str | None]:
    """Return the paths of the sheet and shared strings parts. Part names are arbitrary, so resolve the relationships."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook)
    sheets = ElementTree.fromstring(archive.read(workbook)).find("{*}sheets")
    if sheets is None:
        raise ValueError("the document is not a workbook")
    rel_ids = {
        sheet.attrib["name"]: rel_id
        for sheet in sheets
        for key, rel_id in sheet.items()
        if key.endswith("}id")
    }
    return rels[rel_ids[sheet_name]] if sheet_name in rel_ids else None, rels.get(
        "sharedStrings"
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream the ``tag`` elements of a part, each with its namespace prefix."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element, element.tag[: -len(tag)]
                element.clear()


def _sheet_rows(
    archive: zipfile.ZipFile, sheet_part: str, strings_part: str | None
) -> Iterator[tuple[int, dict]]:
    """Yield each row's number and its non-empty values keyed by column number."""
    shared_strings = (
        [
            _string_item_text(*item)
            for item in _iter_elements(archive, strings_part, "si")
        ]
        if strings_part
        else []
    )
    row_no = 0
    for row, namespace in _iter_elements(archive, sheet_part, "row"):
        row_no = int(row.get("r", row_no + 1))
        texts, column_no = {}, 0
        for cell in row.findall(namespace + "c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if not (0 < column_no <= LAST_COLUMN and 0 < row_no <= LAST_ROW):
                raise ValueError("a cell lies outside the sheet")
            if text := _cell_text(cell, namespace, shared_strings):
                texts[column_no] = text
        yield row_no, texts


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(
            _string_item_text(item, namespace)
            for item in cell.findall(namespace + "is")
        )
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type != "s":
        return raw_value
    if int(raw_value) < 0:
        raise IndexError("a shared string has a negative number")
    return shared_strings[int(raw_value)]


def _string_item_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the plain text or concatenated rich-text runs, excluding phonetic guides."""
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in [item, *item.findall(namespace + "r")]
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
