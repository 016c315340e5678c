"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_URL = "about:blank"
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A fetched page, identified by its id, URL and payload SHA-1."""

    page_id: int | None
    url: str | None
    digest: bytes

    def record_id(self, copy_index: int = 0) -> str:
        """Return a deterministic record id, so a revisit can reference its response without a lookup."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL,
            ascii((self.page_id, self.url, self.digest.hex(), copy_index)),
        ).urn

    def target(self) -> str:
        """Return the target URI, percent-encoding characters that are not safe in a header line."""
        return quote(self.url or UNKNOWN_URL, safe=punctuation)


class Record(NamedTuple):
    """A parsed WARC record. The size and digest describe the full payload, which a revisit does not store."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_bytes: int
    payload_digest: str
    refers_to_record: str | None
    refers_to: int | None
    payload: bytes | None


def format_record(
    capture: Capture,
    copy_index: int,
    date: str,
    payload: bytes,
    original: Capture | None,
) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit record with only the HTTP headers."""
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture.record_id(copy_index)}>",
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{_base32(capture.digest)}",
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original.record_id()}>",
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_format_headers(_VERSION, fields), block, _BLANK_LINE])


def parse_records(data: bytes) -> Iterator[Record]:
    """Parse the records in ``data``. Raises ``ValueError`` on a malformed record or a payload digest mismatch."""
    start = 0
    while start < len(data):
        fields, block_start = _parse_headers(data, start, _VERSION)
        block_end = block_start + int(fields["content-length"])
        http_fields, payload_start = _parse_headers(data, block_start, "HTTP/")
        payload = (
            data[payload_start:block_end] if fields["warc-type"] == "response" else None
        )
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        digest_matches = (
            payload is None or _base32(hashlib.sha1(payload).digest()) == digest
        )
        if not (digest_matches and data.startswith(_BLANK_LINE, block_end)):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        page_ids = {
            name: int(value)
            for name, value in fields.items()
            if name.endswith("page-id")
        }
        yield Record(
            record_id=fields["warc-record-id"].strip("<>"),
            record_type=fields["warc-type"],
            page_id=page_ids.get("page-id"),
            url=fields["warc-target-uri"],
            payload_bytes=(
                int(http_fields["content-length"]) if payload is None else len(payload)
            ),
            payload_digest=digest,
            refers_to_record=fields.get("warc-refers-to", "").strip("<>") or None,
            refers_to=page_ids.get("refers-to-page-id"),
            payload=payload,
        )
        start = block_end + len(_BLANK_LINE)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(
    data: bytes, start: int, expected_prefix: str
) -> tuple[dict[str, str], int]:
    """Parse the headers at ``start``. Return the fields keyed by lowercase name and the offset of the body."""
    end = data.find(_BLANK_LINE, start)
    if end < 0 or not data.startswith(expected_prefix.encode(), start):
        raise ValueError(
            f"expected a head starting with {expected_prefix} at offset {start}"
        )
    pairs = (line.partition(":") for line in data[start:end].decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, end + len(
        _BLANK_LINE
    )
