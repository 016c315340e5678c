"""Tests for web archive round trips, file formats and record lookup by ID. All pages are synthetic."""

import io
import struct
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from hearthstat.llm import jobs
from hearthstat.llm.seekable import BundleReader, BundleWriter
from hearthstat.llm.warc import WebArchive
from hearthstat.llm.warc_records import Capture, format_record, parse_records
from tests.llm.corpus import frame, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows

URL = "https://example.org/"
# This payload imitates the end of one record and the start of another.
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00é🙂"
PAGES = [
    (2, URL, ""),
    (1, None, None),
    (None, URL, "copy"),
    *[(3, URL, "copy")] * 2,
    (4, URL + "a b\r\nWARC-Type: é", EMBEDDED_WARC_RECORD),
    (5, URL, generate_text(0, 300_000)),
    *(
        (100 + n, f"{URL}{n}", "hot" if n % 3 == 0 else generate_text(n, 60))
        for n in range(150)
    ),
]


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, page_id="int64", url="string", html="string")
    )


def write(spark, output_dir):
    options = {
        "frame_bytes": 4000,
        "bundle_bytes": 30_000,
        "date": datetime(2024, 5, 6, tzinfo=UTC),
    }
    return WebArchive(spark, str(output_dir / "an archive")).write(
        pages(spark, PAGES), **options
    )


def read_bundles(archive):
    return {
        path.name: path.read_bytes()
        for path in Path(archive.folder, "bundles").iterdir()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("warc"))


def test_pages_round_trip(spark, without_broadcast, tmp_path):
    normalized_urls = {
        None: "about:blank",
        URL + "a b\r\nWARC-Type: é": URL + "a%20b%0D%0AWARC-Type:%20%C3%A9",
    }
    expected = [
        (page_id, normalized_urls.get(url, url), html or "")
        for page_id, url, html in PAGES
    ]
    assert_rows(write(spark, tmp_path).pages(), expected)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_archived_records_match_sequential_reference(spark, tmp_path, min_bytes):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    pages(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        jobs.archived_pages(spark, str(tmp_path), revisit_min_bytes=min_bytes), expected
    )


def test_each_payload_is_stored_once_under_its_smallest_id(archive):
    records_df = archive.records()
    expected = [
        (2, 1, 0),
        (3, 3, 4),
        (None, 3, 4),
        *((page_id, 100, 3) for page_id in range(103, 250, 3)),
    ]
    assert_rows(
        records_df.filter("record_type = 'revisit'").select(
            "page_id", "refers_to", "payload_bytes"
        ),
        expected,
    )
    assert records_df.select("record_id").distinct().count() == len(PAGES)
    assert (
        records_df.filter("page_id = 1").first().payload_digest
        == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, URL, "ab"), (2, URL, "ab"), (3, URL, "aé"), (4, URL, "aé")]
    records_df = (
        WebArchive(spark, str(tmp_path))
        .write(pages(spark, rows), revisit_min_bytes=3)
        .records()
    )
    assert_rows(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_standard_decoder_reads_every_record_via_index_and_seek_tables(archive):
    frames = {}
    for name, content in read_bundles(archive).items():
        num_frames, flags, magic = struct.unpack("<IBI", content[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        remaining, frames[name] = content, []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", content[-9 - 8 * num_frames : -9]
        ):
            frames[name].append(zstandard.decompress(remaining[:compressed_size]))
            assert len(frames[name][-1]) == decompressed_size
            remaining = remaining[compressed_size:]
        assert struct.unpack("<II", remaining[:8]) == (0x184D2A5E, len(remaining) - 8)
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(frames[name])
    assert len(frames) > 2
    assert max(map(len, frames.values())) > 2
    for record_id, _, name, frame_no, offset, length in archive.index().collect():
        assert [
            record.record_id
            for record in parse_records(frames[name][frame_no][offset:][:length])
        ] == [record_id]


def test_records_are_fetched_by_id(archive):
    requested_df = archive.index().filter("page_id IN (4, 101, 103)")
    fetched_df = archive.fetch(requested_df.union(requested_df)).select(
        "page_id", "payload"
    )
    assert_rows(
        fetched_df,
        [
            (4, EMBEDDED_WARC_RECORD.encode()),
            (101, generate_text(1, 60).encode()),
            (103, None),
        ],
    )


def test_write_is_deterministic_and_refuses_to_overwrite(spark, archive, tmp_path):
    assert read_bundles(write(spark, tmp_path)) == read_bundles(archive)
    with pytest.raises(FileExistsError):
        write(spark, tmp_path)


def test_detects_corrupt_bundles_and_records():
    buffer = io.BytesIO()
    writer = BundleWriter(buffer, 10)
    assert [writer.append(b"123456"), writer.append(b"78"), writer.append(b"90ab")] == [
        (0, 0),
        (0, 6),
        (1, 0),
    ]
    writer.finish()
    assert BundleReader(buffer).frame(1) == b"90ab"
    # The files and the digest below are corrupted on purpose.
    for corrupted in (b"", buffer.getvalue()[:-1], buffer.getvalue()[1:]):
        with pytest.raises(ValueError, match="seek table"):
            BundleReader(io.BytesIO(corrupted))
    with pytest.raises(ValueError, match="damaged"):
        list(
            parse_records(
                format_record(
                    Capture(1, URL, bytes(20)), 0, "2024-05-06T00:00:00Z", b"text", None
                )
            )
        )
