"""Test writing and reading WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from terranest.llm import queries
from terranest.llm.warc import resolve_archived_pages, read_archives, write_archives
from terranest.llm.warc_records import scan_records
from tests.llm.support import read_column, with_conflicting_columns
from tests.support import assert_same_rows

BLOCK = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\nbody\r\n\r\nWARC/1.0\r\n"
PAYLOAD = b"body\r\n\r\nWARC/1.0\r\n"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def by_hand(
    extra_headers: str = "", length: int = len(BLOCK), version: str = "WARC/1.0"
) -> bytes:
    header = (
        f"{version}\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    )
    header += f"{extra_headers}Content-Length: {length}\r\n"
    return gzip.compress(header.encode() + b"\r\n" + BLOCK + b"\r\n\r\n")


def scan(data: bytes, max_payload_bytes: int = 1000) -> list[dict]:
    return list(scan_records(io.BytesIO(data), max_payload_bytes))


def test_third_party_record_is_framed_by_content_length_and_verified():
    digest_headers = (
        f"WARC-Block-Digest: sha256:{hashlib.sha256(BLOCK).hexdigest()}\r\n"
    )
    digest_headers += f"WARC-Payload-Digest: sha1:{digest(PAYLOAD)}\r\n"
    gzip_member = by_hand(digest_headers)
    actual = [
        (record["offset"], record["status"], record["payload"])
        for record in scan(gzip_member * 2)
    ]
    assert actual == [(0, "ok", PAYLOAD), (len(gzip_member), "ok", PAYLOAD)]
    assert [
        (r["status"], r["payload"], r["payload_bytes"]) for r in scan(gzip_member, 5)
    ] == [("ok", None, len(PAYLOAD))]
    assert scan(b"") == []


@pytest.mark.parametrize(
    ("status", "damaged"),
    [
        (
            "bad_block_digest",
            by_hand(f"WARC-Block-Digest: sha1:{digest(b'other')}\r\n"),
        ),
        (
            "bad_payload_digest",
            by_hand(f"WARC-Payload-Digest: sha1:{digest(BLOCK)}\r\n"),
        ),
        ("bad_length", by_hand(length=len(BLOCK) - 1)),
        ("bad_length", by_hand(length=10**12)),
        ("bad_header", by_hand(version="HELLO")),
        ("bad_gzip", by_hand()[:-8] + bytes(8)),
        ("bad_gzip", b"noise\x1f\x8b\x08\xff" * 3000),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_affecting_others(status, damaged):
    records = scan(by_hand() + damaged + by_hand() + by_hand()[:-20])
    assert [record["status"] for record in records] == ["ok", status, "ok", "truncated"]


@pytest.mark.parametrize("revisit_from_bytes", [0, 1])
def test_round_trip_stores_duplicates_as_revisit_records(
    spark, tmp_path, revisit_from_bytes
):
    large_html = random.Random(1).randbytes(2_000_000).hex()
    pages = [
        (1, "a", "é"),
        (9, "b c\r\nWARC-Type: x", "é"),
        (9, "b", "é"),
        (None, None, "é"),
    ]
    pages += [(2, "", None), (3, "d", "")]
    pages_df = spark.createDataFrame(
        [*pages, (4, "e", large_html)], "page_id bigint, url string, html string"
    )
    archive_dir = str(tmp_path / "with space %")
    write_archives(
        with_conflicting_columns(pages_df),
        archive_dir,
        datetime(2025, 3, 1, tzinfo=UTC),
        revisit_from_bytes,
    )

    records_df = read_archives(spark, archive_dir)
    accent_meta = (2, digest("é".encode()))
    empty_meta = (0, digest(b""))
    expected = [
        (1, *accent_meta, "revisit", 9, "a"),
        (9, *accent_meta, "response", None, "b%20c%0D%0AWARC-Type:%20x"),
        (9, *accent_meta, "response", None, "b"),
        (None, *accent_meta, "revisit", 9, None),
        (
            2,
            *empty_meta,
            *(("response", None) if revisit_from_bytes else ("revisit", 3)),
            "",
        ),
        (3, *empty_meta, "response", None, "d"),
        (4, len(large_html), digest(large_html.encode()), "response", None, "e"),
    ]
    assert_same_rows(
        resolve_archived_pages(records_df), [(*row, "ok") for row in expected]
    )
    assert {row.payload for row in records_df.collect()} == {
        b"",
        "é".encode(),
        large_html.encode(),
    }
    assert {
        row.status
        for row in resolve_archived_pages(
            records_df.filter("fields['page-id'] = 1")
        ).collect()
    } == {"no_original"}


def test_archive_round_trip_returns_every_page(spark, sample_dir):
    pages = dict(
        zip(*(read_column(sample_dir, "pages", name) for name in ("page_id", "html")))
    )
    result_df = queries.archive_round_trip(spark, sample_dir).select(
        "page_id", "payload_bytes", "payload_digest", "status"
    )
    assert_same_rows(
        result_df,
        [
            (page_id, len(html.encode()), digest(html.encode()), "ok")
            for page_id, html in pages.items()
        ],
    )
