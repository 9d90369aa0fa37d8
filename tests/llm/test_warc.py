"""Tests for parsing valid and malformed WARC records and for round trips through Spark."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import generate_text, has_same_rows, with_clashing_columns
from tillwise.llm.warc import index_pages, read_warc, write_warc
from tillwise.llm.warc_records import digest, read_records

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def member(block, length=None, fields=""):
    """Build a gzip member containing one WARC record, as a third-party tool might write it."""
    content_length = len(block) if length is None else length
    header = f"WARC/1.0\r\nwarc-type:  resource\r\n{fields}Content-Length: {content_length}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def records(*parts):
    return list(read_records(io.BytesIO(b"".join(parts))))


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def test_records_are_framed_by_content_length_only():
    blocks = [
        b"",
        b"a\r\n\r\nWARC/1.0\r\n\r\n",
        random.Random(1).randbytes(200_000),
        b"z" * 10**6,
    ]
    members = [member(block, fields="Note: folded\r\n\tline\r\n") for block in blocks]
    parsed = records(*members)
    assert [(record.payload, record.error) for record in parsed] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in parsed] == [
        len(b"".join(members[:n])) for n in range(4)
    ]
    assert parsed[0].fields["note"] == "folded line"


@pytest.mark.parametrize("part", ["Block", "Payload"])
def test_verifies_base32_and_hex_digests(part):
    hex_digest = f"SHA-256:{hashlib.sha256(b'text').hexdigest()}"
    digests = [digest(b"text"), hex_digest, digest(b"other"), "unknown:00"]
    parsed = records(
        *(
            member(b"text", fields=f"WARC-{part}-Digest: {value}\r\n")
            for value in digests
        )
    )
    assert [record.error is None for record in parsed] == [True, True, False, False]


# Deliberately corrupted records, keyed by type of corruption.
MALFORMED_RECORDS = {
    "too short": member(b"text", length=3),
    "too long": member(b"text", length=5),
    "no length": member(b"text", length="four"),
    "no record": gzip.compress(b"text"),
    "two records": gzip.compress(gzip.decompress(member(b"text")) * 2),
    "wrong checksum": member(b"text")[:-8] + bytes(8),
    "cut off": member(generate_text(500, 1).encode())[:200],
    "no gzip": b"\x1f\x8b\x08 junk" * 5000,
}


@pytest.mark.parametrize("kind", MALFORMED_RECORDS)
def test_malformed_record_is_reported_once_and_reading_continues(kind):
    parsed = records(
        member(b"before"),
        MALFORMED_RECORDS[kind],
        member(b"after"),
        MALFORMED_RECORDS[kind],
    )
    assert [record.payload for record in parsed] == [b"before", None, b"after", None]
    assert [record.error is None for record in parsed] == [True, False, True, False]


def test_external_archives_are_read_in_strict_mode_by_default(spark, tmp_path):
    (tmp_path / "crawl 1.warc.gz").write_bytes(
        member(b"one") + MALFORMED_RECORDS["cut off"]
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = read_warc(spark, str(tmp_path), strict=False)
    assert has_same_rows(
        records_df.selectExpr("payload", "error IS NULL"),
        [(b"one", True), (None, False)],
    )
    with pytest.raises(PythonException, match="crawl 1.warc.gz at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_rows(spark, tmp_path, without_broadcasts):
    long_html = f"<p>é{generate_text(50_000, 1)}\r\n\r\n"
    rows = [
        (1, "http://a.example/", "same"),
        (3, "http://a.example/é \r\nWARC-Type: other", "same"),
        (None, "http://a.example/none", "same"),
        (4, None, None),
        (5, "", ""),
        (6, "http://a.example/long", long_html),
        (6, "http://a.example/long", long_html),
        (6, "http://a.example/a", long_html),
        (-7, "http://a.example/alone", "alone"),
        (None, None, "no id"),
    ]
    write_warc(with_clashing_columns(pages(spark, rows)), str(tmp_path), NOON)
    records_df = read_warc(spark, str(tmp_path))
    size = len(long_html.encode())
    assert has_same_rows(
        index_pages(records_df).select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes"
        ),
        [
            (1, "http://a.example/", "revisit", 3, 4),
            (
                3,
                "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20other",
                "response",
                None,
                4,
            ),
            (None, "http://a.example/none", "revisit", 3, 4),
            (4, "about:blank", "revisit", 5, 0),
            (5, "about:blank", "response", None, 0),
            (6, "http://a.example/long", "response", None, size),
            (6, "http://a.example/long", "response", None, size),
            (6, "http://a.example/a", "revisit", 6, size),
            (-7, "http://a.example/alone", "response", None, 5),
            (None, "about:blank", "response", None, 5),
        ],
    )
    records_by_url = {row.url: row for row in records_df.collect()}
    assert records_by_url["http://a.example/long"].payload == long_html.encode()
    assert records_by_url["about:blank"].payload_digest == EMPTY_DIGEST
    assert records_by_url["about:blank"].captured_at == "2025-01-02T12:00:00Z"


def test_files_roll_over_and_only_files_in_manifest_are_read(spark, tmp_path):
    rows = [(n, "http://a.example/", "ab" if n % 2 else "abc") for n in range(20)]
    write_warc(
        pages(spark, rows), str(tmp_path), NOON, min_revisit_bytes=3, file_bytes=1500
    )
    files = sorted(tmp_path.glob("*.warc.gz"))
    assert len(files) > 3
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 20
    )

    (tmp_path / "pages-lost.warc.gz").write_bytes(files[0].read_bytes())
    index_df = index_pages(read_warc(spark, str(tmp_path))).select(
        "page_id", "refers_to"
    )
    assert has_same_rows(
        index_df, [(n, None if n % 2 or n == 18 else 18) for n in range(20)]
    )

    files[0].write_bytes(b"")
    assert (
        read_warc(spark, str(tmp_path), strict=False)
        .filter("error IS NOT NULL")
        .count()
        == 1
    )


def test_non_int64_page_id_is_read_as_null(spark, tmp_path):
    page_ids = [-(2**63), 2**63 - 1, 2**63, "9" * 5000, "home", ""]
    archive = b"".join(
        member(b"text", fields=f"Page-ID: {value}\r\n") for value in page_ids
    )
    (tmp_path / "other.warc.gz").write_bytes(archive)
    actual = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.page_id for row in actual] == [*page_ids[:2], None, None, None, None]


def test_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path), NOON)
    assert index_pages(read_warc(spark, str(tmp_path))).collect() == []
