"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.batches import split_batches
from tillwise.llm.documents import settle
from tillwise.llm.folders import (
    MANIFEST,
    create_file,
    create_output_folder,
    open_file,
    repartition_by_file,
)
from tillwise.llm.warc_records import (
    BLANK_LINE,
    WarcRecord,
    digest,
    encode_record,
    read_records,
)
from tillwise.operators.relational import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.storage import StoragePath

TARGET_FILE_BYTES = 1 << 30

_BUFFER_BYTES = 4 << 20
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, page_id bigint, url string,
    captured_at string, refers_to_record string, payload_digest string, payload binary, error string
"""


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID becomes the response record and the others become revisits of it. Ties go to the greatest URL,
    and exact duplicates of the selected row repeat its response record. A null ID sorts lowest and
    is omitted from the record. A null payload is written as empty, a null or empty URL becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. Other columns are
    ignored. Empty input produces no archives.
    """
    spark = pages_df.sparkSession
    uri = create_output_folder(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed_df = with_columns(
        project(
            pages_df,
            page="named_struct('page_id', bigint(page_id), 'url', string(url))",
            payload="binary(coalesce(html, ''))",
        ),
        content="unhex(sha2(payload, 256))",
    )
    with scratch_scope(spark):
        dedup_candidates_df = hashed_df.where(f"length(payload) >= {min_revisit_bytes}")
        payload_groups_df = aggregate_by(
            dedup_candidates_df, ["content"], original="max(page)", pages="count(*)"
        )
        duplicate_groups_df = settle(payload_groups_df.where("pages > 1").drop("pages"))
        records_df = project(
            lookup(hashed_df, duplicate_groups_df, ["content"], ["page"]),
            "page",
            "payload",
            original="if(original <=> page, NULL, original)",
        )
        write_fn = partial(_write_partition, uri, date, file_bytes, level)
        manifest_df = records_df.mapInArrow(
            write_fn, "file string, records bigint, bytes bigint"
        )
        manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read a folder of WARC archives into one row per record, validating framing and digests.

    Reads the archives listed in the manifest, or all ``*.warc.gz`` files if there is no manifest.
    Each archive is streamed by its own task. ``payload`` is the record content without its HTTP
    headers, and is null for revisits. Corrupt data raises an error when ``strict`` is true;
    otherwise it produces a row with ``error`` set and reading continues.
    """
    path = StoragePath(spark, folder)
    if (path / MANIFEST).exists():
        files_df = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "bytes")
    else:
        listing_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.warc.gz")
            .load(folder)
        )
        files_df = project(
            listing_df, file="substring_index(path, '/', -1)", bytes="length"
        )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_fn = partial(
        _read_partition, path.for_tasks(), strict, to_arrow_schema(schema)
    )
    return repartition_by_file(files_df).mapInArrow(read_fn, schema)


def index_pages(records_df: DataFrame) -> DataFrame:
    """Return responses and revisits from ``read_warc``, replacing ``payload`` with ``payload_bytes``.

    Each revisit gets the payload size of the response it references, and that response's page ID as
    ``refers_to``. Both are null if the response is missing from the input.
    """
    captures_df = records_df.where("record_type IN ('response', 'revisit')")
    metadata_df = settle(
        with_columns(captures_df, payload_bytes="bigint(length(payload))").drop(
            "payload"
        )
    )
    responses_df = metadata_df.where("record_type = 'response'")
    originals_df = aggregate_by(
        with_columns(responses_df, refers_to_record="record_id"),
        ["refers_to_record"],
        payload_bytes="max(payload_bytes)",
        refers_to="max(page_id)",
    )
    revisits_df = metadata_df.where("record_type = 'revisit'").drop("payload_bytes")
    resolved_revisits_df = lookup(
        revisits_df, originals_df, ["refers_to_record"], ["file", "offset"], salts=2
    )
    return union_by_name(responses_df, resolved_revisits_df)


def _write_partition(
    uri: str, date: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        _encode_page_record(date, level, **row)
        for batch in split_batches(batches, "payload", _BUFFER_BYTES)
        for row in batch.to_pylist()
    )
    partition_id = TaskContext.get().partitionId()
    for file_index, first_member in enumerate(gzip_members):
        file_name, stream = create_file(
            uri, f"pages-{partition_id:06d}-{file_index:03d}", ".warc.gz"
        )
        bytes_written = 0
        with stream:
            for num_records, member in enumerate(
                chain([first_member], gzip_members), 1
            ):
                bytes_written += stream.write(member)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [num_records], "bytes": [bytes_written]}
        )


def _encode_page_record(
    date: str, level: int, page: dict, payload: bytes, original: dict | None
) -> bytes:
    payload_digest = digest(payload)

    def build_target_uri(page_info: dict) -> str:
        return quote(page_info["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(page_info: dict) -> str:
        record_key = (
            f"{page_info['page_id']} {page_info['url']!r} {date} {payload_digest}"
        )
        return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + BLANK_LINE
    if not original:
        return encode_record(fields, http_header + payload, level)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, level)


def _read_partition(
    uri: str, strict: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_file_records(uri, entry["file"], entry["bytes"]):
            if strict and record.error:
                raise ValueError(
                    f"{entry['file']} at byte {record.offset}: {record.error}"
                )
            rows.append(_record_to_row(entry["file"], record))
            buffered_bytes += len(record.payload or b"") + 1024
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file_records(
    uri: str, file_name: str, expected_bytes: int
) -> Iterator[WarcRecord]:
    with io.BufferedReader(open_file(uri, file_name), _BUFFER_BYTES) as stream:
        yield from read_records(stream)
        if stream.tell() != expected_bytes:
            yield WarcRecord(
                stream.tell(), {}, None, f"the file should have {expected_bytes} bytes"
            )


def _record_to_row(file_name: str, record: WarcRecord) -> dict:
    get_field = record.fields.get
    return {
        "file": file_name,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "page_id": _parse_page_id(get_field("page-id", "")),
        "url": get_field("warc-target-uri"),
        "captured_at": get_field("warc-date"),
        "refers_to_record": get_field("warc-refers-to"),
        "payload_digest": get_field("warc-payload-digest"),
        "payload": record.payload,
        "error": record.error,
    }


def _parse_page_id(raw_value: str) -> int | None:
    """Parse a signed 64-bit page ID or return None; third-party archives may put anything here."""
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", raw_value) and -(2**63) <= int(raw_value) < 2**63
    )
    return int(raw_value) if is_int64 else None
