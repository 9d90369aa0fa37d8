"""Streaming reader and writer for the WARC format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A WARC record and its byte offset in the file. Header field names are lowercased.

    ``error`` describes any validation failure. A record with a framing error has no fields and no
    payload.
    """

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    error: str | None


class FramingError(ValueError):
    """Raised when the input is not exactly one complete record in one complete gzip member."""


def digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of the data, prefixed with ``sha1:``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a file in order, holding only one in memory at a time.

    Each corrupt region yields a single error record, and reading resumes at the next valid member.
    """
    reader = _GzipMemberReader(stream)
    in_corrupt_region = False
    while (offset := reader.begin()) is not None:
        try:
            fields, block = _parse_record(reader)
        except (FramingError, zlib.error) as error:
            if not in_corrupt_region:
                yield WarcRecord(offset, {}, None, str(error))
            in_corrupt_region = True
            reader.skip_to_next(offset + 1)
        else:
            in_corrupt_region = False
            yield _verified(offset, fields, block)


class _GzipMemberReader:
    """Decompresses a stream's gzip members sequentially, inflating only the bytes requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._ahead = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at EOF."""
        self._ahead = self._ahead or self._stream.read(_READ_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._stream.tell() - len(self._ahead) if self._ahead else None

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, returning fewer only at the end of the member."""
        chunks, inflater = [], self._inflater
        while size > 0 and not inflater.eof:
            compressed = self._ahead or self._stream.read(_READ_CHUNK_BYTES)
            chunks.append(inflater.decompress(compressed, size))
            if not (compressed or chunks[-1] or inflater.eof):
                raise FramingError("the file ends inside a gzip member")
            self._ahead = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_to_next(self, offset: int) -> None:
        """Advance to the first gzip magic number at or after ``offset``, or to EOF if there is none."""
        self._stream.seek(offset)
        buffer = self._ahead = b""
        while chunk := self._stream.read(_READ_CHUNK_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
                self._ahead = buffer[magic_index:]
                return


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    data = reader.read(1024)
    if not data.startswith(b"WARC/"):
        raise FramingError("the gzip member does not begin with a record")
    while BLANK_LINE not in data:
        if len(data) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(data))):
            raise FramingError("the header does not end")
        data += chunk
    header, _, body = data.partition(BLANK_LINE)
    _, *lines = _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    split_lines = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in split_lines}

    raw_length = fields.get("content-length", "")
    if not (raw_length.isdecimal() and len(raw_length) < 19):
        raise FramingError("the header has no valid Content-Length")
    content_length = int(raw_length)
    # Request one extra byte to confirm that the member ends here and to trigger zlib's CRC check.
    body += reader.read(content_length + len(BLANK_LINE) + 1 - len(body))
    if body[content_length:] != BLANK_LINE:
        raise FramingError("the gzip member does not end where Content-Length says")
    return fields, body[:content_length]


def _verified(offset: int, fields: dict[str, str], block: bytes) -> WarcRecord:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    # A revisit's payload digest refers to a payload stored in another record.
    if fields.get("warc-type") == "revisit":
        payload = None
    for part, data in (("block", block), ("payload", payload)):
        expected_digest = fields.get(f"warc-{part}-digest")
        if (
            expected_digest
            and data is not None
            and not _matches_digest(data, expected_digest)
        ):
            return WarcRecord(
                offset, fields, payload, f"the {part} does not have its digest"
            )
    return WarcRecord(offset, fields, payload, None)


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    label, _, expected_value = expected_digest.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    actual_digest = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual_digest).decode().lower()
    return expected_value.rstrip("=") in (
        actual_base32.rstrip("="),
        actual_digest.hex(),
    )
