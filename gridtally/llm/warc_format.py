"""Serialize and parse WARC 1.1 records and the HTTP messages in their blocks."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

HeaderFields = dict[str, str]

_MAX_LINE_BYTES = 1 << 24
_CHUNK_START_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)


class CorruptRecordError(Exception):
    """Raised when a record cannot be parsed. The message is a short error code."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of the payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, without chunk sizes, chunk extensions or trailers."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise CorruptRecordError("bad_http_head")
    position = header_end.end()
    if not _CHUNKED_HEADER_PATTERN.search(message, 0, position):
        return message[position:]
    chunks = []
    while chunk_header := _CHUNK_START_PATTERN.match(message, position):
        size = min(int(chunk_header[1], 16), len(message))
        if size == 0:
            return b"".join(chunks)
        terminator = _LINE_END_PATTERN.match(message, chunk_header.end() + size)
        if not terminator:
            break
        chunks.append(message[chunk_header.end() : terminator.start()])
        position = terminator.end()
    raise CorruptRecordError("bad_chunking")


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def _read_fields(stream: BinaryIO) -> HeaderFields:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def parse_int_field(fields: HeaderFields, name: str) -> int | None:
    """Parse a header field as a 64-bit integer, or return None if it is missing or invalid."""
    value = fields.get(name, "")
    if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63:
        return int(value)
    return None


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block incrementally, so a corrupt length cannot allocate more than the file holds."""
    parts = []
    while length:
        parts.append(stream.read(min(length, _MAX_LINE_BYTES)))
        if not parts[-1]:
            raise CorruptRecordError("truncated")
        length -= len(parts[-1])
    return b"".join(parts)


def read_records(stream: BinaryIO) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield the header fields, keyed by lowercase name, and the block of each record.

    Raises `CorruptRecordError` at the first record that cannot be read.
    """
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
            length = parse_int_field(fields, "content-length")
            if length is None or length < 0:
                raise CorruptRecordError("bad_record_head")
            yield fields, _read_block(stream, length)
    except EOFError as error:
        raise CorruptRecordError("truncated") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("bad_compression") from error
