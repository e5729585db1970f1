"""Serialize and parse WARC records (ISO 28500): a version line, header fields, a blank line, a block and two CRLFs."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_MAX_HEADER_BYTES = 2**26
_CHUNK_BYTES = 2**20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class MalformedRecord(ValueError):
    """Raised when a WARC record is invalid or truncated."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete WARC record. Values in ``fields`` must not contain line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its parsed header fields and the remaining bytes."""
    header, *rest = _BLANK_LINE.split(message, maxsplit=1)
    return parse_header_fields(header), b"".join(rest)


def content_length(fields: Mapping[str, str]) -> int | None:
    """Return the declared Content-Length, or None if it is missing or invalid."""
    declared = fields.get("content-length", "")
    return int(declared) if re.fullmatch("[0-9]{1,18}", declared) else None


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, or return empty bytes at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise MalformedRecord(f"a record cannot start with {line[:20]!r}")
    header = bytearray(line)
    while header and not line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise MalformedRecord("a record's head does not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks. The stream must be positioned just after the record's header."""
    remaining = content_length(fields)
    if remaining is None:
        raise MalformedRecord("a record has no valid Content-Length")
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise MalformedRecord("the archive ends inside a record")
        remaining -= len(chunk)
        yield chunk
