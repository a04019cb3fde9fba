"""Encode and decode individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_CRLF = b"\r\n"
_BLANK_LINE = 2 * _CRLF
_CONTROL_ESCAPES = {code: quote(chr(code)) for code in (*range(0x20), 0x7F)}


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting null headers and escaping control characters."""
    fields = {**headers, "Content-Length": len(block)}
    header_lines = [
        f"{name}: {str(value).translate(_CONTROL_ESCAPES)}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = (
        _CRLF.join([b"WARC/1.1", *header_lines]) + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=3, mtime=0)


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream.

    Header names are lowercased. Raises ValueError if the stream is not valid WARC or is truncated.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        content_length = int(headers.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def build_http_header(content_type: str, content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response."""
    fields = f"Content-Type: {content_type}\r\nContent-Length: {content_length}"
    return b"HTTP/1.1 200 OK" + _CRLF + fields.encode() + _BLANK_LINE


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block with any HTTP header stripped."""
    is_http = headers.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block
