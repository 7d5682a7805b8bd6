"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_CHUNK_BYTES = 4096
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_RESPONSE_HEAD = re.compile(rb"HTTP/\S+ +(\d{3})[^\n]*\n((?:[^\r\n][^\n]*\n)*)\r?\n")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * _CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Lazily yield the header fields and content block of each record."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("a record does not start with its version")
        header = bytearray()
        while (line := stream.readline(_MAX_HEADER_BYTES)).rstrip(_CRLF):
            header += line
            if len(header) > _MAX_HEADER_BYTES:
                raise FormatError("a record's header does not end")
        fields = parse_fields(header)
        yield fields, _read_block(stream, integer_field(fields, "content-length"))


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, joining folded lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}


def integer_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer, returning None if it is missing or invalid."""
    text = fields.get(name, "")
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def format_response(payload: bytes | None) -> bytes:
    """Serialize HTML as a chunked HTTP response, omitting the body if ``payload`` is None."""
    head = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return head
    chunks = [
        payload[i : i + _CHUNK_BYTES] for i in range(0, len(payload), _CHUNK_BYTES)
    ]
    return head + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes, has_body: bool = True) -> tuple[int, bytes | None]:
    """Return an HTTP response's status code and body, decoding any chunked transfer encoding."""
    head = _RESPONSE_HEAD.match(block)
    if not head:
        raise FormatError("the block is no HTTP response")
    if not has_body:
        return int(head[1]), None
    is_chunked = (
        parse_fields(head[2]).get("transfer-encoding", "").lower().endswith("chunked")
    )
    body = block[head.end() :]
    return int(head[1]), _decode_chunked_body(body) if is_chunked else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, skipping chunk extensions and trailer fields."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_START.match(body, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    raise FormatError("broken chunked framing")


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    """Read a block incrementally so a corrupt length cannot allocate more than the file holds."""
    if length is None or length < 0:
        raise FormatError("a record has no valid length")
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), _READ_BYTES))):
            raise FormatError("the file ends inside a record")
        block += chunk
    return bytes(block)
