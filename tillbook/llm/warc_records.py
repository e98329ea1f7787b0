"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_MAX_LINE_BYTES = 1 << 24


class Malformed(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_http_headers() -> bytes:
    """Build the status line and headers of a 200 response with chunked transfer encoding."""
    headers = b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked"
    return _CRLF.join([b"HTTP/1.1 200 OK", *headers, b"", b""])


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _decode_chunked(body: bytes) -> bytes:
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, pos):
        start = size_match.end()
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[start : start + size])
        pos = start + size + len(_CRLF)
        if body[start + size : pos] != _CRLF:
            break
    raise Malformed("broken chunked framing")


def extract_http_payload(block: bytes) -> bytes:
    """Return an HTTP message's body without chunked framing, chunk extensions or trailers."""
    headers, separator, body = block.partition(_CRLF * 2)
    if not separator:
        raise Malformed("HTTP headers without end")
    return _decode_chunked(body) if _CHUNKED_HEADER_PATTERN.search(headers) else body


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    lines = [f"{name}: {value}".encode() for name, value in fields.items()]
    header = _CRLF.join(
        [b"WARC/1.1", *lines, b"Content-Length: %d" % len(block), b"", b""]
    )
    return gzip.compress(header + block + _CRLF * 2, gzip_level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record in an uncompressed stream, with lowercase field names."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise Malformed("no WARC record")
        fields, name = {}, ""
        while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
            "\r\n"
        ):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.strip().lower()] = value.strip()
        length = parse_int_field(fields, "content-length")
        if length is None or len(block := stream.read(length)) < length:
            raise Malformed("record cut short")
        yield fields, block


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a field as a signed 64-bit integer, or return None if it is missing or invalid."""
    value = fields.get(name, "")
    is_int64 = re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
    return int(value) if is_int64 else None
