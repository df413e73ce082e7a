"""Encode and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Maps each lowercase header name to all of its values.
Headers = dict[str, list[str]]


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated mid-record or contains non-WARC data."""


def encode_gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member, so that readers can seek to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(head.encode() + block + b"\r\n\r\n", level, wbits=31)


def parse_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Yield the headers and content block of each record in a decompressed stream."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"A record should start at {version_line[:40]!r}."
            )
        headers: Headers = {}
        values = [""]
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                values[-1] = f"{values[-1]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                values = headers.setdefault(name.lower(), [])
                values.append(value.strip())
        [length, *_] = headers.get("content-length", [""])
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} is incomplete."
            )
        yield headers, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head (start line and headers) and raw body."""
    head, separator, body = block.partition(b"\r\n\r\n")
    if not separator or b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head.decode(errors="replace"), body
