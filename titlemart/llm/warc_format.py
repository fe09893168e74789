"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD = re.compile(r"^([^:\s]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

HeaderFields = list[tuple[str, str]]


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid record."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as header lines, omitting those whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    header = format_fields({**fields, "Content-Length": len(block)})
    return gzip.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block), 1, mtime=0)


def parse_fields(header: bytes) -> HeaderFields:
    """Parse header lines into (lowercase name, value) pairs. Names may repeat."""
    unfolded = _HEADER_FOLD.sub(" ", header.decode(errors="replace"))
    return [
        (name.lower(), value.rstrip(" \t"))
        for name, value in _HEADER_FIELD.findall(unfolded)
    ]


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and body."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)


def parse_records(archive: bytes) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
    except (EOFError, OSError, zlib.error) as error:
        raise DamagedArchiveError(f"The compression is damaged: {error}") from error


def _parse_record(first_line: bytes, stream: BinaryIO) -> tuple[HeaderFields, bytes]:
    header_lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        header_lines.append(line)
    fields = parse_fields(b"".join(header_lines))
    content_length = dict(fields).get("content-length", "")
    if not (first_line.startswith(b"WARC/") and content_length.isdecimal()):
        raise DamagedArchiveError(f"No record header at {first_line[:40]!r}.")
    block = stream.read(int(content_length))
    if len(block) < int(content_length):
        raise DamagedArchiveError("The last record is cut off.")
    return fields, block
