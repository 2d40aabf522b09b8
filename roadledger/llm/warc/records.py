"""Serialisation and parsing of WARC records, each compressed as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

COMPRESSION_LEVEL = 1

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record: its header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or corrupt and cannot be read any further."""


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record as its own gzip member, so that readers can seek to any record in a file."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip_member(
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a member that can be appended to a gzip file."""
    return zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_archive(content: memoryview) -> Iterator[Record]:
    """Stream records from a plain or gzipped file, raising ``CorruptArchiveError`` at truncated or corrupt data."""
    buffer, fields, length = bytearray(), None, 0
    for chunk in (
        _decompress_chunks(content)
        if content[:2] == _GZIP_MAGIC
        else _iter_chunks(content)
    ):
        buffer += chunk
        while True:
            if fields is None and (end := buffer.find(_BLANK_LINE)) >= 0:
                if header := buffer[:end].strip():
                    fields, length = _parse_header(header)
                del buffer[: end + len(_BLANK_LINE)]
            elif fields is not None and len(buffer) >= length:
                yield Record(fields, bytes(buffer[:length]))
                del buffer[:length]
                fields = None
            else:
                break
        if fields is None and len(buffer) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
    if fields is not None or buffer.strip():
        raise CorruptArchiveError("the file ends inside a record")


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields into a dict keyed by lowercase name, unfolding lines and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, headers and raw body."""
    head, _, body = block.partition(_BLANK_LINE)
    start_line, _, headers = head.partition(b"\r\n")
    return start_line.decode(errors="replace"), parse_fields(headers), body


def _parse_header(header: bytes) -> tuple[dict[str, str], int]:
    fields = parse_fields(header)
    if not header.startswith(b"WARC/") or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise CorruptArchiveError("a record lacks its version or its length")
    return fields, int(fields.pop("content-length"))


def _iter_chunks(content: memoryview) -> Iterator[memoryview]:
    return (
        content[start : start + _CHUNK_BYTES]
        for start in range(0, len(content), _CHUNK_BYTES)
    )


def _decompress_chunks(content: memoryview) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in _iter_chunks(content):
        while chunk:
            decompressor = (
                zlib.decompressobj(_GZIP_WBITS) if decompressor.eof else decompressor
            )
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("the file ends inside a gzip member")
