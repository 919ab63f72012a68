"""Build and parse WARC 1.1 records, with file I/O helpers for Spark tasks."""

from __future__ import annotations

import base64
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

GZIP_FORMAT = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

# Standard WARC profile for a revisit record whose payload duplicates that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record for a page with a ``payload``, or a revisit record for one with an ``original``."""
    original = page["original"]
    digest = base64.b32encode(page["digest"]).decode()
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _quote_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _quote_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", warc_headers) + block + BLANK_LINE


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields into a dict keyed by lowercase name, skipping the start line."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def split_head(message: bytes) -> tuple[bytes, bytes]:
    """Split a message into header and body at the first blank line."""
    separator = re.search(rb"\n\r?\n", message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def copy_as_gzip_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], int, int]]:
    """Write each record of a decompressed stream as a gzip member, yielding its header fields, offset and length.

    Records are streamed in chunks, so they can be arbitrarily large.
    """
    offset = 0
    while header := _read_head(source):
        fields = parse_fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError("a record does not state its length")
        length = target.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := source.read(min(remaining, _CHUNK_BYTES))):
                raise ArchiveError("the last record is cut off")
            length += target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        length += target.write(compressor.compress(BLANK_LINE) + compressor.flush())
        yield fields, offset, length
        offset += length


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks leave no partial output."""
    filesystem, fs_path = resolve_filesystem(folder)
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}.unfinished"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_CHUNK_BYTES
        ) as stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{fs_path}/{name}")


def _read_head(source: BinaryIO) -> bytes:
    while (line := source.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ArchiveError(f"a record should start where there is {line[:40]!r}")
    lines = [line]
    while line not in (b"", b"\r\n", b"\n"):
        lines.append(line := source.readline(_CHUNK_BYTES))
    if len(lines) > 1 and not line:
        raise ArchiveError("the last record is cut off")
    return b"".join(lines)


def _format_head(start_line: str, fields: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _record_id(page: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _quote_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)
