"""Streaming WARC 1.1 reader and writer. Records are processed in chunks, never fully buffered."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_MAX_HEAD_BYTES = 16 * 2**20


class WarcError(ValueError):
    """Raised when an archive or chunk table is corrupt or incomplete."""


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def write_record(
    file: BinaryIO, headers: Headers, block: Iterable[bytes], level: int
) -> None:
    """Append a record as a gzip member. The total size of ``block`` must match Content-Length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW_BITS)
    lines = [
        f"{_canonical_header_name(name)}: {value}" for name, value in headers.items()
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise WarcError(f"A header of {headers['warc-record-id']} has a line break")
    file.write(compressor.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode()))
    bytes_written = 0
    for chunk in block:
        file.write(compressor.compress(chunk))
        bytes_written += len(chunk)
    if bytes_written != int(headers["content-length"]):
        raise WarcError(
            f"The chunks of {headers['warc-record-id']} don't add up to its length"
        )
    file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield chunk table rows from a plain or gzipped archive."""
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if is_gzipped
        else io.BufferedReader(file)
    )
    while line := stream.readline(_MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record_chunks(stream, chunk_bytes)
        elif line.strip():
            raise WarcError(f"A record starts with {line[:40]!r}")


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
    record_id = headers.get("warc-record-id")
    length = headers.get("content-length", "")
    if not record_id or not length.isdecimal():
        raise WarcError("A record lacks its id or its length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
    )

    hasher = hashlib.sha1()
    offset = 0
    payload_bytes = int(length) - len(http_head)
    for chunk_number in count():
        read_size = min(chunk_bytes, payload_bytes - offset)
        if len(data := stream.read(read_size)) < read_size:
            raise WarcError(f"{record_id} is cut off")
        hasher.update(data)
        offset += read_size
        is_last = offset == payload_bytes
        running_digest = format_digest(hasher.digest())
        yield record_id, chunk_number, headers, http_head, data, offset, running_digest, is_last
        if is_last:
            return


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, stopping at ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> Headers:
    """Parse headers, lowercasing names, unfolding lines and joining repeated fields with commas."""
    headers: Headers = {}
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _canonical_header_name(name: str) -> str:
    """Return a header name with its canonical capitalization."""
    acronyms = ("id", "ip", "uri", "warc")
    return "-".join(
        w.upper() if w in acronyms else w.capitalize() for w in name.split("-")
    )
