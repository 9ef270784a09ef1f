"""Parsing and serialization of WARC 1.1 records (ISO 28500) and their HTTP responses."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Buffer, Iterable, Iterator, Mapping
from typing import NamedTuple

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?(\r?\n)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")


class MalformedRecordError(ValueError):
    """Raised when a record is corrupt or inconsistent with its headers."""


class Record(NamedTuple):
    """A WARC record's header fields and content block. Field names are lowercased on read."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), self.block)


class _BufferStream(io.RawIOBase):
    """A readable stream over consecutive buffers that retains only the current buffer."""

    def __init__(self, buffers: Iterable[Buffer]):
        self._pieces = filter(len, buffers)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b"")).cast("B")
        size = min(len(target), len(remaining))
        target[:size], self._rest = remaining[:size], remaining[size:]
        return size


def read_records(archive: Buffer | Iterable[Buffer]) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive, given as one buffer or consecutive buffers.

    Raises ``MalformedRecordError`` when iteration reaches corrupt data.
    """
    stream = io.BufferedReader(
        _BufferStream([archive] if isinstance(archive, Buffer) else archive)
    )
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise MalformedRecordError("not the start of a record")
            fields = _parse_headers(stream)
            length = _parse_int_field(fields, "content-length")
            if len(block := stream.read(length)) < length:
                raise MalformedRecordError("the archive ends inside a record")
            yield Record(fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError(f"damaged compression: {error}") from error


def split_record(
    record: Record, segment_bytes: int, segment_ids: Iterator[str]
) -> list[Record]:
    """Split a record into a first segment and continuations, unless it fits in one segment."""
    fields, block = record
    if len(block) <= segment_bytes:
        return [record]
    segments = [Record({**fields, "WARC-Segment-Number": "1"}, block[:segment_bytes])]
    for start in range(segment_bytes, len(block), segment_bytes):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": next(segment_ids),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": str(len(segments) + 1),
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        segments.append(Record(continuation, block[start : start + segment_bytes]))
    return segments


def get_origin_id(record: Record) -> str | None:
    """Return a segment's origin record id, or ``None`` for an unsegmented record."""
    if "warc-segment-number" not in record.fields:
        return None
    return record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )


def reassemble_segments(segments: Iterable[Record]) -> Record:
    """Reassemble a record from segments given in any order. Exact duplicates are ignored."""
    by_number: dict[int, Record] = {}
    for segment in segments:
        number = _parse_int_field(segment.fields, "warc-segment-number")
        if by_number.setdefault(number, segment).block != segment.block:
            raise MalformedRecordError(f"segment {number} comes in two versions")
    if missing := set(range(1, len(by_number) + 1)) - set(by_number):
        raise MalformedRecordError(f"segment {min(missing)} is missing")
    last_fields = by_number[len(by_number)].fields
    if "warc-segment-total-length" not in last_fields:
        raise MalformedRecordError("the last segment is missing")
    block = b"".join(by_number[number].block for number in sorted(by_number))
    if len(block) != (
        total := _parse_int_field(last_fields, "warc-segment-total-length")
    ):
        raise MalformedRecordError(
            f"the segments hold {len(block)} bytes instead of {total}"
        )
    return Record(by_number[1].fields, block)


def parse_http_response(block: bytes) -> tuple[int, dict[str, str], bytes]:
    """Return the status code, headers and body, leaving any transfer encoding in place."""
    if not (status := _STATUS_LINE.match(block)):
        raise MalformedRecordError("not an HTTP response")
    head, *rest = _BLANK_LINE.split(block, maxsplit=1)
    return (
        int(status[1]),
        _parse_headers(head.splitlines(keepends=True)[1:]),
        b"".join(rest),
    )


def verify_payload(
    body: bytes, is_chunked: bool, declared_digest: str = ""
) -> tuple[bytes, str]:
    """Return the decoded payload and its digest, verifying any declared "sha1:..." digest.

    Some crawlers compute the digest before dechunking. Others dechunk the body but keep the
    Transfer-Encoding header. In both cases, the declared digest covers the body as archived.
    """
    algorithm, _, expected = declared_digest.upper().partition(":")

    def matches_expected(digest: str) -> bool:
        return expected == digest or expected == base64.b32decode(digest).hex().upper()

    try:
        payload = decode_chunked_body(body) if is_chunked else body
    except MalformedRecordError:
        if _CHUNK_HEADER.match(body) or not matches_expected(sha1_base32(body)):
            raise
        payload = body
    digest = sha1_base32(payload)
    if algorithm == "SHA1" and not (
        matches_expected(digest) or matches_expected(sha1_base32(body))
    ):
        raise MalformedRecordError("the payload does not match its digest")
    return payload, digest


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Chunk extensions and trailers are ignored."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        end, line_end = header.end() + size, header[2]
        position = end + len(line_end)
        if body[end:position] != line_end:
            break
        chunks.append(body[header.end() : end])
    raise MalformedRecordError("damaged chunked transfer framing")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse "name: value" headers up to a blank line, unfolding indented continuation lines."""
    fields, name = {}, None
    for line in lines:
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _parse_int_field(fields: Mapping[str, str], name: str) -> int:
    """Parse a field as a non-negative integer below 2**31, as Spark limits values to 2 GiB."""
    value = fields.get(name, "")
    if not (value.isdecimal() and len(value) < 20 and int(value) < 2**31):
        raise MalformedRecordError(f"no usable {name}")
    return int(value)
