"""Write pages to WARC files with payload deduplication."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha1,
    struct,
    unhex,
)

from gablemark.llm.frames import column, limit_arrow_batches
from gablemark.llm.warc_format import Record, chunked, split_record
from gablemark.operators.lookups import join_lookup, measure
from gablemark.sources import storage
from gablemark.sources.files import staged

# WARC extension field that stores the page id.
PAGE_FIELD = "Page-ID"
# Standard WARC revisit profile for identical payloads.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f\s]")
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC output settings. Blocks over ``segment_bytes`` are split using continuation records."""

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    archive_bytes: int = 2**27
    date: datetime = field(default_factory=lambda: datetime.now(UTC))

    def records(
        self, page: dict, repeat: int, original: dict | None, payload: bytes
    ) -> list[Record]:
        """Build a page's response segments, or a revisit record if ``original`` is given."""
        record_id = _record_id(page, repeat)
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": f"{self.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["id"] is not None:
            fields[PAGE_FIELD] = str(page["id"])
        if original:
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = _record_id(original, 0)
            fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
            return [Record(fields, _HTTP_HEAD)]
        response = Record(fields, _HTTP_HEAD + chunked(payload, self.chunk_bytes))
        return split_record(
            response, self.segment_bytes, (_record_id(record_id, n) for n in count(2))
        )

    def lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                lines = [
                    _to_gzip_line(record)
                    for row in rows
                    for record in self.records(**row)
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response and the others become revisits. Only digests are shuffled to
    find duplicates. Each record is its own gzip member, and the directory is committed only after
    the write completes.

    Null payloads are written as empty, null URLs become ``about:blank``, and null ids sort last.
    Each duplicate row produces another record with the same payload. Other columns are ignored, and
    an empty input produces a directory with no records.
    """
    layout = layout or ArchiveLayout()
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    payload = coalesce(column(payload_col).cast("binary"), lit(b""))
    normalized = pages.select(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(column(url_col).cast("string")).alias("url"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    lines = _build_captures(normalized, min_revisit_bytes).mapInArrow(
        layout.lines, "line binary"
    )
    records_per_file = max(1, layout.archive_bytes // layout.segment_bytes)
    with storage.committed_folder(spark, path) as staging_dir:
        writer = lines.select(col("line").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            staging_dir, "none", lineSep="\0"
        )
        for name in storage.list_dir(spark, staging_dir):
            if name.endswith(".txt"):
                storage.rename(
                    spark, f"{staging_dir}/{name}", f"{staging_dir}/{name[:-4]}.warc.gz"
                )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one ``(page, repeat, original, payload)`` row for each record to write."""
    page = struct(isnull("id").alias("lacks_id"), "id", "url", "digest").alias("page")
    page_counts = staged(
        pages.groupBy("digest", page, length("payload").alias("n_bytes")).count()
    )
    duplicate_digests = measure(
        page_counts.groupBy("digest")
        .agg(F.min("page").alias("first"), F.sum("count").alias("n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )
    null_original = (
        lit(None).cast(page_counts.schema["page"].dataType).alias("original")
    )
    if not duplicate_digests.n_rows:
        return pages.select(page, lit(0).alias("repeat"), null_original, "payload")

    joined = join_lookup(pages, duplicate_digests, ["digest"], "left")
    unique = joined.filter("first is null").select(
        page, lit(0).alias("repeat"), null_original, "payload"
    )
    repeat_index = explode(sequence(lit(0), col("count") - 1))
    duplicates = join_lookup(page_counts, duplicate_digests, ["digest"]).withColumn(
        "repeat", repeat_index
    )
    is_response = expr("page = first and repeat = 0") | (
        col("n_bytes") < min_revisit_bytes
    )
    payloads = (
        joined.filter(col("first") == page).select("digest", "payload").distinct()
    )
    responses = duplicates.filter(is_response).join(payloads, "digest")
    revisits = duplicates.filter(~is_response).withColumnRenamed("first", "original")
    return unique.union(
        responses.select("page", "repeat", null_original, "payload")
    ).union(revisits.select("page", "repeat", "original", lit(b"")))


def _to_gzip_line(record: Record) -> bytes:
    """Gzip a record and drop the last byte, which Spark's text sink restores as the line separator.

    That is the most significant byte of the member's length, so it is zero below 16 MiB; larger
    records are followed by an empty member. Writing through a Spark sink makes task retries safe
    and works on every file system that Spark supports.
    """
    member = gzip.compress(record.to_bytes(), compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
