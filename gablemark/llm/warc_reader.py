"""Read WARC files, reassembling segmented records across files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_entries,
    map_from_entries,
    min_by,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gablemark.llm.frames import column, limit_arrow_batches
from gablemark.llm.warc_format import (
    MalformedRecordError,
    Record,
    parse_http_response,
    get_origin_id,
    read_records,
    reassemble_segments,
    verify_payload,
)
from gablemark.operators.lookups import join_lookup, measure
from gablemark.sources import storage

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "fields": _FIELDS_TYPE,
        "http_status": pa.int32(),
        "http_headers": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)
_RECORD_DELIMITER = b"\r\n\r\nWARC/"
_BATCH_BYTES = 2**22
_ROW_BYTES = 2**11


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, returning one row per logical record.

    Unsegmented records are decoded in the task that reads their file. Only segments are shuffled:
    they are grouped across files by origin record, ordered and validated against the declared total
    length.

    A task loads one archive (at most 2 GB) into memory and decompresses it record by record. With
    ``streamed``, it buffers only a few records, so archives can be any size. They must then be
    named ``*.gz``, and corrupt gzip data fails the job.

    ``payload`` excludes HTTP headers and chunked framing, and ``payload_digest`` is its base32
    SHA-1, verified against any declared digest. Revisits have neither; see ``resolve_revisits``.
    ``fields`` contains all WARC fields, keyed by lowercase name. A malformed record has an
    ``error`` and no payload, and a truncated archive adds one such row.
    """
    storage.require_path(spark, path, "Archive")
    limit_arrow_batches(spark)
    files = _pieces(spark, path, streamed)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    # Deduplicate segments first so each group is no larger than its reassembled record.
    deduplicated = segments.groupBy(
        "origin", map_entries("fields").alias("fields"), "payload"
    ).agg(F.min("file").alias("file"))
    parts = collect_list(
        struct("file", map_from_entries("fields").alias("fields"), "payload")
    )
    grouped = deduplicated.groupBy("origin").agg(parts.alias("parts"))
    return files.mapInArrow(_read_whole_records, schema).union(
        grouped.mapInArrow(_reassemble_records, schema)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the response a revisit refers to.

    It is null for other record types and when the response is missing. Duplicate responses are
    deduplicated, and revisits on a skewed join key are spread across many tasks. Only
    ``record_id``, ``record_type``, ``refers_to`` and ``columns`` are required; ``records`` is read
    several times.
    """
    records = records.drop("original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"),
        struct(*map(column, columns)).alias("original"),
    )
    referenced_ids = measure(revisits.select("refers_to").distinct())
    # Maps are not orderable, so compare their string representations.
    min_original = min_by("original", col("original").cast("string")).alias("original")
    revisited = responses.join(referenced_ids.hinted, "refers_to", "semi")
    resolved = join_lookup(
        revisits,
        revisited.groupBy("refers_to").agg(min_original),
        ["refers_to"],
        "left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _pieces(spark: SparkSession, path: str, streamed: bool) -> DataFrame:
    """Read archives as ``(path, content)`` rows, with each archive's rows in order in one task."""
    if not streamed:
        return spark.read.format("binaryFile").load(path).select("path", "content")
    # Spark decompresses gzipped text as it reads, and never splits such a file across tasks.
    lines = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode())
    if non_gzip_file := next(
        (name for name in lines.inputFiles() if not name.endswith(".gz")), None
    ):
        raise ValueError(f"Only *.gz archives can be streamed, not {non_gzip_file}")
    return lines.selectExpr("_metadata.file_path as path", "binary(value) as content")


def _iter_archive_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Record | MalformedRecordError]]:
    rows = (
        row
        for batch in files
        for row in zip(batch["path"].to_pylist(), batch["content"])
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        # A payload may contain the record delimiter, so restore it and split by content length.
        buffers = (
            buffer
            for _, content in file_rows
            for buffer in (_RECORD_DELIMITER, content.as_buffer())
        )
        try:
            for record in read_records(islice(buffers, 1, None)):
                yield path, record
        except MalformedRecordError as error:
            yield path, error


def _read_whole_records(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for path, record in _iter_archive_records(files):
            if isinstance(record, MalformedRecordError):
                yield _build_metadata_row(path, {}, error=str(record))
            elif get_origin_id(record) is None:
                yield _decode_record(path, record)

    return _to_record_batches(iter_rows(), _RECORD_SCHEMA)


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "origin": origin_id,
            "file": path,
            "fields": record.fields,
            "payload": record.block,
        }
        for path, record in _iter_archive_records(files)
        if isinstance(record, Record)
        and (origin_id := get_origin_id(record)) is not None
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA)


def _reassemble_records(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reassemble(origin_id: str, parts: list[dict]) -> dict:
        segments = [Record(dict(part["fields"]), part["payload"]) for part in parts]
        files = [part["file"] for part in parts]
        first_segments = (
            (file, fields)
            for file, (fields, _) in zip(files, segments)
            if fields.get("warc-record-id") == origin_id
        )
        file, fields = next(first_segments, (min(files), {"warc-record-id": origin_id}))
        try:
            return _decode_record(file, reassemble_segments(segments))
        except MalformedRecordError as error:
            return _build_metadata_row(file, fields, error=str(error))

    rows = (
        reassemble(origin_id.as_py(), parts.as_py())
        for batch in groups
        for origin_id, parts in zip(batch["origin"], batch["parts"])
    )
    return _to_record_batches(rows, _RECORD_SCHEMA)


def _build_metadata_row(
    file: str, fields: Mapping[str, str], **extra_columns: object
) -> dict:
    return {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
        **extra_columns,
    }


def _decode_record(file: str, record: Record) -> dict:
    fields, body = record
    row = _build_metadata_row(file, fields)
    headers = {}
    record_type = row["record_type"]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    try:
        if is_http and body and record_type in ("response", "revisit"):
            status, headers, body = parse_http_response(body)
            row |= {"http_status": status, "http_headers": headers}
        if record_type == "revisit":
            return row
        is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
        declared_digest = (
            "" if record_type == "request" else fields.get("warc-payload-digest", "")
        )
        payload, digest = verify_payload(body, is_chunked, declared_digest)
    except MalformedRecordError as error:
        return {**row, "error": str(error)}
    return {**row, "payload": payload, "payload_digest": digest}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get("payload", b"")) + _ROW_BYTES
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
