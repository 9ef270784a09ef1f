"""Tests for WARC round trips and hand-built archives with segmented or corrupt records."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col

from gablemark.llm.queries import archive_round_trip, read_table
from gablemark.llm.warc_format import (
    MalformedRecordError,
    decode_chunked_body,
    read_records,
    verify_payload,
)
from gablemark.llm.warc_reader import read_warc, resolve_revisits
from gablemark.llm.warc_writer import ArchiveLayout, write_warc
from tests.llm.support import sort_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = RESPONSE_HEADERS + b"4;x=y\r\nab\r\n\r\n2\r\ncd\r\n0\r\nA: b\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, name, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{name}>",
        *extra_headers,
    ]
    lines += [
        "Content-Type: application/http;\r\n msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(name, total=len(CHUNKED_RESPONSE)):
    """Build a three-segment response, split inside its HTTP header and inside a chunk."""
    origin = f"WARC-Segment-Origin-ID: <{name}>"
    length = f"WARC-Segment-Total-Length: {total}"
    return [
        record("response", name, CHUNKED_RESPONSE[:20], "WARC-Segment-Number: 1"),
        record(
            "continuation",
            f"{name}2",
            CHUNKED_RESPONSE[20:55],
            origin,
            "WARC-Segment-Number: 2",
        ),
        record(
            "continuation",
            f"{name}3",
            CHUNKED_RESPONSE[55:],
            origin,
            "WARC-Segment-Number: 3",
            length,
        ),
    ]


def read_warc_rows(spark, path, streamed=False):
    page_id = col("fields")["page-id"].cast("long")
    records_df = (
        read_warc(spark, path, streamed).withColumn("page_id", page_id).checkpoint()
    )
    resolved_df = resolve_revisits(records_df, ["page_id", "payload"])
    payload = coalesce("payload", "original.payload")
    return collect_sorted_tuples(
        resolved_df, "page_id", "target_uri", "record_type", "original.page_id", payload
    )


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    # The corruption in these files is synthetic.
    valid, gap, truncated, no_first, conflict = map(
        segments, ["good", "gap", "cut", "headless", "clash"]
    )
    first_file = [
        valid[2],
        gap[0],
        gap[2],
        *truncated[:2],
        *no_first[1:],
        *conflict,
        *segments("short", 999),
    ]
    second_file = [valid[1], valid[1], valid[0], conflict[1].replace(b"x=y", b"x=z")]
    third_file = [
        record("resource", "plain", b"as it is"),
        record(
            "response",
            "forged",
            CHUNKED_RESPONSE,
            f"WARC-Payload-Digest: sha1:{digest(b'other')}",
        ),
        record("response", "framing", CHUNKED_RESPONSE[:-12]),
        record("response", "lost", CHUNKED_RESPONSE)[:-30],
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, second_file)))
    (tmp_path / "3.warc").write_bytes(b"".join(third_file))
    (tmp_path / "4.warc").write_bytes(b"something else\n")
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == [
        ("<clash>", None, "segment 2 comes in two versions"),
        ("<cut>", None, "the last segment is missing"),
        ("<forged>", None, "the payload does not match its digest"),
        ("<framing>", None, "damaged chunked transfer framing"),
        ("<gap>", None, "segment 2 is missing"),
        ("<good>", b"ab\r\ncd", None),
        ("<headless>", None, "segment 1 is missing"),
        ("<plain>", b"as it is", None),
        (
            "<short>",
            None,
            f"the segments hold {len(CHUNKED_RESPONSE)} bytes instead of 999",
        ),
        (None, None, "not the start of a record"),
        (None, None, "the archive ends inside a record"),
    ]


@pytest.mark.parametrize(
    "body", [b"", b"zz\r\nab\r\n", b"3\r\nab\r\n0\r\n", b"f" * 40 + b"\r\nab\r\n"]
)
def test_rejects_malformed_chunk_framing(body):
    with pytest.raises(MalformedRecordError):
        decode_chunked_body(body)


def test_verify_payload_accepts_digest_of_raw_body():
    chunked = CHUNKED_RESPONSE.removeprefix(RESPONSE_HEADERS)
    decoded = b"ab\r\ncd"
    assert verify_payload(chunked, True, f"sha1:{digest(chunked)}") == (
        decoded,
        digest(decoded),
    )
    assert (
        verify_payload(b"<p>", True, f"sha1:{hashlib.sha1(b'<p>').hexdigest()}")[0]
        == b"<p>"
    )
    for body, declared_digest in [
        (b"<p>", ""),
        (chunked[:9], f"sha1:{digest(chunked[:9])}"),
    ]:
        with pytest.raises(MalformedRecordError, match="framing"):
            verify_payload(body, True, declared_digest)


def test_streamed_and_non_streamed_reads_match(spark, tmp_path):
    # This synthetic payload contains the record separator and every possible byte value.
    payload = b"\r\n\r\nWARC/" * 3 + bytes(range(256)) * 20_000 + b"\r\n\r\n"
    valid = segments("good")
    files = {
        "1": [
            valid[2],
            record("resource", "tricky", payload),
            record("resource", "void", b""),
        ],
        "2": [valid[1], valid[0], record("response", "lost", CHUNKED_RESPONSE)[:-30]],
        "3": [],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    for streamed in (False, True):
        records_df = read_warc(spark, str(tmp_path), streamed)
        assert collect_sorted_tuples(
            records_df, "record_id", "payload_digest", "error"
        ) == [
            ("<good>", digest(b"ab\r\ncd"), None),
            ("<tricky>", digest(payload), None),
            ("<void>", digest(b""), None),
            (None, None, "the archive ends inside a record"),
        ]
    (tmp_path / "4.warc").write_bytes(valid[0])
    with pytest.raises(ValueError, match="4.warc"):
        read_warc(spark, str(tmp_path), streamed=True)


def test_reads_records_before_truncated_gzip_member():
    archive = b"".join(
        gzip.compress(record("resource", name, b"x" * 99)) for name in "ab"
    )
    records = read_records(archive[:-25])
    assert next(records).block == b"x" * 99
    with pytest.raises(MalformedRecordError):
        next(records)


def test_edge_case_pages_round_trip_with_small_segments_across_files(
    spark, table, tmp_path, as_if_huge
):
    # This synthetic payload mimics the end of one record and the start of another.
    payload = "0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00" * 40
    rows = [
        (5, "a b\r\nX: y", payload),
        (3, "u", payload),
        (3, "u", payload),
        (None, "n", payload),
    ]
    rows += [(8, None, None), (9, "", ""), (10, "only", "once")]
    pages_df = table(
        f"{PAGES_SCHEMA}, digest long, first long", [(*row, 0, 0) for row in rows]
    )
    path = tmp_path / "archives"
    write_warc(pages_df, str(path), layout=ArchiveLayout(100, 7, archive_bytes=500))
    assert read_warc_rows(spark, str(path)) == [
        (3, "u", "response", None, payload.encode()),
        (3, "u", "revisit", 3, payload.encode()),
        (5, "a%20b%0D%0AX:%20y", "revisit", 3, payload.encode()),
        (8, "about:blank", "response", None, b""),
        (9, "about:blank", "revisit", 8, b""),
        (10, "only", "response", None, b"once"),
        (None, "n", "revisit", 3, payload.encode()),
    ]
    files = [gzip.decompress(file.read_bytes()) for file in path.glob("*.warc.gz")]
    type_counts = Counter(
        rec.fields["warc-type"] for file in files for rec in read_records(file)
    )
    assert len(files) > 5
    assert type_counts["continuation"] > 20


def test_small_payloads_are_not_deduplicated_and_large_binaries_round_trip(
    spark, table, tmp_path
):
    large_payload = bytes(range(256)) * 70_000
    rows = [
        (1, "u", b"ab"),
        (2, "u", b"ab"),
        (3, "u", b"abc"),
        (4, "u", b"abc"),
        (5, "u", large_payload),
    ]
    pages_df = table("page_id long, url string, html binary", rows)
    path = str(tmp_path / "archives")
    write_warc(
        pages_df, path, min_revisit_bytes=3, layout=ArchiveLayout(segment_bytes=2**25)
    )
    for streamed in (False, True):
        actual = read_warc_rows(spark, path, streamed)
        assert [row[3] for row in actual] == [None, None, None, 3, None]
        assert [digest(row[4]) for row in actual] == [digest(row[2]) for row in rows]


def test_revisit_resolves_to_one_original_despite_duplicates(table, as_if_huge):
    rows = [("a", "response", None, {"file": name}) for name in ("2", "1")]
    rows += [(None, "response", None, {"file": "3"})]
    rows += [
        (f"r{i}", "revisit", target, {})
        for i, target in enumerate(["a", "a", "gone", None])
    ]
    schema = "record_id string, record_type string, refers_to string, fields map<string, string>"
    resolved_df = resolve_revisits(table(schema, rows), ["fields"])
    assert collect_sorted_tuples(resolved_df, "record_id", "original.fields.file") == [
        ("a", None),
        ("a", None),
        ("r0", "1"),
        ("r1", "1"),
        ("r2", None),
        ("r3", None),
        (None, None),
    ]


def test_empty_table_produces_empty_archive(spark, table, tmp_path):
    write_warc(table(PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert read_warc_rows(spark, str(tmp_path / "archives")) == []


def test_round_trip_preserves_all_pages(spark, medium_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in collect_sorted_tuples(
        read_table(spark, medium_dir, "pages"), "page_id", "html"
    ):
        payload = html.encode()
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_original = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_original))
    assert collect_sorted_tuples(archive_round_trip(spark, medium_dir)) == sort_rows(
        expected
    )
