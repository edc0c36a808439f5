"""Test WARC round trips and parsing of hand-built records. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.warc import WarcLayout, read_warc, write_warc
from tradeloom.llm.warc_records import parse_records, parse_response

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nA\r\n, \r\n\r\nyou!\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"hello, \r\n\r\nyou!"


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(block, *fields):
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id, block, *fields):
    return make_record(
        block,
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type: application/http",
        *fields,
    )


def make_segments(record_id, segment_bytes=8, total=len(CHUNKED_RESPONSE)):
    blocks = [
        CHUNKED_RESPONSE[start : start + segment_bytes]
        for start in range(0, len(CHUNKED_RESPONSE), segment_bytes)
    ]
    records = [response(record_id, blocks[0], "WARC-Segment-Number: 1")]
    for segment_no, block in enumerate(blocks[1:], 2):
        fields = [
            f"WARC-Record-ID: {record_id}{segment_no}",
            f"WARC-Segment-Origin-ID: {record_id}",
        ]
        fields += [f"WARC-Segment-Total-Length: {total}"] * (segment_no == len(blocks))
        records.append(
            make_record(
                block,
                "WARC-Type: continuation",
                f"warc-segment-number:\r\n {segment_no}",
                *fields,
            )
        )
    return records


def test_payloads_round_trip_across_segment_chunk_and_file_boundaries(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\nWARC/1.",
        random_text(1, 3000),
    ]
    urls = [
        None,
        "http://example.org/é x\r\nWARC-Type: revisit",
        *["http://example.org/"] * (len(htmls) - 2),
    ]
    pages = frame_of(spark, zip(range(len(htmls)), urls, htmls), PAGES_SCHEMA)
    layout = WarcLayout(segment_bytes=97, chunk_bytes=13, records_per_file=100)
    write_warc(
        with_conflicting_columns(pages, "payload", "content", "first"),
        str(tmp_path / "out"),
        layout,
    )
    records = read_warc(spark, str(tmp_path / "out")).withColumn(
        "page", col("fields")["page-id"].cast("int")
    )
    expected = [
        (n, "response", 200, html.encode(), None) for n, html in enumerate(htmls)
    ]
    assert_same_rows(
        records.select("page", "record_type", "http_status", "payload", "problem"),
        expected,
    )
    assert records.agg(F.max("n_segments")).first()[0] > 1000

    archives = [file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")]
    first_members = [
        zlib.decompressobj(wbits=31).decompress(archive)
        for archive in archives
        if archive
    ]
    assert len(first_members) > 10
    assert all(
        len(list(parse_records([member]))) == 1 and member.endswith(b"\r\n\r\n")
        for member in first_members
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid = make_segments("good")
    incomplete = make_segments("gap")
    conflicting = make_segments("clash")
    uncompressed_records = [
        *valid[:4:-1],
        b"stray bytes",
        valid[2],
        *incomplete[:3],
        *incomplete[4:],
        *conflicting,
        conflicting[0].replace(b"HTTP", b"XXXX"),
    ]
    gzip_records = [
        *valid[:5],
        *make_segments("short", total=5),
        *make_segments("open")[:-1],
        *make_segments("headless")[1:],
    ]
    gzip_records += [
        response("framing", CHUNKED_RESPONSE[:-30]),
        response("digest", CHUNKED_RESPONSE, f"WARC-Payload-Digest: sha1:{'A' * 32}"),
    ]
    gzip_records += [
        make_record(b"note", "WARC-Type: resource", "WARC-Record-ID: note"),
        response("cut", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    expected_errors = {
        "gap": "missing_segment",
        "open": "missing_segment",
        "headless2": "missing_segment",
    }
    expected_errors |= {
        "clash": "conflicting_segments",
        "short": "length_mismatch",
        "framing": "bad_framing",
    }
    expected_errors |= {"digest": "digest_mismatch", "cut": "truncated"}
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "problem", "payload"),
        [
            ("good", None, PAYLOAD),
            ("note", None, b"note"),
            *[(*error, None) for error in expected_errors.items()],
        ],
    )


def test_parses_records_streamed_one_byte_at_a_time():
    archive = b"".join(make_segments("a"))
    assert (
        b"".join(block for _, block in parse_records(bytes([byte]) for byte in archive))
        == CHUNKED_RESPONSE
    )


@pytest.mark.parametrize("n_lost", [5, 8, 30, len(CHUNKED_RESPONSE)])
def test_truncated_record_does_not_affect_later_records(n_lost):
    bad_length_record = response("overlong", CHUNKED_RESPONSE).replace(
        b"Content-Length: ", b"Content-Length: 99"
    )
    archive = [
        response("cut", CHUNKED_RESPONSE)[:-n_lost],
        response("next", CHUNKED_RESPONSE),
        bad_length_record,
        response("last", CHUNKED_RESPONSE),
    ]
    actual = [
        (fields["warc-record-id"], block == CHUNKED_RESPONSE)
        for fields, block in parse_records(archive)
    ]
    assert actual == [
        ("cut", False),
        ("next", True),
        ("overlong", False),
        ("last", True),
    ]


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nhell", b"5\r\nhello!!0\r\n\r\n", b"-1\r\n\r\n", b"5\r\nhello\r\n"],
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert parse_response(CHUNKED_HEADERS + body) == (200, None)


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    long_text = random_text(2, 9000)
    pages = [
        (7, "a", long_text),
        (-3, "b", long_text),
        (9, None, long_text),
        (2, "c", None),
        (5, "c", ""),
        (None, "d", long_text),
    ]
    pages += [(4, "e", "é"), (4, "e", "é")]
    frame_of(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    original_ids, expected = {7: -3, 9: -3, 5: 2}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1_base32(payload),
                record_type,
                original_ids.get(page_id),
            )
        )
    assert_same_rows(
        queries.archive_round_trip(spark, str(tmp_path)).drop("n_segments"), expected
    )


def test_empty_input_returns_no_records_and_existing_output_dir_raises(spark, tmp_path):
    frame_of(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        queries.archive_round_trip(spark, str(tmp_path), output=str(tmp_path))
