"""Tests for WARC round trips and corruption reporting. All pages and corrupted records are synthetic."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries, sql
from farehouse.llm.warc_format import (
    RECORD_START,
    decode_chunked,
    build_http_response,
    build_record,
    build_segmented_records,
    split_records,
)
from farehouse.llm.warc_reader import (
    read_captures,
    read_records,
    reassemble_segments,
    resolve_revisits,
)
from farehouse.llm.warc_writer import write_archives
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.made_up import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_headers(name: str, record_type: str = "response") -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": "2024-03-04",
        "WARC-Target-URI": name,
    }


@pytest.mark.parametrize(
    ("body", "data"),
    [
        (b"0\r\n\r\n", b""),
        (
            b"4\r\nWiki\r\n00A ;note=1\r\n0\r\n\r\npedia\r\n0\r\nExpires: never\r\n\r\n",
            b"Wiki0\r\n\r\npedia",
        ),
        (b"4\r\nWiki\r\n", None),
        (b"3\r\nWiki\r\n0\r\n\r\n", None),
        (b"-4\r\nWiki\r\n0\r\n\r\n", None),
        (b"ffffffffffffffff\r\nWiki", None),
        (b"", None),
    ],
)
def test_chunked_framing(body, data):
    assert decode_chunked(body) == data


def test_parsing_resumes_after_truncated_record():
    embedded_record = build_record(
        make_warc_headers("quoted"), b"not a record of its own"
    )
    truncated_record = build_record(make_warc_headers("b"), b"x" * 500)[:-400]
    content = (
        build_record(make_warc_headers("a"), embedded_record)
        + truncated_record
        + build_record(make_warc_headers("c"), b"")
        + b"WARC/1.0"
    )
    actual = [
        (headers.get("warc-target-uri"), block)
        for headers, block in split_records(content.split(RECORD_START))
    ]
    assert actual == [("a", embedded_record), ("b", None), ("c", b""), (None, None)]


def test_edge_case_pages_round_trip(large_scale, tmp_path):
    warc_like_text = "WARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 40
    texts = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        generate_text(100_000, 1),
        *[generate_text(400, 2)] * 40,
    ]
    pages = [
        (page_id, f"http://example.com/WARC/1.{page_id}\r\n\r\n é", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [pages[-1], pages[-2], (None, None, "word"), (None, "", "on its own")]
    path = str(tmp_path / "archives")
    pages_df = (
        make_df(large_scale, PAGES_SCHEMA, pages)
        .repartition(3)
        .withColumns({"digest": F.lit(1), "payload": F.lit(2)})
    )
    write_archives(pages_df, path, NOON, segment_bytes=700, chunk_bytes=99)

    expected = []
    for page_id, _, text in pages:
        payload = (text or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_text in pages
            if (other_text or "") == (text or "") and other_id is not None
        ]
        original_id = max(same_payload_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                payload,
                len(payload),
                digest(payload),
                *type_and_reference,
                None,
                NOON.replace(tzinfo=None),
            )
        )
    columns = "page_id payload payload_bytes payload_digest record_type refers_to problem captured_at".split()
    assert_rows(
        resolve_revisits(read_captures(large_scale, path)).select(columns), expected
    )

    contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
    )
    assert sum(content.count(b"WARC-Type: continuation") for content in contents) > 500


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
    )
    write_archives(pages_df, str(tmp_path / "out"), NOON, min_revisit_bytes=4)
    assert_rows(
        read_records(spark, str(tmp_path / "out"))
        .where("record_type = 'revisit'")
        .select("page_id"),
        [(3,)],
    )


def test_reassembles_unordered_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    payload = random.Random(0).randbytes(1000)
    response = build_http_response(payload, 64)

    def make_segments(name: str, block: bytes = response) -> list[bytes]:
        return list(build_segmented_records(make_warc_headers(name), block, 300))

    records = [
        *make_segments("sound"),
        make_segments("sound")[1],
        *make_segments("no first")[1:],
        *make_segments("no last")[:-1],
        *make_segments("gap")[::3],
        *make_segments("conflict"),
        make_segments("conflict", response[::-1])[1],
        *make_segments("length")[:-1],
        make_segments("length")[-1].replace(b"Total-Length: ", b"Total-Length: 1"),
        *make_segments("chunks", response[:-20]),
        build_record(
            make_warc_headers("plain"), b"HTTP/1.0 404 Not Found\r\n\r\n" + payload
        ),
        build_record(make_warc_headers("dns"), b"example.com. IN A 192.0.2.1"),
        build_record(
            make_warc_headers("digest")
            | {"WARC-Payload-Digest": f"sha1:{digest(b'other')}"},
            response,
        ),
        build_record(
            make_warc_headers("dangling", "revisit") | {"WARC-Refers-To": "<gap>"}, b""
        ),
        build_record(make_warc_headers("info", "warcinfo"), b"software: none"),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + build_record(make_warc_headers("cut"), response)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))

    expected_problems = {
        **dict.fromkeys(["no first", "no last", "gap"], "missing_segment"),
        "conflict": "conflicting_segment",
        "length": "wrong_length",
        "chunks": "broken_chunks",
        "dns": "not_http",
        "digest": "wrong_digest",
        "dangling": "missing_original",
        "cut": "truncated",
    }
    expected = [("sound", 200, payload, None), ("plain", 404, payload, None)]
    expected += [
        (name, None, None, problem) for name, problem in expected_problems.items()
    ]
    result_df = resolve_revisits(read_captures(spark, str(tmp_path)))
    assert_rows(result_df.select("url", "status", "payload", "problem"), expected)
    size_limited_df = reassemble_segments(
        read_records(spark, str(tmp_path)), max_record_bytes=1000
    )
    assert_rows(
        size_limited_df.where("url = 'sound'").select("block", "problem"),
        [(None, "too_large")],
    )


def test_reads_uncompressed_records_across_split_boundaries(spark, tmp_path):
    embedded_record = build_record(
        make_warc_headers("quoted"), b"not a record of its own"
    )
    expected = []
    for name in "ab":
        blocks = {
            f"{name}{size}": random.Random(size).randbytes(size * 7)
            + embedded_record * (size % 9)
            for size in range(30)
        }
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join(
                build_record(make_warc_headers(url), block)
                for url, block in blocks.items()
            )
        )
        expected += blocks.items()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    assert_rows(read_records(session, str(tmp_path)).select("url", "block"), expected)


def test_empty_input_round_trip(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"), NOON)
    assert_rows(resolve_revisits(read_captures(spark, str(tmp_path / "out"))), [])


def test_query_matches_reference_sql(spark, medium_extract):
    assert_matches_sql(
        queries.warc_round_trip(spark, medium_extract),
        medium_extract,
        sql.WARC_ROUND_TRIP,
    )
