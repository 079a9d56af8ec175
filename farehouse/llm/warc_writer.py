"""Write pages as WARC archives with payload deduplication, chunked transfer encoding and record segmentation."""

from __future__ import annotations

import datetime as dt
import functools
import gzip
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.warc_format import (
    build_http_response,
    build_record,
    build_record_id,
    build_segmented_records,
)
from farehouse.llm.workers import map_batches
from farehouse.operators.joins import lookup
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.files import FileSystemFolder
from farehouse.sources.scratch import materialize, scratch_scope

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column | str) -> Column:
    """Return the base32 SHA-1 digest used in WARC headers, without the `sha1:` prefix.

    Each group of ten hex digits converts to eight base32 digits.
    """
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _escape_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_records(
    row: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page = row["page"]
    original = row["original"] or row["page"]
    record_id, original_id = (
        build_record_id(repr((p["page_id"], p["url"], row["digest"])))
        for p in (page, original)
    )
    headers = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "X-Page-ID": page["page_id"],
    }
    if page == original:
        headers["Content-Type"] = "application/http; msgtype=response"
        yield from build_segmented_records(
            headers, build_http_response(row["payload"], chunk_bytes), segment_bytes
        )
    else:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield build_record(headers | revisit_headers, b"")


def _to_gzip_line(content: bytes) -> bytes:
    """Return a gzip member without its trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for content of 16 MB or more,
    in which case an empty member is appended.
    """
    member = gzip.compress(content, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [
            _to_gzip_line(record)
            for row in batch.to_pylist()
            for record in _build_page_records(row, **options)
        ]
        yield pa.record_batch({"line": pa.array(lines, pa.binary())})


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: dt.datetime,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 4096,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a record for each row of `page_id`, `url` and `html` to `*.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id, then URL
    (nulls sort lowest), is written as the response and the others as revisits. Null html becomes an empty
    payload and a null URL becomes "about:blank". Duplicate rows produce duplicate records, empty input produces
    an empty archive, and other columns are not read.

    Each record is a separate gzip member. Spark's writer commits the files, so a failed task leaves no output.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("segments and chunks must hold at least one byte")
    spark = pages_df.sparkSession
    payloads_df = pages_df.select(
        F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", base32_sha1("payload"))
    date = f"{captured_at.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    serialize = functools.partial(
        _serialize_batches,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )

    with scratch_scope(spark):
        digests_df = materialize(
            payloads_df.select("page", "digest", F.length("payload").alias("bytes"))
        )
        by_digest = digests_df.where(F.col("bytes") >= min_revisit_bytes).groupBy(
            "digest"
        )
        duplicates_df = by_digest.agg(
            F.max("page").alias("original"), F.count("*").alias("pages")
        ).where("pages > 1")
        joined_df = lookup(
            payloads_df,
            materialize(duplicates_df.drop("pages")),
            ["digest"],
            find_hot_keys(digests_df, ["digest"]),
        )
        map_batches(joined_df, serialize, "line binary").select(
            F.col("line").cast("string")
        ).write.text(path, lineSep="\0")

    output_dir = FileSystemFolder(spark, path)
    for name in output_dir.names("part-*.txt"):
        output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")
