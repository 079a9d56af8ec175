"""Read WARC archives: reassemble segmented records, decode the transfer encoding, and resolve revisits.

A corrupt record never fails the job. Its row is kept, with no content and a `problem` code:

    truncated            the record does not end at its declared length
    missing_segment      a segment, possibly the first or last, is not in any of the files
    conflicting_segment  two segments with the same number differ
    wrong_length         the segment lengths do not add up to the declared total
    too_large            the combined segments would not fit in one value; `read_records` still returns each one
    not_http             the response block is not an HTTP message
    broken_chunks        the chunked transfer encoding is malformed or truncated
    wrong_digest         the payload does not match the declared SHA-1
    missing_original     a revisit does not refer to a valid response in these archives
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.warc_format import RECORD_START, parse_http_response, split_records
from farehouse.llm.warc_writer import base32_sha1
from farehouse.llm.workers import batch_udf, map_batches
from farehouse.operators.joins import lookup
from farehouse.operators.ranking import greatest_per_key
from farehouse.sources.scratch import materialize

_TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "x-page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_FIELDS = _TEXT_FIELDS | _NUMBER_FIELDS
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(["archive", *_FIELDS], pa.string()), "block": pa.binary()}
)
_RESPONSE_TYPE = pa.struct(
    {"status": pa.int32(), "payload": pa.binary(), "problem": pa.string()}
)
_SEGMENT_COLUMNS = ("origin_id", "segment", "total_length")
_CONTENT_COLUMNS = ("status", "payload", "payload_bytes", "payload_digest")
_BATCH_BYTES = 2 << 20
_HEADER_BYTES = 500


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records, buffered_bytes = [], 0
    for archive, archive_rows in itertools.groupby(rows, itemgetter(0)):
        for fields, block in split_records(fragment for _, fragment in archive_rows):
            header_values = {
                column: fields.get(name) for column, name in _FIELDS.items()
            }
            records.append({"archive": archive, "block": block, **header_values})
            buffered_bytes += _HEADER_BYTES + len(block or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the header fields and raw `block` of every record in the `*.warc.gz` and `*.warc` files under `path`.

    Each file is streamed through a task record by record, never fully loaded. Spark may split uncompressed files
    mid-record, so their fragments are first sorted back into file order. A corrupt gzip stream fails the job.
    """
    # With the record start marker as the line separator, Spark's text reader passes arbitrary bytes through unchanged.
    read = functools.partial(
        spark.read.text, path, recursiveFileLookup=True, lineSep=RECORD_START.decode()
    )
    columns = "_metadata.file_path", F.col("value").cast("binary").alias("piece")
    gzip_df = read(pathGlobFilter="*.warc.gz").select(*columns)
    uncompressed_df = (
        read(pathGlobFilter="*.warc")
        .select(
            *columns,
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("place"),
        )
        .repartition("file_path")
        .sortWithinPartitions("file_path", "file_block_start", "place")
    )
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)
    records_df = map_batches(
        gzip_df.union(uncompressed_df.select(gzip_df.columns)), _parse_records, schema
    )
    return records_df.withColumns(
        {
            **{name: F.col(name).try_cast("long") for name in _NUMBER_FIELDS},
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "problem": F.when(F.isnull("block"), "truncated"),
        }
    )


def _validate_segments(
    segments_df: DataFrame, header_columns: list[str], max_record_bytes: int
) -> DataFrame:
    """Validate segmented records using block lengths and hashes, without reading the blocks.

    Return one row per `origin_id` with the first segment's header (`head`), its count (`copies`) and any `problem`.
    """
    segment_stats_df = segments_df.groupBy("origin_id", "segment").agg(
        F.max(F.struct(*header_columns)).alias("head"),
        F.count("*").alias("copies"),
        F.max("length").alias("length"),
        F.max("total_length").alias("total_length"),
        (F.min("hash") != F.max("hash")).alias("conflicting"),
    )
    is_contiguous = (
        (F.min("segment") == 1)
        & (F.max("segment") == F.count("*"))
        & (F.count("segment") == F.count("*"))
    )
    problem = (
        F.when(F.count("length") < F.count("*"), "truncated")
        .when(~is_contiguous | F.isnull(F.max("total_length")), "missing_segment")
        .when(F.bool_or("conflicting"), "conflicting_segment")
        .when(F.sum("length") != F.max("total_length"), "wrong_length")
        .when(F.sum("length") > max_record_bytes, "too_large")
    )
    first_segment = F.min(F.struct("segment", "head", "copies"))
    return segment_stats_df.groupBy("origin_id").agg(
        first_segment["head"].alias("head"),
        first_segment["copies"].alias("copies"),
        problem.alias("problem"),
    )


def reassemble_segments(
    records_df: DataFrame, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Reassemble each record's segments into one row, regardless of their source file or order.

    Records are validated before their blocks are collected, so no task collects more than `max_record_bytes`
    per record. A record is emitted once per occurrence of its first segment; other duplicates are ignored.
    Unsegmented records pass through without a shuffle, at the cost of a second scan of `records_df`.
    """
    is_segment = F.isnotnull("segment") | F.isnotnull("origin_id")
    unsegmented_df = records_df.where(~is_segment).drop(*_SEGMENT_COLUMNS)
    segment_metadata = {
        "origin_id": F.coalesce("origin_id", "record_id", F.lit("")),
        "length": F.length("block"),
        "hash": F.when(F.isnotnull("block"), F.xxhash64("block")),
    }
    segments_df = materialize(
        records_df.where(is_segment).withColumns(segment_metadata)
    )
    header_columns = [
        name for name in unsegmented_df.columns if name not in ("block", "problem")
    ]
    validation_df = materialize(
        _validate_segments(segments_df, header_columns, max_record_bytes)
    )

    sorted_segments = F.sort_array(
        F.collect_set(F.struct("segment", F.col("block").cast("string").alias("block")))
    )
    blocks_df = (
        segments_df.where("block IS NOT NULL")
        .join(validation_df.where("problem IS NOT NULL"), "origin_id", "left_anti")
        .groupBy("origin_id")
        .agg(sorted_segments.alias("parts"))
        .select(
            "origin_id", F.array_join("parts.block", "").cast("binary").alias("block")
        )
    )
    joined_df = validation_df.join(blocks_df, "origin_id", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return unsegmented_df.unionByName(joined_df.select("head.*", "block", "problem"))


def _parse_http_responses(blocks: pa.Array) -> pa.Array:
    return pa.array(
        [
            (None,) * 3 if block is None else parse_http_response(block)
            for block in blocks.to_pylist()
        ],
        _RESPONSE_TYPE,
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records under `path`, plus any corrupt records.

    Valid responses have `status`, `payload`, `payload_bytes` and `payload_digest`, all derived from the raw
    bytes. Per the WARC standard, the payload has its transfer encoding removed but keeps any content encoding.
    """
    capture_filter = "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    records_df = reassemble_segments(read_records(spark, path)).where(capture_filter)
    parse_udf = batch_udf(
        spark, _parse_http_responses, "status int, payload binary, problem string"
    )
    parsed_df = records_df.withColumn(
        "response",
        parse_udf(F.when(F.col("record_type") == "response", F.col("block"))),
    )
    hashed_df = parsed_df.withColumn("digest", base32_sha1("response.payload"))
    declared_digest = F.upper(
        F.regexp_substr("declared_digest", F.lit("(?i)(?<=^sha1:)[A-Z2-7]{32}$"))
    )
    problem = F.coalesce(
        "problem",
        "response.problem",
        F.when(declared_digest != F.col("digest"), "wrong_digest"),
    )
    content_exprs = map(
        F.expr,
        [
            "response.status",
            "response.payload",
            "bigint(length(response.payload))",
            "digest",
        ],
    )
    return (
        hashed_df.withColumn("problem", problem)
        .withColumns(
            {
                name: F.when(F.isnull("problem"), value)
                for name, value in zip(_CONTENT_COLUMNS, content_exprs)
            }
        )
        .drop("block", "response", "digest", "declared_digest")
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Populate each revisit with the original response's content, and that response's page id as `refers_to`.

    The captures are materialized once, so drop `payload` first unless it is needed.
    """
    captures_df = materialize(captures_df)
    content_columns = [name for name in _CONTENT_COLUMNS if name in captures_df.columns]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = captures_df.where(is_revisit).drop(*content_columns)
    responses_df = captures_df.where(
        "record_type = 'response' AND problem IS NULL"
    ).selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "true AS found",
        *content_columns,
    )
    referenced_df = responses_df.join(
        revisits_df.select("refers_to_record").distinct(),
        "refers_to_record",
        "left_semi",
    )
    resolved_df = lookup(
        revisits_df,
        materialize(greatest_per_key(referenced_df, ["refers_to_record"], [])),
        ["refers_to_record"],
    )
    problem = F.coalesce("problem", F.when(F.isnull("found"), "missing_original"))
    return captures_df.where(~is_revisit).unionByName(
        resolved_df.withColumn("problem", problem).drop("found"),
        allowMissingColumns=True,
    )
