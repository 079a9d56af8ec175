"""Corpus operators with default settings. Each query takes a SparkSession and a data directory.

The directory contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import bpe
from farehouse.llm.decontamination import find_contamination
from farehouse.llm.quality import QualityModel, score_quality, train_quality_model
from farehouse.llm.secret_examples import generate_synthetic_findings
from farehouse.llm.secret_scan import scan_secrets, train_secret_filter
from farehouse.llm.sharding import assign_shards
from farehouse.llm.simhash import find_near_duplicate_groups
from farehouse.llm.token_counts import TokenCounter, count_tokens
from farehouse.llm.top_k import quantize, top_k_inner_products
from farehouse.llm.warc_reader import read_captures, resolve_revisits
from farehouse.llm.warc_writer import write_archives
from farehouse.sources.scratch import scratch_path

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary(_tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))


def is_held_out() -> Column:
    """Return true for the third of the documents held out as the quality model's test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    return train_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's capture metadata."""
    archive_dir = scratch_path(spark)
    now = dt.datetime.now(dt.timezone.utc)
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, now, segment_bytes=16_384
    )
    captures = resolve_revisits(
        read_captures(spark, archive_dir).drop("payload", "archive", "url")
    )
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for every 100th embedding, quantized to 10 fractional bits."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_k_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, quality_model(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards, partitioned by language, source and length."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    documents = read_table(spark, data_dir, "documents")
    sharded = assign_shards(
        documents, ["lang", "source", "n_chars"], shards=40, carry=["doc_id", checksum]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, and the findings classified as secrets."""
    model = train_secret_filter(generate_synthetic_findings(spark))
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), model, path="source"
    )
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return scanned.select(
        "doc_id",
        F.size("findings").alias("n_candidates"),
        F.size(secrets).alias("n_secrets"),
        secrets.alias("secrets"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed the context window."""
    counter = TokenCounter(_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), word_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(round_trip.packed_ids) DIV 4 AS n_tokens",
        "sha2(round_trip.packed_ids, 256) AS ids_sha256",
        "sha2(round_trip.decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, shingle_words=5, threshold=0.8)
