"""Corpus preparation pipeline: quality filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves all input columns, regardless
of their names. Texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import bpe
from farehouse.llm.decontamination import drop_contaminated
from farehouse.llm.quality import drop_low_quality
from farehouse.llm.queries import quality_model, read_table, word_vocabulary
from farehouse.llm.secret_examples import generate_synthetic_findings
from farehouse.llm.secret_scan import REDACTED, redact_secrets, train_secret_filter
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.session import build_session
from farehouse.sources.scratch import IterationCheckpoint, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Identical texts get the same result; null is treated as empty."""
    return drop_low_quality(docs, quality_model(docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Exact duplicate rows are also removed, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and texts under five words never match."""
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for redacted texts. No rows are dropped; null texts stay null."""
    redacted = redact_secrets(
        docs, train_secret_filter(generate_synthetic_findings(spark)), path="source"
    )
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and the token count, `n_tokens`. Null or blank texts produce no tokens."""
    encoded = bpe.encode(docs, word_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's Parquet checkpoint is deleted once the next one is written."""
    docs = read_table(spark, data_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
