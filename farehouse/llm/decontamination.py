"""Detect benchmark contamination using size-partitioned MinHash containment search with exact verification.

The *containment* of a benchmark item in a document is the fraction of the item's distinct word shingles
that appear in the document, ignoring case and punctuation. An item's MinHash sketch (its k smallest shingle
hashes) is a sample of those shingles, so the fraction of the sketch found in a document estimates containment
regardless of document length. Jaccard similarity, by contrast, tends to zero for long documents.

Items are partitioned by size into power-of-two ranges. Each partition's sketch size is a few hashes more
than the number of missing shingles allowed for its largest item. An item that meets the threshold therefore
always produces enough hits, so there are no false negatives. Documents are only matched against partitions
whose minimum document length they meet.

The corpus is scanned once. A Bloom filter of the sketch hashes prefilters documents before the shuffle.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.bloom import BloomFilter
from farehouse.llm.rows import row_key, exclude_keys
from farehouse.llm.words import WORD, HashedWords
from farehouse.llm.workers import as_strings, batch_udf
from farehouse.operators.joins import lookup
from farehouse.operators.ranking import rank_in_group
from farehouse.operators.sizes import fits_broadcast
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.scratch import materialize

_SPARE_HASHES = 4
# Target bytes of item text per verification batch. Limits memory even if a document contains the whole benchmark.
_ITEM_BYTES_AT_ONCE = 4 << 20


def _hash_shingles(width: int, wanted: BloomFilter | None, texts: pa.Array) -> pa.Array:
    """Return each text's total shingle `count` and the shingle `hashes` that pass the optional Bloom filter."""
    shingles = HashedWords.of([text.lower() for text in as_strings(texts)]).shingles(
        width
    )
    filtered = shingles.where(wanted.passing(shingles.hashes)) if wanted else shingles
    hashes = pa.ListArray.from_arrays(
        filtered.bounds(len(texts)), filtered.hashes.view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(shingles.bounds(len(texts)))), hashes], ["count", "hashes"]
    )


def _with_shingle_hashes(
    rows: DataFrame, width: int, wanted: BloomFilter | None = None
) -> DataFrame:
    hasher = functools.partial(_hash_shingles, width, wanted)
    shingles_col = batch_udf(
        rows.sparkSession, hasher, "count int, hashes array<long>"
    )("text")
    return rows.withColumn("found", shingles_col).select(
        *rows.columns,
        F.col("found.count").alias("shingles"),
        F.array_distinct("found.hashes").alias("hashes"),
    )


def _iter_shingles(text: str, width: int) -> Iterator[tuple[str, ...]]:
    words = WORD.findall(text.lower())
    return zip(*(words[offset:] for offset in range(width)))


def _count_shared_shingles(
    width: int, texts: pa.Array, item_lists: pa.ListArray
) -> pa.Array:
    """Count shared and total item shingles for each (text, item) pair, comparing words rather than hashes."""
    overlaps = []
    for text, item_texts in zip(as_strings(texts), item_lists):
        shingle_sets = [
            set(_iter_shingles(item, width)) for item in as_strings(item_texts.values)
        ]
        shared = set().union(*shingle_sets).intersection(_iter_shingles(text, width))
        overlaps.append(
            [(len(shingles & shared), len(shingles)) for shingles in shingle_sets]
        )
    return pa.array(
        overlaps,
        pa.list_(
            pa.struct({"shared_shingles": pa.int32(), "item_shingles": pa.int32()})
        ),
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `item` and sketch `hash`, with the minimum hits (`needed`) and document size (`shortest`)."""

    def max_missing_shingles(size: Column) -> Column:
        return F.floor((1 - threshold) * size + 1e-6)

    size = F.size("hashes")
    size_upper_bound = F.pow(2, F.ceil(F.log2(size)))
    sketch_size = F.least(size, max_missing_shingles(size_upper_bound) + _SPARE_HASHES)
    shingles = items.select(
        "item",
        sketch_size.alias("length"),
        (sketch_size - max_missing_shingles(size)).alias("needed"),
        F.floor(threshold * size_upper_bound / 2).alias("shortest"),
        F.explode("hashes").alias("hash"),
    )
    # Rank shingles common to many items (e.g. instruction boilerplate) last. Sampling them would create
    # a candidate pair for each of those items and every document containing the same text.
    common_hashes = materialize(shingles.groupBy("hash").count().where("count > 1"))
    ranked = rank_in_group(
        lookup(shingles, common_hashes, ["hash"]), ["item"], ["count", "hash"], "rank"
    )
    return ranked.where("rank <= length").select("hash", "item", "needed", "shortest")


def _salted_join_on_hash(probes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join on `hash`, broadcasting the sketches if they fit and otherwise salting hot keys to mitigate skew."""
    if fits_broadcast(sketches):
        return probes.join(F.broadcast(sketches), "hash")
    hot_keys = find_hot_keys(probes, ["hash"])
    num_salts = (
        F.when(hot_keys.match(), hot_keys.tasks).otherwise(1) if hot_keys else F.lit(1)
    )
    salted_sketches = sketches.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return probes.withColumn("lane", F.pmod(F.hash("key"), num_salts)).join(
        salted_sketches, ["hash", "lane"]
    )


def _find_candidate_pairs(candidate_docs: DataFrame, sketches: DataFrame) -> DataFrame:
    hits = _salted_join_on_hash(
        candidate_docs.select("key", "shingles", F.explode("hashes").alias("hash")),
        sketches,
    )
    hit_counts = (
        hits.where("shingles >= shortest").groupBy("key", "item", "needed").count()
    )
    return hit_counts.where("count >= needed").select("key", "item")


def _verify_candidates(
    pairs: DataFrame, candidate_docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    num_batches = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _ITEM_BYTES_AT_ONCE
    )
    items_by_doc = (
        lookup(pairs, items.select("item", "text"), ["item"])
        .groupBy("key", F.pmod(F.xxhash64("item"), F.lit(num_batches)))
        .agg(F.collect_list(F.struct("item", "text")).alias("items"))
    )
    return_type = "array<struct<shared_shingles: int, item_shingles: int>>"
    overlap_udf = batch_udf(
        items.sparkSession,
        functools.partial(_count_shared_shingles, width),
        return_type,
    )
    return (
        items_by_doc.join(candidate_docs, "key")
        .select(
            "key",
            F.col("items.item").alias("item"),
            overlap_udf("text", "items.text").alias("overlap"),
        )
        .select("key", F.inline(F.arrays_zip("item", "overlap")))
        .select("key", "item", "overlap.*")
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    id: str,
    text: str,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    distinct_items = benchmark.select(
        row_key("item_id", "text").alias("item"), "text"
    ).distinct()
    items = materialize(
        _with_shingle_hashes(distinct_items, width).where("shingles > 0")
    )
    sketches = materialize(_build_item_sketches(items, threshold))
    min_hits = sketches.agg(F.min("needed")).first()[0] or 1

    texts = documents.select(row_key(id, text).alias("key"), F.col(text).alias("text"))
    hashed_docs = _with_shingle_hashes(texts, width, BloomFilter.of(sketches, "hash"))
    candidate_docs = materialize(
        hashed_docs.where(F.size("hashes") >= min_hits).dropDuplicates(["key"])
    )
    candidate_pairs = materialize(_find_candidate_pairs(candidate_docs, sketches))
    return _verify_candidates(candidate_pairs, candidate_docs, items, width).where(
        F.col("containment") >= threshold
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find all pairs of a document and a `benchmark` item (`item_id`, `text`) with containment >= `threshold`.

    Returns the document id, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Null texts never
    match, nor do texts with fewer than `shingle_words` words, since their overlap could be coincidental.
    Rows are deduplicated by id and text, null ids are preserved, and other columns are not read.
    The result is empty if either input is empty.
    """
    matches = _find_benchmark_matches(
        documents, benchmark, shingle_words, threshold, id, text
    )
    id_cols = F.col("key.id").alias(id), F.col("item.id").alias("item_id")
    return matches.select(*id_cols, "shared_shingles", "item_shingles", "containment")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Clean rows are kept unchanged, even if they share a flagged id."""
    matches = _find_benchmark_matches(
        documents, benchmark, shingle_words, threshold, id, text
    )
    return exclude_keys(
        documents, row_key(id, text), materialize(matches.select("key").distinct())
    )
