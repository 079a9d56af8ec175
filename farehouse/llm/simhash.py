"""Detect near-duplicate documents by Hamming distance between SimHash fingerprints, using a vantage-point tree.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The top levels of the tree
partition them into overlapping shards, each shard is searched by one task, and the resulting edges are
merged into groups by `connected_components`. The search is exact.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.rows import select_one_per_key, row_key, exclude_keys
from farehouse.llm.vantage import ShardTree, close_pairs, spanning_pairs
from farehouse.llm.workers import (
    as_bytes,
    batch_udf,
    map_batches,
    broadcast_function,
    get_shuffle_partitions,
)
from farehouse.operators.graphs import connected_components
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize

_SEED = 42
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 4_000_000
_SHARD_ROW_LIMITS = (1_000, 2_000_000)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)),
        np.uint64,
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(_simhash(text, shingle_words) for text in as_bytes(texts)),
            np.int64,
        )
    )


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = 3
) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in over
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than `shingle_words` words
    is a single shingle. Null or blank texts have fingerprint 0.
    """
    return batch_udf(
        spark, functools.partial(_compute_fingerprints, shingle_words), "long"
    )(text)


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _fit_tree(distinct_fingerprints: DataFrame, max_distance: int) -> ShardTree:
    """Fit a tree on a bounded sample, targeting about one shard per shuffle partition."""
    count = distinct_fingerprints.count()
    rows_per_shard = np.clip(
        count / get_shuffle_partitions(distinct_fingerprints), *_SHARD_ROW_LIMITS
    )
    fraction = min(_SAMPLE_PER_SHARD / rows_per_shard, _MAX_SAMPLE_SIZE / max(count, 1))
    sample = distinct_fingerprints.sample(
        fraction=float(fraction), seed=_SEED
    ).toArrow()["fingerprint"]
    return ShardTree.fit(
        _to_uint64(sample), max_distance, round(fraction * rows_per_shard)
    )


def _route_to_shards(
    tree: ShardTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in tree.route(_to_uint64(batch["fingerprint"])):
            yield pa.record_batch(
                [column.view(np.int64) for column in columns],
                ["shard", "fingerprint", "guest"],
            )


def _find_shard_edges(
    max_distance: int, find_pairs: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = pa.Table.from_batches(batches)
    points = _to_uint64(shard["fingerprint"])
    for endpoints in find_pairs(points, _to_uint64(shard["guest"]), max_distance):
        yield pa.record_batch(
            [points[indices].view(np.int64) for indices in endpoints], ["a", "b"]
        )


def _find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, find_pairs: Callable
) -> DataFrame:
    find_edges = broadcast_function(
        fingerprints.sparkSession,
        functools.partial(_find_shard_edges, max_distance, find_pairs),
    )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_edges(batches)

    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    route_batches = functools.partial(
        _route_to_shards, _fit_tree(distinct_fingerprints, max_distance)
    )
    sharded = map_batches(
        distinct_fingerprints, route_batches, "shard long, fingerprint long, guest long"
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, "a long, b long")


def fingerprint_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return each unique pair `a` < `b` of `fingerprint` values within `max_distance`, with its Hamming `distance`."""
    pairs = _find_near_duplicate_pairs(fingerprints, max_distance, close_pairs)
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "bit_count(a ^ b) AS distance"
    )


def _assign_duplicate_groups(
    documents: DataFrame, key: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `first`, the minimum key in its group (null for singletons)."""
    fingerprint_col = fingerprint(documents.sparkSession, text, shingle_words)
    rows = materialize(
        documents.select(key.alias("key"), fingerprint_col.alias("fingerprint"))
    )
    components = connected_components(
        _find_near_duplicate_pairs(rows, max_distance, spanning_pairs)
    )
    joined = lookup(
        rows, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    return lookup(
        members, materialize(groups.where("rows > 1").drop("rows")), ["component"]
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected when at most `max_distance` bits differ, so null and blank texts form one
    group. Duplicate rows are preserved. Rows with a null id are grouped normally but never supply the
    `component_id`. Other columns are not read, and empty input gives empty output.
    """
    rows = _assign_duplicate_groups(
        documents, F.col(id), text, shingle_words, max_distance
    )
    return rows.select(
        F.col("key").alias(id),
        "fingerprint",
        F.coalesce("first", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicate_groups` group, preserving all columns.

    A row with a null id is kept only if every id in its group is null. Ties on id are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    key = row_key(id, text)
    duplicates = _assign_duplicate_groups(
        documents, key, text, shingle_words, max_distance
    ).where("first IS NOT NULL")
    duplicate_keys = materialize(
        duplicates.groupBy("key", F.expr("key = first AS stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    retained = exclude_keys(documents, key, duplicate_keys)
    keys_to_restore = duplicate_keys.where("stays")
    return (
        retained
        if keys_to_restore.isEmpty()
        else retained.union(select_one_per_key(documents, key, keys_to_restore))
    )
