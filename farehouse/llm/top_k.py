"""Exact top-k inner product search for any number of queries and vectors.

1. Score each query against a seed set of the highest-norm vectors. The k-th best seed score is a lower
   bound on the final k-th score, and determines the minimum norm a candidate must have.
2. Bucket the vectors by norm, then hash-partition each bucket into slabs (partitions of bounded size),
   so that duplicate vectors do not cause skew. Partition the queries into blocks.
3. Search each (block, slab) tile in one task using `norm_buckets`, skipping queries whose minimum norm
   exceeds the bucket's maximum. Each tile emits only the top k matches per query.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.norm_buckets import (
    NO_SCORE,
    SLACK,
    Vectors,
    find_top_k_matches,
    min_candidate_norms,
)
from farehouse.llm.workers import batch_udf, broadcast_function, get_shuffle_partitions
from farehouse.operators.ranking import top_per_group
from farehouse.sources.scratch import materialize

# The inner product of two vectors with norms below this limit fits in a bigint.
_MAX_NORM = math.sqrt(2**63) * (1 - SLACK)
# This ratio between consecutive norm bucket boundaries gives fewer than 100 buckets.
_BAND_RATIO = 1.25
_SEED_ROWS = 1024


def quantize(vector: Column | str, scale: float) -> Column:
    """Compute floor(scale * x) per component in double precision; null, non-finite or too large values become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    if df.select(vector_col).dtypes[0][1] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(f"{vector_col} must hold integers; see quantize")
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    typed = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    with_norms = typed.withColumns(
        {"length": norm, "row": F.monotonically_increasing_id()}
    )
    # Filter after materializing, or predicate pushdown would recompute every vector and norm several times.
    return materialize(with_norms).where(
        F.isnotnull("id") & (F.col("length") < _MAX_NORM)
    )


def _to_vectors(table: pa.Table, width: int) -> Vectors:
    list_array = table["vector"].combine_chunks()
    components = np.zeros((len(table), width), np.int64)
    components[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return Vectors.of(table["id"].to_numpy(), components)


def _compute_score_lower_bounds(
    seeds: Vectors, k: int, skip_own: bool, ids: pa.Array, vectors: pa.Array
) -> pa.Array:
    queries = _to_vectors(
        pa.table({"id": ids, "vector": vectors}), seeds.components.shape[1]
    )
    lower_bounds = np.full(len(queries), NO_SCORE)
    query_indices, _, scores, ranks = find_top_k_matches(
        queries, lower_bounds, seeds, k, skip_own
    )
    lower_bounds[query_indices[ranks == k - 1]] = scores[ranks == k - 1]
    return pa.StructArray.from_arrays(
        [lower_bounds, min_candidate_norms(lower_bounds, queries.lengths)],
        ["floor", "shortest"],
    )


def _search_tile(
    width: int, k: int, skip_own: bool, queries: pa.Table, slab: pa.Table
) -> pa.Table:
    matches = find_top_k_matches(
        _to_vectors(queries, width),
        queries["floor"].to_numpy(),
        _to_vectors(slab, width),
        k,
        skip_own,
    )
    query_keys = queries.select(["id", "row"]).take(matches[0])
    return pa.table(
        {
            "query_id": query_keys["id"],
            "row": query_keys["row"],
            "id": matches[1],
            "score": matches[2],
        }
    )


def _assign_norm_partitions(
    vectors: DataFrame, max_rows: int, num_tasks: int
) -> tuple[Column, Column]:
    """Return expressions for a vector's slab id and for the array of slab ids a query must search."""
    bucket = F.floor(F.log(_BAND_RATIO, F.col("length") + 1)).cast("int")
    bucket_stats = sorted(
        vectors.groupBy(bucket).agg(F.count("*"), F.max("length")).collect()
    ) or [(0, 1, 0.0)]
    slab_rows = min(
        max_rows, math.ceil(sum(count for _, count, _ in bucket_stats) / num_tasks)
    )
    map_entries, first_slab = [], 0
    for bucket_id, count, max_norm in bucket_stats:
        num_slabs = math.ceil(count / slab_rows)
        map_entries.append(
            f"{bucket_id}, named_struct('first', {first_slab}, 'slabs', {num_slabs}, 'longest', {max_norm}D)"
        )
        first_slab += num_slabs
    bucket_map = F.expr(f"map({', '.join(map_entries)})")
    slab_id = bucket_map[bucket]["first"] + F.pmod(
        F.hash("row"), bucket_map[bucket]["slabs"]
    )
    candidate_buckets = F.filter(
        F.map_values(bucket_map), lambda b: b["longest"] >= F.col("shortest")
    )
    return slab_id, F.flatten(
        F.transform(
            candidate_buckets,
            lambda b: F.sequence(b["first"], b["first"] + b["slabs"] - 1),
        )
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_components: int = 1 << 21,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, the vector id and `score` for each query's k highest inner products.

    Both inputs need an id column and an integer array column. Ties go to the smaller id, and a query with
    fewer than k candidates returns all of them. `skip_own` excludes candidates with the query's id.

    Shorter arrays are zero-padded. A row is dropped if its id, its array or any component is null, or if
    its norm is large enough for a score to overflow. Rows are not deduplicated: each vector row is a
    candidate, and each query row is ranked separately. Other columns are ignored. If either input is
    empty, the result is empty.

    Each task holds about `tile_components` vector components from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    width = queries.union(vectors).agg(F.max(F.size("vector"))).first()[0] or 1
    tile_rows = max(tile_components // width, 1)

    seeds = _to_vectors(
        vectors.orderBy(F.desc("length"), "id")
        .limit(min(_SEED_ROWS, tile_rows) + k)
        .toArrow(),
        width,
    )
    compute_bounds = functools.partial(_compute_score_lower_bounds, seeds, k, skip_own)
    bounds_udf = batch_udf(
        queries.sparkSession, compute_bounds, "floor long, shortest double"
    )
    queries = queries.withColumn("bounds", bounds_udf("id", "vector"))
    queries = materialize(queries.select("row", "id", "vector", "bounds.*"))
    query_count, min_norm = queries.agg(F.count("*"), F.min("shortest")).first()
    num_blocks = max(math.ceil(query_count / tile_rows), 1)
    vectors = vectors.where(F.col("length") >= min_norm)
    slab_id, candidate_slabs = _assign_norm_partitions(
        vectors, tile_rows, math.ceil(get_shuffle_partitions(vectors) / num_blocks)
    )

    search = broadcast_function(
        queries.sparkSession, functools.partial(_search_tile, width, k, skip_own)
    )
    block_id = F.pmod(F.hash("row"), F.lit(num_blocks))
    all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    tiled_queries = queries.withColumns(
        {"block": block_id, "slab": F.explode(candidate_slabs)}
    )
    tiled_vectors = vectors.withColumns(
        {"block": F.explode(all_blocks), "slab": slab_id}
    )
    tiles = tiled_queries.groupBy("block", "slab").cogroup(
        tiled_vectors.groupBy("block", "slab")
    )
    matches = tiles.applyInArrow(
        lambda block, slab: search(block, slab),
        "query_id long, row long, id long, score long",
    )
    ranked = top_per_group(matches, ["row"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
