"""Tests that top-k search with norm and coordinate pruning matches brute-force search."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import norm_buckets, queries, sql
from farehouse.llm.norm_buckets import NO_SCORE, Vectors, find_top_k_matches
from farehouse.llm.top_k import quantize, top_k_inner_products
from tests.compare import assert_matches_sql, assert_rows
from tests.made_up import make_df

SCHEMA = "vec_id long, embedding array<long>"
RNG = np.random.default_rng(0)
CLUSTERED_VECTORS = RNG.normal(size=(20, 12))[RNG.integers(20, size=3000)] + RNG.normal(
    0, 0.15, (3000, 12)
)
VECTOR_DISTRIBUTIONS = {
    "lengths far apart": RNG.normal(size=(3000, 12)) * RNG.lognormal(4, 2, (3000, 1)),
    "tight clusters": 10_000
    * CLUSTERED_VECTORS
    / np.linalg.norm(CLUSTERED_VECTORS, axis=1, keepdims=True),
    "nothing but ties": RNG.integers(-1, 2, (3000, 3)),
    "beyond doubles": 10**9 + RNG.integers(3, size=(3000, 8)),
    "on both sides of exact doubles": 2**25 + RNG.integers(-3, 2, size=(3000, 4)),
    "copies and zeros": RNG.integers(-9, 10, (3, 5))[RNG.integers(3, size=3000)]
    * (np.arange(3000) % 2)[:, None],
}


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return matches


def search_top_k(components: np.ndarray) -> list[tuple]:
    vectors = Vectors.of(np.arange(len(components)), components.astype(np.int64))
    query_indices, ids, scores, ranks = find_top_k_matches(
        vectors[:30], np.full(30, NO_SCORE), vectors, 10, skip_own=True
    )
    return list(zip(query_indices, ranks + 1, ids, scores))


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_bucketed_search_matches_brute_force(shape):
    rows = list(enumerate(VECTOR_DISTRIBUTIONS[shape].astype(np.int64).tolist()))
    assert search_top_k(VECTOR_DISTRIBUTIONS[shape]) == brute_force_top_k(
        rows[:30], rows, 10
    )


def test_local_thresholds_select_pruning_strategy():
    def count_calls(function_name: str, distribution: str) -> int:
        with patch.object(
            norm_buckets, function_name, wraps=getattr(norm_buckets, function_name)
        ) as spy:
            search_top_k(VECTOR_DISTRIBUTIONS[distribution])
        return spy.call_count

    assert (
        count_calls("_by_coordinates", "tight clusters") == 5
        and count_calls("_by_length", "tight clusters") == 1
    )
    assert (
        count_calls("_by_coordinates", "lengths far apart") == 0
        and count_calls("_by_length", "lengths far apart") == 1
    )


def test_top_k_across_multiple_tiles_with_duplicate_vectors(large_scale):
    vectors = VECTOR_DISTRIBUTIONS["lengths far apart"][:400].astype(np.int64).tolist()
    rows = list(enumerate(vectors + [[5000] * 12] * 200))
    vectors_df = make_df(large_scale, SCHEMA, rows).repartition(3)
    result_df = top_k_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=4, tile_components=40 * 12
    )
    assert_rows(result_df, brute_force_top_k(rows[::5], rows, 4))


def test_top_k_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, [3, -4]),
        (3, []),
        (4, [0, 0]),
        (5, [-3]),
        (6, [1, 1, 9]),
        (2, [7, 7]),
        (1, [3, -4]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (9, [2**62, 2**62])]
    vectors_df = make_df(spark, SCHEMA, valid_rows + invalid_rows).withColumns(
        {"score": F.lit(1), "id": F.lit(2)}
    )
    assert_rows(
        top_k_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize("empty_side", [0, 1])
def test_empty_input_returns_no_matches(spark, empty_side):
    input_dfs = [
        make_df(spark, SCHEMA, [] if side == empty_side else [(side, [1])])
        for side in (0, 1)
    ]
    assert_rows(top_k_inner_products(*input_dfs), [])


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    floats_df = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [(1, [0.5, -1e-4, None, np.nan, -np.inf, 1e30])],
    )
    assert_rows(
        floats_df.select(quantize("embedding", 1024)),
        [([512, -1, None, None, None, None],)],
    )
    with pytest.raises(TypeError, match="integers"):
        top_k_inner_products(floats_df, floats_df)


def test_query_matches_reference_sql(spark, small_extract):
    assert assert_matches_sql(
        queries.nearest_embeddings(spark, small_extract),
        small_extract,
        sql.NEAREST_EMBEDDINGS,
    )
