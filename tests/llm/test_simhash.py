"""Test SimHash fingerprints, vantage-point tree search and near-duplicate groups against brute-force references."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from farehouse.llm import queries
from farehouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint_pairs,
    find_near_duplicate_groups,
)
from farehouse.llm.vantage import ShardTree, close_pairs, spanning_pairs
from tests.compare import assert_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.made_up import make_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {}
    for fp in set(fingerprints):
        component = {fp}.union(
            *(
                group
                for other_fp, group in components.items()
                if (fp ^ other_fp).bit_count() <= 2
            )
        )
        components.update(dict.fromkeys(component, component))
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints with a few near neighbours each, plus a dense cluster holding a third of the total."""
    rng = np.random.default_rng(0)
    points = [rng.integers(2**64, size=1000, dtype=np.uint64)]
    for _ in range(3):
        points.append(
            points[-1] ^ (np.uint64(1) << rng.integers(64, size=1000, dtype=np.uint64))
        )
    return rng.permutation(
        np.unique(
            np.concatenate([*points, rng.integers(2**15, size=2000, dtype=np.uint64)])
        )
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> list[tuple]:
    bits = points.view(np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1)
    )
    return sorted(map(tuple, np.sort([points[left], points[right]], axis=0).T.tolist()))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize(
    "sample_per_shard", [30, 10_000], ids=["many shards", "one shard"]
)
def test_tree_search_finds_every_close_pair_exactly_once(radius, sample_per_shard):
    points = make_clustered_fingerprints()
    actual_pairs = []
    tree = ShardTree.fit(points[:500], radius, sample_per_shard)
    shards, routed_points, masks = map(np.concatenate, zip(*tree.route(points)))
    for shard in np.unique(shards):
        shard_points = routed_points[shards == shard]
        for left, right in close_pairs(shard_points, masks[shards == shard], radius):
            actual_pairs += map(
                tuple,
                np.sort([shard_points[left], shard_points[right]], axis=0).T.tolist(),
            )
    assert sorted(actual_pairs) == brute_force_close_pairs(points, radius)


def test_dense_cluster_is_reduced_to_spanning_tree():
    points = np.arange(4096, dtype=np.uint64)
    [(members, roots)] = spanning_pairs(points, np.zeros_like(points), 2)
    assert len(members) == 4095 and set(roots) == {0}


def test_finds_pairs_across_shards(spark):
    points = make_clustered_fingerprints().view(np.int64)
    fingerprints_df = make_df(
        spark, "fingerprint long", [(fp,) for fp in [*points.tolist(), None] * 2]
    ).repartition(3)
    assert_rows(
        fingerprint_pairs(fingerprints_df).drop("distance"),
        brute_force_close_pairs(points, 2),
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    words = generate_text(3000, 1).split()
    overlapping_texts = [
        " ".join(words[start : start + 2000]) for start in range(0, 200, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(70_000, 2),
        *reversed(overlapping_texts),
        *["one of MANY copies"] * 40,
    ]
    duplicate_or_null_id_rows = [
        (4, "word"),
        (4, "WORD"),
        (4, "the same id"),
        (None, "word"),
        *[(None, "no id at all")] * 2,
    ]
    return [*enumerate(texts), *duplicate_or_null_id_rows]


def test_groups_match_reference_for_edge_case_rows(large_scale, odd_rows):
    expected = [
        (doc_id, fp - (fp >> 63 << 64), group)
        for doc_id, fp, group in reference_duplicate_groups(odd_rows)
    ]
    assert (
        len({fp for _, fp, _ in expected}) > len({group for *_, group in expected}) + 10
    )
    assert_rows(
        find_near_duplicate_groups(make_documents_df(large_scale, odd_rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(4000, 1)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (5, "other"),
        (3, "kept"),
        *[(5, "twice"), (None, None)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    expected = [
        (2, f"{long_text} more"),
        (5, "twice"),
        (5, "other"),
        (None, None),
        (3, "kept"),
    ]
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(make_documents_df(spark, [])), [])


def test_simhash_groups_query_matches_reference(spark, medium_extract):
    groups = reference_duplicate_groups(
        read_parquet_rows(medium_extract, "documents", "doc_id", "text")
    )
    expected = [(doc_id, f"{fp:016x}", group) for doc_id, fp, group in groups]
    assert_rows(queries.simhash_groups(spark, medium_extract), expected)
