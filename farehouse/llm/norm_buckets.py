"""Exact top-k inner product search for a query block over a bounded vector set, based on LEMP (Teflioudi et al., 2015).

Vectors are sorted by norm and split into buckets. To beat a query's current k-th best score, a vector
needs a cosine similarity of at least score / (query norm * max norm in its bucket): the *local threshold*.
If the threshold exceeds 1, the bucket is skipped. If it is high, only directions close to the query's can
match, so candidates are pruned on a few coordinates. Otherwise only norm-based pruning applies. Remaining
candidates are verified with exact inner products; approximate values are used only for conservative pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
SLACK = 1e-9
# Angles computed with `arccos` are far less precise than the input cosines.
_ANGLE_SLACK = 1e-6
# float64 represents every integer up to twice this value exactly.
_EXACT_IN_DOUBLES = 2**52
_COORDINATE_PRUNING_FROM = 0.9
_FOCUS_COORDINATES = 8
_BUCKET_ROWS = 512
_QUERIES_AT_ONCE = 512
_PRODUCTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, components: np.ndarray) -> Vectors:
        return cls(ids, components, np.linalg.norm(components, axis=1))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.components[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return np.clip(self.components / np.maximum(self.lengths, 1)[:, None], -1, 1)


def min_candidate_norms(min_scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return a lower bound on the vector norm needed to reach each query's minimum score."""
    return np.maximum(min_scores, 0) / np.maximum(query_norms, 1) * (1 - SLACK)


def _by_length(
    queries: Vectors, bucket: Vectors, min_scores: np.ndarray, shortest: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Prune the bucket by norm and return the query indices, bucket indices and scores of the matches."""
    candidates = bucket.components[: np.count_nonzero(bucket.lengths >= shortest.min())]
    # Use the much faster float64 matmul when it is exact; no partial sum exceeds the product of the norms.
    dtype = (
        np.float64
        if queries.lengths.max() * bucket.lengths[0] < _EXACT_IN_DOUBLES
        else np.int64
    )
    scores = queries.components.astype(dtype) @ candidates.astype(dtype).T
    rows, columns = np.unravel_index(
        np.flatnonzero(scores >= min_scores.astype(dtype)[:, None]), scores.shape
    )
    return rows, columns, scores[rows, columns].astype(np.int64)


def _by_coordinates(
    queries: Vectors, bucket: Vectors, min_scores: np.ndarray, shortest: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like `_by_length`, but also prune vectors whose angles to the focus axes are too far from the query's."""
    directions = queries.directions()
    focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    query_angles = np.arccos(np.take_along_axis(directions, focus, 1))
    bucket_angles = np.arccos(bucket.directions().T)
    max_angles = np.arccos(shortest / bucket.lengths[0])[:, None] + _ANGLE_SLACK
    feasible = bucket.lengths >= shortest[:, None]
    for axes, angles in zip(focus.T, query_angles.T):
        feasible &= np.abs(bucket_angles[axes] - angles[:, None]) <= max_angles

    rows, columns = np.nonzero(feasible)
    scores = np.empty(len(rows), np.int64)
    batch_size = max(_PRODUCTS_AT_ONCE // directions.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.components[rows[batch]],
            bucket.components[columns[batch]],
        )
    is_match = scores >= min_scores[rows]
    return rows[is_match], columns[is_match], scores[is_match]


def _search_bucket(
    queries: Vectors, bucket: Vectors, min_scores: np.ndarray
) -> Iterator[np.ndarray]:
    min_norms = min_candidate_norms(min_scores, queries.lengths)
    local_thresholds = min_norms / max(bucket.lengths[0], SLACK)
    use_coords = local_thresholds >= _COORDINATE_PRUNING_FROM
    for search, selected in (
        (_by_length, ~use_coords),
        (_by_coordinates, use_coords & (min_norms <= bucket.lengths[0])),
    ):
        if len(selected := np.flatnonzero(selected)):
            rows, columns, scores = search(
                queries[selected], bucket, min_scores[selected], min_norms[selected]
            )
            yield np.stack([selected[rows], bucket.ids[columns], scores])


def find_top_k_matches(
    queries: Vectors, min_scores: np.ndarray, vectors: Vectors, k: int, skip_own: bool
) -> np.ndarray:
    """Return each query's top k matches that reach its minimum score.

    The result has four rows: query index, vector id, score and zero-based rank.
    Ties go to the smaller id. With `skip_own`, a query does not match vectors with its own id.
    """
    vectors = vectors[np.lexsort((vectors.ids, -vectors.lengths))]
    results = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries[offset : offset + _QUERIES_AT_ONCE]
        thresholds = min_scores[offset : offset + _QUERIES_AT_ONCE].copy()
        top_k = np.empty((3, 0), np.int64)
        ranks = np.empty(0, np.int64)
        kth_ids = np.full(len(batch), np.iinfo(np.int64).max)
        for start in range(0, len(vectors), _BUCKET_ROWS):
            if not (
                matches := list(
                    _search_bucket(
                        batch, vectors[start : start + _BUCKET_ROWS], thresholds
                    )
                )
            ):
                break
            top_k = np.hstack([top_k, *matches])
            # Drop ties that lose to the k-th best match before sorting, to keep many duplicate vectors cheap.
            top_k = top_k[
                :, (top_k[2] > thresholds[top_k[0]]) | (top_k[1] <= kth_ids[top_k[0]])
            ]
            if skip_own:
                top_k = top_k[:, batch.ids[top_k[0]] != top_k[1]]
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            filled_queries, ids, scores = top_k[:, ranks == k - 1]
            kth_ids[filled_queries], thresholds[filled_queries] = ids, scores
            top_k = top_k[:, ranks < k]
            ranks = ranks[ranks < k]
        results.append(np.stack([top_k[0] + offset, top_k[1], top_k[2], ranks]))
    return np.hstack(results)
