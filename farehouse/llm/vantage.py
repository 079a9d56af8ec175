"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming radius.

Each node has a vantage point and a distance threshold (`cuts`). By the triangle inequality, the distances
of two matching points from the vantage point differ by at most the radius. So either both exceed the
threshold (the outer branch) or both are within the threshold plus the radius (the inner branch), and no
cross-branch comparisons are needed.

Points in the overlap go to the outer branch and are replicated to the inner branch. A replica bitmask
records the levels at which a point was replicated. Two replicas from the same level are also compared
in that level's outer branch, so skipping such pairs emits every pair exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
_NUM_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 1024
# The shard tree and the tree within each shard share the 64 bits of a replica mask, one bit per level.
_MAX_DEPTH = 32
_LEAF_NODE = (0, 0, 0)
_LEAF_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 20


def _choose_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the vantage point and threshold that minimize comparisons on a sample, or None if no split helps."""
    sample = points[:: -(-len(points) // _SPLIT_SAMPLE_SIZE)]
    vantages = sample[:: -(-len(sample) // _NUM_VANTAGE_CANDIDATES)]
    histograms = [
        np.bincount(
            np.bitwise_count(sample ^ vantage), minlength=_NUM_DISTANCES + radius
        )
        for vantage in vantages
    ]
    cumulative_counts = np.cumsum(histograms, axis=1)
    pair_counts = (
        cumulative_counts[:, radius:] ** 2
        + (len(sample) - cumulative_counts[:, :_NUM_DISTANCES]) ** 2
    )
    best, threshold = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
    return (
        (vantages[best], int(threshold))
        if pair_counts[best, threshold] < len(sample) ** 2
        else None
    )


def _assign_branches(
    points: np.ndarray, vantage, threshold, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks selecting the points in the inner and outer branches."""
    distances = np.bitwise_count(points ^ vantage)
    return distances <= threshold + radius, distances > threshold


@dataclass(frozen=True)
class ShardTree:
    """Top levels of the vantage-point tree, with one shard per leaf.

    A node's outer child is stored directly after its inner child. Leaves have child index 0.
    """

    radius: int
    vantages: np.ndarray
    cuts: np.ndarray
    inner_children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, samples_per_shard: int) -> ShardTree:
        """Build the tree from a sample. The sample only affects shard balance, not which pairs are found."""
        nodes, stack = [_LEAF_NODE], [(0, sample, 0)]
        while stack:
            node, points, depth = stack.pop()
            if (
                len(points) > samples_per_shard
                and depth < _MAX_DEPTH
                and (split := _choose_split(points, radius))
            ):
                nodes[node] = (*split, len(nodes))
                for branch in _assign_branches(points, *split, radius):
                    stack.append((len(nodes), points[branch], depth + 1))
                    nodes.append(_LEAF_NODE)
        vantages, thresholds, inner_children = zip(*nodes)
        return cls(
            radius,
            np.array(vantages, np.uint64),
            np.array(thresholds),
            np.array(inner_children),
        )

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route points to shards, yielding (shard ids, points, replica masks) level by level."""
        nodes = np.zeros(len(points), np.int64)
        masks = np.zeros_like(points)
        while len(points):
            children = self.inner_children[nodes]
            is_leaf = children == 0
            if is_leaf.any():
                yield nodes[is_leaf], points[is_leaf], masks[is_leaf]
            inner, outer = _assign_branches(
                points, self.vantages[nodes], self.cuts[nodes], self.radius
            )
            inner, outer = inner & ~is_leaf, outer & ~is_leaf
            nodes = np.concatenate([children[inner], children[outer] + 1])
            masks = np.concatenate(
                [masks[inner] << 1 | outer[inner], masks[outer] << 1]
            )
            points = np.concatenate([points[inner], points[outer]])


def close_pairs(
    points: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the pairs within `radius` that belong to this shard, in batches of bounded size."""
    stack = [(np.arange(len(points)), masks, 0)]
    while stack:
        indices, masks, depth = stack.pop()
        node_points = points[indices]
        if (
            len(node_points) > _LEAF_SIZE
            and depth < _MAX_DEPTH
            and (split := _choose_split(node_points, radius))
        ):
            inner, outer = _assign_branches(node_points, *split, radius)
            stack.append((indices[inner], masks[inner] << 1 | outer[inner], depth + 1))
            stack.append((indices[outer], masks[outer] << 1, depth + 1))
            continue
        batch_rows = max(_COMPARISON_BATCH_SIZE // max(len(node_points), 1), 1)
        for start in range(0, len(node_points), batch_rows):
            is_close = (
                np.bitwise_count(
                    node_points[start : start + batch_rows, None] ^ node_points[start:]
                )
                <= radius
            )
            left, right = (
                offsets + start
                for offsets in np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            )
            is_canonical = (left < right) & (masks[left] & masks[right] == 0)
            yield indices[left[is_canonical]], indices[right[is_canonical]]


def _find_roots(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    roots = parents[indices]
    while ((ancestors := parents[roots]) != roots).any():
        parents[indices] = roots = ancestors
    return roots


def spanning_pairs(
    points: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Use union-find to yield fewer edges than points, with the same connected components as `close_pairs`."""
    indices = np.arange(len(points))
    parents = indices.copy()
    for left, right in close_pairs(points, masks, radius):
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    roots = _find_roots(parents, indices)
    yield indices[roots != indices], roots[roots != indices]
