"""Random forest classifier that is trained in Spark tasks and runs inference inline in Python workers.

Spark ML's random forest would require one row per candidate and a join back to the texts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from farehouse.llm.workers import map_batches

# `lower_child` is the left child's index (0 for a leaf); the right child, for values above the threshold,
# is at the next index. `share` is the fraction of positive labels.
_NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("threshold", "<f8"), ("lower_child", "<i4"), ("share", "<f8")]
)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the column and threshold that minimize Gini impurity, or None if every column is constant."""
    order = np.argsort(features, axis=0)
    values = np.take_along_axis(features, order, axis=0)
    cum_positives = np.cumsum(labels[order], axis=0)
    num_left = np.arange(1, len(labels))[:, None]
    left_positives = cum_positives[:-1]
    num_right = len(labels) - num_left
    right_positives = cum_positives[-1] - left_positives
    impurity = left_positives * (1 - left_positives / num_left) + right_positives * (
        1 - right_positives / num_right
    )
    impurity[values[1:] == values[:-1]] = np.inf
    row, column = np.unravel_index(impurity.argmin(), impurity.shape)
    return (
        (column, values[row : row + 2, column].mean())
        if np.isfinite(impurity[row, column])
        else None
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, seed: int
) -> np.ndarray:
    """Fit a decision tree on a bootstrap sample with a random feature subset per split, and return its nodes."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    queue = [(rng.integers(len(labels), size=len(labels)), 0)]
    nodes = []
    for rows, depth in queue:
        pos_rate = labels[rows].mean()
        columns = rng.permutation(num_features)[: 2 * math.isqrt(num_features)]
        if (
            0 < pos_rate < 1
            and depth < max_depth
            and (split := _find_best_split(features[rows][:, columns], labels[rows]))
        ):
            feature, threshold = columns[split[0]], split[1]
            nodes.append((feature, threshold, len(queue), pos_rate))
            above_threshold = features[rows, feature] > threshold
            queue += [
                (rows[~above_threshold], depth + 1),
                (rows[above_threshold], depth + 1),
            ]
        else:
            nodes.append((0, 0.0, 0, pos_rate))
    return np.array(nodes, _NODE_DTYPE)


def _fit_trees(
    features, labels, max_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seed in batch["id"].to_pylist():
            yield pa.record_batch(
                {"nodes": [fit_tree(features, labels, max_depth, seed).tobytes()]}
            )


@dataclass(frozen=True)
class RandomForest:
    trees: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 48,
        max_depth: int = 16,
    ) -> RandomForest:
        """Fit the forest on boolean `labels`. The training set is broadcast, so its size must be bounded."""
        # Round to float32 so that the float64 midpoint of two distinct values lies strictly between them.
        fit_partition = functools.partial(
            _fit_trees,
            features.astype(np.float32).astype(np.float64),
            labels,
            max_depth,
        )
        tree_rows = map_batches(
            spark.range(trees), fit_partition, "nodes binary"
        ).collect()
        return cls([np.frombuffer(row.nodes, _NODE_DTYPE) for row in tree_rows])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            node_ids = np.zeros(len(features), np.int32)
            while (left_children := tree["lower_child"][node_ids]).any():
                above_threshold = (
                    features[rows, tree["feature"][node_ids]]
                    > tree["threshold"][node_ids]
                )
                node_ids = np.where(
                    left_children > 0, left_children + above_threshold, node_ids
                )
            total += tree["share"][node_ids]
        return total / len(self.trees)
