"""Weight-balanced k-d tree, built level by level with DataFrame aggregations.

Each point is a row with a `weight` and a `position` (an array of non-negative bigints). Only a few
statistics per node are collected to the driver, so each level costs a few narrow scans.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

_BINS = 4096
# A split search converges once the weight in its remaining range is at most this fraction of a leaf's weight.
_TOLERANCE = 1e-3
_NO_SPLIT = {"axis": 0, "cut": 2**63 - 1}


def _lookup_by_node(values: Sequence[dict | None], fields: str) -> Column:
    """Look up the entry for each row's `node`. A JSON literal keeps a list of any length to one plan constant."""
    return F.from_json(F.lit(json.dumps(values)), f"array<struct<{fields}>>")[
        F.col("node")
    ]


def _split_leaf_quotas(quotas: list[int]) -> list[int]:
    """Return the target leaf count for each node in the next level."""
    return [
        child_quota
        for quota in quotas
        for child_quota in (quota - quota // 2, quota // 2)
    ]


@dataclass(frozen=True)
class KdTree:
    """Split `axis` and `cut` for each node, by level. Node n has children 2n (<= cut) and 2n + 1 (> cut)."""

    leaves: int
    levels: list[list[dict]]

    def descend(self, points: DataFrame) -> DataFrame:
        """Traverse all levels and add a `node` column with the node each point reaches."""
        points = points.withColumn("node", F.lit(0))
        for splits in self.levels:
            above_cut = F.col("position")[F.col("split.axis")] > F.col("split.cut")
            with_split = points.withColumn(
                "split", _lookup_by_node(splits, "axis int, cut long")
            )
            points = with_split.withColumn(
                "node", 2 * F.col("node") + above_cut.cast("int")
            ).drop("split")
        return points

    def locate(self, points: DataFrame, leaf_col: str) -> DataFrame:
        """Add `leaf_col` with each point's zero-based leaf id, numbered from left to right."""
        quotas, leaf_ids = [self.leaves], iter(range(self.leaves))
        for _ in self.levels:
            quotas = _split_leaf_quotas(quotas)
        leaf_by_node = [{"leaf": next(leaf_ids)} if quota else None for quota in quotas]
        return (
            self.descend(points)
            .withColumn(leaf_col, _lookup_by_node(leaf_by_node, "leaf int")["leaf"])
            .drop("node")
        )


def _find_max_variance_axes(points: DataFrame, num_axes: int) -> list[Row]:
    """Return each node's total `weight`, its `axis` of maximum weighted variance, and that axis's `low` and `high`."""
    axis_stats = []
    for axis in range(num_axes):
        value = F.col("position")[axis]
        weight = F.col("weight").cast("double")
        variance = F.sum(weight * value * value) / F.sum(weight) - F.pow(
            F.sum(weight * value) / F.sum(weight), 2
        )
        # Round so that floating-point summation order across tasks does not affect which axis is selected.
        scaled_variance = F.round(variance / 2.0**124, 9)
        bounds = F.min(value).alias("low"), F.max(value).alias("high")
        axis_stats.append(F.struct(scaled_variance, F.lit(axis).alias("axis"), *bounds))
    nodes = points.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        F.array_max(F.array(*axis_stats)).alias("widest"),
    )
    return nodes.select(
        "node", "weight", "widest.axis", "widest.low", "widest.high"
    ).collect()


def _narrow_search_ranges(points: DataFrame, searches: list[dict | None]) -> list[Row]:
    """Return the histogram bin in each node's search range where cumulative weight reaches the target (`wanted`)."""
    with_search = points.withColumn(
        "search",
        _lookup_by_node(searches, "axis int, low long, high long, wanted long"),
    )
    value = F.col("position")[F.col("search.axis")]
    low = F.col("search.low")
    high = F.col("search.high")
    # Put out-of-range points in a null bin. With a filter, predicate pushdown would duplicate the tree traversal.
    bin_number = F.when(
        value.between(low, high), F.floor((value - low) / (high - low + 1) * _BINS)
    )
    bins = with_search.groupBy("node", "search.wanted", bin_number.alias("bin")).agg(
        F.sum(F.when(bin_number.isNotNull(), F.col("weight"))).alias("weight"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("weight")
    return (
        bins.withColumn("wanted", F.col("wanted") - preceding_weight)
        .where("wanted BETWEEN 1 AND weight")
        .collect()
    )


def _split_level(points: DataFrame, num_axes: int, quotas: list[int]) -> list[dict]:
    """Split each node at the weighted quantile given by its children's leaf quotas (the median if they are equal)."""
    splits = [_NO_SPLIT] * len(quotas)
    searches = [None] * len(quotas)
    tolerances = {}
    for node, weight, axis, low, high in _find_max_variance_axes(points, num_axes):
        if (quota := quotas[node]) > 1:
            target_weight = max(weight * _split_leaf_quotas([quota])[0] // quota, 1)
            searches[node] = {
                "axis": axis,
                "low": low,
                "high": high,
                "wanted": target_weight,
            }
            tolerances[node] = _TOLERANCE * weight / quota
    while any(searches):
        for target_bin in _narrow_search_ranges(points, searches):
            search = searches[target_bin.node]
            search.update(
                low=target_bin.low, high=target_bin.high, wanted=target_bin.wanted
            )
            if (
                target_bin.low == target_bin.high
                or target_bin.weight <= tolerances[target_bin.node]
            ):
                cut = (
                    target_bin.high
                    if 2 * target_bin.wanted >= target_bin.weight
                    else target_bin.low - 1
                )
                splits[target_bin.node], searches[target_bin.node] = {
                    "axis": search["axis"],
                    "cut": cut,
                }, None
    return splits


def build_kd_tree(points: DataFrame, num_axes: int, num_leaves: int) -> KdTree:
    """Build a tree with `num_leaves` leaves from materialized points with positive integer weights."""
    tree = KdTree(num_leaves, [])
    quotas = [num_leaves]
    while max(quotas) > 1:
        tree = KdTree(
            num_leaves,
            [*tree.levels, _split_level(tree.descend(points), num_axes, quotas)],
        )
        quotas = _split_leaf_quotas(quotas)
    return tree
