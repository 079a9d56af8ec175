"""Exact order statistics without holding a group in memory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sequences import Sequences, group_sum, running_sum

# Positions of the two middle values, which coincide for an odd count.
MEDIAN_POSITIONS = {"lower": lambda n: n / 2, "upper": lambda n: (n + 1) / 2}


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's `value_count` and its non-null values at the given positions in ascending order.

    Each position is a function of the count, 1-based and rounded up. Duplicate values are aggregated
    before the shuffle, so the cost scales with the number of distinct values.
    """
    histogram = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative = Sequences.of(histogram, keys, [value_col]).measure(
        reached=running_sum(F.col("count")), value_count=group_sum(F.col("count"))
    )
    agg_exprs = [
        F.min(
            F.when(
                F.col("reached") >= position_fn(F.col("value_count")), F.col(value_col)
            )
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return cumulative.rows().groupBy(*keys, "value_count").agg(*agg_exprs)


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each group with a non-null value, averaging the middle two for even counts."""
    middle_values = compute_order_statistics(df, keys, value_col, MEDIAN_POSITIONS)
    return middle_values.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )
