"""Per-group deduplication, ranking and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `order` and then the remaining columns, with nulls lowest.

    All columns are compared, so the result is deterministic regardless of input order or duplicates.
    Null keys form one group. Partial aggregation reduces each task to one row per key before the
    shuffle, so a hot key costs no more than any other.
    """
    sort_cols = [
        column for column in dict.fromkeys([*order, *df.columns]) if column not in keys
    ]
    return (
        df.select(*keys, F.struct(*sort_cols).alias("_row"))
        .groupBy(*keys)
        .agg(F.max("_row").alias("_row"))
        .select(
            *(column if column in keys else f"_row.{column}" for column in df.columns)
        )
    )


def rank_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per group. Intended for aggregated data; use `Sequences` for large groups."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group. Spark applies the limit within each task before the shuffle."""
    return rank_in_group(df, keys, order, rank_col).where(F.col(rank_col) <= n)
