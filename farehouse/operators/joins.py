"""Joins from a large, possibly skewed fact table to a dimension table with one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sizes import fits_broadcast
from farehouse.operators.skew import HotKeys, find_hot_keys


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join to `dim_df`, which must have at most one row per key. Null keys never match.

    `dim_df` is broadcast if it is small enough. Otherwise both sides are shuffled, but fact rows with
    a hot key are salted to avoid skew and get their dimension row from a broadcast join.
    Unless `hot_keys` is provided, detecting them costs an extra scan of the key columns of `fact_df`.
    """
    keys = list(keys)
    dim_cols = [column for column in dim_df.columns if column not in keys]
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), keys, "left").select(
            *fact_df.columns, *dim_cols
        )

    hot_keys = find_hot_keys(fact_df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return fact_df.join(dim_df, keys, "left").select(*fact_df.columns, *dim_cols)

    hot_dim_df = dim_df.where(hot_keys.match()).select(
        *keys, F.struct(*dim_cols).alias("_hot")
    )
    # Hot fact rows are salted by input partition, so they stay distributed and match nothing in the shuffle join.
    # The dimension salt must not be a constant, or the optimizer would drop it from the shuffle keys.
    fact_salt = F.when(hot_keys.match(), F.spark_partition_id()).otherwise(-1)
    dim_salt = F.when(~hot_keys.match(), -1)
    salted_dim_df = dim_df.select(
        *keys, dim_salt.alias("_salt"), F.struct(*dim_cols).alias("_other")
    )
    return (
        fact_df.withColumn("_salt", fact_salt)
        .join(salted_dim_df, [*keys, "_salt"], "left")
        .join(F.broadcast(hot_dim_df), keys, "left")
        .withColumn("_found", F.coalesce("_hot", "_other"))
        .select(*fact_df.columns, "_found.*")
    )


def lookup_many(fact_df: DataFrame, dims_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Chain several lookups. Hot keys are detected on the original `fact_df`, so no join is recomputed."""
    joined = fact_df
    for key, dim_df in dims_by_key.items():
        hot_keys = None if fits_broadcast(dim_df) else find_hot_keys(fact_df, [key])
        joined = lookup(joined, dim_df, [key], hot_keys)
    return joined
