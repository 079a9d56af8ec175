"""Row keys and key-based filters for documents with null or duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id: str, text: str) -> Column:
    """Build a null-safe join key from the id and text hash. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull(id).alias("no_id"),
        F.col(id).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def _join_on_keys(
    documents: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    # Nest the document columns in a struct to avoid column name collisions in the join.
    nested = documents.select(key.alias("key"), F.struct("*").alias("document"))
    return nested.join(keys.select("key"), "key", how)


def exclude_keys(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join the documents against the `key` column of `keys`, which should be materialized."""
    return _join_on_keys(documents, key, keys, "left_anti").select("document.*")


def select_one_per_key(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return one arbitrary matching document for each value in the `key` column of `keys`."""
    return (
        _join_on_keys(documents, key, keys, "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )
