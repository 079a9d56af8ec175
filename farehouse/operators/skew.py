"""Detect hot keys that would overload a task, such as a guest account shared by many riders."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys below this row count threshold are not worth splitting, regardless of their share of the data.
MIN_ROWS_SETTING = "spark.farehouse.hotKey.minRows"
_DEFAULT_MIN_ROWS = 20_000
# Expected sample rows and number of tasks for a hot key at the minimum row count.
_SAMPLE_PER_HOT_KEY = 100
_TASKS_PER_HOT_KEY = 4


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, and the number of `tasks` to distribute their rows across.

    These affect only partitioning, never query results.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    tasks: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key and false otherwise."""
        return F.expr(
            f"{_hash_sql(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], by_share_alone: bool = False
) -> HotKeys:
    """Estimate from a sample which keys would fill more than half of an average shuffle partition.

    There are at most twice as many hot keys as shuffle partitions, regardless of data size.
    `by_share_alone` ignores `MIN_ROWS_SETTING` and counts `df` first, so `df` should be materialized.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = 2 * num_partitions
    if by_share_alone:
        min_rows = max(df.count() // max_hot_keys, _SAMPLE_PER_HOT_KEY)
    else:
        min_rows = int(
            df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))
        )
    fraction = min(1.0, _SAMPLE_PER_HOT_KEY / min_rows)
    # The rollup adds a grand total row with a null hash, which gives the sample size.
    top_keys = (
        df.select(F.expr(_hash_sql(keys)).alias("hash"))
        .sample(fraction=fraction, seed=0)
        .rollup("hash")
        .count()
        .where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(max_hot_keys + 1)
    )
    key_counts = dict(top_keys.collect())
    sample_size = key_counts.pop(None, 0)
    hot_counts = {
        key_hash: count
        for key_hash, count in key_counts.items()
        if count * max_hot_keys > sample_size
    }
    num_tasks = math.ceil(
        _TASKS_PER_HOT_KEY * sum(hot_counts.values()) / (min_rows * fraction)
    )
    return HotKeys(keys, list(hot_counts), min(num_tasks, num_partitions))
