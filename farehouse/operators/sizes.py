"""Size check that guards every broadcast of a potentially large table.

It uses the same plan statistics Spark uses to choose a join strategy. For materialized data that is
the file size, so materialize a small result derived from a large table before checking it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    """Parse a Spark config value such as "10485760b", "1MB" or "-1" into bytes."""
    value = df.sparkSession.conf.get(conf_key).strip().lower().removesuffix("b")
    exponent = "kmgtp".find(value[-1]) + 1
    return int(value[:-1] if exponent else value) * 1024**exponent


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )
