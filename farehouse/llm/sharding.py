"""Partition a corpus into shards of equal byte size, clustered by metadata.

Shards are the leaves of a k-d tree, so readers filtering by language or source can skip most of them.
Uses only built-in DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from farehouse.llm.kd_tree import build_kd_tree
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize, scratch_scope

# Fixed per-row overhead added to the text size.
ROW_OVERHEAD_BYTES = 16

# Each coordinate packs the metadata value, text hash and row hash, from high to low bits. The hashes allow
# splitting a single source, or even the duplicates of a single text, that exceeds the shard size.
_VALUE_BITS, _TEXT_BITS, _ROW_BITS = 18, 24, 20
_BUCKETS_PER_TASK = 8


def _axis_value(documents: DataFrame, dimension: str) -> Column:
    """Encode a dimension as a nullable double. Hashing co-locates equal categories without enumerating them."""
    value = F.col(dimension)
    data_type = documents.select(dimension).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < 1e300, value.cast("double"))
    return F.xxhash64(value).cast("double")


def _compute_coordinates(
    rows: DataFrame, ranges: Sequence[Sequence[float | None]], target_bytes: float
) -> DataFrame:
    """Compute k-d tree coordinates. Duplicate texts use their group's minimum metadata, so they share a position.

    Duplicate groups larger than 1% of a shard are salted with the row hash so they can be split across shards.
    """
    text_stats = rows.groupBy("text_hash").agg(
        F.min("values").alias("shared_values"),
        (F.sum("weight") > target_bytes / 100).alias("heavy"),
        (2 * F.approx_count_distinct("row_hash", 0.2) < F.count("*")).alias(
            "ids_repeat"
        ),
        F.count("*").alias("copies"),
    )
    enriched = lookup(rows, materialize(text_stats.where("copies > 1")), ["text_hash"])
    row_hash = F.when(
        F.col("heavy") & F.col("ids_repeat"), F.xxhash64("row_number")
    ).otherwise(F.col("row_hash"))
    tie_break = F.shiftleft(
        F.pmod("text_hash", F.lit(1 << _TEXT_BITS)), _ROW_BITS
    ) + F.when(F.col("heavy"), F.pmod(row_hash, F.lit(1 << _ROW_BITS))).otherwise(0)
    coordinates = []
    for axis, (low, high) in enumerate(ranges):
        normalized = F.try_divide(
            F.coalesce("shared_values", "values")[axis] - F.lit(low),
            F.lit(high) - F.lit(low),
        )
        quantized = F.floor(
            F.coalesce(normalized, F.lit(0.0)) * ((1 << _VALUE_BITS) - 1)
        )
        coordinates.append(F.shiftleft(quantized, _TEXT_BITS + _ROW_BITS) + tie_break)
    return enriched.select(
        "carried",
        "weight",
        row_hash.alias("row_hash"),
        F.array(*coordinates).alias("position"),
    )


def _with_slots(sharded: DataFrame, shards: int) -> DataFrame:
    """Add `slot`, the row index within each shard. Shards are bucketed so no task has to process a whole shard."""
    num_partitions = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = sharded.withColumn(
        "lane",
        F.pmod(
            F.hash("row_hash"),
            F.lit(math.ceil(_BUCKETS_PER_TASK * num_partitions / shards)),
        ),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    # Small enough to broadcast: at most one row per shard plus eight per shuffle partition.
    offsets = F.broadcast(
        bucketed.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("start"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("row_hash")
    )
    return bucketed.join(offsets, ["shard", "lane"], "left").withColumn(
        "slot", F.col("start") + bucket_row_number - 1
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    carry: Sequence[Column | str] = ("*",),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `carry` columns with its `size` in bytes and its zero-based `shard` and `slot`.

    Specify exactly one of `target_bytes` or the number of `shards`. Shard sizes deviate from the mean by
    about the size of their largest document. Slots are contiguous within a shard, in pseudorandom order.
    Duplicate texts share a shard unless a large duplicate group has to be split.

    Null texts count as zero bytes, and null or non-finite metadata is treated as a regular value. Metadata
    ties are broken by hash, and each duplicate row gets its own slot. Some shards may be empty if there
    are too few rows. Any `carry` columns named `size`, `shard` or `slot` are overwritten.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive number of either target_bytes or shards"
        )
    rows = materialize(
        documents.select(
            F.struct(*carry).alias("carried"),
            (
                F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
                + ROW_OVERHEAD_BYTES
            ).alias("weight"),
            F.array(
                *(_axis_value(documents, dimension) for dimension in dimensions)
            ).alias("values"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64(id, F.xxhash64(text)).alias("row_hash"),
            F.monotonically_increasing_id().alias("row_number"),
        )
    )
    values = [F.col("values")[axis] for axis in range(len(dimensions))]
    total_bytes, *ranges = rows.agg(
        F.sum("weight"), *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    shards = (shards or math.ceil(total_bytes / target_bytes)) if total_bytes else 1

    points = materialize(
        _compute_coordinates(rows, ranges, (total_bytes or 0) / shards)
    )
    tree = build_kd_tree(points.select("weight", "position"), len(dimensions), shards)
    output_row = F.col("carried").withField("size", F.col("weight"))
    output_row = output_row.withField("shard", F.col("shard")).withField(
        "slot", F.col("slot")
    )
    return (
        _with_slots(tree.locate(points, "shard"), shards)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int,
    **columns: str,
) -> None:
    """Write the output of `assign_shards` to a new directory, as one Parquet file per shard sorted by slot."""
    with scratch_scope(documents.sparkSession):
        sharded = assign_shards(
            documents, dimensions, target_bytes=target_bytes, **columns
        )
        sharded.repartition("shard").sortWithinPartitions(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(path)
