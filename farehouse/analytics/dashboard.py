"""Dashboard metrics: an exact KPI cube and sketch-based approximations that use bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_amount, to_rounded_double, total
from farehouse.functions.trips import (
    all_not_null,
    is_cancelled,
    is_completed,
    trip_date,
)
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

USER_SKETCHES = TableSpec("gold", "active_user_sketches")

# Maps each cube dimension to the bit set in `rollup_level` when that dimension is rolled up.
_CUBE_LEVELS = {"trip_date": 4, "pickup_city": 2, "payment_method": 1}
# A task counting distinct riders holds up to eight entries per input trip.
_TRIPS_PER_TASK = 125_000
# 2**14 HyperLogLog registers take at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _repartition_by_rider(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by rider, sized by row count. Spark would size partitions by bytes before the 8x expansion."""
    if row_count <= _TRIPS_PER_TASK:
        return rows.repartition("rider_id")
    num_partitions = max(
        math.ceil(row_count / _TRIPS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, "rider_id")


def build_kpi_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips, distinct riders and completed revenue by day, city and payment method, with all subtotals.

    A plain cube with a distinct count would shuffle every trip eight times. Instead, sums are rolled up from
    the finest grain, and trips are first repartitioned by rider, so the eight grouping sets are expanded and
    deduplicated without another shuffle. Hot rider keys skip the repartition and are expanded in place to avoid skew.
    """
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("trip_count", "completed_trips", "cancelled_trips")
    ]
    revenue = total(F.col("revenue"))
    rollup_level = F.col("rollup_level")

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        levels = F.explode(F.sequence(F.lit(0), F.lit(sum(_CUBE_LEVELS.values()))))
        masked_dimensions = {
            name: F.when(rollup_level.bitwiseAND(bit) == 0, F.col(name))
            for name, bit in _CUBE_LEVELS.items()
        }
        return df.withColumn("rollup_level", levels).withColumns(masked_dimensions)

    metrics = {
        "trip_count": F.lit(1),
        "completed_trips": is_completed().cast("int"),
        "cancelled_trips": is_cancelled().cast("int"),
        "revenue": to_amount(F.when(is_completed(), F.col("fare_amount"))),
    }
    trips_with_metrics = trips.withColumns({"trip_date": trip_date(), **metrics})
    trip_facts = materialize(
        trips_with_metrics.select(*_CUBE_LEVELS, "rider_id", *metrics)
    )
    hot_keys = find_hot_keys(trip_facts, ["rider_id"])
    is_hot_key = hot_keys.match() if hot_keys else F.lit(False)
    rider_trips = trip_facts.where(all_not_null("rider_id")).select(
        *_CUBE_LEVELS, "rider_id"
    )
    rider_counts = (
        expand_grouping_sets(
            _repartition_by_rider(rider_trips.where(~is_hot_key), trip_facts.count())
        )
        .distinct()
        .union(expand_grouping_sets(rider_trips.where(is_hot_key)).distinct())
        .groupBy(rollup_level, *_CUBE_LEVELS)
        .agg(F.count("*").alias("rider_count"))
    )
    return (
        expand_grouping_sets(
            trip_facts.groupBy(*_CUBE_LEVELS).agg(*count_aggs, revenue.alias("revenue"))
        )
        .unionByName(rider_counts, allowMissingColumns=True)
        .fillna({"rider_count": 0})
        .groupBy(rollup_level, *_CUBE_LEVELS)
        .agg(
            *count_aggs,
            F.sum("rider_count").alias("rider_count"),
            to_rounded_double(revenue).alias("completed_revenue"),
        )
    )


def estimate_active_users(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write rider and driver HLL sketches per day and city, then aggregate them with `roll_up_user_sketches`."""
    sketches = trips.groupBy(trip_date().alias("trip_date"), "pickup_city").agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg("rider_id", _SKETCH_BITS).alias("riders"),
        F.hll_sketch_agg("driver_id", _SKETCH_BITS).alias("drivers"),
    )
    return roll_up_user_sketches(warehouse.table(USER_SKETCHES).overwrite(sketches))


def roll_up_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct riders and drivers per day and city, per day, per city and overall."""
    return (
        sketches.cube("trip_date", "pickup_city")
        .agg(
            F.lit(["day_city", "day", "city", "all"])[F.grouping_id()].alias("grain"),
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_riders"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("approx_drivers"),
        )
        .select(
            "grain",
            "trip_date",
            "pickup_city",
            "trip_count",
            "approx_riders",
            "approx_drivers",
        )
    )


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of positive fares on completed trips, per city and payment method."""
    quantiles = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
    estimates = F.percentile_approx(
        "fare_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.where(is_completed() & (F.col("fare_amount") > 0))
        .groupBy("pickup_city", "payment_method")
        .agg(
            F.count("*").alias("trip_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitter_riders(feed: DataFrame, support: float = 0.002) -> DataFrame:
    """Find the heavy-hitter riders in each daily file in a single pass with a fixed number of counters.

    Returns every rider whose share of a file's rows exceeds `support` and none below half of it, in any row order:
    with k counters the sketch error is less than 4 / k of the row count, here a fifth of `support`.
    """
    num_counters = math.ceil(20 / support)
    top_k = math.ceil(2 / support)
    return (
        feed.where(all_not_null("rider_id"))
        .groupBy("file_day")
        .agg(
            F.count("*").alias("file_rows"),
            F.expr(f"approx_top_k(rider_id, {top_k}, {num_counters})").alias("top"),
        )
        .select(
            "file_day", "file_rows", F.inline("top").alias("rider_id", "approx_rows")
        )
        .where(F.col("approx_rows") >= 0.75 * support * F.col("file_rows"))
        .select("file_day", "rider_id", "file_rows", "approx_rows")
    )
