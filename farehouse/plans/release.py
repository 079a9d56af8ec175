"""De-identify completed trips for external use: drop IDs and generalise quasi-identifiers for k-anonymity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null, is_completed, trip_date
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import TableSpec, Warehouse

RELEASED_TRIPS = TableSpec("gold", "trips_deidentified")
RELEASE_COUNTS = TableSpec("gold", "trips_deidentified_counts")

# Quasi-identifier columns retained at each detail level, starting at level 1 (the finest).
_DETAIL_LEVELS = (
    ("trip_date", "hour_of_day", "pickup_city", "drop_city"),
    ("trip_date", "pickup_city", "drop_city"),
    ("trip_date", "pickup_city"),
    ("trip_date",),
)


def _round_down(column: str, step: int) -> Column:
    """Round down to a multiple of `step` using doubles, since `floor` clamps extreme values to the bigint range."""
    nearest = F.rint(F.col(column) / step) * step
    return (
        F.when(nearest > F.col(column), nearest - step)
        .otherwise(nearest + 0.0)
        .alias(column)
    )


def _mask_by_detail_level(column: str) -> Column:
    max_level = sum(column in level_columns for level_columns in _DETAIL_LEVELS)
    return F.when(F.col("detail_level") <= max_level, F.col("cell")[column]).alias(
        column
    )


def _assign_detail_levels(trips: DataFrame, min_riders: int) -> DataFrame:
    """Return the `detail_level` of each qualifying finest-grain `cell`. Only unassigned cells pass to the next level."""
    pending_df = materialize(trips.select("cell", "rider_id").distinct())
    assigned_df = None
    for level, level_columns in enumerate(_DETAIL_LEVELS, 1):
        keyed_df = pending_df.withColumn(
            "group", F.struct(*(f"cell.{column}" for column in level_columns))
        )
        group_flags = keyed_df.groupBy("group").agg(
            (F.count_distinct("rider_id") >= min_riders).alias("safe")
        )
        flagged_df = materialize(
            lookup(keyed_df, materialize(group_flags), ["group"]).drop("group")
        )
        cells = flagged_df.where("safe").select(
            "cell", F.lit(level).alias("detail_level")
        )
        pending_df = flagged_df.where("NOT safe").drop("safe")
        assigned_df = assigned_df.union(cells) if assigned_df else cells
    return materialize(assigned_df.distinct())


def release_trips(
    warehouse: Warehouse, trips: DataFrame, min_riders: int = 5
) -> DataFrame:
    """Write and return the de-identified trips, and write trip counts per detail level (null for suppressed trips).

    Each trip is released at the first level where its group, counting only trips not yet released, has at least
    `min_riders` distinct non-null riders. Distances are rounded down to whole numbers and fares to multiples of ten.
    """
    with scratch_scope(warehouse.spark):
        dated_trips = trips.withColumns(
            {"trip_date": trip_date(), "hour_of_day": F.hour("trip_start_time")}
        )
        completed_trips = materialize(
            dated_trips.where(
                is_completed() & all_not_null("trip_id", "trip_date")
            ).select(
                F.struct(*_DETAIL_LEVELS[0]).alias("cell"),
                "rider_id",
                _round_down("distance_km", 1),
                _round_down("fare_amount", 10),
            )
        )
        trips_with_level = lookup(
            completed_trips,
            _assign_detail_levels(completed_trips, min_riders),
            ["cell"],
        )
        level_counts = trips_with_level.groupBy("detail_level").agg(
            F.count("*").alias("trip_count")
        )
        warehouse.table(RELEASE_COUNTS).overwrite(level_counts)
        masked_columns = map(_mask_by_detail_level, _DETAIL_LEVELS[0])
        release_df = trips_with_level.where(all_not_null("detail_level")).select(
            "detail_level", *masked_columns, "distance_km", "fare_amount"
        )
        # Sort by the published columns so that row order cannot leak the original IDs.
        return warehouse.table(RELEASED_TRIPS).overwrite(
            release_df.sortWithinPartitions(release_df.columns)
        )
