"""Data quality checks on current trips: rule violations, orphan keys, outliers, overlaps and duplicate bookings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import as_decimal
from farehouse.functions.labels import concat_matching_names
from farehouse.functions.trips import (
    MICROS_PER_SECOND,
    all_not_null,
    has_plausible_duration,
    is_completed,
    micros_between,
)
from farehouse.operators.joins import lookup, lookup_many
from farehouse.operators.quantiles import compute_order_statistics
from farehouse.operators.sequences import Sequences, previous_row, running_sum
from farehouse.schemas import DRIVER, RIDER, Role
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

VALIDATED_TRIPS = TableSpec("silver", "trips_validated")
QUARANTINED_TRIPS = TableSpec("silver", "trips_quarantine")

# Maps each rule name to a SQL predicate that is true when a trip violates the rule.
TRIP_RULES = {
    "no_trip_id": "trip_id IS NULL",
    "no_start": "trip_start_time IS NULL",
    "no_update_time": "last_updated IS NULL",
    "end_before_start": "trip_end_time < trip_start_time",
    "negative_fare": "fare_amount < 0",
    "negative_distance": "distance_km < 0",
    "completed_without_driver": "trip_status = 'COMPLETED' AND driver_id IS NULL",
    "completed_without_fare": "trip_status = 'COMPLETED' AND fare_amount = 0",
}


def quarantine_trips(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Split trips into the validated and quarantine tables; return the quarantined rows with their `broken_rules`."""
    checked = trips.withColumn(
        "broken_rules",
        concat_matching_names(
            {name: F.expr(rule) for name, rule in TRIP_RULES.items()}
        ),
    )
    is_valid = F.col("broken_rules") == ""
    write_valid = partial(
        warehouse.table(VALIDATED_TRIPS).overwrite,
        checked.where(is_valid).drop("broken_rules"),
    )
    write_invalid = partial(
        warehouse.table(QUARANTINED_TRIPS).overwrite, checked.where(~is_valid)
    )
    _, quarantined = run_concurrently(warehouse.spark, [write_valid, write_invalid])
    return quarantined


def _get_exported_ids(
    current_export: DataFrame, next_export: DataFrame, role: Role
) -> DataFrame:
    exported_ids = current_export.select(role.key, F.lit(True).alias("on_time")).union(
        next_export.select(role.key, F.lit(False))
    )
    return exported_ids.groupBy(role.key).agg(
        F.bool_or("on_time").alias(role.prefixed("on_time"))
    )


def _reference_status(role: Role) -> Column:
    on_time = F.col(role.prefixed("on_time"))
    status = (
        F.when(~all_not_null(role.key), "absent")
        .when(on_time, "known")
        .when(~on_time, "late")
        .otherwise("unknown")
    )
    return status.alias(role.prefixed("state"))


def find_orphan_keys(
    trips: DataFrame,
    riders: DataFrame,
    drivers: DataFrame,
    next_riders: DataFrame,
    next_drivers: DataFrame,
) -> DataFrame:
    """Return trips whose rider or driver key is `late` (only in the next export) or `unknown` (in neither export)."""
    id_lookups = {
        RIDER.key: _get_exported_ids(riders, next_riders, RIDER),
        DRIVER.key: _get_exported_ids(drivers, next_drivers, DRIVER),
    }
    return (
        lookup_many(
            materialize(
                trips.select("trip_id", "rider_id", "driver_id", "fare_amount")
            ),
            id_lookups,
        )
        .select(
            "trip_id",
            "rider_id",
            "driver_id",
            _reference_status(RIDER),
            _reference_status(DRIVER),
            "fare_amount",
        )
        .where(
            "rider_state IN ('late', 'unknown') OR driver_state IN ('late', 'unknown')"
        )
    )


def _exceeds_iqr_fence(upper: str, lower: str) -> Column:
    """Check whether `upper` exceeds `lower` by more than 1.5 * IQR, using decimal arithmetic when the values fit."""

    def exceeds_fence(a: Column, b: Column, q1: Column, q3: Column) -> Column:
        return 2 * (a - b) > 3 * (q3 - q1)

    operands = [F.col(name) for name in (upper, lower, "q1_fare", "q3_fare")]
    return F.coalesce(
        exceeds_fence(*map(as_decimal, operands)), exceeds_fence(*operands)
    )


def fare_outliers(trips: DataFrame, min_group_size: int = 20) -> DataFrame:
    """Return completed trips with a fare outside the IQR fences for their pickup city and 1 km distance bucket."""
    group_keys = ["pickup_city", "whole_km"]
    eligible_trips = materialize(
        trips.where(is_completed() & all_not_null("pickup_city"))
        .where("fare_amount > 0 AND distance_km > 0")
        .select("trip_id", "pickup_city", "distance_km", "fare_amount")
    ).withColumn("whole_km", F.col("distance_km") - F.col("distance_km") % 1)
    quartiles = compute_order_statistics(
        eligible_trips,
        group_keys,
        "fare_amount",
        {"q1_fare": lambda n: n / 4, "q3_fare": lambda n: 3 * n / 4},
    )
    quartiles = materialize(
        quartiles.where(F.col("value_count") >= min_group_size).drop("value_count")
    )
    outlier_side = F.when(_exceeds_iqr_fence("fare_amount", "q3_fare"), "high").when(
        _exceeds_iqr_fence("q1_fare", "fare_amount"), "low"
    )
    return (
        lookup(eligible_trips, quartiles, group_keys)
        .withColumn("side", outlier_side)
        .where(all_not_null("side"))
        .drop("whole_km")
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return completed trips that overlap other trips by the same driver, with their overlap counts.

    Trips that only share an endpoint do not overlap. Running counts over each driver's start and end
    events avoid a self-join: a trip's overlap count is the number of other trips that started before
    its end, minus the number that had ended by its start.
    """
    trip_columns = ("trip_id", "driver_id", "trip_start_time", "trip_end_time")
    is_start = F.col("is_start")
    events = (
        trips.where(
            is_completed()
            & all_not_null("trip_id", "driver_id")
            & has_plausible_duration()
        )
        .select(*trip_columns, F.explode(F.lit([True, False])).alias("is_start"))
        .withColumn(
            "moment",
            F.when(is_start, F.col("trip_start_time")).otherwise(
                F.col("trip_end_time")
            ),
        )
    )
    running_counts = Sequences.of(
        events, keys=["driver_id"], order=["moment", "is_start", "trip_id"]
    ).measure(
        started=running_sum(is_start.cast("int")),
        ended=running_sum((~is_start).cast("int")),
    )
    return (
        running_counts.rows()
        .groupBy(*trip_columns)
        .agg(
            F.sum(
                F.when(is_start, -F.col("ended")).otherwise(F.col("started") - 1)
            ).alias("overlap_count")
        )
        .where(F.col("overlap_count") > 0)
    )


def duplicate_bookings(trips: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Return trips that start within `max_gap_seconds` of the previous one with the same rider, cities and distance."""
    match_keys = ["rider_id", "pickup_city", "drop_city", "distance_km"]
    order_columns = ["trip_start_time", "trip_id"]
    bookings = trips.where(all_not_null("rider_id", *order_columns)).select(
        *match_keys, *order_columns, is_completed().alias("completed")
    )
    gap_micros = micros_between("before.trip_start_time", "trip_start_time")
    return (
        Sequences.of(bookings, match_keys, order_columns)
        .measure(before=previous_row(*order_columns, "completed"))
        .rows()
        .where(gap_micros <= max_gap_seconds * MICROS_PER_SECOND)
        .select(
            "trip_id",
            F.col("before.trip_id").alias("previous_trip_id"),
            "rider_id",
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
            (F.col("completed") & F.col("before.completed")).alias("both_completed"),
        )
    )
