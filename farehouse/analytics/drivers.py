"""Driver earnings, shift and performance analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import (
    MICROS_PER_MINUTE,
    sum_fares,
    all_not_null,
    has_plausible_duration,
    is_cancelled,
    is_completed,
    micros_between,
    trip_date,
)
from farehouse.operators.effects import fit_crossed_effects
from farehouse.operators.graphs import connected_components
from farehouse.operators.joins import lookup
from farehouse.operators.ranking import top_per_group
from farehouse.operators.sequences import Sequences, preceding_max, running_sum
from farehouse.plans.enrichment import with_name
from farehouse.schemas import DRIVER
from farehouse.sources.scratch import materialize


def rank_top_earners(
    trips: DataFrame, drivers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` drivers by completed-trip earnings per city and day, breaking ties by smallest id."""
    group_cols = ["trip_date", "pickup_city"]
    earnings = (
        trips.withColumn("trip_date", trip_date())
        .where(is_completed() & all_not_null(*group_cols, "driver_id"))
        .groupBy(*group_cols, "driver_id")
        .agg(F.count("*").alias("trip_count"), sum_fares().alias("earnings"))
    )
    top_earners = top_per_group(
        earnings, group_cols, [F.desc("earnings"), "driver_id"], count, "earnings_rank"
    )
    enriched = with_name(top_earners, drivers, DRIVER)
    return enriched.select(
        *group_cols,
        "earnings_rank",
        "driver_id",
        "driver_name",
        "trip_count",
        "earnings",
    )


def sessionize_shifts(trips: DataFrame, max_gap_minutes: int = 90) -> DataFrame:
    """Sessionize each driver's completed trips into shifts, with earnings and utilization (`busy_share`).

    A gap longer than `max_gap_minutes` starts a new shift. Overlapping trip time is counted only once.
    """
    order_cols = ["trip_start_time", "trip_id"]
    completed_trips = trips.where(
        is_completed() & all_not_null("trip_id", "driver_id") & has_plausible_duration()
    ).select("driver_id", *order_cols, "trip_end_time", "fare_amount")
    is_shift_start = F.coalesce(
        micros_between("busy_until", "trip_start_time")
        > max_gap_minutes * MICROS_PER_MINUTE,
        F.lit(True),
    )
    added_busy_micros = F.greatest(
        micros_between(F.greatest("trip_start_time", "busy_until"), "trip_end_time"),
        F.lit(0),
    )
    shift_start = F.min("trip_start_time")
    shift_end = F.max("trip_end_time")
    return (
        Sequences.of(completed_trips, ["driver_id"], order_cols)
        .measure(busy_until=preceding_max(F.col("trip_end_time")))
        .measure(shift_no=running_sum(is_shift_start.cast("int")))
        .rows()
        .groupBy("driver_id", F.col("shift_no").cast("int").alias("shift_no"))
        .agg(
            shift_start.alias("shift_start"),
            shift_end.alias("shift_end"),
            F.count("*").alias("trip_count"),
            sum_fares().alias("earnings"),
            (F.sum(added_busy_micros) / micros_between(shift_start, shift_end)).alias(
                "busy_share"
            ),
        )
    )


def compute_adjusted_completion_rates(
    trips: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return each driver's completion rate, both raw and adjusted for rider effects.

    Completion is modelled as the overall rate plus a rider effect plus a driver effect. The regularization
    penalty shrinks the effects of riders and drivers with few trips towards zero.
    """
    pair_counts = materialize(
        trips.where(
            (is_completed() | is_cancelled())
            & all_not_null("trip_id", "rider_id", "driver_id")
        )
        .groupBy("rider_id", "driver_id")
        .agg(F.count("*").alias("count"), F.count_if(is_completed()).alias("completed"))
    )
    completion_rate = F.sum("completed") / F.sum("count")
    overall_rate = pair_counts.agg(completion_rate).first()[0] or 0.0
    residuals = pair_counts.withColumn(
        "sum", F.col("completed") - overall_rate * F.col("count")
    )
    return (
        pair_counts.groupBy("driver_id")
        .agg(F.sum("count").alias("trip_count"), completion_rate.alias("raw_rate"))
        .join(
            fit_crossed_effects(residuals, "driver_id", "rider_id", penalty),
            "driver_id",
        )
        .select(
            "driver_id",
            "trip_count",
            "raw_rate",
            (overall_rate + F.col("effect")).alias("adjusted_rate"),
        )
    )


def _find_repeat_pairs(
    trips: DataFrame, min_trips: int, share_denominator: int
) -> DataFrame:
    """Return rider-driver pairs with at least `min_trips` and 1 / `share_denominator` of the rider's completed trips."""
    pair_counts = materialize(
        trips.where(is_completed() & all_not_null("trip_id", "rider_id", "driver_id"))
        .groupBy("rider_id", "driver_id")
        .agg(F.count("*").alias("trip_count"))
    )
    rider_totals = pair_counts.groupBy("rider_id").agg(
        F.sum("trip_count").alias("rider_trips")
    )
    frequent_pairs = lookup(
        pair_counts.where(F.col("trip_count") >= min_trips), rider_totals, ["rider_id"]
    )
    return frequent_pairs.where(
        F.col("trip_count") * share_denominator >= F.col("rider_trips")
    ).drop("rider_trips")


def find_repeat_pair_groups(
    trips: DataFrame, min_trips: int = 3, share_denominator: int = 5
) -> DataFrame:
    """Return repeat rider-driver pairs with the connected component each pair belongs to."""
    # A rider has at most `share_denominator` edges. Linking each of their drivers to the one with the
    # smallest id gives a much smaller driver-only graph with the same connectivity.
    min_driver_id = F.min("driver_id").over(Window.partitionBy("rider_id"))
    edges = materialize(
        _find_repeat_pairs(trips, min_trips, share_denominator).withColumn(
            "first_driver", min_driver_id
        )
    )
    components = connected_components(
        edges.selectExpr("driver_id AS a", "first_driver AS b")
    )
    component_edges = lookup(
        edges,
        components.selectExpr("node AS driver_id", "component AS group_driver_id"),
        ["driver_id"],
    )
    component_sizes = component_edges.groupBy("group_driver_id").agg(
        F.count_if(F.col("driver_id") == F.col("first_driver")).alias("group_riders"),
        F.count_distinct("driver_id").alias("group_drivers"),
    )
    return lookup(component_edges, component_sizes, ["group_driver_id"]).drop(
        "first_driver"
    )
