"""Rider payment, retention and spend analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    AMOUNT_FIELDS,
    to_amount,
    from_parts,
    to_rounded_double,
    rounded_sum,
    total,
)
from farehouse.functions.parsing import read_time
from farehouse.functions.trips import (
    MICROS_PER_MINUTE,
    sum_fares,
    all_not_null,
    is_cancelled,
    is_completed,
    micros_between,
    trip_date,
)
from farehouse.operators.joins import join_null_safe, lookup
from farehouse.operators.sequences import (
    Sequences,
    preceding_max,
    next_row,
    group_sum,
    row_position,
    previous_row,
    running_sum,
)
from farehouse.sources.scratch import materialize


def compute_payment_switching(trips: DataFrame) -> DataFrame:
    """Return each rider's number of payment method switches and longest run of trips with the same method."""
    order_cols = ["trip_start_time", "trip_id"]
    required_cols = ["rider_id", *order_cols, "payment_method"]
    is_run_start = ~F.col("payment_method").eqNullSafe(F.col("before.payment_method"))
    trip_sequences = (
        Sequences.of(
            trips.where(all_not_null(*required_cols)).select(required_cols),
            ["rider_id"],
            order_cols,
        )
        .measure(trip_no=row_position(), before=previous_row("payment_method"))
        .measure(run_start=preceding_max(F.when(is_run_start, F.col("trip_no"))))
    )
    run_length = F.when(is_run_start, 1).otherwise(
        F.col("trip_no") - F.col("run_start") + 1
    )
    return (
        trip_sequences.rows()
        .groupBy("rider_id", "payment_method")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_run_start).alias("runs"),
            F.max(run_length).alias("longest_run"),
            F.min("trip_no").alias("first_use"),
            F.max("trip_no").alias("last_use"),
        )
        .groupBy("rider_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.count("*").alias("method_count"),
            (F.sum("runs") - 1).alias("switch_count"),
            F.max("longest_run").alias("longest_run"),
            F.min_by("payment_method", "first_use").alias("first_method"),
            F.max_by("payment_method", "last_use").alias("last_method"),
        )
    )


def compute_cohort_retention(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Return weekly active riders and revenue from completed trips for each signup-month cohort."""
    cohorts = riders.where(all_not_null("rider_id")).select(
        "rider_id",
        F.trunc(read_time(F.col("signup_date")), "month").alias("cohort_month"),
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    weekly_activity = (
        trips.where(is_completed() & all_not_null("trip_start_time"))
        .groupBy("rider_id", F.trunc(trip_date(), "week").alias("week_start"))
        .agg(total(to_amount(F.col("fare_amount"))).alias("fares"))
        .join(cohorts, "rider_id")
        .groupBy("cohort_month", "week_start")
        .agg(
            F.count("*").alias("active_riders"),
            to_rounded_double(total(F.col("fares"))).alias("revenue"),
        )
    )
    return join_null_safe(weekly_activity, cohort_sizes, ["cohort_month"]).selectExpr(
        "cohort_month",
        "week_start",
        "cohort_size",
        "active_riders",
        "active_riders / cohort_size AS active_share",
        "revenue",
    )


def rank_riders_by_spend(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Rank all riders, including inactive ones, by completed-trip spend, with deciles and a running total."""
    rider_spend = (
        trips.where(is_completed())
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("trip_count"),
            sum_fares().alias("spend"),
            F.max(trip_date()).alias("last_trip_date"),
        )
    )
    all_riders = (
        riders.where(all_not_null("rider_id"))
        .select("rider_id")
        .join(rider_spend, "rider_id", "left")
        .fillna(0, ["trip_count", "spend"])
        .withColumns({"league": F.lit(0), "thrift": -F.col("spend")})
    )
    # The constant key puts all riders in one group, which `Sequences` splits into slices when it is large.
    spend = to_amount(F.col("spend"))
    ranked = Sequences.of(
        all_riders, keys=["league"], order=["thrift", "rider_id"]
    ).measure(
        spend_rank=row_position(),
        rider_count=group_sum(F.lit(1)),
        **{field: running_sum(spend[field]) for field in AMOUNT_FIELDS},
    )
    return ranked.rows().select(
        "rider_id",
        "trip_count",
        "spend",
        "last_trip_date",
        "spend_rank",
        F.expr("int(1 + 10 * (spend_rank - 1) DIV rider_count)").alias("spend_decile"),
        to_rounded_double(from_parts(*map(F.col, AMOUNT_FIELDS))).alias(
            "running_spend"
        ),
    )


def compute_rebooking_stats(
    trips: DataFrame, within_minutes: int = 30, max_daily_trips: int = 20
) -> DataFrame:
    """Count cancellations and subsequent rebookings per pickup city and day.

    A cancelled trip is `rebooked` if the rider's next trip, in any city, starts at most `within_minutes` later,
    and `recovered` if that trip was completed. It is `untraceable` if its rider id or start time is null, or if
    the account exceeded `max_daily_trips` on any day and is therefore assumed to be shared.
    """
    order_cols = ["trip_start_time", "trip_id"]
    bookings = materialize(
        trips.select(
            "rider_id", *order_cols, "pickup_city", "trip_status", "fare_amount"
        )
    )
    daily_counts = (
        bookings.where(all_not_null("rider_id", "trip_start_time"))
        .groupBy("rider_id", trip_date())
        .count()
    )
    shared_accounts = (
        daily_counts.where(F.col("count") > max_daily_trips)
        .selectExpr("rider_id", "true AS shared")
        .distinct()
    )
    flagged_bookings = lookup(bookings, materialize(shared_accounts), ["rider_id"])
    is_traceable = all_not_null("rider_id", "trip_start_time") & ~all_not_null("shared")
    trip_sequences = Sequences.of(
        flagged_bookings.where(is_traceable), ["rider_id"], order_cols
    ).measure(next=next_row("trip_start_time", "trip_status", "fare_amount"))

    is_rebooked = (
        micros_between("trip_start_time", "next.trip_start_time")
        <= within_minutes * MICROS_PER_MINUTE
    )
    is_recovered = is_rebooked & (F.col("next.trip_status") == "COMPLETED")
    return (
        trip_sequences.rows()
        .unionByName(flagged_bookings.where(~is_traceable), allowMissingColumns=True)
        .where(is_cancelled())
        .groupBy("pickup_city", trip_date().alias("trip_date"))
        .agg(
            F.count("*").alias("cancelled_trips"),
            F.count_if(~is_traceable).alias("untraceable_trips"),
            F.count_if(is_rebooked).alias("rebooked_trips"),
            F.count_if(is_recovered).alias("recovered_trips"),
            rounded_sum(F.when(is_recovered, F.col("next.fare_amount"))).alias(
                "recovered_revenue"
            ),
        )
    )
