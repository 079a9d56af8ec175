"""City demand and inter-city traffic analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    duration_micros,
    sum_fares,
    all_not_null,
    has_plausible_duration,
    is_cancelled,
    is_completed,
    micros_between,
)
from farehouse.operators.graphs import page_rank
from farehouse.operators.joins import lookup
from farehouse.operators.quantiles import (
    MEDIAN_POSITIONS,
    compute_medians,
    compute_order_statistics,
)
from farehouse.operators.sequences import Sequences, running_sum
from farehouse.sources.scratch import materialize

_ROUTE_COLUMNS = ["pickup_city", "drop_city"]


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Return completed trips, revenue, share of departures, return trips and median duration per city pair."""
    completed_trips = materialize(
        trips.where(is_completed() & all_not_null(*_ROUTE_COLUMNS)).select(
            *_ROUTE_COLUMNS,
            "fare_amount",
            F.when(has_plausible_duration(), duration_micros()).alias("micros"),
        )
    )
    routes = materialize(
        completed_trips.groupBy(_ROUTE_COLUMNS).agg(
            F.count("*").alias("trip_count"), sum_fares().alias("revenue")
        )
    )
    reverse_routes = routes.selectExpr(
        "drop_city AS pickup_city",
        "pickup_city AS drop_city",
        "trip_count AS return_trips",
    )
    departures = routes.groupBy("pickup_city").agg(
        F.sum("trip_count").alias("departures")
    )
    return (
        lookup(routes, departures, ["pickup_city"])
        .join(reverse_routes, _ROUTE_COLUMNS, "left")
        .join(
            compute_medians(completed_trips, _ROUTE_COLUMNS, "micros"),
            _ROUTE_COLUMNS,
            "left",
        )
        .select(
            *routes.columns,
            (F.col("trip_count") / F.col("departures")).alias("pickup_share"),
            F.coalesce("return_trips", F.lit(0)).alias("return_trips"),
            (F.col("median") / MICROS_PER_MINUTE).alias("median_minutes"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent completed trips per city and day, and when it was first reached."""
    deltas = (
        trips.where(
            is_completed()
            & all_not_null("trip_id", "pickup_city")
            & has_plausible_duration()
        )
        .selectExpr(
            "pickup_city",
            "stack(2, trip_start_time, 1, trip_end_time, -1) AS (moment, change)",
        )
        .groupBy("pickup_city", "moment")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") > 0).alias("has_start"),
        )
    )
    concurrency = Sequences.of(deltas, ["pickup_city"], ["moment"]).measure(
        under_way=running_sum(F.col("change"))
    )
    return (
        concurrency.rows()
        .where("has_start")
        .groupBy("pickup_city", F.to_date("moment").alias("trip_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min(F.struct(-F.col("under_way"), "moment"))["moment"].alias("peak_time"),
        )
    )


def compute_rolling_demand(trips: DataFrame) -> DataFrame:
    """Return hourly trip counts per city, with rolling 24-hour metrics and the count 24 hours earlier."""
    hourly_counts = (
        trips.where(all_not_null("trip_id", "trip_start_time"))
        .groupBy(
            "pickup_city", F.date_trunc("hour", "trip_start_time").alias("hour_start")
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(is_cancelled()).alias("cancelled"),
        )
    )
    # Each city's window partition has at most one row per hour, regardless of trip volume.
    city_window = Window.partitionBy("pickup_city").orderBy(F.unix_micros("hour_start"))
    window_24h = city_window.rangeBetween(-23 * MICROS_PER_HOUR, 0)
    prev_day_window = city_window.rangeBetween(
        -24 * MICROS_PER_HOUR, -24 * MICROS_PER_HOUR
    )
    trips_24h = F.sum("trip_count").over(window_24h)
    return hourly_counts.withColumns(
        {
            "trips_24h": trips_24h,
            "cancelled_share_24h": F.sum("cancelled").over(window_24h) / trips_24h,
            "prev_day_count": F.coalesce(
                F.sum("trip_count").over(prev_day_window), F.lit(0)
            ),
        }
    ).drop("cancelled")


def compute_pickup_wait_times(versions: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile pickup wait time per city and request hour.

    Wait time is measured from a trip's first REQUESTED version to its first ONGOING version, so it requires
    the version history. Negative waits and waits longer than a day are excluded as clock errors.
    """
    status = F.col("trip_status")
    group_cols = ["pickup_city", "hour_of_day"]
    first_events = (
        versions.where(
            all_not_null("trip_id", "last_updated")
            & status.isin("REQUESTED", "ONGOING")
        )
        .groupBy("trip_id")
        .agg(
            F.min(
                F.when(status == "REQUESTED", F.struct("last_updated", "pickup_city"))
            ).alias("request"),
            F.min(F.when(status == "ONGOING", F.col("last_updated"))).alias(
                "picked_up"
            ),
        )
    )
    wait_micros = micros_between("request.last_updated", "picked_up")
    wait_times = first_events.where(wait_micros.between(0, MICROS_PER_DAY)).select(
        "request.pickup_city",
        F.hour("request.last_updated").alias("hour_of_day"),
        (wait_micros / MICROS_PER_SECOND).alias("seconds"),
    )
    return compute_order_statistics(
        wait_times,
        group_cols,
        "seconds",
        {**MEDIAN_POSITIONS, "p90_seconds": lambda n: 9 * n / 10},
    ).selectExpr(
        *group_cols,
        "value_count AS trip_count",
        "(lower + upper) / 2 AS median_seconds",
        "p90_seconds",
    )


def compute_city_pagerank(trips: DataFrame) -> DataFrame:
    """Compute city PageRank, weighted by completed inter-city trips, to estimate long-run vehicle distribution."""
    edges = (
        trips.where(
            is_completed()
            & all_not_null("trip_id")
            & (F.col("pickup_city") != F.col("drop_city"))
        )
        .groupBy(
            F.col("pickup_city").alias("source"), F.col("drop_city").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).selectExpr(
        "node AS city", "outflow AS trips_out", "inflow AS trips_in", "score"
    )
