"""Measure the bias in daily metrics caused by late-arriving versions and zero filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_amount, total, to_double
from farehouse.functions.trips import (
    days_late,
    sum_fares,
    all_not_null,
    is_completed,
    trip_date,
)


def late_arrival_profile(trips: DataFrame) -> DataFrame:
    """Count trips by city and days until their last update, with the cumulative share per city."""
    city_window = Window.partitionBy("pickup_city")
    cumulative_trips = F.sum("trip_count").over(city_window.orderBy("days_late"))
    return (
        trips.where(all_not_null("trip_start_time", "last_updated"))
        .groupBy("pickup_city", F.greatest(days_late(), F.lit(0)).alias("days_late"))
        .agg(F.count("*").alias("trip_count"), sum_fares().alias("fare_total"))
        .withColumn(
            "settled_share", cumulative_trips / F.sum("trip_count").over(city_window)
        )
    )


def _zero_fill_stats(
    column: str, zero_count_alias: str, mean_alias: str, nonzero_mean_alias: str
) -> list[Column]:
    column_sum = to_double(total(to_amount(F.col(column))))
    return [
        F.count_if(F.col(column) == 0).alias(zero_count_alias),
        (column_sum / F.count("*")).alias(mean_alias),
        F.try_divide(column_sum, F.count_if(F.col(column) != 0)).alias(
            nonzero_mean_alias
        ),
    ]


def zero_fill_bias(trips: DataFrame) -> DataFrame:
    """Compute the daily mean fare and distance of completed trips, including and excluding zeros."""
    return (
        trips.where(is_completed())
        .groupBy(trip_date().alias("trip_date"))
        .agg(
            F.count("*").alias("trip_count"),
            *_zero_fill_stats(
                "fare_amount", "zero_fares", "avg_fare", "avg_nonzero_fare"
            ),
            *_zero_fill_stats(
                "distance_km",
                "zero_distances",
                "avg_distance_km",
                "avg_nonzero_distance_km",
            ),
        )
    )
