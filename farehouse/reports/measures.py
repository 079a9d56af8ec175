"""Additive measures used by every aggregate report.

Because the measures are additive, a report gives the same result on trip-level and pre-aggregated data.
This lets many reports share one scan of the trips without needing a second definition of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_amount, total, to_double
from farehouse.functions.trips import is_cancelled, trip_date

COUNT_MEASURES = ("rows", "trips", "cancelled")
AMOUNT_MEASURES = ("fare", "distance")


def with_measures(trips: DataFrame, sign: int = 1) -> DataFrame:
    """Add date, hour and measure columns to each trip. `sign=-1` negates the measures to retract the trip.

    `rows` counts every trip and `trips` only those with a non-null ID; `fare` and `distance` are amounts.
    """
    return trips.withColumns(
        {
            "trip_date": trip_date(),
            "hour_of_day": F.hour("trip_start_time"),
            "rows": F.lit(sign),
            "trips": F.when(F.col("trip_id").isNotNull(), sign).otherwise(0),
            "cancelled": F.when(is_cancelled(), sign).otherwise(0),
            "fare": to_amount(sign * F.col("fare_amount")),
            "distance": to_amount(sign * F.col("distance_km")),
        }
    )


def roll_up(measures: DataFrame, *group_keys: str) -> DataFrame:
    """Sum the available measures by `group_keys`. Spark prunes aggregates that the caller does not use."""
    count_aggs = [
        F.sum(name).alias(name) for name in COUNT_MEASURES if name in measures.columns
    ]
    amount_aggs = [
        total(F.col(name)).alias(name)
        for name in AMOUNT_MEASURES
        if name in measures.columns
    ]
    return measures.groupBy(*group_keys).agg(*count_aggs, *amount_aggs)


def compute_net_change(
    added_trips: DataFrame, removed_trips: DataFrame, *group_keys: str
) -> DataFrame:
    """Return the net change in each measure (added minus removed) per group, omitting unchanged groups."""
    net_change = roll_up(
        with_measures(added_trips).union(with_measures(removed_trips, sign=-1)),
        *group_keys,
    )
    deltas = F.array(
        *COUNT_MEASURES, *(to_double(F.col(name)) for name in AMOUNT_MEASURES)
    )
    return net_change.where(F.exists(deltas, lambda delta: delta != 0))
