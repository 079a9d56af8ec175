"""Report definitions. Each transforms a DataFrame of trip measures (see `measures`).

Null grouping keys form their own group. Only the two daily revenue reports filter to completed trips;
all other revenue and earnings include cancelled and unfinished trips. Averages include fares that
were zero-filled during cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    exact_difference,
    percent,
    to_rounded_double,
    rounded_mean,
)
from farehouse.functions.trips import days_late, is_completed
from farehouse.operators.ranking import rank_in_group
from farehouse.reports.measures import roll_up


def _total_fare() -> Column:
    return to_rounded_double(F.col("fare"))


def _mean(column: str) -> Column:
    return rounded_mean(F.col(column), F.col("rows"))


def _aggregate_by(
    measures: DataFrame, *group_keys: str, **metrics: Column
) -> DataFrame:
    return roll_up(measures, *group_keys).select(
        *group_keys, *(expr.alias(name) for name, expr in metrics.items())
    )


def _lag_by_date(column: str) -> Column:
    """Return the value of `column` on the previous date present in the data. A null date sorts first.

    The window is unpartitioned, but its input is already aggregated to one row per calendar day.
    """
    return F.lag(column).over(Window.orderBy("trip_date"))


def _compute_cancellation_rates(measures: DataFrame, group_key: str) -> DataFrame:
    trip_count = F.col("trips")
    cancelled_count = F.col("cancelled")
    return _aggregate_by(
        measures,
        group_key,
        total_trips=trip_count,
        cancelled_trips=cancelled_count,
        cancellation_rate_pct=percent(cancelled_count, trip_count),
    )


def daily_revenue(measures: DataFrame) -> DataFrame:
    """Return daily revenue from completed trips."""
    return _aggregate_by(
        measures.where(is_completed()), "trip_date", total_revenue=_total_fare()
    )


def status_distribution(measures: DataFrame) -> DataFrame:
    """Count trips by current status."""
    return _aggregate_by(measures, "trip_status", trip_count=F.col("trips"))


def driver_performance(measures: DataFrame) -> DataFrame:
    """Return the trip count and total earnings per driver."""
    return _aggregate_by(
        measures,
        "driver_id",
        "driver_name",
        total_trips=F.col("trips"),
        total_earnings=_total_fare(),
    )


def city_demand(measures: DataFrame) -> DataFrame:
    """Count trips by pickup city."""
    return _aggregate_by(measures, "pickup_city", trip_count=F.col("trips"))


def trip_insights(measures: DataFrame) -> DataFrame:
    """Return one row with the average distance and fare, both null if there are no trips."""
    return _aggregate_by(
        measures, avg_distance_km=_mean("distance"), avg_fare=_mean("fare")
    )


def dod_revenue(measures: DataFrame) -> DataFrame:
    """Return the absolute and percentage day-over-day change in revenue from completed trips."""
    return (
        daily_revenue(measures)
        .withColumnRenamed("total_revenue", "revenue")
        .withColumn("prev_revenue", _lag_by_date("revenue"))
        .withColumn(
            "revenue_diff", exact_difference(F.col("revenue"), F.col("prev_revenue"))
        )
        .withColumn(
            "revenue_change_pct", percent(F.col("revenue_diff"), F.col("prev_revenue"))
        )
    )


def trip_growth(measures: DataFrame) -> DataFrame:
    """Return the day-over-day growth in trip count."""
    return (
        _aggregate_by(measures, "trip_date", trip_count=F.col("trips"))
        .withColumn("prev_count", _lag_by_date("trip_count"))
        .withColumn(
            "growth_pct",
            percent(F.col("trip_count") - F.col("prev_count"), F.col("prev_count")),
        )
    )


def cancellation_rate(measures: DataFrame) -> DataFrame:
    """Return the daily cancellation rate."""
    return _compute_cancellation_rates(measures, "trip_date")


def late_data(measures: DataFrame) -> DataFrame:
    """Return individual trips that were last updated after their start date."""
    return measures.select(
        "trip_id",
        "trip_date",
        "last_updated",
        "trip_status",
        "fare_amount",
        days_late().alias("days_late"),
    ).where(F.col("days_late") > 0)


def payment_distribution(measures: DataFrame) -> DataFrame:
    """Return the trip count, revenue and share of all trips per payment method."""
    # The unpartitioned window covers only one row per payment method.
    total_rows = F.sum("rows").over(Window.partitionBy())
    trip_count = F.col("trips")
    return _aggregate_by(
        measures,
        "payment_method",
        trip_count=trip_count,
        total_revenue=_total_fare(),
        pct_share=percent(trip_count, total_rows),
    )


def daily_payment_trend(measures: DataFrame) -> DataFrame:
    """Return the trip count and revenue per day and payment method."""
    return _aggregate_by(
        measures,
        "trip_date",
        "payment_method",
        trip_count=F.col("trips"),
        daily_revenue=_total_fare(),
    )


def repeat_payment_behavior(measures: DataFrame) -> DataFrame:
    """Rank each rider's payment methods by usage count, breaking ties by method name in ascending order."""
    usage = _aggregate_by(
        measures, "rider_id", "rider_name", "payment_method", usage_count=F.col("trips")
    )
    return rank_in_group(
        usage, ["rider_id"], [F.desc("usage_count"), "payment_method"], "payment_rank"
    )


def rider_payment_preference(measures: DataFrame) -> DataFrame:
    """Return each rider's most used payment method."""
    top_methods = repeat_payment_behavior(measures).where(F.col("payment_rank") == 1)
    return top_methods.drop("payment_rank").withColumnRenamed(
        "usage_count", "trip_count"
    )


def driver_earnings_by_payment(measures: DataFrame) -> DataFrame:
    """Return total earnings per driver and payment method."""
    return _aggregate_by(
        measures,
        "driver_id",
        "driver_name",
        "payment_method",
        total_earnings=_total_fare(),
    )


def city_payment_preference(measures: DataFrame) -> DataFrame:
    """Count trips by pickup city and payment method."""
    return _aggregate_by(
        measures, "pickup_city", "payment_method", trip_count=F.col("trips")
    )


def cancellation_by_payment(measures: DataFrame) -> DataFrame:
    """Return the cancellation rate per payment method."""
    return _compute_cancellation_rates(measures, "payment_method")


def avg_fare_by_payment(measures: DataFrame) -> DataFrame:
    """Return the average fare per payment method."""
    return _aggregate_by(measures, "payment_method", avg_fare=_mean("fare"))


def peak_hour_payment(measures: DataFrame) -> DataFrame:
    """Count trips by hour of day and payment method."""
    return _aggregate_by(
        measures, "hour_of_day", "payment_method", trip_count=F.col("trips")
    )
