"""Facts about a cleaned trip, defined once so that all reports and analyses agree on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.amounts import rounded_sum

# Lengths of time in microseconds, the resolution of a timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_completed() -> Column:
    return F.col("trip_status").eqNullSafe("COMPLETED")


def is_cancelled() -> Column:
    return F.col("trip_status").eqNullSafe("CANCELLED")


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def trip_date() -> Column:
    return F.to_date("trip_start_time")


def days_late() -> Column:
    """Calendar days from the date of the trip to the date on which this version was written."""
    return F.datediff(F.to_date("last_updated"), trip_date())


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def duration_micros() -> Column:
    """Microseconds from start to end."""
    return micros_between("trip_start_time", "trip_end_time")


def has_plausible_duration() -> Column:
    """More than zero and at most 24 hours; anything else is a clock fault rather than a ride."""
    return duration_micros().between(1, MICROS_PER_DAY)


def sum_fares() -> Column:
    """Aggregate: the rounded exact sum of the fares."""
    return rounded_sum(F.col("fare_amount"))
