"""Standalone queries that each build one report from a warehouse or an extract and write its gold table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.enrichment import with_name
from farehouse.plans.inputs import open_inputs
from farehouse.reports import definitions
from farehouse.reports.catalog import report_table
from farehouse.reports.measures import roll_up, with_measures
from farehouse.schemas import DRIVER, RIDER, Role


def _materialise_report(
    spark: SparkSession, data_dir: str, builder: Callable, names_of: Role | None = None
) -> DataFrame:
    """Build one report and overwrite its gold table.

    Any rider or driver names are joined after aggregation, so no denormalized table is needed.
    """
    inputs = open_inputs(spark, data_dir)
    measures = with_measures(inputs.trips())
    if names_of:
        totals = roll_up(measures, names_of.key, "payment_method")
        measures = with_name(totals, inputs.people(names_of), names_of)
    return inputs.warehouse.table(report_table(builder)).overwrite(builder(measures))


def report_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue from completed trips."""
    return _materialise_report(spark, data_dir, definitions.daily_revenue)


def report_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts by current status."""
    return _materialise_report(spark, data_dir, definitions.status_distribution)


def report_driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count and total earnings per driver."""
    return _materialise_report(
        spark, data_dir, definitions.driver_performance, names_of=DRIVER
    )


def report_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts by pickup city."""
    return _materialise_report(spark, data_dir, definitions.city_demand)


def report_trip_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average distance and fare across all trips."""
    return _materialise_report(spark, data_dir, definitions.trip_insights)


def report_dod_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day-over-day change in revenue from completed trips."""
    return _materialise_report(spark, data_dir, definitions.dod_revenue)


def report_trip_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day-over-day growth in trip count."""
    return _materialise_report(spark, data_dir, definitions.trip_growth)


def report_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily cancellation rate."""
    return _materialise_report(spark, data_dir, definitions.cancellation_rate)


def report_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that were last updated after their start date."""
    return _materialise_report(spark, data_dir, definitions.late_data)


def report_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count, revenue and share of all trips per payment method."""
    return _materialise_report(spark, data_dir, definitions.payment_distribution)


def report_daily_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip count and revenue per day and payment method."""
    return _materialise_report(spark, data_dir, definitions.daily_payment_trend)


def report_rider_payment_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's most used payment method."""
    return _materialise_report(
        spark, data_dir, definitions.rider_payment_preference, names_of=RIDER
    )


def report_driver_earnings_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total earnings per driver and payment method."""
    return _materialise_report(
        spark, data_dir, definitions.driver_earnings_by_payment, names_of=DRIVER
    )


def report_city_payment_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts by pickup city and payment method."""
    return _materialise_report(spark, data_dir, definitions.city_payment_preference)


def report_cancellation_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cancellation rate per payment method."""
    return _materialise_report(spark, data_dir, definitions.cancellation_by_payment)


def report_avg_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average fare per payment method."""
    return _materialise_report(spark, data_dir, definitions.avg_fare_by_payment)


def report_repeat_payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's payment methods, ranked by usage count."""
    return _materialise_report(
        spark, data_dir, definitions.repeat_payment_behavior, names_of=RIDER
    )


def report_peak_hour_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts by hour of day and payment method."""
    return _materialise_report(spark, data_dir, definitions.peak_hour_payment)
