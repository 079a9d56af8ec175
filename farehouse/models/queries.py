"""Model entry points. Each model is fitted on a warehouse or an extract and saved with its test metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import anomalies, cancellations, demand, fares, payments, segments
from farehouse.plans.inputs import open_inputs
from farehouse.schemas import DRIVER, RIDER


def fare_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for completed trips, including those with a missing fare."""
    inputs = open_inputs(spark, data_dir)
    return fares.impute_fares(inputs.warehouse, inputs.trips(), inputs.newest_day())


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cancellation risk of each trip."""
    inputs = open_inputs(spark, data_dir)
    trips = inputs.trips()
    riders = inputs.people(RIDER)
    return cancellations.score_cancellations(
        inputs.warehouse, trips, riders, inputs.newest_day()
    )


def payment_method_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment method of each trip."""
    inputs = open_inputs(spark, data_dir)
    return payments.impute_methods(
        inputs.warehouse, inputs.trips(), inputs.newest_day()
    )


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rider's profile and assign it to one of six segments."""
    inputs = open_inputs(spark, data_dir)
    return segments.segment_riders(inputs.warehouse, inputs.trips())


def city_demand_forecast(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return hourly forecast and actual demand per city for `day` (default: the day before the last load)."""
    inputs = open_inputs(spark, data_dir)
    return demand.forecast_demand(
        inputs.warehouse,
        inputs.trips(),
        day or inputs.load_date() - dt.timedelta(days=1),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and the contributing reasons, for review."""
    inputs = open_inputs(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        inputs.versions(), inputs.trips(), inputs.people(RIDER), inputs.people(DRIVER)
    )
