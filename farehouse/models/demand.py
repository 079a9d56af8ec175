"""Forecast hourly trip counts per city for a given day.

The expected count is the city's mean daily trips times the hour's share of daily trips. Hourly shares
are shrunk towards the pooled shares of all cities, which mainly affects low-volume cities. The forecast
is the median of a Poisson distribution with that mean, which minimizes the expected absolute error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null, trip_date
from farehouse.models.training import metrics_table
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

FORECAST = TableSpec("gold", "demand_forecast")
METRICS = metrics_table("demand_forecast")

# Historical trip count at which a city's own hourly shares and the pooled shares have equal weight.
_PRIOR_TRIPS = 2000


def _poisson_median(mean: Column) -> Column:
    return F.greatest(
        F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0)
    ).cast("double")


def compute_hourly_forecast(
    trips_df: DataFrame, forecast_date: dt.date, history_days: int = 6
) -> DataFrame:
    """Return forecast, actual and previous-day counts, with 24 hourly rows per city that has recent trips."""
    days_ago = F.datediff(F.lit(forecast_date), trip_date())
    counts_df = materialize(
        trips_df.where(
            all_not_null("trip_id", "pickup_city") & days_ago.between(0, history_days)
        )
        .groupBy("pickup_city", F.hour("trip_start_time").alias("hour_of_day"))
        .agg(
            F.count_if(days_ago == 0).alias("actual_trips"),
            F.count_if(days_ago == 1).alias("prev_day_trips"),
            F.count_if(days_ago > 0).alias("past_trips"),
        )
    )
    trips_by_hour = dict(counts_df.groupBy("hour_of_day").sum("past_trips").collect())
    pooled_shares = [
        trips_by_hour.get(hour, 0) / max(sum(trips_by_hour.values()), 1)
        for hour in range(24)
    ]

    city_trips = F.col("city_trips")
    smoothed_share = (F.col("past_trips") + _PRIOR_TRIPS * F.col("pooled_share")) / (
        city_trips + _PRIOR_TRIPS
    )
    return (
        counts_df.groupBy("pickup_city")
        .agg(F.sum("past_trips").alias("city_trips"))
        .where(city_trips > 0)
        .select(
            "*", F.posexplode(F.lit(pooled_shares)).alias("hour_of_day", "pooled_share")
        )
        .join(counts_df, ["pickup_city", "hour_of_day"], "left")
        .fillna(0)
        .withColumn(
            "forecast_trips",
            _poisson_median(city_trips / history_days * smoothed_share),
        )
        .select(
            "pickup_city",
            "hour_of_day",
            "actual_trips",
            "prev_day_trips",
            "forecast_trips",
        )
    )


def forecast_demand(
    warehouse: Warehouse, trips_df: DataFrame, forecast_date: dt.date
) -> DataFrame:
    """Store and return the forecast, and record the total absolute error of the model and a previous-day baseline."""
    forecast_df = warehouse.table(FORECAST).overwrite(
        compute_hourly_forecast(trips_df, forecast_date)
    )
    metrics_df = forecast_df.select(
        F.lit(forecast_date).alias("forecast_date"),
        F.sum("actual_trips").alias("actual_trips"),
        F.sum(F.abs(F.col("actual_trips") - F.col("forecast_trips"))).alias(
            "model_error"
        ),
        F.sum(F.abs(F.col("actual_trips") - F.col("prev_day_trips"))).alias(
            "baseline_error"
        ),
    )
    warehouse.table(METRICS).overwrite(metrics_df)
    return forecast_df
