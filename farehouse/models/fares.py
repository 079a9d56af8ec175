"""Impute missing fares that were zero-filled during cleaning.

The model has the form of a tariff: (base fare + per-kilometre rate * distance, by city) times an
hour-of-day factor. It is fitted with three aggregations and stored as two human-readable tables that
can be inspected manually.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null, is_completed
from farehouse.models.training import (
    clip_distance,
    city_key,
    metrics_table,
    split_by_file,
)
from farehouse.operators.joins import lookup, lookup_many
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

HOUR_FACTORS = TableSpec("gold", "fare_model_hours")
CITY_TARIFFS = TableSpec("gold", "fare_model_tariffs")
FIGURES = metrics_table("fare_model")

# Fares above or below the expected fare by at least this factor are treated as decimal point errors.
_OUTLIER_FACTOR = 3.0
# Pseudo-count of average trips added to each hour and city, to stabilize estimates for sparse groups.
_PRIOR_TRIPS = 2.0
# Minimum number of training trips required for a city-specific tariff.
_MIN_TRIPS = 3


def _hour_of_day() -> Column:
    return F.hour("trip_start_time").alias("hour_of_day")


def _remove_fare_outliers(train_df: DataFrame) -> DataFrame:
    """Drop trips whose fare is far from the expected fare (`usual`), estimated by a power-law fit on distance."""
    log_fare = F.log("fare_amount")
    log_km = F.log1p(clip_distance())
    slope = F.coalesce(F.regr_slope(log_fare, log_km), F.lit(0.0))
    exponent, intercept = train_df.agg(
        slope, F.avg(log_fare) - slope * F.avg(log_km)
    ).first()
    fitted_df = train_df.withColumn(
        "usual", F.exp((intercept or 0.0) + exponent * log_km)
    )
    return fitted_df.withColumn("excess", log_fare - F.log("usual")).where(
        F.abs("excess") < math.log(_OUTLIER_FACTOR)
    )


def _fit_tariffs(trips_df: DataFrame) -> DataFrame:
    """Fit per-city tariffs by least squares on relative errors. The row with a null city is the global tariff."""
    km = clip_distance()
    fare = F.col("fare_amount") / F.coalesce("hour_factor", F.lit(1.0))
    moments = {"w": F.lit(1.0), "x": km, "y": fare, "xx": km * km, "xy": km * fare}
    weighted_sums_df = materialize(
        trips_df.rollup(
            F.coalesce(city_key("pickup_city"), F.lit("")).alias("city")
        ).agg(
            F.count("*").alias("trips"),
            *(
                F.sum(value * F.pow("usual", -2)).alias(name)
                for name, value in moments.items()
            ),
        )
    )
    pooled_row = weighted_sums_df.where("city IS NULL").first()
    w, x, y, xx, xy = (
        F.col(name)
        + (_PRIOR_TRIPS * pooled_row[name] / pooled_row["trips"] if pooled_row else 0.0)
        for name in moments
    )
    determinant = w * xx - x * x
    per_km = F.when(
        determinant > 1e-9 * w * xx, (w * xy - x * y) / determinant
    ).otherwise(0.0)
    return weighted_sums_df.where(
        (F.col("trips") >= _MIN_TRIPS) | F.col("city").isNull()
    ).select(
        "city",
        "trips",
        F.try_divide(y - per_km * x, w).alias("base_fare"),
        per_km.alias("per_km"),
    )


def fit_fare_model(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Fit and store the model. Training trips must have a positive fare and distance."""
    inliers_df = _remove_fare_outliers(train_df)
    hour_factor = F.exp(F.sum("excess") / (F.count("*") + _PRIOR_TRIPS))
    hour_factors_df = warehouse.table(HOUR_FACTORS).overwrite(
        inliers_df.groupBy(_hour_of_day()).agg(hour_factor.alias("hour_factor"))
    )
    joined_df = lookup(
        inliers_df.select("*", _hour_of_day()), hour_factors_df, ["hour_of_day"]
    )
    warehouse.table(CITY_TARIFFS).overwrite(_fit_tariffs(joined_df))


def predict_fares(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    """Add `predicted_fare` using the stored pickup city tariff, falling back to the drop city, then the global one."""
    tariffs_df = warehouse.read(CITY_TARIFFS).select(
        "city", F.struct("base_fare", "per_km").alias("tariff")
    )
    keyed_df = trips_df.select(
        "*",
        _hour_of_day(),
        city_key("pickup_city").alias("pickup"),
        city_key("drop_city").alias("drop"),
    )
    tariff_lookups = {
        key: tariffs_df.toDF(key, f"{key}_tariff") for key in ("pickup", "drop")
    }
    joined_df = lookup_many(
        keyed_df, {**tariff_lookups, "hour_of_day": warehouse.read(HOUR_FACTORS)}
    )

    tariff = F.coalesce(
        "pickup_tariff",
        "drop_tariff",
        tariffs_df.where("city IS NULL").select("tariff").scalar(),
    )
    fare = (tariff["base_fare"] + tariff["per_km"] * clip_distance()) * F.coalesce(
        "hour_factor", F.lit(1.0)
    )
    valid_fare = F.when(fare.between(0, sys.float_info.max), fare).otherwise(0.0)
    return joined_df.select(
        *trips_df.columns, F.round(valid_fare, 2).alias("predicted_fare")
    )


def _compute_metrics(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error on the test set for the model and a flat per-kilometre baseline."""
    flat_rate = train_df.agg(
        F.try_divide(F.sum("fare_amount"), F.sum("distance_km"))
    ).first()[0]
    fare = F.col("fare_amount")
    return scored_df.where("data_split = 'test'").agg(
        F.count("*").alias("test_trips"),
        F.avg(F.abs(fare - F.col("predicted_fare"))).alias("model_error"),
        F.avg(F.abs(fare - F.col("distance_km") * F.lit(flat_rate))).alias(
            "baseline_error"
        ),
    )


def impute_fares(
    warehouse: Warehouse, trips_df: DataFrame, latest_day: int | None
) -> DataFrame:
    """Fit, evaluate and store the model, then predict fares for completed trips with a positive distance."""
    data_split = F.when(F.col("fare_amount") == 0, "impute").otherwise(
        split_by_file(latest_day)
    )
    eligible_df = materialize(
        trips_df.where(is_completed() & all_not_null("trip_id"))
        .where("distance_km > 0 AND fare_amount >= 0")
        .withColumn("data_split", data_split)
        .select(
            "trip_id",
            "data_split",
            "fare_amount",
            "distance_km",
            "pickup_city",
            "drop_city",
            "trip_start_time",
        )
    )
    train_df = eligible_df.where("data_split = 'train'")
    fit_fare_model(warehouse, train_df)
    scored_df = predict_fares(warehouse, eligible_df)
    warehouse.table(FIGURES).overwrite(_compute_metrics(scored_df, train_df))
    return scored_df.select("trip_id", "data_split", "fare_amount", "predicted_fare")
