"""Detect distribution drift between consecutive daily files, such as fares in paise or a missing city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize

# Inclusive upper bounds of the bins used to compare fares and distances (km).
FARE_BANDS = (0, 50, 100, 200, 400, 800, 1600)
DISTANCE_BANDS = (0, 2, 4, 8, 16, 32, 64)


def _band(column: str, upper_bounds: Sequence[int]) -> Column:
    band_labels = [
        F.when(F.col(column) <= bound, f"up to {bound}") for bound in upper_bounds
    ]
    return F.coalesce(*band_labels, F.lit(f"over {upper_bounds[-1]}"))


def _compute_value_shares(versions: DataFrame) -> DataFrame:
    """Compute each value's `share` of its file's rows, along with the previous and next `file_day`."""
    features = versions.select(
        "file_day",
        "trip_status",
        "payment_method",
        "pickup_city",
        F.hour("trip_start_time").cast("string").alias("hour_of_day"),
        _band("fare_amount", FARE_BANDS).alias("fare_amount"),
        _band("distance_km", DISTANCE_BANDS).alias("distance_km"),
    )
    counts = materialize(
        features.unpivot("file_day", None, "feature", "value")
        .groupBy("file_day", "feature", "value")
        .count()
    )
    feature_window = Window.partitionBy("feature").orderBy("file_day")
    file_totals = (
        counts.groupBy("file_day", "feature")
        .agg(F.sum("count").alias("file_rows"))
        .withColumns(
            {
                "day_before": F.lag("file_day").over(feature_window),
                "day_after": F.lead("file_day").over(feature_window),
            }
        )
    )
    return lookup(counts, file_totals, ["file_day", "feature"]).withColumn(
        "share", F.col("count") / F.col("file_rows")
    )


def compute_distribution_drift(versions: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between each file and the previous one.

    `moved_share` is the total variation distance, i.e. the share of rows that would have to change value
    for the distributions to match: 0 if they are identical, 1 if they have no value in common.
    `top_value` is the value whose share changed most, and `top_change` is that change.
    """
    shares = _compute_value_shares(versions)
    current_shares = shares.where(all_not_null("day_before")).select(
        "file_day", "feature", "value", "share"
    )
    negated_previous_shares = shares.where(all_not_null("day_after")).select(
        "day_after", "feature", "value", -F.col("share")
    )
    largest_change = F.min(F.struct(-F.abs("change"), "value", "change"))
    return (
        current_shares.union(negated_previous_shares)
        .groupBy("file_day", "feature", "value")
        .agg(F.sum("share").alias("change"))
        .groupBy("file_day", "feature")
        .agg(
            (F.sum(F.abs("change")) / 2).alias("moved_share"),
            largest_change["value"].alias("top_value"),
            largest_change["change"].alias("top_change"),
        )
    )
