"""Predict cancellation risk with a logistic regression on features available at booking time."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null, is_cancelled, is_completed
from farehouse.models.training import (
    MAX_ITERATIONS,
    clip_distance,
    city_key,
    round_to_step,
    split_by_file,
    store_model,
)
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse

MODEL_NAME = "cancellation_model"

_BOOKING_TIME_COLUMNS = (
    "rider_id",
    "trip_start_time",
    "pickup_city",
    "drop_city",
    "distance_km",
    "payment_method",
)
# Feature hashing keeps the model size fixed regardless of city and payment method cardinality.
_NUM_HASHED_FEATURES = 1 << 12
_BASELINE_RATING = 4.5
_BASELINE_DISTANCE_KM = 6.0


def _build_feature_columns() -> dict[str, Column]:
    """Build the feature expressions.

    Strings and booleans are categorical. Numeric features are centred, so a null is equivalent to the baseline.
    """
    has_rating = F.col("rating").between(1, 5)
    has_distance = F.col("distance_km") > 0
    return {
        "hour": F.hour("trip_start_time").cast("string"),
        "city": city_key("pickup_city"),
        "leaves_city": city_key("pickup_city") != city_key("drop_city"),
        "method": F.col("payment_method"),
        "rated": has_rating,
        "relative_rating": F.when(
            has_rating, round_to_step(F.col("rating") - _BASELINE_RATING, 0.25)
        ),
        "relative_distance": F.when(
            has_distance,
            round_to_step(
                F.log((1 + clip_distance()) / (1 + _BASELINE_DISTANCE_KM)), 0.5
            ),
        ),
    }


def with_features(bookings_df: DataFrame, riders_df: DataFrame) -> DataFrame:
    return lookup(
        bookings_df, riders_df.select("rider_id", "rating"), ["rider_id"]
    ).withColumns(_build_feature_columns())


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit the model on bookings that have the feature columns and the `is_cancelled` label.

    Bookings with identical features and label are pre-aggregated into weighted rows, so the trips are
    scanned once and the solver iterates over a table whose size is bounded by feature cardinality.
    """
    feature_names = list(_build_feature_columns())
    labelled_df = train_df.select(
        *feature_names, F.col("is_cancelled").cast("double").alias("label")
    )
    # Add one example per class with null features, so the fit is defined even if one or both classes are absent.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    weighted_df = materialize(
        labelled_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*feature_names, "label")
        .count()
    )
    stages = [
        FeatureHasher(
            inputCols=feature_names,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=5e-3, maxIter=MAX_ITERATIONS, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def predict_risk(model: PipelineModel, bookings_df: DataFrame) -> DataFrame:
    """Add the predicted cancellation probability as `risk`. The input must have the feature columns."""
    return model.transform(bookings_df).select(
        *bookings_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _compute_metrics(test_df: DataFrame) -> DataFrame:
    """Compute ROC AUC over 1,001 risk bins, the mean predicted risk and the actual cancellation rate."""
    bins_df = test_df.groupBy(F.round("risk", 3).alias("step")).agg(
        F.count_if("is_cancelled").alias("cancelled"),
        F.count_if(~F.col("is_cancelled")).alias("completed"),
        F.sum("risk").alias("risks"),
    )
    negatives_below = (
        F.sum("completed").over(Window.orderBy("step")) - F.col("completed") / 2
    )
    return bins_df.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(cancelled + completed), 0) AS test_trips",
        "try_divide(sum(cancelled * outranked), double(sum(cancelled)) * sum(completed)) AS area_under_roc",
        "sum(risks) / sum(cancelled + completed) AS mean_risk",
        "sum(cancelled) / sum(cancelled + completed) AS cancelled_share",
    )


def score_cancellations(
    warehouse: Warehouse,
    trips_df: DataFrame,
    riders_df: DataFrame,
    latest_day: int | None,
) -> DataFrame:
    """Fit, evaluate and store the model, then score every trip with a non-null id, including open trips."""
    is_finished = is_completed() | is_cancelled()
    bookings_df = trips_df.where(all_not_null("trip_id")).select(
        "trip_id",
        F.when(is_finished, split_by_file(latest_day))
        .otherwise("open")
        .alias("data_split"),
        F.when(is_finished, is_cancelled()).alias("is_cancelled"),
        *_BOOKING_TIME_COLUMNS,
    )
    bookings_df = materialize(
        with_features(bookings_df, riders_df).drop(*_BOOKING_TIME_COLUMNS)
    )
    model = fit_risk_model(bookings_df.where("data_split = 'train'"))
    scored_df = predict_risk(model, bookings_df)
    store_model(
        warehouse,
        MODEL_NAME,
        model,
        _compute_metrics(scored_df.where("data_split = 'test'")),
    )
    return scored_df.select("trip_id", "data_split", "is_cancelled", "risk")
