"""Segment riders with k-means on trip count, average distance, cancellation rate and cash share."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_amount, total, to_double
from farehouse.functions.trips import all_not_null, is_cancelled
from farehouse.models.training import MAX_ITERATIONS, round_to_step, store_model
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse

MODEL = "rider_segments"

_PROFILE_COLUMNS = ("trip_count", "avg_distance_km", "cancelled_share", "cash_share")
# k-means converges to a local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 4
# Measured in standard deviations; segments are more than ten grid steps apart.
_GRID_STEP = 0.1


def rider_profiles(trips: DataFrame) -> DataFrame:
    trip_count = F.count("*")
    return (
        trips.where(all_not_null("rider_id"))
        .groupBy("rider_id")
        .agg(
            trip_count.alias("trip_count"),
            (to_double(total(to_amount(F.col("distance_km")))) / trip_count).alias(
                "avg_distance_km"
            ),
            (F.count_if(is_cancelled()) / trip_count).alias("cancelled_share"),
            (F.count_if(F.col("payment_method") == "Cash") / trip_count).alias(
                "cash_share"
            ),
        )
    )


def _fit_scaler(profiles: DataFrame) -> PipelineModel:
    """Fit a pipeline that log-transforms the trip count and scales `features` to zero mean and unit variance."""
    # Distances are clipped only to keep their squares from overflowing.
    feature_sql = "log1p(trip_count) AS activity, greatest(-1e100, least(avg_distance_km, 1e100)) AS reach"
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=["activity", "reach", "cancelled_share", "cash_share"],
            outputCol="point",
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
    ]
    return Pipeline(stages=stages).fit(profiles)


def _count_on_grid(scaled_df: DataFrame) -> DataFrame:
    """Quantise features to a grid and `count` riders per point, so the size stays bounded as riders are added."""
    grid_point = F.transform(
        vector_to_array("features"), lambda value: round_to_step(value, _GRID_STEP)
    )
    counts = materialize(scaled_df.groupBy(grid_point.alias("features")).count())
    return counts.withColumn("features", array_to_vector("features"))


def fit_segments(profiles: DataFrame, num_segments: int) -> PipelineModel:
    """Cluster the scaled profiles. Every rider contributes, but k-means iterates only over weighted grid points."""
    scaler = _fit_scaler(profiles)
    grid_points = _count_on_grid(scaler.transform(profiles))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=0.01,
        )
        return kmeans.fit(grid_points)

    models = run_concurrently(
        profiles.sparkSession,
        [partial(fit_kmeans, seed) for seed in range(_NUM_INITIALISATIONS)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return PipelineModel([*scaler.stages, best_model.setPredictionCol("segment")])


def segment_riders(
    warehouse: Warehouse, trips: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return each rider's profile and `segment`, and save the model with per-segment sizes and means."""
    profiles = materialize(rider_profiles(trips))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    model = fit_segments(profiles, num_segments)
    assignments = model.transform(profiles).select(
        "rider_id", *_PROFILE_COLUMNS, "segment"
    )
    means = [F.avg(column).alias(column) for column in _PROFILE_COLUMNS]
    store_model(
        warehouse,
        MODEL,
        model,
        assignments.groupBy("segment").agg(F.count("*").alias("riders"), *means),
    )
    return assignments
