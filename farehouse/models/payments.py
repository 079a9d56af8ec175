"""Predict a trip's payment method, to preselect a method and to impute missing ones.

A method's score is the rider's usage count plus a pseudo-count prior based on the method's share
in the pickup city. Rider history dominates for frequent riders and the city prior for new ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.trips import all_not_null
from farehouse.models.training import city_key, metrics_table, split_by_file
from farehouse.operators.joins import lookup, lookup_many
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

RIDER_METHOD_COUNTS = TableSpec("gold", "payment_model_riders")
CITY_METHOD_COUNTS = TableSpec("gold", "payment_model_cities")
FIGURES = metrics_table("payment_model")

_PRIOR_TRIPS = 1.0


def _city() -> Column:
    return F.coalesce(city_key("pickup_city"), F.lit("")).alias("city")


def _best_method(score_col: str) -> Column:
    """Aggregate to the highest-scoring method, breaking ties by ascending name."""
    return F.min(F.struct(-F.col(score_col), "payment_method"))["payment_method"]


def _get_most_used_method(warehouse: Warehouse) -> Column:
    totals = (
        warehouse.read(CITY_METHOD_COUNTS)
        .groupBy("payment_method")
        .agg(F.sum("uses").alias("uses"))
    )
    return F.lit(totals.agg(_best_method("uses")).first()[0])


def fit_payment_model(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Write payment method usage counts per rider and per city."""
    uses = F.count("*").alias("uses")
    counts = {
        RIDER_METHOD_COUNTS: train_df.where(all_not_null("rider_id"))
        .groupBy("rider_id", "payment_method")
        .agg(uses),
        CITY_METHOD_COUNTS: train_df.groupBy(_city(), "payment_method")
        .agg(uses)
        .withColumn(
            "share", F.col("uses") / F.sum("uses").over(Window.partitionBy("city"))
        ),
    }
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.table(spec).overwrite, df) for spec, df in counts.items()],
    )


def _filter_top_rider_methods(counts: DataFrame) -> DataFrame:
    """Keep the methods close enough to the rider's top usage count for the city prior to matter."""
    max_uses = counts.groupBy("rider_id").agg(F.max("uses").alias("most"))
    return (
        lookup(counts, max_uses, ["rider_id"])
        .where(F.col("uses") >= F.col("most") - _PRIOR_TRIPS)
        .drop("most")
    )


def _build_candidate_methods(
    rider_cities: DataFrame, top_methods: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return candidate methods per rider-city pair: the top method of each, plus any they have in common.

    Common methods are covered by expanding whichever side has fewer methods. This avoids a cross
    product for a rider with many cities and many methods.
    """
    summaries = {
        key: materialize(
            df.groupBy(key).agg(
                F.struct(F.count("*").alias("methods"), best.alias("best")).alias(name)
            )
        )
        for key, name, df, best in (
            ("rider_id", "habit", top_methods, _best_method("uses")),
            ("city", "custom", shares, _best_method("share")),
        )
    }
    enriched = materialize(lookup_many(rider_cities, summaries))
    columns = ["rider_id", "city", "payment_method"]
    best_method = F.explode(F.array_compact(F.array("habit.best", "custom.best")))
    best_candidates = enriched.withColumn("payment_method", best_method)
    rider_candidates = enriched.where(
        "habit.methods BETWEEN 2 AND custom.methods"
    ).join(top_methods, "rider_id")
    city_candidates = enriched.where("habit.methods > custom.methods").join(
        shares, "city"
    )
    return (
        best_candidates.select(columns)
        .union(rider_candidates.select(columns))
        .union(city_candidates.select(columns))
    )


def predict_methods(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add `predicted_method` using the saved model, scoring once per rider-city pair rather than per trip."""
    join_key = F.struct("rider_id", _city()).alias("situation")
    rider_cities = materialize(trips.select("rider_id", _city()).distinct())
    shares = warehouse.read(CITY_METHOD_COUNTS).select(
        "city", "payment_method", "share"
    )
    top_methods = materialize(
        _filter_top_rider_methods(warehouse.read(RIDER_METHOD_COUNTS))
    )

    candidates = materialize(
        _build_candidate_methods(rider_cities, top_methods, shares)
    )
    predictions = (
        lookup(
            lookup(candidates, shares, ["city", "payment_method"]),
            top_methods,
            ["rider_id", "payment_method"],
        )
        .fillna(0, ["uses", "share"])
        .withColumn("score", F.col("uses") + _PRIOR_TRIPS * F.col("share"))
        .groupBy(F.struct("rider_id", "city").alias("situation"))
        .agg(_best_method("score").alias("choice"))
    )
    predicted_method = F.coalesce("choice", _get_most_used_method(warehouse)).alias(
        "predicted_method"
    )
    return lookup(trips.select("*", join_key), predictions, ["situation"]).select(
        *trips.columns, predicted_method
    )


def _compute_metrics(warehouse: Warehouse, test_df: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the rider's most used method."""
    most_used = (
        warehouse.read(RIDER_METHOD_COUNTS)
        .groupBy("rider_id")
        .agg(_best_method("uses").alias("habit"))
    )
    baseline = F.coalesce("habit", _get_most_used_method(warehouse))
    actual = F.col("payment_method")
    return lookup(test_df, most_used, ["rider_id"]).agg(
        F.count("*").alias("test_trips"),
        F.avg((actual == F.col("predicted_method")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((actual == baseline).cast("int")).alias("baseline_accuracy"),
    )


def impute_methods(
    warehouse: Warehouse, trips: DataFrame, latest_day: int | None
) -> DataFrame:
    """Fit, evaluate and save the model, and predict the payment method of every trip with a non-null ID."""
    split = (
        F.when(all_not_null("payment_method"), split_by_file(latest_day))
        .otherwise("impute")
        .alias("data_split")
    )
    dataset = materialize(
        trips.where(all_not_null("trip_id")).select(
            "trip_id", split, "payment_method", "rider_id", "pickup_city"
        )
    )
    fit_payment_model(warehouse, dataset.where("data_split = 'train'"))
    scored = materialize(predict_methods(warehouse, dataset).drop("pickup_city"))
    warehouse.table(FIGURES).overwrite(
        _compute_metrics(warehouse, scored.where("data_split = 'test'"))
    )
    return scored.drop("rider_id")
