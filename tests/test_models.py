"""Tests for model performance against baselines on held-out trips, and for data leakage."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.models import anomalies, cancellations, demand, fares, payments, segments
from farehouse.models.training import metrics_table, load_model
from farehouse.plans.cleaning import get_current_people, get_latest_versions
from farehouse.plans.inputs import ExtractInputs
from farehouse.schemas import RIDER, ROLES
from tests.compare import assert_rows, collect_rows
from tests.made_up import (
    make_df,
    make_person,
    make_trip,
    make_trips_df,
    make_versions_df,
)


@pytest.fixture(scope="module")
def inputs(spark, medium_extract):
    return ExtractInputs(spark, medium_extract)


@pytest.fixture(scope="module")
def trips(inputs):
    return inputs.stored_trips()


@pytest.fixture(scope="module")
def newest_day(inputs):
    return inputs.newest_day()


def override_column_for_day(trips_df, day: int, column: str, value):
    return trips_df.withColumn(
        column, F.when(F.col("file_day") == day, value).otherwise(F.col(column))
    )


def test_fare_model_beats_flat_rate_baseline_without_leakage(
    warehouse, trips, newest_day
):
    result_df = fares.impute_fares(warehouse, trips, newest_day)
    scored_pdf = result_df.join(
        trips.select("trip_id", "distance_km"), "trip_id"
    ).toPandas()
    train_pdf = scored_pdf[scored_pdf.data_split == "train"]
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    mae = (test_pdf.fare_amount - test_pdf.predicted_fare).abs().mean()
    baseline_mae = (
        (
            test_pdf.fare_amount
            - test_pdf.distance_km
            * train_pdf.fare_amount.sum()
            / train_pdf.distance_km.sum()
        )
        .abs()
        .mean()
    )
    assert len(test_pdf) >= 1000 and mae <= 0.6 * baseline_mae
    assert (scored_pdf.predicted_fare > 0).all() and (
        scored_pdf.data_split == "impute"
    ).equals(scored_pdf.fare_amount == 0)
    assert collect_rows(warehouse.read(fares.FIGURES)) == [
        pytest.approx((len(test_pdf), mae, baseline_mae))
    ]

    perturbed_df = override_column_for_day(
        trips, newest_day, "fare_amount", 2 * F.col("fare_amount")
    )
    assert_rows(
        fares.impute_fares(warehouse, perturbed_df, newest_day).drop("fare_amount"),
        result_df.drop("fare_amount"),
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    warehouse, inputs, trips, newest_day
):
    result_df = cancellations.score_cancellations(
        warehouse, trips, inputs.people(RIDER), newest_day
    )
    scored_pdf = result_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    cancelled = test_pdf.is_cancelled.astype(bool)
    auc = (test_pdf.risk.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    assert scored_pdf.risk.between(0, 1).all() and set(scored_pdf.data_split) == {
        "train",
        "test",
        "open",
    }
    assert auc >= 0.62 and abs(test_pdf.risk.mean() - cancelled.mean()) <= 0.03
    metrics = collect_rows(warehouse.read(metrics_table(cancellations.MODEL_NAME)))
    assert metrics == [
        pytest.approx(
            (len(test_pdf), auc, test_pdf.risk.mean(), cancelled.mean()), abs=0.002
        )
    ]

    post_booking_columns = [
        "fare_amount",
        "trip_end_time",
        "driver_id",
        "last_updated",
        "trip_status",
    ]
    bookings_df = cancellations.with_features(
        trips.where("trip_id IS NOT NULL").drop(*post_booking_columns),
        inputs.people(RIDER),
    )
    rescored_df = cancellations.predict_risk(
        load_model(warehouse, cancellations.MODEL_NAME), bookings_df
    )
    assert_rows(
        rescored_df.select("trip_id", "risk"), result_df.select("trip_id", "risk")
    )


def test_payment_model_matches_rider_mode_baseline_without_leakage(
    warehouse, trips, newest_day
):
    result_df = payments.impute_methods(warehouse, trips, newest_day)
    scored_pdf = result_df.join(
        trips.selectExpr("trip_id", "string(rider_id) AS rider"), "trip_id"
    ).toPandas()
    train_pdf = scored_pdf[scored_pdf.data_split == "train"]
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    rider_modes = train_pdf.groupby("rider").payment_method.agg(
        lambda methods: min(methods.mode())
    )
    baseline_accuracy = (
        test_pdf.rider.map(rider_modes).fillna(min(train_pdf.payment_method.mode()))
        == test_pdf.payment_method
    ).mean()
    accuracy = (test_pdf.predicted_method == test_pdf.payment_method).mean()
    assert len(test_pdf) >= 1000 and accuracy >= baseline_accuracy - 0.01
    assert set(scored_pdf.predicted_method) <= set(train_pdf.payment_method)
    assert collect_rows(warehouse.read(payments.FIGURES)) == [
        pytest.approx((len(test_pdf), accuracy, baseline_accuracy))
    ]

    rescored_df = payments.impute_methods(
        warehouse,
        override_column_for_day(trips, newest_day, "payment_method", "Barter"),
        newest_day,
    )
    assert_rows(
        rescored_df.select("trip_id", "predicted_method"),
        result_df.select("trip_id", "predicted_method"),
    )


def test_payment_model_breaks_rider_ties_by_city(spark, warehouse):
    train_rows = [
        (1, "Pune", "Cash"),
        (1, "Pune", "Upi"),
        (2, "Agra", "Upi"),
        *[(3, "Agra", "Wallet")] * 2,
    ]
    schema = "rider_id long, pickup_city string, payment_method string"
    payments.fit_payment_model(warehouse, make_df(spark, schema, train_rows))
    expected = [(1, "Agra", "Upi"), (1, "Goa", "Cash"), (3, "Pune", "Wallet")]
    expected += [(9, "Agra", "Wallet"), (None, None, "Upi")]
    assert_rows(
        payments.predict_methods(
            warehouse, make_df(spark, schema, expected).drop("payment_method")
        ),
        expected,
    )


def test_payment_model_avoids_join_explosion_on_high_cardinality_input(
    spark, warehouse
):
    # A cross join of cities and payment methods would produce ten billion rows.
    columns = (
        "1L AS rider_id",
        "'stop ' || id AS pickup_city",
        "'card ' || id AS payment_method",
    )
    trips_df = spark.range(100_000).selectExpr(*columns)
    payments.fit_payment_model(warehouse, trips_df)
    assert (
        payments.predict_methods(warehouse, trips_df)
        .where("predicted_method = payment_method")
        .count()
        == 100_000
    )


def test_models_preserve_all_trips_with_empty_training_set(spark, warehouse):
    null_fields = dict.fromkeys(
        ["rider_id", "trip_start_time", "pickup_city", "drop_city"]
    )
    trips_df = make_trips_df(
        spark, make_trip(1), make_trip(2, distance_km="1e300", **null_fields)
    )
    riders_df = get_current_people(make_df(spark, RIDER.schema, []), RIDER)
    assert_rows(
        fares.impute_fares(warehouse, trips_df, 1).select("trip_id", "predicted_fare"),
        [(1, 0.0), (2, 0.0)],
    )
    methods_df = payments.impute_methods(warehouse, trips_df, 1)
    assert_rows(
        methods_df.select("trip_id", "predicted_method"), [(1, None), (2, None)]
    )
    risks_df = cancellations.score_cancellations(warehouse, trips_df, riders_df, 1)
    assert_rows(risks_df.select("trip_id", "risk"), [(1, 0.5), (2, 0.5)])


def test_segments_have_low_within_cluster_variance(warehouse, trips):
    riders_pdf = segments.segment_riders(warehouse, trips).toPandas()
    features = riders_pdf[["avg_distance_km", "cancelled_share", "cash_share"]].assign(
        activity=np.log1p(riders_pdf.trip_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(riders_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    assert warehouse.table(metrics_table(segments.MODEL)).notes["converged"]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == riders_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[riders_pdf.index, riders_pdf.segment].sum()
        <= 0.45 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, warehouse, kinds
):
    trip_rows = [
        make_trip(index, rider_id=index, distance_km=str(index % kinds))
        for index in range(9)
    ]
    actual = collect_rows(
        segments.segment_riders(warehouse, make_trips_df(spark, *trip_rows)).select(
            "avg_distance_km", "segment"
        )
    )
    assert (
        len(actual) == 9
        and len(set(actual)) == len({segment for _, segment in actual}) == kinds
    )


def test_demand_forecast_beats_previous_day_baseline_without_leakage(warehouse, trips):
    day = dt.date(2024, 3, 3)
    result_df = demand.forecast_demand(warehouse, trips, day)
    hourly_pdf = result_df.toPandas()
    abs_error = (hourly_pdf.actual_trips - hourly_pdf.forecast_trips).abs().sum()
    baseline_abs_error = (
        (hourly_pdf.actual_trips - hourly_pdf.prev_day_trips).abs().sum()
    )
    assert (
        set(hourly_pdf.groupby("pickup_city").size()) == {24}
        and abs_error <= 0.9 * baseline_abs_error
    )
    assert collect_rows(warehouse.read(demand.METRICS)) == [
        (day, hourly_pdf.actual_trips.sum(), abs_error, baseline_abs_error)
    ]

    history_df = trips.where(F.col("trip_start_time") < day)
    assert_rows(
        demand.compute_hourly_forecast(history_df, day).drop("actual_trips"),
        result_df.drop("actual_trips"),
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_trip_with_matching_ids(trip_id: int, **overrides):
        return make_trip(
            trip_id, **{"rider_id": trip_id, "driver_id": trip_id, **overrides}
        )

    versions_df = make_versions_df(
        spark,
        *(make_trip_with_matching_ids(trip_id) for trip_id in range(10, 200)),
        make_trip_with_matching_ids(1, fare_amount="1000"),
        make_trip_with_matching_ids(2, distance_km="-5"),
        make_trip_with_matching_ids(3, trip_end_time="2024-02-26 18:00:00"),
        *(
            make_trip_with_matching_ids(4, last_updated=f"2024-03-{day}")
            for day in range(1, 20)
        ),
        *(
            make_trip_with_matching_ids(trip_id, rider_id=5, driver_id=5)
            for trip_id in (5, 6, 7)
        ),
        make_trip_with_matching_ids(
            8, fare_amount="1000000", pickup_city="Dehli", drop_city="Dehli"
        ),
        make_trip_with_matching_ids(9, pickup_city="Dilli", drop_city="Dilli"),
    )
    people = [
        make_df(
            spark,
            role.schema,
            [make_person(role, person_id) for person_id in range(200)],
        )
        for role in ROLES
    ]
    scores_df = anomalies.compute_anomaly_scores(
        versions_df, get_latest_versions(versions_df), *people
    )
    ranked = collect_rows(
        scores_df.orderBy(F.desc("anomaly_score")).select("trip_id", "main_reason")
    )
    reasons = [
        "fare",
        "distance",
        "duration",
        "corrections",
        "pairing",
        "pairing",
        "pairing",
        "fare",
    ]
    assert len(ranked) == 199 and sorted(ranked[:8]) == list(enumerate(reasons, 1))
    assert ranked.index((8, "fare")) < ranked.index((1, "fare")) and (9, None) in ranked
