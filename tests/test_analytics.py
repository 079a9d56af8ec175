"""Boundary-case tests for the analytics queries, with hand-computed expected results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farehouse.analytics import cities, dashboard, drivers, riders
from farehouse.schemas import DRIVER, RIDER
from tests.compare import assert_rows, get_query_plan
from tests.made_up import (
    make_df,
    make_person,
    make_timed_trip,
    make_trip,
    make_trips_df,
    make_versions_df,
)

DEFAULT_TRIP = {
    "rider_id": 1,
    "trip_start_time": dt.datetime(2024, 2, 26, 8),
    "trip_status": "COMPLETED",
    "payment_method": "Cash",
    "fare_amount": 1.0,
}


def test_shift_ends_only_after_gap_over_90_minutes(spark):
    trips = [
        make_timed_trip(1, "08:00", "10:00"),
        make_timed_trip(2, "08:05", "08:10"),
        make_timed_trip(3, "11:30", "12:00"),
        make_timed_trip(4, "13:31", "14:00"),
    ]
    result_df = drivers.sessionize_shifts(make_trips_df(spark, *trips)).select(
        "shift_no", "trip_count", "earnings", "busy_share"
    )
    assert_rows(result_df, [(1, 3, 300.0, 2.5 / 4), (2, 1, 100.0, 1.0)])


def test_overnight_trips_count_toward_next_day_peak_concurrency(spark):
    overnight_trip = make_trip(
        1, trip_start_time="2024-02-25 23:50", trip_end_time="2024-02-26 00:20"
    )
    trips_df = make_trips_df(
        spark,
        overnight_trip,
        make_timed_trip(2, "00:10", "00:30"),
        make_timed_trip(3, "00:20", "00:40"),
    )
    expected = [
        (1, dt.datetime(2024, 2, 25, 23, 50)),
        (2, dt.datetime(2024, 2, 26, 0, 10)),
    ]
    assert_rows(
        cities.compute_peak_concurrency(trips_df).select("peak_trips", "peak_time"),
        expected,
    )


def test_rolling_demand_uses_time_based_24h_window(spark):
    start_times = [
        "2024-02-26 08:59",
        "2024-02-27 07:00",
        "2024-02-27 08:00",
        "2024-03-01 08:00",
    ]
    demand_df = cities.compute_rolling_demand(
        make_trips_df(
            spark,
            *(
                make_trip(trip_id, trip_start_time=start)
                for trip_id, start in enumerate(start_times)
            ),
        )
    )
    result_df = demand_df.selectExpr(
        "day(hour_start)", "hour(hour_start)", "trips_24h", "prev_day_count"
    )
    assert_rows(result_df, [(26, 8, 1, 0), (27, 7, 2, 0), (27, 8, 2, 1), (1, 8, 1, 0)])


def test_wait_time_is_measured_from_first_request_to_first_pickup(spark):
    pickups = [(1, "08:01"), (1, "08:30"), (2, "08:02"), (3, "08:10"), (4, "07:59")]
    versions_df = make_versions_df(
        spark,
        *(
            make_trip(trip_id, trip_status="Requested", last_updated="2024-02-26 08:00")
            for trip_id in range(1, 6)
        ),
        *(
            make_trip(
                trip_id, trip_status="Ongoing", last_updated=f"2024-02-26 {pickup_time}"
            )
            for trip_id, pickup_time in pickups
        ),
    )
    assert_rows(
        cities.compute_pickup_wait_times(versions_df), [("Delhi", 8, 3, 120.0, 600.0)]
    )
    assert_rows(
        cities.compute_pickup_wait_times(versions_df.where("trip_id != 2")),
        [("Delhi", 8, 2, 330.0, 600.0)],
    )


def test_counts_payment_method_switches_and_streaks(spark):
    methods = ["Cash", "UPI", None, " upi", "UPI", "Cash", "Wallet"]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(trip_id, payment_method=method)
            for trip_id, method in enumerate(methods)
        ),
    )
    assert_rows(
        riders.compute_payment_switching(trips_df), [(1, 6, 3, 3, 3, "Cash", "Wallet")]
    )


def test_spend_ranking_includes_inactive_and_excludes_unknown_riders(spark):
    riders_df = make_df(
        spark, RIDER.schema, [make_person(RIDER, rider_id) for rider_id in (1, 2, 3, 4)]
    )
    fares = {2: "50", 3: "50", 4: "-5", 99: "1000"}
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(rider_id, rider_id=rider_id, fare_amount=fare)
            for rider_id, fare in fares.items()
        ),
    )
    result_df = riders.rank_riders_by_spend(trips_df, riders_df).select(
        "rider_id", "spend_rank", "spend_decile", "running_spend"
    )
    assert_rows(
        result_df,
        [(2, 1, 1, 50.0), (3, 2, 3, 100.0), (1, 3, 6, 100.0), (4, 4, 8, 95.0)],
    )


def test_cancellation_is_recovered_only_if_next_trip_is_completed(spark):
    cancelled_trips = [
        make_timed_trip(trip_id, start, trip_status="Cancelled")
        for trip_id, start in enumerate(["07:00", "07:31", "07:40"])
    ]
    result_df = riders.compute_rebooking_stats(
        make_trips_df(spark, *cancelled_trips, make_timed_trip(9, "08:10"))
    )
    assert_rows(result_df, [("Delhi", dt.date(2024, 2, 26), 3, 0, 2, 1, 100.0)])


def test_rebooking_matches_by_rider_and_counts_all_cancellations(spark):
    cancelled = {"trip_status": "Cancelled"}
    trips_df = make_trips_df(
        spark,
        *(
            make_timed_trip(1, "07:00", **cancelled),
            make_timed_trip(2, "07:05", pickup_city="DELHI"),
        ),
        *(
            make_timed_trip(3, "07:00", rider_id=None, **cancelled),
            make_timed_trip(4, "07:05", rider_id=None),
        ),
        *(
            make_timed_trip(5, "07:00", rider_id=9, **cancelled),
            *(
                make_timed_trip(trip_id, "07:05", rider_id=9)
                for trip_id in range(10, 30)
            ),
        ),
        make_trip(None, trip_start_time=None, pickup_city=None, **cancelled),
    )
    expected = [
        ("Delhi", dt.date(2024, 2, 26), 3, 2, 1, 1, 100.0),
        (None, None, 1, 1, 0, 0, 0.0),
    ]
    assert_rows(riders.compute_rebooking_stats(trips_df), expected)


def test_cube_counts_distinct_riders_per_rollup_level(spark):
    trips_df = make_trips_df(
        spark,
        make_trip(1),
        make_trip(2, pickup_city=None),
        make_trip(3, rider_id=None, trip_status="Cancelled"),
    )
    cube_df = dashboard.build_kpi_cube(trips_df).where("rollup_level IN (5, 7)")
    result_df = cube_df.select(
        "rollup_level", "pickup_city", "trip_count", "rider_count", "completed_revenue"
    )
    assert_rows(
        result_df,
        [(5, "Delhi", 2, 1, 100.0), (5, None, 1, 1, 100.0), (7, None, 3, 1, 200.0)],
    )


def test_cube_excludes_skewed_rider_from_repartition_by_rider(spark):
    cities_df = spark.range(100_000).selectExpr("concat('stop ', id) AS pickup_city")
    cube_df = dashboard.build_kpi_cube(
        cities_df.withColumns(
            {name: F.lit(value) for name, value in DEFAULT_TRIP.items()}
        )
    )
    assert_rows(
        cube_df.where("rollup_level = 7").select("trip_count", "rider_count"),
        [(100_000, 1)],
    )
    assert (
        "NOT (xxhash64(rider_id"
        in get_query_plan(cube_df).partition("REPARTITION_BY_COL")[2]
    )


def test_cube_partition_count_scales_with_trip_count(spark, monkeypatch):
    monkeypatch.setattr(dashboard, "_TRIPS_PER_TASK", 10)
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    trips_df = spark.range(10 * num_partitions).withColumns(
        {name: F.lit(value) for name, value in DEFAULT_TRIP.items()}
    )
    cube_df = dashboard.build_kpi_cube(
        trips_df.withColumns(
            {"pickup_city": F.lit("Delhi"), "rider_id": F.col("id") % num_partitions}
        )
    )
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_query_plan(cube_df)
    assert_rows(
        cube_df.select("trip_count", "rider_count"),
        [(10 * num_partitions, num_partitions)] * 8,
    )


def test_cohort_retention_counts_distinct_riders_per_week(spark):
    signup_dates = {1: "2023-05-17", 2: "2023-05-01", 3: "17/05/2023"}
    riders_df = make_df(
        spark,
        RIDER.schema,
        [
            make_person(RIDER, rider_id, signup_date=date)
            for rider_id, date in signup_dates.items()
        ],
    )
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(1),
            make_trip(2, trip_start_time="2024-03-03 23:59"),
            make_trip(3, trip_start_time="2024-03-04"),
        ),
        *(
            make_trip(4, rider_id=2, trip_status="Cancelled"),
            make_trip(5, rider_id=3),
            make_trip(6, rider_id=99),
        ),
    )
    cohort_month = dt.date(2023, 5, 1)
    week = dt.date(2024, 2, 26)
    next_week = dt.date(2024, 3, 4)
    expected = [
        (cohort_month, week, 2, 1, 0.5, 200.0),
        (cohort_month, next_week, 2, 1, 0.5, 100.0),
        (None, week, 1, 1, 1.0, 100.0),
    ]
    assert_rows(riders.compute_cohort_retention(trips_df, riders_df), expected)


def test_top_earners_breaks_ties_by_driver_id(spark):
    drivers_df = make_df(spark, DRIVER.schema, [make_person(DRIVER, 2)])
    fares = [(1, "10"), (3, "60"), (2, "30"), (2, "30"), (None, "500")]
    trips = [
        make_trip(trip_id, driver_id=driver_id, fare_amount=fare)
        for trip_id, (driver_id, fare) in enumerate(fares)
    ]
    result_df = drivers.rank_top_earners(
        make_trips_df(spark, *trips, make_trip(9, trip_status="Cancelled")),
        drivers_df,
        count=2,
    )
    assert_rows(
        result_df.drop("trip_date", "pickup_city"),
        [(1, 2, "driver 2", 2, 60.0), (2, 3, None, 1, 60.0)],
    )


def test_repeat_pairs_are_grouped_into_connected_components(spark):
    pairs = (
        [(1, 5)] * 3
        + [(1, 6)] * 3
        + [(2, 6)] * 3
        + [(3, 7)] * 3
        + [(4, 7)] * 2
        + [(9, 5)] * 3
    )
    pairs += [(9, driver_id) for driver_id in range(100, 113)]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(trip_id, rider_id=rider_id, driver_id=driver_id)
            for trip_id, (rider_id, driver_id) in enumerate(pairs)
        ),
    )
    expected = [
        (1, 5, 3, 5, 2, 2),
        (1, 6, 3, 5, 2, 2),
        (2, 6, 3, 5, 2, 2),
        (3, 7, 3, 7, 1, 1),
    ]
    assert_rows(drivers.find_repeat_pair_groups(trips_df), expected)


def test_route_matrix_computes_share_return_trips_and_median_valid_duration(spark):
    outbound_trips = [
        make_timed_trip(trip_id, "08:00", end, drop_city="Agra")
        for trip_id, end in enumerate(["08:10", "08:25", "07:00"])
    ]
    trips_df = make_trips_df(
        spark,
        *outbound_trips,
        make_trip(8),
        make_trip(9, pickup_city="Agra", trip_end_time=None),
    )
    expected = [
        ("Delhi", "Agra", 3, 300.0, 0.75, 1, 17.5),
        ("Delhi", "Delhi", 1, 100.0, 0.25, 1, 30.0),
        ("Agra", "Delhi", 1, 100.0, 1.0, 3, None),
    ]
    assert_rows(cities.build_route_matrix(trips_df), expected)
