"""Boundary tests for the data quality audits, with hand-computed expected values. Misspellings are synthetic."""

from __future__ import annotations

import pytest

from farehouse.plans.inputs import open_inputs
from farehouse.quality import backfill, bias, deliveries, drift, spellings, trips
from farehouse.schemas import FILE_LINES_SCHEMA, ROLES, TRIP_FEED_SCHEMA
from tests.compare import assert_rows, get_query_plan
from tests.made_up import (
    make_file_lines,
    make_df,
    make_person,
    make_timed_trip,
    make_trip,
    make_trips_df,
    make_versions_df,
)


def test_back_to_back_trips_do_not_overlap(spark):
    trip_rows = [
        make_timed_trip(1, "08:00", "09:00"),
        make_timed_trip(2, "08:10", "08:20"),
        make_timed_trip(3, "08:20", "09:00"),
        make_timed_trip(4, "09:00", "09:30"),
    ]
    result_df = trips.find_overlapping_trips(
        make_trips_df(
            spark, *trip_rows, make_timed_trip(5, "08:00", "09:00", driver_id=2)
        )
    )
    assert_rows(result_df.select("trip_id", "overlap_count"), [(1, 2), (2, 1), (3, 1)])


def test_duplicate_booking_is_within_two_minutes_of_previous(spark):
    trip_rows = [
        make_timed_trip(1, "08:00"),
        make_timed_trip(2, "08:02"),
        make_timed_trip(3, "08:04:00.5"),
        make_timed_trip(4, "08:04:00.5", trip_status=None),
    ]
    result_df = trips.duplicate_bookings(
        make_trips_df(spark, *trip_rows, make_timed_trip(5, "08:00", distance_km="5.1"))
    )
    assert_rows(result_df, [(2, 1, 1, 120.0, True), (4, 3, 1, 0.0, False)])


def test_fare_on_iqr_bound_is_not_an_outlier(spark):
    # Quartiles of 10.1 and 10.3 give IQR bounds of 9.8 and 10.6, which floating-point arithmetic would miss.
    fares = ["9.79", "9.8", *["10.1"] * 8, *["10.3"] * 8, "10.6", "10.61"]
    trips_df = make_trips_df(
        spark,
        *(make_trip(trip_id, fare_amount=fare) for trip_id, fare in enumerate(fares)),
    )
    assert_rows(
        trips.fare_outliers(trips_df).select("fare_amount", "side"),
        [(9.79, "low"), (10.61, "high")],
    )


def test_every_trip_is_either_validated_or_quarantined(spark, warehouse):
    trips_df = make_trips_df(
        spark,
        make_trip(1, trip_end_time=None),
        make_trip(2, driver_id=None, distance_km="-1"),
    )
    quarantined_df = trips.quarantine_trips(warehouse, trips_df).select(
        "trip_id", "broken_rules"
    )
    assert_rows(quarantined_df, [(2, "negative_distance,completed_without_driver")])
    assert_rows(warehouse.read(trips.VALIDATED_TRIPS).select("trip_id"), [(1,)])


def test_tie_conflicts_ignore_formatting_and_superseded_versions(spark):
    versions_df = make_versions_df(
        spark,
        *(make_trip(1), make_trip(1, fare_amount="90"), make_trip(1, trip_status=None)),
        *(
            make_trip(2),
            make_trip(2, fare_amount=" 100", payment_method="CASH", file_day=2),
        ),
        *(
            make_trip(3),
            make_trip(3, fare_amount="90"),
            make_trip(3, last_updated="2024-03-01"),
        ),
    )
    assert_rows(
        deliveries.find_tie_conflicts(versions_df).drop("last_updated"),
        [(1, 3, 2, 90.0, 100.0)],
    )


def test_backfill_uses_latest_non_missing_value(spark):
    versions = [
        make_trip(1, drop_city=None),
        make_trip(
            1,
            drop_city=None,
            fare_amount="80",
            driver_id=None,
            last_updated="2024-02-27",
        ),
        make_trip(
            1,
            drop_city=None,
            fare_amount="N/A",
            driver_id=None,
            last_updated="2024-02-28",
        ),
        *(
            make_trip(2),
            make_trip(
                2, trip_status="Cancelled", fare_amount=None, last_updated="2024-02-27"
            ),
        ),
    ]
    result_df = backfill.backfill_values(make_df(spark, TRIP_FEED_SCHEMA, versions))
    expected = [(1, 1, 80.0, "driver_id,fare_amount")]
    assert_rows(
        result_df.select("trip_id", "driver_id", "fare_amount", "restored_columns"),
        expected,
    )


def test_backfill_does_not_treat_refunded_fare_as_missing(spark):
    refunds = [
        make_trip(trip_id, fare_amount="0.00", last_updated="2024-02-27")
        for trip_id in (1, 2)
    ]
    versions = [
        make_trip(1),
        make_trip(2),
        *refunds,
        make_trip(2, fare_amount=None, last_updated="2024-02-28"),
    ]
    result_df = backfill.backfill_values(make_df(spark, TRIP_FEED_SCHEMA, versions))
    assert_rows(result_df.select("trip_id", "fare_amount"), [(2, 0.0)])


def test_distribution_drift_detects_fares_in_wrong_unit(spark):
    day_2_rows = [
        make_trip(trip_id, file_day=2, fare_amount="10000") for trip_id in (3, 4, 5)
    ] + [make_trip(6, file_day=2)]
    result_df = drift.compute_distribution_drift(
        make_versions_df(
            spark, make_trip(1), make_trip(2, fare_amount="150"), *day_2_rows
        )
    )
    assert_rows(
        result_df.where("moved_share > 0"),
        [(2, "fare_amount", 0.75, "over 1600", 0.75)],
    )


def test_aliases_are_resolved_transitively(spark):
    cities_by_trip = {
        1: ["Dilli", "Dehli"],
        2: ["Dehli", "Delhi"],
        3: ["Delhi"],
        4: ["Delhi"],
        5: ["Pune"],
    }
    feed_df = make_df(
        spark,
        TRIP_FEED_SCHEMA,
        [
            make_trip(trip_id, pickup_city=city)
            for trip_id, cities in cities_by_trip.items()
            for city in cities
        ],
    )
    expected = [
        ("Dilli", 1, "Dehli", 1, "Delhi"),
        ("Dehli", 2, "Delhi", 1, "Delhi"),
        ("Delhi", 3, None, 0, "Delhi"),
        ("Pune", 1, None, 0, "Pune"),
    ]
    assert_rows(spellings.discover_aliases(feed_df), expected)


@pytest.mark.parametrize("trips_of_each", ["1L", "1L, 2L", "1L, 2L, id"])
def test_alias_discovery_avoids_join_explosion_on_high_cardinality_input(
    spark, trips_of_each
):
    # A self-join of one trip's spellings would produce ten billion rows.
    columns = (
        f"explode(array({trips_of_each})) AS trip_id",
        "concat('stop ', id) AS pickup_city",
    )
    feed_df = spark.range(100_000, 200_000).selectExpr(*columns)
    assert_rows(
        spellings.discover_aliases(feed_df).groupBy("canonical_city").count(),
        [("stop 100000", 100_000)],
    )


def test_reconciliation_classifies_rows_as_duplicate_superseded_or_current(spark):
    versions_df = make_versions_df(
        spark,
        *(
            make_trip(1),
            make_trip(1, fare_amount=" 100"),
            make_trip(1, file_day=2, fare_amount="7", last_updated="2024-02-27"),
        ),
        *(
            make_trip(2, rider_id=None),
            make_trip(2, driver_id=None),
            make_trip(2, file_day=3, last_updated=None),
        ),
    )
    expected = [
        (1, 4, 1, 2, 1, 400.0, 100.0),
        (2, 1, 0, 0, 1, 7.0, 7.0),
        (3, 1, 0, 1, 0, 100.0, 0.0),
    ]
    assert_rows(deliveries.reconciliation(versions_df), expected)


def test_reconciliation_does_not_sort_full_rows(spark):
    tied_rows = [
        make_trip(1, fare_amount="7", trip_status="Ongoing"),
        make_trip(1, fare_amount="7"),
        make_trip(1, drop_city="Agra"),
    ]
    result_df = deliveries.reconciliation(make_versions_df(spark, *tied_rows))
    sorted_columns = get_query_plan(result_df).rpartition("Sort [")[2].splitlines()[1]
    assert [
        name for name in TRIP_FEED_SCHEMA.names if f"{name}#" in sorted_columns
    ] == ["trip_id"]
    assert_rows(result_df, [(1, 3, 0, 2, 1, 114.0, 7.0)])


def test_audits_shuffle_the_feed_once(spark, small_extract):
    versions_df = open_inputs(spark, small_extract).versions()
    for audit in (deliveries.reconciliation, deliveries.contested_times):
        plan = get_query_plan(audit(versions_df))
        assert (
            plan.count("FileScan") == 1 and plan.count("hashpartitioning(trip_id") == 1
        )
    assert (
        "Exchange hash"
        not in get_query_plan(deliveries.find_tie_conflicts(versions_df)).partition(
            "BroadcastHashJoin"
        )[2]
    )


def test_column_profiling_uses_raw_values(spark):
    feed_df = make_df(
        spark,
        TRIP_FEED_SCHEMA,
        [make_trip(1, fare_amount=fare) for fare in ("5", "5", "5.0", "N/A", "", None)],
    )
    result_df = deliveries.profile_columns(feed_df).where(
        "column_name IN ('fare_amount', 'trip_id')"
    )
    assert_rows(result_df, [(1, "fare_amount", 6, 2, 1, 3), (1, "trip_id", 6, 0, 0, 1)])


def test_schema_drift_detects_type_mismatch_between_files(spark):
    lines = make_file_lines("a", ["Fare,Note", "1,", "2,", "x"]) + make_file_lines(
        "b", [" fare,note", "1.5,true", " fare,note"]
    )
    expected = [
        ("a", 1, "Fare", 2, "bigint", True),
        ("a", 2, "Note", 0, "empty", False),
        ("b", 1, " fare", 1, "double", True),
        ("b", 2, "note", 1, "boolean", False),
    ]
    assert_rows(
        deliveries.detect_schema_drift(make_df(spark, FILE_LINES_SCHEMA, lines)),
        expected,
    )


def test_orphan_keys_are_classified_as_late_or_unknown(spark):
    trips_df = make_trips_df(
        spark,
        make_trip(1),
        make_trip(2, rider_id=2),
        make_trip(3, driver_id=3),
        make_trip(4, driver_id=None),
    )
    exports = [
        make_df(spark, role.schema, [make_person(role, key)] * 2)
        for key in (1, 2)
        for role in ROLES
    ]
    result_df = trips.find_orphan_keys(trips_df, *exports).selectExpr(
        "trip_id", "rider_state = 'late'", "driver_state = 'unknown'"
    )
    assert_rows(result_df, [(2, True, False), (3, False, True)])


def test_late_arrival_profile_reports_cumulative_share_by_lag(spark):
    update_times = [
        "2024-02-25",
        "2024-02-26 23:59",
        "2024-02-27 00:00",
        "2024-03-01",
        None,
    ]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(trip_id, last_updated=time)
            for trip_id, time in enumerate(update_times)
        ),
    )
    expected = [
        ("Delhi", 0, 2, 200.0, 0.5),
        ("Delhi", 1, 1, 100.0, 0.75),
        ("Delhi", 4, 1, 100.0, 1.0),
    ]
    assert_rows(bias.late_arrival_profile(trips_df), expected)


def test_zero_fill_biases_averages_downward(spark):
    trip_rows = [
        make_trip(1, distance_km=None),
        make_trip(2, fare_amount="N/A", distance_km="0"),
        make_trip(3, trip_status="Cancelled"),
    ]
    assert_rows(
        bias.zero_fill_bias(make_trips_df(spark, *trip_rows)).drop("trip_date"),
        [(2, 1, 50.0, 100.0, 2, 0.0, None)],
    )


def test_spellings_map_to_most_frequent_variant(spark):
    feed_df = make_df(
        spark,
        TRIP_FEED_SCHEMA,
        [
            make_trip(1, pickup_city="delhi"),
            make_trip(2, pickup_city="", drop_city="Dehli"),
        ],
    )
    exports = [
        make_df(spark, role.schema, [make_person(role, 1, city=city)])
        for role, city in zip(ROLES, (" DELHI", None))
    ]
    expected = [
        ("Delhi", 1, 0, "Delhi", "Delhi", False),
        ("delhi", 1, 0, "Delhi", "Delhi", False),
        (" DELHI", 0, 1, " DELHI", "Delhi", True),
        ("Dehli", 1, 0, "Dehli", "Dehli", False),
    ]
    assert_rows(spellings.audit_spellings(feed_df, *exports), expected)
