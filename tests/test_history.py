"""Tests for trip history and point-in-time joins against hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from farehouse.plans import trip_history
from farehouse.plans.people_history import rider_as_of_start
from farehouse.schemas import RIDER
from tests.compare import assert_rows
from tests.made_up import (
    make_df,
    make_person,
    make_trip,
    make_trips_df,
    make_versions_df,
)


@pytest.fixture(scope="module")
def versions(spark):
    """Return five versions of one trip: completed, stale, corrected, duplicate, and with a new date and driver."""
    correction = {"fare_amount": "120", "last_updated": "2024-02-27"}
    return make_versions_df(
        spark,
        make_trip(1),
        make_trip(
            1,
            file_day=2,
            trip_status="Ongoing",
            fare_amount=None,
            last_updated="2024-02-26 08:00",
        ),
        make_trip(1, file_day=3, **correction),
        make_trip(1, file_day=4, **correction),
        make_trip(
            1,
            file_day=5,
            driver_id=2,
            trip_start_time="2024-02-25",
            fare_amount="120",
            last_updated="2024-02-28",
        ),
    )


def test_late_arriving_version_is_ordered_by_update_time(versions):
    update_times = [
        dt.datetime(2024, 2, 26, 8),
        dt.datetime(2024, 2, 26, 9),
        *(dt.datetime(2024, 2, day) for day in (27, 28)),
    ]
    expected = list(
        zip(
            [1, 2, 3, 4],
            update_times,
            [*update_times[1:], None],
            [0.0, 100.0, 120.0, 120.0],
        )
    )
    history_df = trip_history.build_version_history(versions)
    assert_rows(
        history_df.select("version_no", "valid_from", "valid_to", "fare_amount"),
        expected,
    )


def test_change_feed_ignores_stale_and_duplicate_versions(versions):
    expected = [
        (1, "insert", None),
        (3, "update", "fare_amount,last_updated"),
        (5, "update", "driver_id,trip_start_time,last_updated"),
    ]
    assert_rows(
        trip_history.build_change_feed(versions).select(
            "file_day", "change_type", "changed_columns"
        ),
        expected,
    )


def test_restatement_moves_revenue_when_trip_date_changes(versions):
    original_date = dt.date(2024, 2, 26)
    corrected_date = dt.date(2024, 2, 25)
    expected = [
        (original_date, 1, 100.0),
        (original_date, 3, 20.0),
        (original_date, 5, -120.0),
        (corrected_date, 5, 120.0),
    ]
    assert_rows(
        trip_history.compute_revenue_restatement(versions).select(
            "trip_date", "file_day", "revenue_change"
        ),
        expected,
    )


def test_payout_ledger_records_earnings_corrections_and_reversals(versions):
    expected = [
        (1, 1, 100.0, 0.0, 0.0, 100.0),
        (1, 3, 0.0, 20.0, 0.0, 120.0),
        (1, 5, 0.0, 0.0, -120.0, 0.0),
        (2, 5, 120.0, 0.0, 0.0, 120.0),
    ]
    assert_rows(trip_history.build_payout_ledger(versions), expected)


def test_as_of_join_ignores_rider_updates_after_trip_start(spark):
    city_updates = {
        "2024-01-01": "Agra",
        "2024-02-01": None,
        "2024-03-01": "Pune",
        "INVALID": "Goa",
    }
    riders_df = make_df(
        spark,
        RIDER.schema,
        [
            make_person(RIDER, 1, last_updated=updated_at, city=city)
            for updated_at, city in city_updates.items()
        ],
    )
    start_times = [
        "2023-12-31",
        "2024-01-31 23:59:59",
        "2024-02-15",
        "2024-03-01",
        None,
    ]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(trip_id, trip_start_time=start_time)
            for trip_id, start_time in enumerate(start_times)
        ),
    )
    actual_df = rider_as_of_start(trips_df, riders_df).select("trip_id", "rider_city")
    assert_rows(actual_df, list(enumerate([None, "Agra", None, "Pune", None])))
