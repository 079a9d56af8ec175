"""Tests for version precedence in the silver layer, and that incremental merges match a full refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from farehouse.plans import maintenance, people_history, silver
from farehouse.plans.cleaning import get_current_people
from farehouse.plans.tables import CLEAN_TRIPS, RAW_TRIPS
from farehouse.schemas import DRIVER, RIDER
from tests.compare import assert_rows, watching_writes
from tests.faults import stopped_at
from tests.made_up import make_df, make_person, make_raw_df, make_trip, make_trips_df

EARLY = "2024-02-26 09:00:00"
LATE = "2024-02-27 09:00:00"


def version(trip_id, file_day, last_updated, fare):
    return make_trip(
        trip_id, file_day=file_day, last_updated=last_updated, fare_amount=fare
    )


def assert_fares(trips_df, expected: dict) -> None:
    assert_rows(trips_df.select("trip_id", "fare_amount"), list(expected.items()))


def test_deduplication_orders_by_update_time_then_file_day_then_values(spark):
    trips_df = make_trips_df(
        spark,
        *(version(1, 1, LATE, "1"), version(1, 2, EARLY, "2")),
        *(version(2, 10, EARLY, "1"), version(2, 9, EARLY, "2")),
        *(version(3, 1, EARLY, "10"), version(3, 1, EARLY, "9")),
        *(version(4, 1, "1970", "1"), version(4, 2, "INVALID", "2")),
        *(version(None, 1, EARLY, "1"), version(None, 1, LATE, "N/A")),
    )
    assert_fares(trips_df, {1: 1.0, 2: 1.0, 3: 10.0, 4: 1.0, None: 0.0})


def test_people_deduplication_orders_by_parsed_timestamp(spark):
    rows = [
        make_person(RIDER, 1, last_updated="2024-9-1", city="Pune"),
        make_person(
            RIDER,
            1,
            last_updated="2024-10-01",
            city="delhi",
            rating="4,5",
            is_active="maybe",
        ),
        make_person(RIDER, 1, last_updated="INVALID", city="Agra"),
    ]
    riders_df = get_current_people(make_df(spark, RIDER.schema, rows), RIDER)
    assert_rows(
        riders_df.select("city", "rating", "is_active", "last_updated"),
        [("delhi", 0.0, None, "2024-10-01")],
    )


def test_refresh_merges_new_files_and_recovers_from_failure(spark, warehouse):
    warehouse.table(RAW_TRIPS).append(
        make_raw_df(spark, version(1, 1, LATE, "1"), version(2, 1, EARLY, "1"))
    )
    silver.refresh_trips(warehouse)
    warehouse.table(RAW_TRIPS).append(
        make_raw_df(spark, version(1, 2, EARLY, "2"), version(2, 2, EARLY, "2"))
    )
    with stopped_at(CLEAN_TRIPS):
        silver.refresh_trips(warehouse)
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0, 2: 1.0})

    silver.refresh_trips(warehouse)
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0, 2: 2.0})
    committed_version = warehouse.table(CLEAN_TRIPS).version
    silver.refresh_trips(warehouse)
    assert warehouse.table(CLEAN_TRIPS).version == committed_version
    silver.refresh_trips(warehouse, whole_history=True)
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0, 2: 2.0})


@pytest.mark.parametrize(
    "stopped_table",
    [CLEAN_TRIPS, maintenance.MERGE_LOG],
    ids=["in a merge", "in the log"],
)
def test_each_day_is_merged_and_logged_exactly_once(spark, warehouse, stopped_table):
    raw_df = make_raw_df(
        spark,
        *(
            version(1, 1, LATE, "1"),
            version(1, 1, EARLY, "0"),
            version(None, 1, None, "1"),
            version(3, 1, EARLY, "1"),
        ),
        *(
            version(1, 2, EARLY, "2"),
            version(None, 2, None, "2"),
            version(2, 2, EARLY, "2"),
        ),
    )
    with stopped_at(stopped_table, after_writes=1):
        maintenance.merge_day_by_day(warehouse, raw_df)
    assert_rows(
        maintenance.merge_day_by_day(warehouse, raw_df),
        [(1, 4, 3, 0, 0, 3), (2, 3, 1, 1, 1, 4)],
    )
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0, None: 2.0, 2: 2.0, 3: 1.0})


def test_days_are_cleaned_in_batches_and_merged_sequentially(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "_DAYS_CLEANED_AT_ONCE", 2)
    raw_df = make_raw_df(
        spark, *(version(1, day, EARLY, str(day)) for day in (1, 2, 3))
    )
    partition_snapshots = []

    def record_partitions_on_cleaning(plan: str) -> None:
        if "partial_max" in plan:
            partition_snapshots.append(warehouse.table(CLEAN_TRIPS).partitions)

    with watching_writes(record_partitions_on_cleaning):
        log_df = maintenance.merge_day_by_day(warehouse, raw_df, [3, 1, 2, 1])
    assert partition_snapshots == [set(), set(), {"2"}]
    assert_rows(log_df, [(1, 1, 1, 0, 0, 1), (2, 1, 0, 1, 0, 1), (3, 1, 0, 1, 0, 1)])
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 3.0})


def test_override_replaces_trips_regardless_of_update_time(spark, warehouse):
    existing_df = make_raw_df(
        spark,
        version(1, 1, LATE, "1"),
        version(2, 1, EARLY, "1"),
        version(3, 1, EARLY, "1"),
    )
    silver.upsert_trips(warehouse.table(CLEAN_TRIPS), existing_df)
    batch_df = make_raw_df(
        spark,
        version(1, 2, None, "2"),
        version(2, 2, EARLY, "2"),
        version(4, 2, EARLY, "2"),
    )
    log_df = maintenance.override_trips(warehouse, batch_df)
    assert_rows(
        log_df, [(1, "replaced", True), (2, "replaced", False), (4, "inserted", False)]
    )
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 2.0, 2: 2.0, 3: 1.0, 4: 2.0})


def test_withdrawn_day_is_rolled_back_and_can_be_reloaded(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        version(1, 1, EARLY, "1"),
        version(1, 2, LATE, "999"),
        version(2, 2, LATE, "999"),
    )
    warehouse.table(RAW_TRIPS).append(raw_df)
    maintenance.merge_day_by_day(warehouse, raw_df)
    with stopped_at(CLEAN_TRIPS):
        maintenance.withdraw_day(warehouse, 2)
    for _ in range(2):
        repairs_df = maintenance.withdraw_day(warehouse, 2)
        assert_rows(
            repairs_df.select("trip_id", "repair", "fare_amount"),
            [(1, "restored", 1.0), (2, "deleted", None)],
        )
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0})
    assert warehouse.table(RAW_TRIPS).partitions == {"1"}

    maintenance.merge_day_by_day(
        warehouse, make_raw_df(spark, version(2, 2, LATE, "2"))
    )
    assert_fares(warehouse.read(CLEAN_TRIPS), {1: 1.0, 2: 2.0})


def test_scd2_history_closes_records_for_changed_and_removed_drivers(spark, warehouse):
    day_1, day_2, day_3 = (dt.date(2024, 3, day) for day in (4, 5, 6))

    def merge_snapshot(as_of: dt.date, city_by_driver: dict):
        export_df = make_df(
            spark,
            DRIVER.schema,
            [
                make_person(DRIVER, key, city=city)
                for key, city in city_by_driver.items()
            ],
        )
        return people_history.merge_into_history(
            warehouse, DRIVER, get_current_people(export_df, DRIVER), as_of
        )

    merge_snapshot(day_1, {1: None, 2: "Pune", 3: "Agra", None: "Agra"})
    merge_snapshot(day_2, {1: None, 2: "Goa"})
    merge_snapshot(day_3, {1: None, 2: "Goa", 3: "a typo"})
    history_df = merge_snapshot(day_3, {1: None, 2: "Goa", 3: "Agra"})
    expected = [
        (1, day_1, None, None),
        (2, day_1, day_2, "Pune"),
        (2, day_2, None, "Goa"),
        (3, day_1, day_2, "Agra"),
        (3, day_3, None, "Agra"),
    ]
    assert_rows(
        history_df.select("driver_id", "valid_from", "valid_to", "city"), expected
    )
    with pytest.raises(ValueError, match="already holds"):
        merge_snapshot(day_2, {})
