"""Tests for pipeline idempotency, failure recovery and downstream jobs. All data is synthetic."""

from __future__ import annotations

import datetime as dt

import pytest

from farehouse.plans import bronze, evolution, medallion, release, silver, star
from farehouse.plans.tables import (
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    RAW_TRIPS,
    REJECTED_LINES,
)
from farehouse.schemas import DRIVER, FILE_LINES_SCHEMA, RIDER, ROLES, TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.sources.extract import LOAD_DATE
from tests.compare import assert_rows, collect_rows
from tests.faults import stopped_after, stopped_at
from tests.made_up import (
    write_csv_delivery,
    make_file_lines,
    make_df,
    make_person,
    make_raw_df,
    make_timed_trip,
    make_trip,
    make_trip_lines,
    make_trips_df,
)


def read_tables(warehouse, specs) -> list:
    readers = [
        lambda spec=spec: sorted(collect_rows(warehouse.read(spec)), key=repr)
        for spec in specs
    ]
    return run_concurrently(warehouse.spark, readers)


def test_full_run_recovers_from_failures_and_is_idempotent(warehouse, inbox):
    for role in ROLES:
        write_csv_delivery(
            inbox / role.export_file, role.columns, [make_person(role, 1)]
        )
    write_csv_delivery(
        inbox / "trips_day_1.csv",
        TRIP_COLUMNS,
        [make_trip(1), make_trip(1), make_trip(None, fare_amount="5")],
    )
    for fault in (
        stopped_after(RAW_TRIPS),
        stopped_after(CLEAN_TRIPS),
        stopped_after(ENRICHED_TRIPS),
    ):
        with fault:
            medallion.run_all(warehouse, str(inbox), LOAD_DATE)
    counts = {
        name: count
        for _, name, count in collect_rows(
            medallion.run_all(warehouse, str(inbox), LOAD_DATE)
        )
    }
    assert (counts["trips_raw"], counts["trips_clean"], counts["trips_enriched"]) == (
        3,
        2,
        2,
    )

    snapshot = read_tables(warehouse, medallion.ALL_TABLES)
    medallion.run_all(warehouse, str(inbox), LOAD_DATE)
    assert read_tables(warehouse, medallion.ALL_TABLES) == snapshot


def test_daily_run_recovers_from_failures_and_is_idempotent(spark, warehouse):
    warehouse.table(RAW_TRIPS).append(make_raw_df(spark, make_trip(1), make_trip(2)))
    silver.refresh_trips(warehouse)
    exports = {
        role: make_df(spark, role.schema, [make_person(role, 1)]) for role in ROLES
    }
    lines_df = make_df(
        spark,
        FILE_LINES_SCHEMA,
        make_trip_lines(
            "a.csv", [make_trip(2, fare_amount="7"), make_trip(None), make_trip("T-4")]
        ),
    )
    for fault in (
        stopped_after(REJECTED_LINES),
        stopped_at(CLEAN_TRIPS),
        stopped_at(ENRICHED_TRIPS),
    ):
        with fault:
            medallion.run_next_day(warehouse, exports, lines_df, LOAD_DATE, 2)
    enriched_df = medallion.run_next_day(warehouse, exports, lines_df, LOAD_DATE, 2)
    assert_rows(
        enriched_df.select("trip_id", "fare_amount"),
        [(1, 100.0), (2, 7.0), (None, 100.0)],
    )

    tables = (RAW_TRIPS, REJECTED_LINES, CLEAN_TRIPS, ENRICHED_TRIPS)
    snapshot = read_tables(warehouse, tables)
    medallion.run_next_day(warehouse, exports, lines_df, LOAD_DATE, 2)
    assert read_tables(warehouse, tables) == snapshot and list(map(len, snapshot)) == [
        4,
        1,
        3,
        3,
    ]


def test_schema_evolution_adds_and_retains_columns_in_bronze_and_silver(
    spark, warehouse
):
    def load_day(day: int, *lines: str) -> None:
        lines_df = make_df(
            spark, FILE_LINES_SCHEMA, make_file_lines(f"{day}.csv", lines)
        )
        bronze.load_trip_lines(warehouse, lines_df, LOAD_DATE, day, widen=True)
        silver.refresh_trips(warehouse)

    load_day(1, "trip_id", "1", "2")
    load_day(
        2,
        "trip_id, Promo ,promo,File_Day,a.`b`,file_name",
        "2,z,ignored,,,x",
        "2,a,ignored,Mon,c,x",
        "3,gone,,,,",
    )
    load_day(3, "trip_id", "3")
    result_df = evolution.unpivot_extra_columns(warehouse.read(CLEAN_TRIPS)).select(
        "trip_id", "column_name", "column_value"
    )
    assert_rows(
        result_df,
        [
            (1, None, None),
            (2, "promo", "a"),
            (2, "file_day", "Mon"),
            (2, "a.`b`", "c"),
            (3, None, None),
        ],
    )


def test_surrogate_keys_are_stable_and_placeholder_members_are_updated(
    spark, warehouse
):
    def load_batch(
        load_number: int, exported_ids: list, trip_rider_ids: list
    ) -> list[tuple]:
        people = {RIDER: [make_person(RIDER, key) for key in exported_ids], DRIVER: []}
        trips_df = make_trips_df(
            spark,
            *(
                make_trip(index, rider_id=rider_id)
                for index, rider_id in enumerate(trip_rider_ids)
            ),
        )
        star.load_star(
            warehouse,
            trips_df,
            {role: make_df(spark, role.schema, people[role]) for role in ROLES},
            load_number,
        )
        return collect_rows(
            star.compute_member_metrics(warehouse)
            .where("dimension = 'rider'")
            .drop("dimension")
            .sort("member_key")
        )

    load_batch(1, exported_ids=[20, None], trip_rider_ids=[30])
    for _ in range(2):
        assert load_batch(2, exported_ids=[30], trip_rider_ids=[30, 30, 10, None]) == [
            (None, 0, 1, "none", None, 1, 100.0),
            (20, 1, 1, "removed", "rider 20", 0, 0.0),
            (30, 2, 1, "listed", "rider 30", 2, 200.0),
            (10, 3, 2, "placeholder", None, 1, 100.0),
        ]
    with pytest.raises(ValueError, match="0 riders have the key 2"):
        members_df = warehouse.read(star.DIMENSIONS[RIDER]).where("member_key != 2")
        star.check_references(warehouse.read(star.TRIP_FACTS), RIDER, members_df)


def test_release_generalizes_trips_until_k_anonymous(spark, warehouse):
    trips_df = make_trips_df(
        spark,
        *(
            make_timed_trip(1, "08:00", fare_amount="19.99", distance_km="-0.5"),
            make_timed_trip(2, "08:59", rider_id=2),
        ),
        *(
            make_timed_trip(3, "09:00"),
            make_timed_trip(4, "10:00", rider_id=2, drop_city="Agra"),
        ),
        *(
            make_timed_trip(5, "08:00", pickup_city="Goa"),
            make_timed_trip(6, "08:00", pickup_city="Goa", rider_id=None),
        ),
    )
    day = dt.date(2024, 2, 26)
    expected = [
        (1, day, 8, "Delhi", "Delhi", -1.0, 10.0),
        (1, day, 8, "Delhi", "Delhi", 5.0, 100.0),
    ]
    expected += [(3, day, None, "Delhi", None, 5.0, 100.0)] * 2
    assert_rows(release.release_trips(warehouse, trips_df, min_riders=2), expected)
    assert_rows(warehouse.read(release.RELEASE_COUNTS), [(1, 2), (3, 2), (None, 2)])
