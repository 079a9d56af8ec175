"""Tests that streaming results are independent of batch boundaries and failure points."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial
from pathlib import Path

import pytest

from farehouse.plans.silver import store_people
from farehouse.plans.tables import CLEAN_TRIPS, RAW_TRIPS
from farehouse.schemas import RIDER, ROLES, TRIP_COLUMNS
from farehouse.sources.extract import LOAD_DATE
from farehouse.streaming import forwarding, live
from farehouse.streaming.sources import read_delivery_stream, read_feed_stream
from tests.compare import assert_rows, list_scratch_files
from tests.faults import stopped_after, stopped_at
from tests.made_up import (
    EDGE_CASE_STRINGS,
    write_csv_delivery,
    make_df,
    make_person,
    make_trip,
    write_parquet,
)


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def stream(warehouse, inbox: Path):
    """Return a helper that writes any given rows to the inbox and runs a job from its checkpoint until caught up."""

    def run_job(job, *rows: dict) -> None:
        if rows:
            write_parquet(inbox / f"{uuid.uuid4().hex}.parquet", rows)
        run_available_now(
            job(warehouse, read_feed_stream(warehouse.spark, str(inbox), LOAD_DATE))
        )

    return run_job


def test_deliveries_are_ingested_exactly_once_on_batch_replay(warehouse, inbox):
    def ingest():
        run_available_now(
            forwarding.ingest_trips(
                warehouse, read_delivery_stream(warehouse.spark, str(inbox), LOAD_DATE)
            )
        )

    write_csv_delivery(
        inbox / "trips_day_1.csv",
        TRIP_COLUMNS,
        [make_trip(1, pickup_city=text) for text in EDGE_CASE_STRINGS],
    )
    with stopped_after(RAW_TRIPS):
        ingest()
    write_csv_delivery(inbox / "trips_day_2.csv", TRIP_COLUMNS, [make_trip(1)] * 2)
    ingest()
    expected = [(text, "trips_day_1.csv") for text in EDGE_CASE_STRINGS] + [
        ("Delhi", "trips_day_2.csv")
    ] * 2
    assert_rows(warehouse.read(RAW_TRIPS).select("pickup_city", "file_name"), expected)

    write_csv_delivery(
        inbox / "trips_day_3.csv", TRIP_COLUMNS, [make_trip(3), make_trip("T-7")]
    )
    with pytest.raises(Exception, match="T-7"):
        ingest()
    assert warehouse.table(RAW_TRIPS).partitions == {"1", "2"}


def test_micro_batch_cleans_up_scratch_files(spark, stream):
    files_before = list_scratch_files(spark)
    stream(forwarding.route_late_rows, make_trip(1))
    assert list_scratch_files(spark) == files_before


@pytest.mark.parametrize("stop", [stopped_at, stopped_after])
def test_deduplicates_across_batches(warehouse, stream, stop):
    stream(
        forwarding.drop_resends,
        make_trip(1),
        make_trip(1),
        make_trip(None, pickup_city=""),
    )
    with stop(forwarding.DISTINCT_VERSIONS):
        stream(
            forwarding.drop_resends,
            make_trip(1, file_day=2),
            make_trip(2),
            make_trip(1, pickup_city="delhi"),
        )
    stream(
        forwarding.drop_resends,
        make_trip(2, file_day=9),
        make_trip(None, pickup_city=None),
    )
    deduplicated_df = warehouse.read(forwarding.DISTINCT_VERSIONS).select(
        "trip_id", "pickup_city"
    )
    assert_rows(
        deduplicated_df, [(1, "Delhi"), (1, "delhi"), (2, "Delhi"), (None, None)]
    )


def test_corrections_retract_previous_values_from_daily_metrics(warehouse, stream):
    job = partial(live.upsert_trips, then=[live.refresh_daily_figures])
    stream(job, make_trip(1), make_trip(2), make_trip(3, trip_start_time="2024-02-20"))
    correction_fields = {"last_updated": "2024-03-20", "file_day": 2}
    with stopped_at(live.DAILY_METRICS):
        stream(
            job,
            make_trip(1, trip_status="Cancelled", **correction_fields),
            make_trip(3, fare_amount="0.05", **correction_fields),
        )
    stream(job, make_trip(2, fare_amount="999", last_updated="2024-01-01", file_day=3))
    assert_rows(
        warehouse.read(CLEAN_TRIPS).select("trip_id", "file_day"),
        [(1, 2), (2, 1), (3, 2)],
    )
    assert_rows(
        warehouse.read(live.DAILY_METRICS).drop("exact_revenue"),
        [(dt.date(2024, 2, 26), 3, 2, 1, 100.05)],
    )


def test_alerts_are_raised_on_inactivity_and_cleared_when_trip_ends(warehouse, stream):
    def run_and_get_alerts(*rows):
        stream(partial(live.upsert_trips, then=[live.refresh_stuck_trips]), *rows)
        return warehouse.read(live.STUCK_TRIPS).select("trip_id", "silent_minutes")

    open_trips = [
        make_trip(1, trip_status="Ongoing"),
        make_trip(2, trip_status=None),
        make_trip(None, trip_status="Ongoing"),
    ]
    assert_rows(
        run_and_get_alerts(
            *open_trips, make_trip(3, last_updated="2024-02-26 15:00:00")
        ),
        [],
    )
    assert_rows(
        run_and_get_alerts(make_trip(4, last_updated="2024-02-26 15:01:59")),
        [(1, 361), (2, 361)],
    )
    assert_rows(
        run_and_get_alerts(make_trip(1, last_updated="2024-02-26 10:00:00")), [(2, 361)]
    )


def test_event_is_counted_once_per_sliding_window(warehouse, stream):
    stream(
        live.count_city_activity,
        make_trip(1),
        make_trip(1),
        make_trip(None),
        make_trip(2, last_updated="INVALID"),
    )
    late_event = make_trip(
        3, last_updated="2024-02-26 08:59:59", trip_status="Cancelled", file_day=60
    )
    with stopped_after(live.CITY_ACTIVITY):
        stream(
            live.count_city_activity,
            make_trip(1, pickup_city="delhi", file_day=60),
            late_event,
        )
    stream(live.count_city_activity, late_event)
    expected_counts = [(1, 0, 1), (2, 1, 1), (2, 1, 1), (2, 1, 1), (1, 1, 0)]
    window_starts = [
        dt.datetime(2024, 2, 26, 8) + dt.timedelta(minutes=15 * i) for i in range(5)
    ]
    assert_rows(
        warehouse.read(live.CITY_ACTIVITY),
        [
            (start, "Delhi", *counts)
            for start, counts in zip(window_starts, expected_counts)
        ],
    )


def test_updates_are_enriched_with_dimensions_as_of_processing_time(
    spark, warehouse, stream
):
    for role in ROLES:
        store_people(
            warehouse,
            role,
            make_df(
                spark, role.schema, [make_person(role, 1), make_person(role, None)]
            ),
        )
    with stopped_after(forwarding.ENRICHED_UPDATES):
        stream(
            forwarding.enrich_updates,
            make_trip(1),
            make_trip(2, rider_id=None, driver_id=99),
        )
    store_people(
        warehouse,
        RIDER,
        make_df(spark, RIDER.schema, [make_person(RIDER, 1, rider_name="renamed")]),
    )
    stream(forwarding.enrich_updates, make_trip(1))
    enriched_df = warehouse.read(forwarding.ENRICHED_UPDATES).select(
        "trip_id", "rider_name", "driver_name"
    )
    assert_rows(
        enriched_df,
        [(1, "rider 1", "driver 1"), (2, None, None), (1, "renamed", "driver 1")],
    )


def test_rows_are_routed_by_per_file_lateness_cutoff(warehouse, stream):
    stream(
        forwarding.route_late_rows,
        make_trip(1, last_updated="2024-02-27"),
        make_trip(2, last_updated="2020"),
    )
    second_file_rows = [
        make_trip(3, file_day=2, last_updated="2024-02-26"),
        make_trip(4, file_day=2, last_updated="2024-02-25 23:59:59"),
        make_trip(5, file_day=2, last_updated=None),
        make_trip(6, file_day=2, last_updated="2024-03-10"),
    ]
    with stopped_at(forwarding.ARRIVAL_COUNTS):
        stream(forwarding.route_late_rows, *second_file_rows)
    stream(
        forwarding.route_late_rows, make_trip(7, file_day=2), make_trip(8, file_day=3)
    )

    assert_rows(
        warehouse.read(forwarding.ON_TIME_VERSIONS).select("trip_id"),
        [(1,), (2,), (3,), (6,), (7,)],
    )
    late_df = warehouse.read(forwarding.LATE_VERSIONS).select("trip_id", "arrival")
    assert_rows(late_df, [(4, "late"), (5, "untimed"), (8, "late")])
    expected = [
        (1, None, 2, 0, 0),
        (2, dt.datetime(2024, 2, 26), 3, 1, 1),
        (3, dt.datetime(2024, 3, 9), 0, 1, 0),
    ]
    assert_rows(
        warehouse.read(forwarding.ARRIVAL_COUNTS).drop("newest_update"), expected
    )
