"""Tests that erased riders are removed from every table and never re-ingested. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse.plans import (
    bronze,
    gold,
    maintenance,
    medallion,
    people_history,
    silver,
    star,
)
from farehouse.plans.erased import ERASED_RIDERS
from farehouse.plans.erasure import list_stale_folders, erase_riders
from farehouse.plans.tables import (
    CLEAN_PEOPLE,
    CLEAN_TRIPS,
    RAW_TRIPS,
    REJECTED_LINES,
    REJECTED_PEOPLE,
)
from farehouse.reports.catalog import REPORTS
from farehouse.schemas import DRIVER, FILE_LINES_SCHEMA, RIDER, ROLES, TRIP_COLUMNS
from farehouse.sources.extract import LOAD_DATE
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.forwarding import ingest_trips
from farehouse.streaming.sources import read_delivery_stream
from tests.compare import assert_rows, collect_rows
from tests.faults import stopped_after
from tests.made_up import (
    write_csv_delivery,
    make_file_lines,
    make_df,
    make_person,
    make_raw_df,
    make_trip,
)
from tests.test_medallion import read_tables

ERASED_RIDER_ID = 987_654_321


def erase_test_rider(warehouse: Warehouse):
    return erase_riders(
        warehouse,
        make_df(
            warehouse.spark,
            "rider_id long",
            [(ERASED_RIDER_ID,), (ERASED_RIDER_ID,), (None,)],
        ),
    )


def find_datasets_containing_rider(warehouse: Warehouse) -> set[str]:
    """Return the names of tables and releases with the erased rider's ID in any file, current or stale."""
    root = Path(warehouse.root.path.removeprefix("file:"))
    file_contents = {
        file: str(pq.ParquetFile(file).read().to_pylist())
        for file in root.rglob("*.parquet")
    }
    file_contents |= {file: file.read_text() for file in root.rglob("*.csv")}
    return {
        file.relative_to(root).parts[1]
        for file, text in file_contents.items()
        if str(ERASED_RIDER_ID) in text
    }


def test_interrupted_erasure_resumes_and_removes_all_rider_data(warehouse, inbox):
    riders = [
        make_person(RIDER, rider_id)
        for rider_id in (1, ERASED_RIDER_ID, ERASED_RIDER_ID, None)
    ]
    tied_versions = [
        make_trip(1, rider_id=ERASED_RIDER_ID, fare_amount="10"),
        make_trip(1, fare_amount="20"),
    ]
    other_trips = [
        make_trip(2, rider_id=ERASED_RIDER_ID),
        make_trip(None, rider_id=ERASED_RIDER_ID, last_updated=None),
        make_trip("T-3", rider_id=ERASED_RIDER_ID),
    ]
    write_csv_delivery(inbox / RIDER.export_file, RIDER.columns, riders)
    write_csv_delivery(
        inbox / DRIVER.export_file, DRIVER.columns, [make_person(DRIVER, 1)]
    )
    write_csv_delivery(
        inbox / "trips_day_1.csv", TRIP_COLUMNS, tied_versions + other_trips
    )
    medallion.run_all(warehouse, str(inbox), LOAD_DATE)
    people_by_role = {role: warehouse.read(CLEAN_PEOPLE[role]) for role in ROLES}
    star.load_star(warehouse, warehouse.read(CLEAN_TRIPS), people_by_role, 1)
    people_history.merge_into_history(
        warehouse, RIDER, people_by_role[RIDER], LOAD_DATE
    )
    assert {
        "dim_rider",
        "rider_history",
        REJECTED_LINES.name,
    } < find_datasets_containing_rider(warehouse)

    with stopped_after(CLEAN_TRIPS):
        erase_test_rider(warehouse)
    expected_audit = [
        ("riders_raw", 4, 2, 2, 0, 1),
        ("trips_raw", 4, 4, 3, 0, 3),
        ("riders_clean", 3, 2, 1, 0, 1),
        ("trips_clean", 3, 3, 3, 0, 2),
        ("trips_enriched", 3, 3, 3, 0, 2),
        ("report_rider_payment_preference", 1, 2, 1, 0, 1),
        ("report_repeat_payment_behavior", 1, 2, 1, 0, 1),
    ]
    assert_rows(erase_test_rider(warehouse), expected_audit)
    trips_df = warehouse.read(CLEAN_TRIPS).select("trip_id", "rider_id", "fare_amount")
    assert_rows(trips_df, [(1, 1, 20.0), (2, None, 100.0), (None, None, 100.0)])
    star.check_references(
        warehouse.read(star.TRIP_FACTS), RIDER, warehouse.read(star.DIMENSIONS[RIDER])
    )
    assert (
        find_datasets_containing_rider(warehouse) == {ERASED_RIDERS.name}
        and list_stale_folders(warehouse) == []
    )

    versions_before = [table.version for table in warehouse.stored_tables()]
    assert_rows(erase_test_rider(warehouse), expected_audit)
    assert [table.version for table in warehouse.stored_tables()] == versions_before

    tables_after_erasure = read_tables(warehouse, medallion.ALL_TABLES)
    silver.refresh_trips(warehouse, whole_history=True)
    medallion.run_all(warehouse, str(inbox), LOAD_DATE)
    assert read_tables(warehouse, medallion.ALL_TABLES) == tables_after_erasure
    assert find_datasets_containing_rider(warehouse) == {ERASED_RIDERS.name}


def test_later_loads_do_not_reingest_erased_rider(large_scale, inbox):
    warehouse = Warehouse.scratch(large_scale)
    erase_test_rider(warehouse)
    write_csv_delivery(
        inbox / "trips_day_1.csv",
        TRIP_COLUMNS,
        [make_trip(1, rider_id=ERASED_RIDER_ID)] * 30,
    )
    stream_writer = ingest_trips(
        warehouse, read_delivery_stream(large_scale, str(inbox), LOAD_DATE)
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    write_csv_delivery(
        inbox / "trips_day_2.csv",
        TRIP_COLUMNS,
        [
            make_trip(2, rider_id=ERASED_RIDER_ID),
            make_trip(3),
            make_trip("T-4", rider_id=ERASED_RIDER_ID),
        ],
    )
    bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    lines = make_file_lines(
        "a.csv",
        ["trip_id,rider_id", f"5,{ERASED_RIDER_ID}", f'6,"{ERASED_RIDER_ID}', '7,"1'],
    )
    bronze.load_trip_lines(
        warehouse, make_df(large_scale, FILE_LINES_SCHEMA, lines), LOAD_DATE, 3
    )
    write_csv_delivery(
        inbox / RIDER.export_file,
        RIDER.columns,
        [
            make_person(RIDER, rider_id)
            for rider_id in (1, ERASED_RIDER_ID, f" {ERASED_RIDER_ID}", "R-2")
        ],
    )
    assert_rows(
        bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE).select("rider_id"),
        [(1,)],
    )
    assert_rows(
        warehouse.read(REJECTED_PEOPLE[RIDER]).select("rider_name"), [("rider R-2",)]
    )

    expected = [(1, None)] * 30 + [(2, None), (3, 1), (5, None)]
    assert_rows(warehouse.read(RAW_TRIPS).select("trip_id", "rider_id"), expected)
    rejected_df = warehouse.read(REJECTED_LINES).select("problem", "line_text")
    assert_rows(rejected_df, [("bad_id", None), ("quoting", None), ("quoting", '7,"1')])
    assert find_datasets_containing_rider(warehouse) == {ERASED_RIDERS.name}


def test_erasure_preserves_overrides_and_incremental_reports(spark, warehouse):
    warehouse.table(RAW_TRIPS).append(
        make_raw_df(spark, make_trip(1, rider_id=ERASED_RIDER_ID), make_trip(2))
    )
    silver.refresh_trips(warehouse)
    older_version = {"fare_amount": "50", "last_updated": "2024-02-26 08:45:00"}
    maintenance.override_trips(
        warehouse,
        make_raw_df(
            spark,
            make_trip(1, rider_id=ERASED_RIDER_ID, **older_version),
            make_trip(2, **older_version),
        ),
    )
    gold.refresh_payment_trend(warehouse)
    erase_test_rider(warehouse)

    warehouse.table(RAW_TRIPS).append(make_raw_df(spark, make_trip(3, file_day=2)))
    silver.refresh_trips(warehouse)
    trips_df = warehouse.read(CLEAN_TRIPS).select("trip_id", "rider_id", "fare_amount")
    assert_rows(trips_df, [(1, None, 50.0), (2, 1, 50.0), (3, 1, 100.0)])
    assert collect_rows(
        gold.refresh_payment_trend(warehouse).select("trip_count", "daily_revenue")
    ) == [(3, 200.0)]


def test_stale_files_from_another_run_are_listed_but_not_deleted(spark, warehouse):
    warehouse.table(RAW_TRIPS).append(
        make_raw_df(spark, make_trip(1, rider_id=ERASED_RIDER_ID))
    )
    [file] = warehouse.read(RAW_TRIPS).inputFiles()
    reopened_warehouse = Warehouse(spark, warehouse.root.path, namespace_prefix=None)
    erase_test_rider(reopened_warehouse)
    [stale_folder] = list_stale_folders(reopened_warehouse)
    assert (
        Path(stale_folder.removeprefix("file:"))
        in Path(file.removeprefix("file:")).parents
    )
    assert find_datasets_containing_rider(reopened_warehouse) == {
        ERASED_RIDERS.name,
        RAW_TRIPS.name,
    }
    assert_rows(
        reopened_warehouse.read(RAW_TRIPS).select("trip_id", "rider_id"), [(1, None)]
    )


@pytest.mark.parametrize(
    "change, rebuilt",
    [("riders only", 2), ("another winner", 18), ("a later delivery", 18)],
)
def test_erasure_rebuilds_only_potentially_affected_reports(
    spark, warehouse, change, rebuilt
):
    for role in ROLES:
        bronze.store_export(
            warehouse,
            role,
            make_df(spark, role.schema, [make_person(role, 1)]),
            LOAD_DATE,
        )
    other_trip = make_trip(1 if change == "another winner" else 2, fare_amount="20")
    warehouse.table(RAW_TRIPS).append(
        make_raw_df(spark, make_trip(1, rider_id=ERASED_RIDER_ID), other_trip)
    )
    silver.run_silver(warehouse)
    gold.run_gold(warehouse)
    if change == "a later delivery":
        warehouse.table(RAW_TRIPS).append(make_raw_df(spark, make_trip(3, file_day=2)))

    erase_test_rider(warehouse)
    assert (
        sum(
            bool(warehouse.table(report.table).partitions_changed_since(1))
            for report in REPORTS
        )
        == rebuilt
    )
    expected_revenue = {
        "riders only": 120.0,
        "another winner": 20.0,
        "a later delivery": 220.0,
    }[change]
    assert_rows(
        warehouse.read(REPORTS[0].table).select("total_revenue"), [(expected_revenue,)]
    )
    assert gold.is_current(warehouse)
    assert find_datasets_containing_rider(warehouse) == {ERASED_RIDERS.name}
