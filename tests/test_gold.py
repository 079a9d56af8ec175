"""Tests for gold reports built from the warehouse layers: results, publishing and query plans."""

from __future__ import annotations

import csv
import datetime as dt
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from farehouse.plans import bronze, gold, silver
from farehouse.plans.inputs import open_inputs
from farehouse.plans.tables import CLEAN_TRIPS, ENRICHED_TRIPS
from farehouse.quality import sql as quality_sql
from farehouse.queries import QUERIES
from farehouse.reports import definitions, publish
from farehouse.reports import sql as reports_sql
from farehouse.reports.catalog import REPORTS
from farehouse.reports.measures import with_measures
from farehouse.sources.deliveries import write_csv
from farehouse.sources.extract import LOAD_DATE
from farehouse.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    collect_rows,
    watching_writes,
)
from tests.made_up import make_raw_df, make_trip, make_trips_df


@pytest.fixture(scope="module")
def built(large_scale, awkward_extract) -> Warehouse:
    warehouse = Warehouse.scratch(large_scale)
    bronze.import_extract(warehouse, awkward_extract, LOAD_DATE)
    silver.run_silver(warehouse)
    gold.run_gold(warehouse)
    return warehouse


def read_section(warehouse: Warehouse, name: str) -> list[dict]:
    rows = []
    for part in sorted(
        Path(
            publish.get_latest_release(warehouse).path.removeprefix("file:"), name
        ).glob("part-*")
    ):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.table.name)
def test_stored_report_matches_sql_and_is_published_in_sort_order(
    built, awkward_extract, report
):
    report_df = built.read(report.table)
    assert_matches_sql(
        report_df, awkward_extract, getattr(reports_sql, report.table.name.upper())
    )

    rows = [dict(zip(report_df.columns, row)) for row in collect_rows(report_df)]
    sort_columns = [sort_key.removeprefix("-") for sort_key in report.listing]
    for sort_key, column in zip(reversed(report.listing), reversed(sort_columns)):
        rows.sort(
            key=lambda row, column=column: (row[column] is not None, row[column]),
            reverse=sort_key != column,
        )
    expected = [
        ["" if row[column] is None else str(row[column]) for column in sort_columns]
        for row in rows
    ]
    assert [
        [row[column] for column in sort_columns]
        for row in read_section(built, report.table.name)
    ] == expected
    assert {
        "report_name": report.table.name,
        "row_count": str(len(rows)),
    } in read_section(built, "manifest")


def test_failed_publish_keeps_previous_release_current(built):
    def failing_write(df, path):
        if path.endswith("report_late_data"):
            raise OSError("disk full")
        write_csv(df, path)

    previous_release = publish.get_latest_release(built).path
    manifest = read_section(built, "manifest")
    with patch.object(publish, "write_csv", failing_write), pytest.raises(OSError):
        publish.publish_reports(built)
    assert publish.get_latest_release(built).path == previous_release
    assert_rows(
        publish.publish_reports(built),
        [(row["report_name"], int(row["row_count"])) for row in manifest],
    )
    assert publish.get_latest_release(built).path != previous_release


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("report_driver_performance", reports_sql.REPORT_DRIVER_PERFORMANCE),
        ("city_spelling_audit", quality_sql.CITY_SPELLING_AUDIT),
        ("trip_rule_quarantine", quality_sql.TRIP_RULE_QUARANTINE),
    ],
    ids=["report", "raw audit", "clean audit"],
)
def test_named_queries_run_against_warehouse(spark, built, awkward_extract, name, sql):
    assert_matches_sql(QUERIES[name](spark, built.root.path), awkward_extract, sql)


def test_warehouse_report_prunes_columns_and_pushes_down_filters(spark, built):
    report_df = definitions.daily_revenue(
        with_measures(open_inputs(spark, built.root.path).trips())
    )
    plan = get_query_plan(report_df, "formatted")
    assert (
        "ReadSchema: struct<trip_start_time:timestamp,fare_amount:double,trip_status:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*\(trip_status,COMPLETED\)", plan)
    assert get_query_plan(report_df).count("Exchange") == 1


def test_large_report_is_published_as_multiple_part_files(built):
    assert (
        len((publish.get_latest_release(built) / "report_late_data").names("part-*"))
        > 1
    )


def test_payment_distribution_uses_single_scan(spark, small_extract):
    plan = get_query_plan(
        definitions.payment_distribution(
            with_measures(open_inputs(spark, small_extract).trips())
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("hashpartitioning(trip_id") == 1


MONDAY = dt.date(2024, 2, 26)
TUESDAY = dt.date(2024, 2, 27)
EXPECTED_RESULTS = {
    definitions.daily_revenue: [(MONDAY, 150.0), (TUESDAY, 10.0)],
    definitions.status_distribution: [("COMPLETED", 3), ("CANCELLED", 1)],
    definitions.driver_performance: [
        (1, "Driver 1", 3, 180.0),
        (2, "Driver 2", 1, 10.0),
    ],
    definitions.city_demand: [("Delhi", 3), ("Pune", 1)],
    definitions.trip_insights: [(3.75, 47.5)],
    definitions.trip_growth: [(MONDAY, 3, None, None), (TUESDAY, 1, 3, -66.67)],
    definitions.cancellation_rate: [(MONDAY, 3, 1, 33.33), (TUESDAY, 1, 0, 0.0)],
    definitions.late_data: [
        (2, MONDAY, dt.datetime(2024, 2, 29), "COMPLETED", 50.0, 3)
    ],
    definitions.daily_payment_trend: [
        (MONDAY, "Cash", 1, 100.0),
        (MONDAY, "Upi", 2, 80.0),
        (TUESDAY, "Cash", 1, 10.0),
    ],
    definitions.rider_payment_preference: [
        (1, "Rider 1", "Upi", 2),
        (2, "Rider 2", "Cash", 1),
    ],
    definitions.repeat_payment_behavior: [
        (1, "Rider 1", "Upi", 2, 1),
        (1, "Rider 1", "Cash", 1, 2),
        (2, "Rider 2", "Cash", 1, 1),
    ],
    definitions.driver_earnings_by_payment: [
        (1, "Driver 1", "Cash", 100.0),
        (1, "Driver 1", "Upi", 80.0),
        (2, "Driver 2", "Cash", 10.0),
    ],
    definitions.city_payment_preference: [
        ("Delhi", "Cash", 1),
        ("Delhi", "Upi", 2),
        ("Pune", "Cash", 1),
    ],
    definitions.avg_fare_by_payment: [("Cash", 55.0), ("Upi", 40.0)],
    definitions.peak_hour_payment: [(8, "Cash", 1), (8, "Upi", 2), (23, "Cash", 1)],
}


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_expected_results(spark, report):
    trips_df = make_trips_df(
        spark,
        make_trip(1),
        make_trip(2, fare_amount="50", payment_method="UPI", last_updated="2024-02-29"),
        make_trip(
            3,
            fare_amount="30",
            payment_method="upi",
            distance_km=None,
            trip_status="Cancelled",
            pickup_city="delhi",
        ),
        make_trip(
            4,
            fare_amount="10",
            rider_id=2,
            driver_id=2,
            pickup_city="Pune",
            trip_start_time="2024-02-27 23:59",
        ),
    )
    enriched_df = trips_df.selectExpr(
        "*",
        "'Rider ' || rider_id AS rider_name",
        "'Driver ' || driver_id AS driver_name",
    )
    assert_rows(report(with_measures(enriched_df)), EXPECTED_RESULTS[report])


def test_day_over_day_revenue_matches_expected_results(spark):
    trips_df = make_trips_df(
        spark,
        make_trip(1, trip_start_time="INVALID", fare_amount="80"),
        make_trip(2, trip_start_time="2024-02-26", fare_amount="100.10"),
        make_trip(
            3, trip_start_time="2024-02-27", fare_amount="500", trip_status="Cancelled"
        ),
        make_trip(4, trip_start_time="2024-02-28", fare_amount="N/A"),
        make_trip(5, trip_start_time="2024-02-29", fare_amount="-5"),
    )
    expected = [
        (None, 80.0, None, None, None),
        (dt.date(2024, 2, 26), 100.1, 80.0, 20.1, 25.13),
        (dt.date(2024, 2, 28), 0.0, 100.1, -100.1, -100.0),
        (dt.date(2024, 2, 29), -5.0, 0.0, -5.0, None),
    ]
    assert_rows(definitions.dod_revenue(with_measures(trips_df)), expected)


def test_null_id_trip_is_included_in_sums_but_not_trip_counts(spark):
    null_id_trip = make_trip(None, payment_method="UPI", trip_status="cancelled")
    measures_df = with_measures(
        make_trips_df(spark, make_trip(1), make_trip(2), null_id_trip)
    )
    assert_rows(
        definitions.payment_distribution(measures_df),
        [("Cash", 2, 200.0, 66.67), ("Upi", 0, 100.0, 0.0)],
    )
    assert_rows(
        definitions.cancellation_by_payment(measures_df),
        [("Cash", 2, 0, 0.0), ("Upi", 0, 1, None)],
    )


def test_refresh_rewrites_only_affected_date_partitions(spark, warehouse):
    def merge_and_refresh(*trips):
        silver.merge_trip_versions(
            warehouse.table(CLEAN_TRIPS), make_raw_df(spark, *trips)
        )
        gold.refresh_payment_trend(warehouse)
        return warehouse.table(gold.PAYMENT_TREND_BY_DATE)

    before = merge_and_refresh(
        make_trip(1),
        make_trip(2, trip_start_time="2024-02-27"),
        make_trip(3, trip_start_time=None),
    )
    stale_trip = make_trip(1, file_day=2, last_updated="2024-01-01")
    moved_trip = make_trip(2, file_day=2, trip_start_time=None)
    after = merge_and_refresh(stale_trip, moved_trip)
    assert (
        after.read(["2024-02-26"]).inputFiles()
        == before.read(["2024-02-26"]).inputFiles()
    )
    expected = [(dt.date(2024, 2, 26), "Cash", 1, 100.0), (None, "Cash", 2, 200.0)]
    assert_rows(
        after.read().select(
            "trip_date", "payment_method", "trip_count", "daily_revenue"
        ),
        expected,
    )


def test_rider_and_driver_summaries_aggregate_only_required_columns(spark, warehouse):
    trips_df = make_trips_df(spark, make_trip(1)).selectExpr(
        "*", "string(rider_id) rider_name", "string(driver_id) driver_name"
    )
    enriched = warehouse.table(ENRICHED_TRIPS).overwrite(trips_df)
    plans = []
    with watching_writes(plans.append):
        gold.store_reports(warehouse, enriched)
    summary_plans = [plan for plan in plans if "isnotnull(trip_id" in plan]
    [rider_plan], [driver_plan] = (
        [plan for plan in summary_plans if column in plan]
        for column in ("rider_name", "driver_name")
    )
    assert (
        "fare_amount" not in rider_plan
        and "distance_km" not in rider_plan + driver_plan
    )
