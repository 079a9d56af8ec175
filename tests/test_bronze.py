"""Tests that the bronze layer preserves raw text and loads each file exactly once. All data is synthetic."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from farehouse.plans import bronze, ledger
from farehouse.plans.cleaning import get_current_trips
from farehouse.plans.gold import store_enriched_trips
from farehouse.plans.silver import run_silver
from farehouse.plans.tables import RAW_TRIPS, REJECTED_LINES, REJECTED_PEOPLE
from farehouse.schemas import FILE_LINES_SCHEMA, RIDER, ROLES, TRIP_COLUMNS
from farehouse.sources.deliveries import read_csv, write_csv
from farehouse.sources.extract import LOAD_DATE, read_feed, read_next_day_lines
from farehouse.sources.trip_lines import parse_trip_lines, read_lines
from tests.compare import assert_rows, get_query_plan, collect_rows, watching_writes
from tests.faults import stopped_at
from tests.made_up import (
    EDGE_CASE_STRINGS,
    format_csv_line,
    write_csv_delivery,
    make_file_lines,
    make_df,
    make_person,
    make_trip,
    make_trip_lines,
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CR LF"])
def test_load_export_preserves_source_text(warehouse, inbox, line_end):
    riders = [
        make_person(RIDER, rider_id, rider_name=text, last_updated=text)
        for rider_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    riders.append(dict.fromkeys(RIDER.columns))
    write_csv_delivery(inbox / "riders_full.csv", RIDER.columns, riders, line_end)
    loaded_df = bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE)
    assert_rows(
        loaded_df, [(*rider.values(), LOAD_DATE, "riders_full.csv") for rider in riders]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_load_export_handles_crlf_bom_quoted_header_and_blank_lines(
    warehouse, inbox, multiline
):
    header = ",".join(f'"{column}"' for column in RIDER.columns)
    (inbox / "riders_full.csv").write_bytes(
        f'{header}\r\n1,,,,,,x\r\n\r\n2,,,,,,"y"\r\n\r\n'.encode("utf-8-sig")
    )
    loaded_df = bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE, multiline)
    assert_rows(loaded_df.select("rider_id", "last_updated"), [(1, "x"), (2, "y")])
    assert not warehouse.table(REJECTED_PEOPLE[RIDER]).exists


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_rows_are_quarantined_once_with_raw_text(warehouse, inbox, multiline):
    bad_id_rows = [
        make_trip("T-7"),
        make_trip("T-8", pickup_city='a, "b"'),
        make_trip(" 9"),
        make_trip(10, driver_id="1.5"),
    ]
    write_csv_delivery(
        inbox / "trips_day_1.csv",
        TRIP_COLUMNS,
        [make_trip(1), make_trip(None), *bad_id_rows],
    )
    with (inbox / "trips_day_1.csv").open("a") as file:
        file.write(f"11,cut off\n12{',' * 12}surplus\n")
    with stopped_at(RAW_TRIPS):
        bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE, multiline)
    bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE, multiline)

    assert_rows(warehouse.read(RAW_TRIPS).select("trip_id"), [(1,), (None,)])
    expected = [
        ("bad_id", format_csv_line(row[column] for column in TRIP_COLUMNS))
        for row in bad_id_rows
    ]
    expected += [("field_count", "11,cut off"), ("field_count", f"12{',' * 12}surplus")]
    actual = collect_rows(warehouse.read(REJECTED_LINES).select("problem", "line_text"))
    assert sorted(
        (problem, text.removesuffix("\n")) for problem, text in actual
    ) == sorted(expected)


def test_export_quarantine_contains_only_latest_rejected_rows(warehouse, inbox):
    for ids, expected_rejected in (([1, "R-2"], [("rider R-2", "bad_id")]), ([1], [])):
        write_csv_delivery(
            inbox / "riders_full.csv",
            RIDER.columns,
            [make_person(RIDER, rider_id) for rider_id in ids],
        )
        assert_rows(
            bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE).select(
                "rider_id"
            ),
            [(1,)],
        )
        assert_rows(
            warehouse.read(REJECTED_PEOPLE[RIDER]).select("rider_name", "problem"),
            expected_rejected,
        )


def test_new_file_is_loaded_into_existing_day_partition(spark, warehouse, inbox):
    write_csv_delivery(inbox / "trips_day_1.csv", TRIP_COLUMNS, [make_trip(1)])
    bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    bronze.load_trip_lines(
        warehouse,
        make_df(
            spark, FILE_LINES_SCHEMA, make_trip_lines("fix_0001.csv", [make_trip(9)])
        ),
        LOAD_DATE,
        2,
    )
    write_csv_delivery(inbox / "trips_day_2.csv", TRIP_COLUMNS, [make_trip(2)])
    assert bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE) == [
        "trips_day_2.csv"
    ]
    assert_rows(
        warehouse.read(RAW_TRIPS).select("trip_id", "file_day"),
        [(1, 1), (9, 2), (2, 2)],
    )


def test_withdrawn_file_is_reloaded_only_after_readmit(warehouse, inbox):
    write_csv_delivery(inbox / "trips_day_1.csv", TRIP_COLUMNS, [make_trip(1)])
    bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    bronze.remove_day(warehouse, 1)
    assert bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE) == []
    write_csv_delivery(inbox / "trips_day_1.csv", TRIP_COLUMNS, [make_trip(2)])
    ledger.readmit_day(warehouse, 1)
    assert bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE) == [
        "trips_day_1.csv"
    ]
    assert_rows(warehouse.read(RAW_TRIPS).select("trip_id"), [(2,)])


def test_daily_load_parses_once_and_skips_old_partitions(spark, warehouse):
    def load_day(day: int) -> None:
        lines_df = make_df(
            spark,
            FILE_LINES_SCHEMA,
            make_trip_lines(f"{day}.csv", [make_trip(day), make_trip("T-1")]),
        )
        bronze.load_trip_lines(warehouse, lines_df.repartition(2), LOAD_DATE, day)

    load_day(1)
    load_day(2)
    for file in warehouse.table(RAW_TRIPS).read([1]).inputFiles():
        Path(file.removeprefix("file://")).write_bytes(
            b"unreadable, so that reading it would fail"
        )
    plans = []
    with watching_writes(plans.append):
        load_day(3)
    load_day(1)
    assert sum("Generate inline" in plan for plan in plans) == 1
    assert len(warehouse.table(RAW_TRIPS).read().inputFiles()) == 3


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    schema = "first string, last string"
    rows = [(text, text) for text in [*EDGE_CASE_STRINGS, None]]
    write_csv(make_df(spark, schema, [*rows, ("", "")]), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), schema), [*rows, (None, None)])


def test_load_export_overwrites_previous_export(warehouse, inbox):
    for ids in ([1, 2], [2, 2, None]):
        write_csv_delivery(
            inbox / "riders_full.csv",
            RIDER.columns,
            [make_person(RIDER, rider_id) for rider_id in ids],
        )
        loaded_df = bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE)
    assert_rows(loaded_df.select("rider_id"), [(2,), (2,), (None,)])


@pytest.mark.parametrize("multiline", [True, False])
def test_only_new_trip_files_are_appended(warehouse, inbox, multiline):
    (inbox / "notes.txt").write_text("not a delivery")
    for name in ("trips_day_2.csv", "trips_day_10.csv"):
        write_csv_delivery(inbox / name, TRIP_COLUMNS, [make_trip(1), make_trip(1)])
        assert bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE, multiline) == [
            name
        ]
    assert bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE, multiline) == []
    expected = [(1, "trips_day_2.csv", 2), (1, "trips_day_10.csv", 10)] * 2
    assert_rows(
        warehouse.read(RAW_TRIPS).select("trip_id", "file_name", "file_day"), expected
    )


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (TRIP_COLUMNS[:-1], "trips_day_2.csv lacks the columns last_updated"),
        ((*TRIP_COLUMNS, "tip"), "no column tip"),
    ],
    ids=["missing", "new"],
)
def test_later_file_with_schema_mismatch_is_rejected_entirely(
    warehouse, inbox, header, complaint
):
    write_csv_delivery(inbox / "trips_day_1.csv", TRIP_COLUMNS, [make_trip(1)])
    bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    write_csv_delivery(inbox / "trips_day_2.csv", header, [make_trip(2, tip="5")])
    with pytest.raises(ValueError, match=complaint):
        bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    assert_rows(warehouse.read(RAW_TRIPS).select("trip_id"), [(1,)])


def test_part_files_with_mismatched_headers_are_rejected(warehouse, inbox):
    (inbox / "trips_day_1.csv").mkdir()
    write_csv_delivery(
        inbox / "trips_day_1.csv" / "a.csv", TRIP_COLUMNS, [make_trip(1)]
    )
    write_csv_delivery(
        inbox / "trips_day_1.csv" / "b.csv", sorted(TRIP_COLUMNS), [make_trip(2)]
    )
    with pytest.raises(Exception, match="trips_day_1.csv"):
        bronze.load_trip_files(warehouse, str(inbox), LOAD_DATE)
    assert_rows(warehouse.read(RAW_TRIPS), [])


def test_load_export_rejects_empty_file(warehouse, inbox):
    (inbox / "riders_full.csv").touch()
    with pytest.raises(ValueError, match="lacks the columns"):
        bronze.load_export(warehouse, RIDER, str(inbox), LOAD_DATE)


def test_extra_columns_propagate_to_enriched_trips(spark, warehouse, inbox):
    for role in ROLES:
        write_csv_delivery(
            inbox / role.export_file,
            ["tier", *sorted(role.columns)],
            [make_person(role, 1, tier=role.name)],
        )
    write_csv_delivery(inbox / "trips_day_1.csv", sorted(TRIP_COLUMNS), [make_trip(1)])
    write_csv_delivery(
        inbox / "trips_day_2.csv",
        ["promo code", *TRIP_COLUMNS],
        [make_trip(2) | {"promo code": "007"}],
    )
    bronze.run_bronze(warehouse, str(inbox), LOAD_DATE)
    bronze.load_trip_lines(
        warehouse,
        make_df(spark, FILE_LINES_SCHEMA, make_trip_lines("later.csv", [make_trip(3)])),
        LOAD_DATE,
        3,
    )
    run_silver(warehouse)
    enriched_df = store_enriched_trips(warehouse).select(
        "trip_id", "promo_code", "fare_amount", "rider_tier", "driver_tier"
    )
    assert_rows(
        enriched_df,
        [
            (*id_and_promo, 100.0, "rider", "driver")
            for id_and_promo in [(1, None), (2, "007"), (3, None)]
        ],
    )


def test_rerun_resumes_interrupted_load(warehouse, inbox):
    for role in ROLES:
        write_csv_delivery(
            inbox / role.export_file, role.columns, [make_person(role, 1)]
        )
    for day in (1, 2, 3):
        write_csv_delivery(
            inbox / f"trips_day_{day}.csv",
            TRIP_COLUMNS,
            [make_trip(None)] + [make_trip(day)] * day,
        )
    with stopped_at(RAW_TRIPS, after_writes=2):
        bronze.run_bronze(warehouse, str(inbox), LOAD_DATE)
    assert len(warehouse.table(RAW_TRIPS).partitions) == 2
    bronze.run_bronze(warehouse, str(inbox), LOAD_DATE)
    expected_exports = [
        ("riders_raw", "riders_full.csv", 1, 0),
        ("drivers_raw", "drivers_full.csv", 1, 0),
    ]
    expected_trips = [
        ("trips_raw", f"trips_day_{day}.csv", day + 1, 1) for day in (1, 2, 3)
    ]
    assert_rows(bronze.summarise_bronze(warehouse), expected_exports + expected_trips)


def test_parse_trip_lines_reports_first_error_per_line(spark):
    texts = [
        " PICKUP_CITY ,Promo,Trip_ID",
        '"Pune, ""West""",x,1',
        "",
        '"open,x,2',
        "Agra",
        "Agra,x,3,4",
        "Agra,x,T-5",
    ]
    lines = [
        *make_file_lines("a.csv", texts),
        *make_file_lines("b.csv", ["Agra,x,6"], first_line=2),
    ]
    parsed_df = parse_trip_lines(make_df(spark, FILE_LINES_SCHEMA, lines))
    expected = [
        ("a.csv", 2, 1, 'Pune, "West"', None),
        ("a.csv", 4, None, None, "quoting"),
        ("a.csv", 5, None, "Agra", "field_count"),
        ("a.csv", 6, 3, "Agra", "field_count"),
        ("a.csv", 7, None, "Agra", "bad_id"),
        ("b.csv", 2, None, None, "header"),
    ]
    assert_rows(
        parsed_df.select("file_name", "line_no", "trip_id", "pickup_city", "problem"),
        expected,
    )


def test_load_trip_lines_is_idempotent_after_interruption(spark, warehouse):
    lines_df = make_df(
        spark, FILE_LINES_SCHEMA, make_file_lines("a.csv", ["trip_id", "1", "T-2"])
    )
    with stopped_at(RAW_TRIPS):
        bronze.load_trip_lines(warehouse, lines_df, LOAD_DATE, 1)
    for _ in range(2):
        bronze.load_trip_lines(warehouse, lines_df, LOAD_DATE, 1)
    assert_rows(
        warehouse.read(RAW_TRIPS).select("trip_id", "line_no", "file_day"), [(1, 2, 1)]
    )
    assert_rows(
        warehouse.read(REJECTED_LINES).select("line_text", "problem", "file_day"),
        [("T-2", "bad_id", 1)],
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, small_extract):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    valid_df = parse_trip_lines(read_next_day_lines(session, small_extract)).where(
        "problem IS NULL"
    )
    for df in (valid_df, get_current_trips(read_feed(session, small_extract))):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                    ),
                )
            )
            < 8000
        )


def test_read_lines_preserves_line_numbers_across_file_splits(spark, inbox):
    files = {
        "long.csv": [
            f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 3000)
        ],
        "short.csv": ["only"],
    }
    for name, texts in files.items():
        (inbox / name).write_text("\n".join(texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    expected = [
        tuple(line.values())
        for name, texts in files.items()
        for line in make_file_lines(name, texts)
    ]
    assert_rows(read_lines(session, f"{inbox}/*.csv"), expected)


def test_write_csv_splits_large_output_into_ordered_part_files(spark, inbox):
    write_csv(spark.range(250_000, numPartitions=1), str(inbox / "ids.csv"))
    parts = [part.read_text().split() for part in sorted(inbox.glob("ids.csv/part-*"))]
    assert [(part[0], len(part) - 1) for part in parts] == [
        ("id", 100_000),
        ("id", 100_000),
        ("id", 50_000),
    ]
    assert [int(line) for part in parts for line in part[1:]] == list(range(250_000))
