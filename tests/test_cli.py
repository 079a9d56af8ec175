"""End-to-end CLI tests covering the first daily loads of a new warehouse. All input files are synthetic."""

from __future__ import annotations

import uuid

import pytest

from farehouse.cli import main
from farehouse.schemas import ROLES, TRIP_COLUMNS
from tests.compare import assert_rows, collect_rows
from tests.made_up import write_csv_delivery, make_person, make_trip


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def farehouse(spark, tmp_path, root):
    def run_command(command: str, *args: object):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([command, root, *map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_load_correct_and_roll_back(farehouse, root, inbox):
    for role in ROLES:
        write_csv_delivery(
            inbox / role.export_file, role.columns, [make_person(role, 1)]
        )
    write_csv_delivery(
        inbox / "trips_day_1.csv",
        TRIP_COLUMNS,
        [make_trip(1), make_trip(1), make_trip(2)],
    )
    row_counts = {
        name: count
        for _, name, count in collect_rows(
            farehouse("run", inbox, "--load-date", "2024-02-27")
        )
    }
    assert len(row_counts) == 25 and (
        row_counts["trips_raw"],
        row_counts["trips_enriched"],
    ) == (3, 2)

    write_csv_delivery(
        inbox / "trips_day_2_a.csv",
        sorted(TRIP_COLUMNS),
        [make_trip(2, fare_amount="50"), make_trip("T-3")],
    )
    assert (
        farehouse("next-day", inbox, 2, "trips_day_2_*.csv", "--single-line").count()
        == 18
    )
    assert_rows(
        farehouse("sql", "SELECT total_revenue FROM gold.report_daily_revenue"),
        [(150.0,)],
    )

    assert_rows(farehouse("withdraw", 2).select("trip_id", "repair"), [(2, "restored")])
    assert_rows(
        farehouse("query", "report_driver_performance"), [(1, "driver 1", 2, 200.0)]
    )
    assert_rows(
        farehouse("history"),
        [("silver", "rider_history", 1), ("silver", "driver_history", 1)],
    )
    assert_rows(
        farehouse("star", 1),
        [
            ("gold", "dim_rider", 2),
            ("gold", "dim_driver", 2),
            ("gold", "fact_trips", 2),
        ],
    )

    main(["readmit", root, "2"])
    assert_rows(farehouse("sql", "SELECT * FROM bronze.withdrawn_files"), [])


def test_stream_leaves_no_stale_folders_until_rider_is_erased(
    farehouse, root, inbox, capsys
):
    for day in (1, 2):
        write_csv_delivery(
            inbox / f"trips_day_{day}.csv",
            TRIP_COLUMNS,
            [make_trip(1), make_trip(day + 1)],
        )
        main(["stream", root, str(inbox), "drop-resends", "--single-line"])
    main(["unused", root])
    assert capsys.readouterr().out == ""
    assert_rows(
        farehouse("sql", "SELECT trip_id FROM bronze.trips_distinct"),
        [(1,), (2,), (3,)],
    )

    write_csv_delivery(inbox / "requests.csv", ["rider_id"], [{"rider_id": 1}])
    assert farehouse("erase", inbox / "requests.csv").count() == 7
    assert_rows(
        farehouse("sql", "SELECT rider_id FROM bronze.trips_distinct"), [(None,)] * 3
    )
    main(["unused", root])
    assert capsys.readouterr().out.count("trips_distinct") == 2


def test_unknown_query_exits_and_lists_valid_names(root, capsys):
    with pytest.raises(SystemExit):
        main(["query", root, "no_such_query"])
    assert "report_daily_revenue" in capsys.readouterr().err
