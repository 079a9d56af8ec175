"""Test data factories for rows and full extracts. All names, trips and corrupted values are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.plans.bronze import add_feed_audit_columns
from farehouse.plans.cleaning import clean_versions, get_current_trips
from farehouse.schemas import (
    DRIVER,
    FILE_LINES_SCHEMA,
    RIDER,
    TRIP_COLUMNS,
    TRIP_FEED_SCHEMA,
    Role,
)
from farehouse.sources.extract import LOAD_DATE

SCHEMAS = {
    "trip_feed": TRIP_FEED_SCHEMA,
    "trip_csv_lines": FILE_LINES_SCHEMA,
    "rider_export": RIDER.schema,
    "rider_export_next": RIDER.schema,
    "driver_export": DRIVER.schema,
    "driver_export_next": DRIVER.schema,
}

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    '",',
    "line\nbreak",
    "\n",
    "carriage\rreturn",
    "both\r\nends",
    "back\\slash\\",
    '\\"',
    " padded ",
    "  ",
    "\ttab",
    "#hash",
    "null",
    "nul\x00byte",
    'quoted"\x00nul',
    "broken\n\x00nul",
    "\ufeffmark and\u2028separator",
    "\\N",
    "Vélpur",
    "नगर 🚕",
    "long " * 900,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "INVALID",
    "26/02/2024 08:05",
    "2024-13-01 00:00:00",
    "2024-02-30",
    "08:05:09",
    "0000-01-01",
]
_EDGE_CASE_TIMESTAMPS = [
    "2024",
    "2024-2",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
    "1500-06-01",
    "2024-2-27 1:2:3",
]
_INVALID_NUMBERS = [None, "", "N/A", "NaN", "Infinity", "1e999", "12f", "1,5"]
_EDGE_CASE_NUMBERS = [
    *_INVALID_NUMBERS,
    "0",
    "-0",
    "-12.5",
    " 7 ",
    "1e2",
    ".5",
    "1.005",
]
_CITIES = ["Delhi", "Delhi", "delhi", "BLR", "Bangalore", "Pune"]
_EDGE_CASE_CITIES = [
    None,
    "",
    "DELHI",
    " Delhi ",
    "hyd",
    "HYD",
    "PUNE",
    "Pnue",
    "Śirpet",
    "śirpet",
    *EDGE_CASE_STRINGS,
]
_STATUSES = ["Completed"] * 5 + [" completed ", "CANCELLED", "Ongoing"]
_EDGE_CASE_STATUSES = [None, "", "  ", "Completed\t", "Canceled", "requested"]
_PAYMENT_METHODS = ["UPI", "upi ", "Cash", "CASH", "credit card"]
_EDGE_CASE_PAYMENT_METHODS = [
    None,
    "",
    " ",
    "credit  card",
    "Cash\xa0",
    "net-banking",
    "CAFÉ voucher",
    "éclair",
]


def make_trip(trip_id: int | None, **overrides: object) -> dict:
    """Build a default completed trip from the first daily file, with optional field overrides."""
    return {
        "trip_id": trip_id,
        "rider_id": 1,
        "driver_id": 1,
        "trip_start_time": "2024-02-26 08:00:00",
        "trip_end_time": "2024-02-26 08:30:00",
        "pickup_city": "Delhi",
        "drop_city": "Delhi",
        "fare_amount": "100.00",
        "distance_km": "5.0",
        "trip_status": "Completed",
        "payment_method": "Cash",
        "last_updated": "2024-02-26 09:00:00",
        "file_day": 1,
        **overrides,
    }


def make_timed_trip(
    trip_id: int, start: str, end: str = "23:00", **overrides: object
) -> dict:
    """Build a trip with the given start and end times on the first day (2024-02-26)."""
    return make_trip(
        trip_id,
        trip_start_time=f"2024-02-26 {start}",
        trip_end_time=f"2024-02-26 {end}",
        **overrides,
    )


def make_person(role: Role, person_id: int | None, **overrides: object) -> dict:
    values = (
        person_id,
        f"{role.name} {person_id}",
        "Delhi",
        "4.5",
        "true",
        "2023-05-17",
        "2024-01-01 00:00:00",
    )
    return {**dict(zip(role.columns, values)), **overrides}


def format_csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_file_lines(
    file_name: str, lines: Sequence[str], first_line: int = 1
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, first_line)
    ]


def make_trip_lines(file_name: str, trips: Iterable[dict]) -> list[dict]:
    rows = [TRIP_COLUMNS, *([row[column] for column in TRIP_COLUMNS] for row in trips)]
    return make_file_lines(file_name, [format_csv_line(row) for row in rows])


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema))


def make_raw_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return add_feed_audit_columns(make_df(spark, TRIP_FEED_SCHEMA, trips), LOAD_DATE)


def make_versions_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return clean_versions(make_df(spark, TRIP_FEED_SCHEMA, trips))


def make_trips_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return get_current_trips(make_df(spark, TRIP_FEED_SCHEMA, trips))


def write_parquet(
    path: Path, rows: Sequence[dict], schema: StructType = TRIP_FEED_SCHEMA
) -> None:
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_extract(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all six extract tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def write_csv_delivery(
    path: Path,
    columns: Sequence[str],
    rows: Iterable[dict],
    line_terminator: str = "\n",
) -> None:
    """Write a CSV file with title-case headers to simulate an upstream delivery."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerow(column.title() for column in columns)
        writer.writerows([row[column] for column in columns] for row in rows)


class _EdgeCaseDataGenerator:
    """Generate random low-cardinality tables so that ties, overlaps and duplicate keys are common.

    The data is skewed: one trip, one rider, one driver and one file each account for about a third of their table's rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(
        self,
        common_values: Sequence,
        edge_cases: Sequence,
        common_probability: float = 0.85,
    ):
        return self.random.choice(
            common_values if self.random.random() < common_probability else edge_cases
        )

    def time(self, offset_minutes: int) -> str | None:
        timestamp = dt.datetime(2024, 2, 26) + dt.timedelta(minutes=offset_minutes)
        format_variants = [f"{timestamp}"] * 6 + [
            timestamp.isoformat(),
            f" {timestamp}\t",
            f"{timestamp}.25",
            f"{timestamp:%F %R}+05:30",
        ]
        return self.mostly(
            format_variants, _INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS, 0.92
        )

    def version(self, trip_id: int | None) -> dict:
        rng = self.random
        start = rng.randrange(7) * 1440 + rng.choice([0, 1, 2, 30, 60, 150, 240, 1410])
        rider_id = self.mostly([7] * 30 + list(range(60)), [None, -1, 2**63 - 1], 0.95)
        return {
            "trip_id": trip_id,
            "rider_id": rider_id,
            "driver_id": self.mostly(
                [3, (rider_id or 0) % 23, (rider_id or 0) % 17 + 20],
                [None, 99, 100],
                0.93,
            ),
            "trip_start_time": self.time(start),
            "trip_end_time": self.time(
                start + rng.choice([-5, 0, 29, 30, 30, 60, 90, 1440, 1441])
            ),
            "pickup_city": self.mostly(_CITIES, _EDGE_CASE_CITIES),
            "drop_city": self.mostly(_CITIES, _EDGE_CASE_CITIES),
            "fare_amount": self.mostly(
                [f"{rng.randrange(900, 1100) / 10}"], [*_EDGE_CASE_NUMBERS, "950.10"]
            ),
            "distance_km": self.mostly(
                ["5.0", "5.0", "5.9", "6.0"], _EDGE_CASE_NUMBERS
            ),
            "trip_status": self.mostly(_STATUSES, _EDGE_CASE_STATUSES),
            "payment_method": self.mostly(_PAYMENT_METHODS, _EDGE_CASE_PAYMENT_METHODS),
            "last_updated": self.time(
                rng.randrange(9000) if trip_id == 5 else rng.randrange(4) * 3000
            ),
            "file_day": rng.choice([-1, 3, 3, 4, 10, 10]),
        }

    def versions(self, count: int, trip_ids: range) -> list[dict]:
        rows = [
            self.version(self.mostly(trip_ids, [5] * 9 + [None], 0.66))
            for _ in range(count)
        ]
        duplicates = self.random.choices(rows, k=count // 10)
        return rows + duplicates + [{**row, "file_day": 4} for row in duplicates]

    def export(self, role: Role, ids: range) -> list[dict]:
        rows = []
        for person_id in [*ids, *self.random.choices([None, *ids], k=20), *[7] * 40]:
            overrides = {
                role.full_name: self.mostly(
                    [f"person {person_id}"], [None, "", *EDGE_CASE_STRINGS], 0.7
                ),
                "city": self.mostly(["Delhi"], _EDGE_CASE_CITIES),
                role.rating: self.mostly(["4.5"], [*_EDGE_CASE_NUMBERS, "3.0"]),
                role.flag: self.mostly(
                    ["true", " Yes "], [None, "", "maybe", "N", "0", "\tF"]
                ),
                role.joined: self.mostly(
                    ["2023-05-17", "2023-06-30"], _INVALID_TIMESTAMPS
                ),
                "last_updated": self.time(self.random.randrange(-2, 7) * 1440),
            }
            rows.append(make_person(role, person_id, **overrides))
        return rows + rows[:5]

    def lines(self) -> list[dict]:
        def generate_csv_lines(header: Sequence[str], count: int) -> list[str]:
            rows = self.versions(count, range(700, 1000))
            body = [
                format_csv_line(
                    row.get(name.strip().lower(), 'x,"y"') for name in header
                )
                for row in rows
            ]
            body = [line for line in body if "\n" not in line and "\r" not in line]
            malformed_lines = [
                "",
                " ",
                body[0][:20],
                body[1] + ",extra",
                f'"{body[2]}',
                f'a"{body[3]}',
                format_csv_line(header),
            ]
            bad_id_lines = [
                f"{prefix}{body[4]}" for prefix in ("T-", "+", " ", "9" * 20)
            ]
            return [format_csv_line(header), *body, *malformed_lines, *bad_id_lines]

        return [
            *make_file_lines("a.csv", generate_csv_lines(TRIP_COLUMNS, 150)),
            *make_file_lines(
                "b.csv",
                generate_csv_lines(
                    [f" {name.upper()}" for name in sorted(TRIP_COLUMNS)], 60
                ),
            ),
            *make_file_lines(
                "c, d.csv",
                generate_csv_lines(
                    [
                        *TRIP_COLUMNS[:8],
                        "Promo, Code",
                        "",
                        *TRIP_COLUMNS[9:],
                        "TRIP_ID",
                    ],
                    60,
                ),
            ),
            *make_file_lines(
                "tidy.csv",
                [
                    "trip_id,fare_amount,last_updated,flag,drop_city",
                    "1,10,2024-03-04,True,",
                ],
            ),
            *make_file_lines("only header.csv", ["trip_id,flag"]),
            *make_file_lines("no header.csv", ["1,2"], first_line=2),
            *make_file_lines("empty header.csv", ["", "1,2"]),
            *make_file_lines("bad header.csv", ['trip_id,"rider_id', "1,2"]),
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseDataGenerator(seed)
    return {
        "trip_feed": generator.versions(2400, range(900)),
        "trip_csv_lines": generator.lines(),
        "rider_export": generator.export(RIDER, range(-5, 50)),
        "rider_export_next": generator.export(RIDER, range(3, 55)),
        "driver_export": generator.export(DRIVER, range(30)),
        "driver_export_next": generator.export(DRIVER, range(2, 34)),
    }
