"""Explicit schemas for the source files.

Only ID columns are typed at ingestion. All other columns remain strings until the clean layer, so a
malformed value cannot fail a load or change a column's type between files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

ID_COLUMNS = ("trip_id", "rider_id", "driver_id")
TIME_COLUMNS = ("trip_start_time", "trip_end_time", "last_updated")
CITY_COLUMNS = ("pickup_city", "drop_city")
NUMBER_COLUMNS = ("fare_amount", "distance_km")

TRIP_COLUMNS = (
    "trip_id",
    "rider_id",
    "driver_id",
    "trip_start_time",
    "trip_end_time",
    "pickup_city",
    "drop_city",
    "fare_amount",
    "distance_km",
    "trip_status",
    "payment_method",
    "last_updated",
)


def _build_raw_schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(name, LongType() if name in ID_COLUMNS else StringType())
            for name in columns
        ]
    )


TRIP_FILE_SCHEMA = _build_raw_schema(TRIP_COLUMNS)
TRIP_FEED_SCHEMA = StructType(
    [*TRIP_FILE_SCHEMA, StructField("file_day", IntegerType())]
)
FILE_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)


@dataclass(frozen=True)
class Role:
    """Column names specific to riders or drivers, which otherwise share an export format and cleaning logic."""

    name: str
    rating: str
    flag: str
    joined: str

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def full_name(self) -> str:
        return f"{self.name}_name"

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.key,
            self.full_name,
            "city",
            self.rating,
            self.flag,
            self.joined,
            "last_updated",
        )

    @property
    def schema(self) -> StructType:
        return _build_raw_schema(self.columns)

    @property
    def export_file(self) -> str:
        return f"{self.name}s_full.csv"

    def prefixed(self, column: str) -> str:
        """Add the role prefix, if missing, to a column joined to trips: `city` becomes `rider_city`."""
        return column if column.startswith(f"{self.name}_") else f"{self.name}_{column}"


RIDER = Role("rider", rating="rating", flag="is_active", joined="signup_date")
DRIVER = Role(
    "driver", rating="driver_rating", flag="is_available", joined="joining_date"
)
ROLES = (RIDER, DRIVER)
