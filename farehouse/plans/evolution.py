"""Schema evolution for undeclared columns in trip files, such as a promotion code."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.csv_text import header_key
from farehouse.schemas import TRIP_COLUMNS

_AUDIT_COLUMNS = ("load_date", "file_name")
# Names reserved for columns that the pipeline adds.
_RESERVED_COLUMNS = ("file_day", "line_no", "line_text", "part", "problem", "trip_date")
_PLAIN_NAME_PATTERN = re.compile(r"(?!rider_|driver_|x_)[a-z][a-z0-9_]*")
_ESCAPE_PATTERN = re.compile(r"_([0-9a-f]+)_")


def header_to_column(header: str) -> str:
    """Convert a header to a column name, reversibly escaping it if it is reserved or not a plain identifier."""
    if _PLAIN_NAME_PATTERN.fullmatch(header) and header not in _RESERVED_COLUMNS:
        return header
    return "x_" + re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", header)


def column_to_header(column: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), column[2:])
        if column.startswith("x_")
        else column
    )


def get_extra_columns(headers: DataFrame) -> dict[str, str]:
    """Map each undeclared header name, lowercased and trimmed, to its column name."""
    names = {
        name
        for (name,) in headers.select(F.explode(F.transform("names", header_key)))
        .distinct()
        .collect()
    }
    return {
        name: header_to_column(name)
        for name in sorted(names - {"", *TRIP_COLUMNS, *_AUDIT_COLUMNS})
    }


def unpivot_extra_columns(trips: DataFrame) -> DataFrame:
    """Unpivot extra columns to one row per non-null value. A trip with none gets one row with a null name and value."""
    extra_columns = [
        c
        for c in trips.columns
        if c not in (*TRIP_COLUMNS, *_AUDIT_COLUMNS, *_RESERVED_COLUMNS)
    ]
    value_map = F.create_map(
        *(
            item
            for column in extra_columns
            for item in (F.lit(column_to_header(column)), column)
        )
    )
    non_null_map = F.map_filter(
        value_map.cast("map<string, string>"), lambda _, value: value.isNotNull()
    )
    return (
        trips.select("*", F.explode_outer(non_null_map).alias("_name", "_value"))
        .drop(*extra_columns)
        .withColumnsRenamed({"_name": "column_name", "_value": "column_value"})
    )
