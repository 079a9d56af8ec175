"""Cleaning and deduplication rules for raw riders, drivers and trips.

Columns without a rule, such as audit columns, pass through unchanged.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.labels import (
    CITY_ALIASES,
    standard_city,
    standard_payment_method,
    standard_status,
)
from farehouse.functions.parsing import empty_to_null, read_flag, read_number, read_time
from farehouse.operators.ranking import greatest_per_key
from farehouse.schemas import (
    CITY_COLUMNS,
    NUMBER_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    Role,
)

# Prefer the latest update time, then the latest file. The other columns break any remaining ties.
VERSION_ORDER = (
    "last_updated",
    "file_day",
    *(column for column in TRIP_COLUMNS if column not in ("trip_id", "last_updated")),
)


def _number_or_zero(column: str) -> Column:
    return F.coalesce(read_number(F.col(column)), F.lit(0.0))


@functools.cache
def _build_cleaning_rules(
    city_aliases: tuple[tuple[str, str], ...],
) -> dict[str, Column]:
    """Build the cleaning expression for each column. Cached because this takes longer than cleaning a small batch."""
    return {
        **{column: read_time(F.col(column)) for column in TIME_COLUMNS},
        **{
            column: standard_city(F.col(column), dict(city_aliases))
            for column in CITY_COLUMNS
        },
        **{column: _number_or_zero(column) for column in NUMBER_COLUMNS},
        "trip_status": standard_status(F.col("trip_status")),
        "payment_method": standard_payment_method(F.col("payment_method")),
    }


def clean_versions(
    raw_trips: DataFrame, city_aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Parse and standardise every trip version. Invalid timestamps become null and invalid numbers become zero."""
    return raw_trips.withColumns(_build_cleaning_rules(tuple(city_aliases.items())))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest cleaned version of each trip by `VERSION_ORDER`. All rows with a null id count as one trip."""
    return greatest_per_key(versions, ["trip_id"], VERSION_ORDER)


def get_current_trips(raw_trips: DataFrame) -> DataFrame:
    return get_latest_versions(clean_versions(raw_trips))


def clean_people(export: DataFrame, role: Role) -> DataFrame:
    """Convert empty strings to null, parse the rating and flag, and parse the update time into `version_time`."""
    return export.withColumns(
        {
            **{
                column: empty_to_null(F.col(column))
                for column in role.columns
                if column != role.key
            },
            role.rating: _number_or_zero(role.rating),
            role.flag: read_flag(F.col(role.flag)),
            "version_time": read_time(F.col("last_updated")),
        }
    )


def get_current_people(export: DataFrame, role: Role) -> DataFrame:
    """Return the latest row for each rider or driver, breaking ties by the greatest values in column order."""
    return greatest_per_key(
        clean_people(export, role), [role.key], ["version_time"]
    ).drop("version_time")
