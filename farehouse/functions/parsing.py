"""Parse timestamps, numbers, booleans and IDs from strings. Invalid input returns null and never raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are too permissive for this data: they give time-only strings today's date and accept
# "12f", "0x1p3" or "NaN" as numbers. These patterns validate the input before casting.
_TIME_OF_DAY_PATTERN = r"[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r" *+[A-Za-z+-]\S*+"
_TIMESTAMP_PATTERN = rf"^\s*+(?!0000)\d{{4}}(?:-\d\d?(?:-\d\d?(?:{_TIME_OF_DAY_PATTERN}(?:{_TIMEZONE_PATTERN})?)?)?)?\s*+\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"^-?\d++\z"

_TIMEZONE_AFTER_MINUTES_PATTERN = r"(\d[ T]\d\d?:\d\d?)( *[A-Za-z+-])"


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def read_time(text: Column) -> Column:
    """Parse a year-month-day timestamp with optional time and time zone. A missing month or day defaults to 1."""
    # Fast path: nearly all values look like "2024-02-26 08:05:09" and can skip the regex.
    is_standard_format = (
        (F.octet_length(text) == 19)
        & (F.instr(text, "-") == 5)
        & (F.instr(text, ":") == 14)
        & F.contains(F.lit("0123456789"), F.substring(text, 19, 1))
        & (text >= "0001")
    )
    # The cast only accepts a time zone when seconds are present.
    with_seconds = F.regexp_replace(text, _TIMEZONE_AFTER_MINUTES_PATTERN, "$1:00$2")
    return F.coalesce(
        F.when(is_standard_format, text).try_cast("timestamp"),
        F.when(text.rlike(_TIMESTAMP_PATTERN), with_seconds).try_cast("timestamp"),
    )


def read_number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number + 0.0
    )


def read_flag(text: Column) -> Column:
    """Parse true/t/yes/y/1 as true and false/f/no/n/0 as false, ignoring case and surrounding whitespace."""
    return text.try_cast("boolean")


def read_id(text: Column) -> Column:
    """Parse a 64-bit integer ID: digits with an optional minus sign and no surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
