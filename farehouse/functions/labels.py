"""Normalize cities, statuses and payment methods, and build comma-separated label lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.parsing import empty_to_null

# Known aliases from the booking systems, mapped to canonical city names.
CITY_ALIASES = {
    "kolkata": "Kolkata",
    "HYD": "Hyderabad",
    "BLR": "Bangalore",
    "delhi": "Delhi",
    "mumbai": "Mumbai",
    "chennai": "Chennai",
}
# Matches one pair in an array cast to string, e.g. "[{C, redit}, {C, ard}]". Values must not contain spaces.
_SERIALIZED_PAIR_PATTERN = r"(?:^\[)?[{\[]([^ ]*), ([^ ]*)[}\]][,\]]"


def standard_city(text: Column, aliases: Mapping[str, str] = CITY_ALIASES) -> Column:
    """Map exact alias matches to canonical city names. Other variants, even "hyd" or " Delhi ", are unchanged."""
    city = F.when(text == "", None)
    for alias, canonical_name in aliases.items():
        city = city.when(text == alias, canonical_name)
    return city.otherwise(text)


def standard_status(text: Column) -> Column:
    """Trim spaces and uppercase a status. Tabs are preserved, and space-only input becomes empty, not null."""
    return F.upper(F.trim(empty_to_null(text)))


def _capitalize_words(text: Column) -> Column:
    """Uppercase each word's first character. Avoids a lambda, which would disable codegen for the cleaning stage."""
    initials = F.split(F.upper(F.regexp_replace(text, "([^ ])[^ ]*", "$1")), " ")
    suffixes = F.split(F.regexp_replace(text, "[^ ]([^ ]*)", "$1"), " ")
    return F.regexp_replace(
        F.arrays_zip(initials, suffixes).cast("string"),
        _SERIALIZED_PAIR_PATTERN,
        "$1$2",
    )


def standard_payment_method(text: Column) -> Column:
    """Trim spaces and capitalize each word: " CREDIT CARD" becomes "Credit Card" and "UPI" becomes "Upi"."""
    trimmed = F.trim(empty_to_null(text))
    # `initcap` is much faster but uses title case, which differs from uppercase for some non-ASCII letters.
    non_ascii_fallback = _capitalize_words(F.lower(trimmed))
    return F.when(F.length(text) == F.octet_length(text), F.initcap(trimmed)).otherwise(
        non_ascii_fallback
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated and in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def differing_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return concat_matching_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in fields}
    )
