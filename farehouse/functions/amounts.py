"""Deterministic sums, means and percentages, independent of row order.

Fares are stored as doubles, and floating-point error in their sum varies with partitioning, which
can change the rounded result by a cent. They are therefore summed as *amount* structs with three fields:

- `cents` (integer) holds typical fares. Summing integers is much faster than summing decimals.
- `decimal` holds large values and those with more than two decimal places.
- `oversized` (double) holds outliers such as "1e30" that overflow the decimal type, so that they
  neither fail the job nor get dropped from totals.

All rounding is to two decimal places, with ties away from zero (HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

AMOUNT_FIELDS = ("cents", "decimal", "oversized")

# A trillion values below this bound can be summed in cents without overflowing 64 bits.
_CENTS_UPPER_BOUND = 90_000
_DECIMAL_UPPER_BOUND = 1e16
_DECIMAL_TYPE = "decimal(28,12)"
_ROUNDED_TYPE = "decimal(20,2)"


def as_decimal(value: Column) -> Column:
    """Cast a double to the decimal matching its string representation, or null on overflow."""
    return value.try_cast(_DECIMAL_TYPE)


def from_parts(*parts: Column) -> Column:
    """Build an amount struct from columns in `AMOUNT_FIELDS` order, replacing nulls with zero."""
    zero = F.lit(0)
    return F.struct(
        *(
            F.coalesce(part, zero).alias(name)
            for name, part in zip(AMOUNT_FIELDS, parts, strict=True)
        )
    )


def to_amount(value: Column) -> Column:
    """Convert a double to an amount struct, treating null as zero."""
    cents = F.rint(value * 100)
    magnitude = F.abs(value)
    fits_in_cents = (magnitude < _CENTS_UPPER_BOUND) & (cents / 100 == value)
    return from_parts(
        F.when(fits_in_cents, cents).cast("bigint"),
        F.when(~fits_in_cents, as_decimal(value)),
        F.when(magnitude >= _DECIMAL_UPPER_BOUND, value),
    )


def subtract_amounts(left: Column, right: Column) -> Column:
    return from_parts(*(left[field] - right[field] for field in AMOUNT_FIELDS))


def total(amounts: Column, over: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning an amount struct that can be re-aggregated."""
    field_sums = [F.sum(amounts[field]) for field in AMOUNT_FIELDS]
    return from_parts(
        *(
            field_sum if over is None else field_sum.over(over)
            for field_sum in field_sums
        )
    )


def _to_decimal(value: Column) -> Column:
    return value["cents"] * Decimal("0.01") + value["decimal"]


def to_double(value: Column) -> Column:
    """Convert an amount struct to a double."""
    return _to_decimal(value).cast("double") + value["oversized"]


def to_rounded_double(value: Column) -> Column:
    """Convert an amount struct to a double rounded to two decimal places."""
    return F.round(_to_decimal(value), 2).cast("double") + value["oversized"]


def rounded_mean(value: Column, count: Column) -> Column:
    """Divide an amount by a count and round the result. Return null if the count is null or zero."""
    decimal_mean = F.round(F.try_divide(_to_decimal(value), count), 2)
    return decimal_mean.cast("double") + F.try_divide(value["oversized"], count)


def rounded_sum(values: Column) -> Column:
    """Aggregate doubles into an exact sum and round it. Return 0 for empty input."""
    return to_rounded_double(total(to_amount(values)))


def exact_difference(left: Column, right: Column) -> Column:
    """Return the exact difference between two rounded doubles."""
    decimal_diff = left.try_cast(_ROUNDED_TYPE) - right.try_cast(_ROUNDED_TYPE)
    return F.coalesce(decimal_diff.cast("double"), left - right)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a rounded percentage from counts or rounded doubles, or null if the denominator is null or zero."""
    decimal_pct = F.try_divide(
        numerator.try_cast(_ROUNDED_TYPE) * 100, denominator.try_cast(_ROUNDED_TYPE)
    )
    return F.coalesce(
        F.round(decimal_pct, 2).cast("double"),
        F.round(F.try_divide(numerator, denominator) * 100, 2),
    )
