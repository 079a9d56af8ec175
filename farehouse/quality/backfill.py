"""Backfill values that were lost because a newer version overwrites the whole trip record, even with nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.labels import concat_matching_names
from farehouse.functions.parsing import read_number
from farehouse.functions.trips import all_not_null, is_completed
from farehouse.plans.cleaning import VERSION_ORDER, clean_versions
from farehouse.schemas import NUMBER_COLUMNS, TRIP_COLUMNS

BACKFILL_COLUMNS = tuple(
    column
    for column in TRIP_COLUMNS
    if column not in ("trip_id", "trip_status", "last_updated")
)


def _without_zero_fill(column: str) -> Column:
    """Return the cleaned value, with null instead of zero for missing or unparseable numbers."""
    return F.col(f"written.{column}" if column in NUMBER_COLUMNS else column)


def _latest_non_null(column: str) -> Column:
    """Aggregate to the latest non-null value across versions, breaking ties by the greatest value."""
    value = _without_zero_fill(column)
    sort_key = F.struct("last_updated", "file_day", value.alias(column))
    return F.max(F.when(value.isNotNull(), sort_key))[column].alias(column)


def backfill_values(feed: DataFrame) -> DataFrame:
    """Return completed trips that are missing a value found in another version, with that value backfilled.

    Takes the raw versions to distinguish an explicit zero, such as a refunded fare, from a missing value.
    `restored_columns` lists the backfilled columns. The result is only a proposal: no table is modified.
    """
    parsed_numbers = F.struct(
        *(read_number(F.col(column)).alias(column) for column in NUMBER_COLUMNS)
    )
    current_version = F.max(F.struct(*VERSION_ORDER, "written"))
    last_known_values = F.struct(*map(_latest_non_null, BACKFILL_COLUMNS))
    trips = (
        clean_versions(
            feed.where(all_not_null("trip_id")).withColumn("written", parsed_numbers)
        )
        .groupBy("trip_id")
        .agg(current_version.alias("current"), last_known_values.alias("known"))
        .select("trip_id", "current.*", "known")
        .where(is_completed())
    )
    can_backfill = {
        column: _without_zero_fill(column).isNull() & all_not_null(f"known.{column}")
        for column in BACKFILL_COLUMNS
    }
    backfilled = {
        column: F.when(can_backfill[column], F.col(f"known.{column}")).otherwise(
            F.col(column)
        )
        for column in can_backfill
    }
    return (
        trips.withColumns(
            {**backfilled, "restored_columns": concat_matching_names(can_backfill)}
        )
        .where(F.col("restored_columns") != "")
        .select(*TRIP_COLUMNS, "restored_columns")
    )
