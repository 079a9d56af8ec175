"""Trip change history, by update time and by the daily file that delivered each update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    to_amount,
    exact_difference,
    subtract_amounts,
    to_rounded_double,
    rounded_sum,
    total,
)
from farehouse.functions.labels import differing_fields
from farehouse.functions.trips import (
    MICROS_PER_SECOND,
    all_not_null,
    is_completed,
    micros_between,
    trip_date,
)
from farehouse.operators.ranking import greatest_per_key
from farehouse.operators.sequences import (
    Sequences,
    next_row,
    row_position,
    previous_row,
)
from farehouse.plans.cleaning import VERSION_ORDER
from farehouse.schemas import TRIP_COLUMNS
from farehouse.sources.warehouse import TableSpec, Warehouse

TRIP_HISTORY = TableSpec("silver", "trip_history")


def _build_timelines(versions: DataFrame, *columns: str) -> Sequences:
    """Return each trip's versions in chronological order, deduplicated to one per update time."""
    deduplicated = greatest_per_key(
        versions, ["trip_id", "last_updated"], VERSION_ORDER
    )
    valid_versions = deduplicated.where(all_not_null("trip_id", "last_updated")).select(
        "trip_id", "last_updated", *columns
    )
    return Sequences.of(valid_versions, keys=["trip_id"], order=["last_updated"])


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval per trip version; the last interval is open-ended.

    Versions are ordered by update time, regardless of how late they arrived.
    """
    tracked_columns = ("driver_id", "trip_status", "payment_method", "fare_amount")
    numbered = _build_timelines(versions, *tracked_columns).measure(
        version_no=row_position(), next=next_row("last_updated")
    )
    return numbered.rows().select(
        "trip_id",
        F.col("version_no").cast("int"),
        F.col("last_updated").alias("valid_from"),
        F.col("next.last_updated").alias("valid_to"),
        *tracked_columns,
    )


def store_version_history(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    return warehouse.table(TRIP_HISTORY).overwrite(build_version_history(versions))


def compute_status_transitions(versions: DataFrame) -> DataFrame:
    """Compute the frequency, average duration and total fare change of each status transition."""
    tracked_columns = ("trip_status", "fare_amount")
    transitions = (
        _build_timelines(versions, *tracked_columns)
        .measure(before=previous_row("last_updated", *tracked_columns))
        .rows()
    )
    per_trip = (
        transitions.where(all_not_null("before"))
        .groupBy(
            "trip_id",
            F.col("before.trip_status").alias("from_status"),
            F.col("trip_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(micros_between("before.last_updated", "last_updated"))
            .cast("decimal(20,0)")
            .alias("micros"),
            total(
                subtract_amounts(
                    to_amount(F.col("fare_amount")),
                    to_amount(F.col("before.fare_amount")),
                )
            ).alias("change"),
        )
    )
    return per_trip.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("move_count"),
        F.count("*").alias("trip_count"),
        (F.sum("micros").cast("double") / MICROS_PER_SECOND / F.sum("moves")).alias(
            "avg_seconds"
        ),
        to_rounded_double(total(F.col("change"))).alias("fare_change"),
    )


def _find_current_version_changes(versions: DataFrame) -> DataFrame:
    """Return `old` and `new` version structs for each time a file set or replaced a trip's current version."""
    # Keeping one row per trip and file bounds each window partition by the number of files.
    latest_per_file = greatest_per_key(versions, ["trip_id", "file_day"], VERSION_ORDER)
    prior_files_window = (
        Window.partitionBy("trip_id")
        .orderBy("file_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        latest_per_file.select(
            "trip_id", "file_day", F.struct(*VERSION_ORDER).alias("new")
        )
        .withColumn("old", F.max("new").over(prior_files_window))
        .where("old IS NULL OR new > old")
    )


def build_change_feed(versions: DataFrame) -> DataFrame:
    """Build a CDC feed of each file's inserts and updates to the current trips, for downstream consumers.

    Stale versions and duplicates of the current version are excluded.
    """
    is_update = F.col("old").isNotNull()
    changed_columns = differing_fields(
        F.col("old"), F.col("new"), (c for c in TRIP_COLUMNS if c != "trip_id")
    )
    changes = _find_current_version_changes(versions).select(
        "trip_id",
        "file_day",
        F.when(is_update, "update").otherwise("insert").alias("change_type"),
        F.when(is_update, changed_columns).alias("changed_columns"),
        F.col("old.trip_status").alias("old_status"),
        F.col("new.trip_status").alias("new_status"),
        F.col("old.fare_amount").alias("old_fare"),
        F.col("new.fare_amount").alias("new_fare"),
    )
    return changes.where(~F.col("changed_columns").eqNullSafe(""))


def _revenue_entry(version: str, sign: int) -> Column:
    signed_fare = (sign * F.col(f"{version}.fare_amount")).alias("fare_amount")
    return F.struct(f"{version}.trip_start_time", f"{version}.trip_status", signed_fare)


def compute_revenue_restatement(versions: DataFrame) -> DataFrame:
    """Return each file's changes to the completed-trip revenue reported for each date.

    Each new current version adds its fare and reverses the fare of the version it replaces, so running
    totals give the revenue after each file without rebuilding a trip snapshot per file.
    """
    entries = _find_current_version_changes(versions).select(
        "file_day",
        F.inline(F.array(_revenue_entry("new", 1), _revenue_entry("old", -1))),
    )
    date_window = Window.partitionBy("trip_date").orderBy("file_day")
    return (
        entries.where(is_completed())
        .groupBy(trip_date().alias("trip_date"), "file_day")
        .agg(total(to_amount(F.col("fare_amount"))).alias("booked"))
        .select(
            "trip_date",
            "file_day",
            to_rounded_double(total(F.col("booked"), over=date_window)).alias(
                "revenue"
            ),
        )
        .withColumn("prev_revenue", F.lag("revenue", default=0.0).over(date_window))
        .where(F.col("revenue") != F.col("prev_revenue"))
        .withColumn(
            "revenue_change", exact_difference(F.col("revenue"), F.col("prev_revenue"))
        )
    )


def _payee(version: str) -> Column:
    return F.when(
        F.col(f"{version}.trip_status") == "COMPLETED", F.col(f"{version}.driver_id")
    )


def _ledger_entry(version: str, sign: int, entry_type: str) -> Column:
    return F.struct(
        _payee(version).alias("driver_id"),
        F.when(_payee("old") == _payee("new"), "corrected")
        .otherwise(entry_type)
        .alias("kind"),
        (sign * F.col(f"{version}.fare_amount")).alias("fare"),
    )


def build_payout_ledger(versions: DataFrame) -> DataFrame:
    """Build a ledger of changes to completed-trip earnings per driver and file, with a running `balance`.

    `earned` sums the fares newly credited to the driver, `corrected` the adjustments to fares already
    credited, and `reversed` the reversals for trips since cancelled or reassigned.
    """
    entries = F.array(
        _ledger_entry("new", 1, "earned"), _ledger_entry("old", -1, "reversed")
    )
    totals_by_type = [
        rounded_sum(F.when(F.col("kind") == entry_type, F.col("fare"))).alias(
            entry_type
        )
        for entry_type in ("earned", "corrected", "reversed")
    ]
    driver_window = Window.partitionBy("driver_id").orderBy("file_day")
    return (
        _find_current_version_changes(versions)
        .select("file_day", F.inline(entries))
        .where(all_not_null("driver_id"))
        .groupBy("driver_id", "file_day")
        .agg(*totals_by_type, total(to_amount(F.col("fare"))).alias("net"))
        .withColumn(
            "balance", to_rounded_double(total(F.col("net"), over=driver_window))
        )
        .where("earned != 0 OR corrected != 0 OR reversed != 0")
        .drop("net")
    )
