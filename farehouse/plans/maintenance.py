"""Logged maintenance operations on the trip tables: daily merges, overrides and rollback of bad loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe, lookup
from farehouse.operators.merge import plan_merge
from farehouse.plans.bronze import remove_day
from farehouse.plans.cleaning import VERSION_ORDER, clean_versions
from farehouse.plans.erased import apply_erasures
from farehouse.plans.silver import prepare_trip_updates, upsert_trips
from farehouse.plans.tables import CLEAN_TRIPS, RAW_TRIPS
from farehouse.session import run_concurrently, write_settings
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import Table, TableSpec, Warehouse

MERGE_LOG = TableSpec("silver", "trips_merge_log", partition_by="file_day")
OVERRIDE_LOG = TableSpec("silver", "trips_override_log")
REPAIR_LOG = TableSpec("silver", "trips_repair_log", partition_by="withdrawn_day")

_MERGED_DAYS = "merge_counts"
_LOGGED = ("rows_read", "inserted_trips", "replaced_trips", "stale_trips", "table_rows")
_DAYS_CLEANED_AT_ONCE = 8


def count_rows_by_day(raw_trips: DataFrame) -> dict[int, int]:
    """Return the row count for each `file_day`, ordered by day."""
    return dict(sorted(raw_trips.groupBy("file_day").count().collect()))


def _stage_daily_updates(raw_trips: DataFrame, days: list[int]) -> list[DataFrame]:
    """Materialize each day's trip updates. Days are cleaned concurrently because each has only a few input splits."""

    def stage_day(day: int) -> DataFrame:
        return materialize(
            prepare_trip_updates(raw_trips.where(F.col("file_day") == day))
        )

    with write_settings(raw_trips.sparkSession):
        return run_concurrently(
            raw_trips.sparkSession, [partial(stage_day, day) for day in days]
        )


def _merge_day(
    trips: Table, updates: DataFrame, day: int, rows_read: int, table_rows: int
) -> int:
    """Merge one day's updates, record the counts in the same commit and return the table's new row count."""
    with scratch_scope(updates.sparkSession), write_settings(updates.sparkSession):
        merge_plan = plan_merge(trips, updates, "trip_id", VERSION_ORDER, stored=True)
        inserted_count = (
            merge_plan.offered.count() - merge_plan.replaced - merge_plan.refused
        )
        counts = [
            rows_read,
            inserted_count,
            merge_plan.replaced,
            merge_plan.refused,
            table_rows + inserted_count,
        ]
        merge_plan.apply(
            {_MERGED_DAYS: {**trips.notes.get(_MERGED_DAYS, {}), str(day): counts}}
        )
    return table_rows + inserted_count


def merge_day_by_day(
    warehouse: Warehouse, raw_trips: DataFrame, days: list[int] | None = None
) -> DataFrame:
    """Merge the given daily deliveries (all by default) one at a time, in order, and return the merge log.

    The log has one row per day with counts of trips inserted, replaced and rejected as stale. Each merge records
    these counts in the same commit as its data, so a restart skips merged days and can backfill any log
    entries that an interrupted run did not write.
    """

    def build_log_row(day: int, counts: list[int]) -> DataFrame:
        count_exprs = (f"{count}L AS {name}" for name, count in zip(_LOGGED, counts))
        return warehouse.spark.sql(
            f"SELECT {day} AS file_day, {', '.join(count_exprs)}"
        )

    trips = warehouse.table(CLEAN_TRIPS)
    log = warehouse.table(MERGE_LOG)
    row_counts = count_rows_by_day(raw_trips)
    raw_trips = apply_erasures(warehouse, raw_trips)
    trips.create_if_absent(prepare_trip_updates(raw_trips).schema)
    log.create_if_absent(build_log_row(0, [0] * len(_LOGGED)).schema)
    table_rows = trips.read().count()
    merged_days = trips.notes.get(_MERGED_DAYS, {})
    pending_days = sorted(
        {
            day
            for day in (row_counts if days is None else days)
            if str(day) not in merged_days
        }
    )
    for start in range(0, len(pending_days), _DAYS_CLEANED_AT_ONCE):
        batch_days = pending_days[start : start + _DAYS_CLEANED_AT_ONCE]
        with scratch_scope(warehouse.spark):
            for day, updates in zip(
                batch_days, _stage_daily_updates(raw_trips, batch_days)
            ):
                table_rows = _merge_day(
                    trips, updates, day, row_counts.get(day, 0), table_rows
                )

    unlogged = [
        (int(day), counts)
        for day, counts in trips.notes.get(_MERGED_DAYS, {}).items()
        if not log.holds(day)
    ]
    run_concurrently(
        warehouse.spark,
        [partial(log.append, build_log_row(*entry)) for entry in unlogged],
    )
    return log.read()


def _get_update_times(raw_trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each incoming trip's latest update time as `new` and its stored update time as `old`.

    The timestamps are wrapped in structs to distinguish a missing trip from a null timestamp and to order nulls first.
    """
    incoming = (
        clean_versions(raw_trips)
        .groupBy("trip_id")
        .agg(F.max("last_updated").alias("last_updated"))
    )
    new_times, old_times = (
        df.select("trip_id", F.struct("last_updated")) for df in (incoming, stored)
    )
    return join_null_safe(
        new_times.toDF("trip_id", "new"),
        old_times.toDF("trip_id", "old"),
        ["trip_id"],
        "left",
    )


def override_trips(warehouse: Warehouse, raw_trips: DataFrame) -> DataFrame:
    """Upsert an authoritative batch, replacing stored trips even if the incoming versions are older.

    Returns the log for this batch: each trip's `merge_action` and whether its update time regressed (`went_back`).
    """
    trips = warehouse.table(CLEAN_TRIPS)
    actions = _get_update_times(raw_trips, trips.read()).selectExpr(
        "trip_id",
        "if(old IS NULL, 'inserted', 'replaced') AS merge_action",
        "coalesce(new < old, false) AS went_back",
    )
    log = warehouse.table(OVERRIDE_LOG).overwrite(actions)
    upsert_trips(trips, apply_erasures(warehouse, raw_trips))
    return log


def withdraw_day(warehouse: Warehouse, file_day: int) -> DataFrame:
    """Roll back a daily load and return the repair log.

    A trip whose current version came from that load is restored from its remaining versions, or
    deleted if it has none. No other trips are rewritten, and the operation is idempotent.
    """
    remove_day(warehouse, file_day)
    trips = warehouse.table(CLEAN_TRIPS)
    log = warehouse.table(REPAIR_LOG)
    affected_ids = trips.read([file_day]).select("trip_id")

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("trip_id").alias("trip")
    remaining_versions = warehouse.read(RAW_TRIPS).select("*", join_key)
    candidates = lookup(
        remaining_versions,
        affected_ids.select(join_key, F.lit(True).alias("affected")),
        ["trip"],
    )
    restored = materialize(
        prepare_trip_updates(candidates.where("affected").drop("trip", "affected"))
    )

    repairs = join_null_safe(affected_ids, restored, ["trip_id"], "left").select(
        "trip_id",
        F.when(F.col("file_day").isNull(), "deleted")
        .otherwise("restored")
        .alias("repair"),
        "file_day",
        "last_updated",
        "trip_status",
        "fare_amount",
        F.lit(file_day).alias("withdrawn_day"),
    )
    log.create_if_absent(repairs.schema)
    if trips.holds(file_day):
        log.replace_partitions([file_day], repairs)
        trips.replace_partitions([file_day], restored)
    _clear_merge_record(warehouse, file_day)
    return log.read([file_day]).drop("withdrawn_day")


def _clear_merge_record(warehouse: Warehouse, file_day: int) -> None:
    """Clear the merge state for `file_day` so that `merge_day_by_day` can process a corrected delivery."""
    warehouse.table(MERGE_LOG).drop_partition(file_day)
    trips = warehouse.table(CLEAN_TRIPS)
    merged_days = dict(trips.notes.get(_MERGED_DAYS, {}))
    if merged_days.pop(str(file_day), None) is not None:
        trips.set_notes({_MERGED_DAYS: merged_days})
