"""Streaming jobs that maintain the current trips table and the metrics derived from it.

Corrections arrive days or weeks late and must still be applied, so none of these jobs uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.amounts import to_amount, to_rounded_double, total
from farehouse.functions.trips import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    all_not_null,
    is_cancelled,
    is_completed,
    trip_date,
)
from farehouse.plans.cleaning import clean_versions
from farehouse.plans.silver import merge_trip_versions
from farehouse.plans.tables import CLEAN_TRIPS
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Table, TableSpec, Warehouse
from farehouse.streaming.batches import MicroBatch, deduplicate_stream, for_each_batch

DAILY_METRICS = TableSpec("gold", "live_daily_figures")
OPEN_TRIPS = TableSpec("gold", "live_open_trips", partition_by="file_day")
STUCK_TRIPS = TableSpec("gold", "live_stuck_trips")
CITY_ACTIVITY = TableSpec(
    "gold", "live_city_activity", partition_by="trunc(window_start, 'month')"
)

_ALERT_COLUMNS = ("trip_id", "driver_id", "trip_status", "last_updated")


def _compute_metric_deltas(trips: DataFrame, sign: int) -> DataFrame:
    return trips.select(
        trip_date().alias("trip_date"),
        F.lit(sign).alias("trip_count"),
        (sign * is_completed().cast("int")).alias("completed_trips"),
        (sign * is_cancelled().cast("int")).alias("cancelled_trips"),
        to_amount(F.when(is_completed(), sign * F.col("fare_amount"))).alias(
            "exact_revenue"
        ),
    )


def refresh_daily_figures(warehouse: Warehouse) -> None:
    """Incrementally update the daily metrics: add trips inserted since the last refresh and subtract those removed."""
    trips_table = warehouse.table(CLEAN_TRIPS)
    metrics_table = warehouse.table(DAILY_METRICS)
    inserted_df, removed_df = trips_table.changes_since(
        metrics_table.notes.get("trips_version", 0)
    )
    metrics_df = _compute_metric_deltas(inserted_df, 1).union(
        _compute_metric_deltas(removed_df, -1)
    )
    if metrics_table.exists:
        metrics_df = metrics_df.union(metrics_table.read().select(metrics_df.columns))
    count_aggs = [
        F.sum(name).alias(name)
        for name in ("trip_count", "completed_trips", "cancelled_trips")
    ]
    updated_df = (
        metrics_df.groupBy("trip_date")
        .agg(*count_aggs, total(F.col("exact_revenue")).alias("exact_revenue"))
        .where("trip_count > 0")
        .withColumn("total_revenue", to_rounded_double(F.col("exact_revenue")))
    )
    metrics_table.overwrite(updated_df, notes={"trips_version": trips_table.version})


def _refresh_open_trips(warehouse: Warehouse) -> Table:
    """Rebuild the open trips for changed partitions and record each partition's latest update time."""
    trips_table = warehouse.table(CLEAN_TRIPS)
    open_trips_table = warehouse.table(OPEN_TRIPS)
    changed_days = trips_table.partitions_changed_since(
        open_trips_table.notes.get("trips_version", 0)
    )
    changed_df = trips_table.read(changed_days).where(all_not_null("last_updated"))

    latest_by_day = {
        day: micros
        for day, micros in open_trips_table.notes.get("newest_update", {}).items()
        if day not in changed_days
    }
    latest_by_day.update(
        changed_df.groupBy(trips_table.partition_value())
        .agg(F.max(F.unix_micros("last_updated")))
        .collect()
    )
    open_df = changed_df.where(
        all_not_null("trip_id") & ~is_completed() & ~is_cancelled()
    ).select(*_ALERT_COLUMNS, "file_day")
    open_trips_table.replace_partitions(
        changed_days,
        open_df,
        notes={"trips_version": trips_table.version, "newest_update": latest_by_day},
    )
    return open_trips_table


def refresh_stuck_trips(warehouse: Warehouse, timeout_hours: int = 6) -> None:
    """Overwrite the alerts table with the open trips that have had no update for more than `timeout_hours`.

    Inactivity is measured against the latest event time in the data, so a replay raises the same alerts.
    """
    open_trips_table = _refresh_open_trips(warehouse)
    max_event_time = max(open_trips_table.notes["newest_update"].values(), default=0)
    alerts_df = (
        open_trips_table.read()
        .withColumn("silence", max_event_time - F.unix_micros("last_updated"))
        .where(F.col("silence") > timeout_hours * MICROS_PER_HOUR)
        .selectExpr(
            *_ALERT_COLUMNS, f"silence DIV {MICROS_PER_MINUTE} AS silent_minutes"
        )
    )
    warehouse.table(STUCK_TRIPS).overwrite(alerts_df)


def upsert_trips(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    then: Sequence[Callable[[Warehouse], None]] = (),
) -> DataStreamWriter:
    """Upsert each micro-batch into the clean trips table, then run the refresh callbacks in `then`.

    All state is stored in the table. The merge is idempotent, so replays need no batch tracking.
    """

    def process_batch(batch: MicroBatch) -> None:
        merge_trip_versions(warehouse.table(CLEAN_TRIPS), batch.rows)
        for refresh in then:
            refresh(warehouse)

    return for_each_batch(warehouse, CLEAN_TRIPS.name, raw_stream, process_batch)


def count_city_activity(
    warehouse: Warehouse, raw_stream: DataFrame
) -> DataStreamWriter:
    """Count updates, completions and cancellations per city in 60-minute windows that slide every 15 minutes.

    Redelivered trip versions are deduplicated. Each micro-batch rewrites only the monthly partitions it affects.
    """
    events_df = clean_versions(raw_stream).select(
        "trip_id", "last_updated", "pickup_city", "trip_status"
    )
    group_keys = ["window_start", "pickup_city"]

    def process_batch(batch: MicroBatch) -> None:
        counts_df = materialize(
            batch.rows.withColumn(
                "window_start",
                F.window("last_updated", "60 minutes", "15 minutes")["start"],
            )
            .groupBy(group_keys)
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(is_completed()).alias("completed_events"),
                F.count_if(is_cancelled()).alias("cancelled_events"),
            )
        )
        table = warehouse.table(CITY_ACTIVITY)
        table.create_if_absent(counts_df.schema)
        if not batch.is_in(table):
            months = table.partitions_of(counts_df)
            count_aggs = [
                F.sum(column).alias(column)
                for column in counts_df.columns
                if column not in group_keys
            ]
            table.replace_partitions(
                months,
                table.read(months)
                .union(counts_df)
                .groupBy(group_keys)
                .agg(*count_aggs),
                batch.note,
            )

    return for_each_batch(
        warehouse,
        CITY_ACTIVITY.name,
        deduplicate_stream(events_df.where(all_not_null("trip_id", "last_updated"))),
        process_batch,
    )
