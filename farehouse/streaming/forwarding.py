"""Streaming jobs for trip versions: raw ingestion, deduplication, enrichment and late-data routing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.parsing import empty_to_null, read_time
from farehouse.operators.joins import lookup
from farehouse.plans.cleaning import clean_versions
from farehouse.plans.enrichment import enrich_trips
from farehouse.plans.tables import CLEAN_PEOPLE, RAW_TRIPS
from farehouse.schemas import DRIVER, ID_COLUMNS, RIDER, TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Table, TableSpec, Warehouse
from farehouse.streaming.batches import (
    MicroBatch,
    append_to_table,
    deduplicate_stream,
    for_each_batch,
)

DISTINCT_VERSIONS = TableSpec("bronze", "trips_distinct")
ON_TIME_VERSIONS = TableSpec("bronze", "trips_on_time")
LATE_VERSIONS = TableSpec("bronze", "trips_late")
ARRIVAL_COUNTS = TableSpec("gold", "arrival_counts")
ENRICHED_UPDATES = TableSpec("gold", "trip_updates")

_UPDATE_COLUMNS = (
    *ID_COLUMNS,
    "trip_date",
    "trip_status",
    "fare_amount",
    "last_updated",
    "rider_name",
    "rider_rating",
    "driver_name",
    "driver_rating",
)
_ARRIVAL_TYPES = ("on_time", "late", "untimed")


def ingest_trips(warehouse: Warehouse, raw_df: DataFrame) -> DataStreamWriter:
    """Append each incoming row to the raw table exactly once. Use either this or the batch load, not both."""
    return append_to_table(warehouse, RAW_TRIPS, raw_df)


def drop_resends(warehouse: Warehouse, raw_df: DataFrame) -> DataStreamWriter:
    """Append distinct trip versions, deduplicating on raw column values across all files."""
    dedup_columns = [
        c if c in ID_COLUMNS else empty_to_null(F.col(c)).alias(c) for c in TRIP_COLUMNS
    ]
    return append_to_table(
        warehouse, DISTINCT_VERSIONS, deduplicate_stream(raw_df.select(dedup_columns))
    )


def enrich_updates(warehouse: Warehouse, raw_df: DataFrame) -> DataStreamWriter:
    """Append each trip version, enriched with cleaned rider and driver names and ratings as of processing time."""

    def process_batch(batch: MicroBatch) -> None:
        riders_df = warehouse.read(CLEAN_PEOPLE[RIDER])
        drivers_df = warehouse.read(CLEAN_PEOPLE[DRIVER])
        enriched_df = enrich_trips(clean_versions(batch.rows), riders_df, drivers_df)
        batch.append_once(
            warehouse.table(ENRICHED_UPDATES), enriched_df.select(*_UPDATE_COLUMNS)
        )

    return for_each_batch(warehouse, ENRICHED_UPDATES.name, raw_df, process_batch)


def _union_stored_counts(df: DataFrame, counts_table: Table) -> DataFrame:
    return (
        df.union(counts_table.read().select(df.columns)) if counts_table.exists else df
    )


def _classify_arrivals(
    df: DataFrame, counts_table: Table, grace_hours: int
) -> DataFrame:
    """Add the parsed update timestamp (`written`), the per-file `cutoff_time` and the `arrival` type."""
    timestamped_df = df.withColumn("written", read_time(F.col("last_updated")))
    # The unpartitioned window stays small because there is only one row per daily file.
    preceding_files_window = Window.orderBy("file_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.max("newest_update").over(preceding_files_window) - F.make_dt_interval(
        hours=F.lit(grace_hours)
    )
    cutoffs_df = materialize(
        _union_stored_counts(
            timestamped_df.selectExpr("file_day", "written AS newest_update"),
            counts_table,
        )
        .groupBy("file_day")
        .agg(F.max("newest_update").alias("newest_update"))
        .select("file_day", cutoff.alias("cutoff_time"))
    )
    event_time = F.col("written")
    arrival_type = (
        F.when(event_time.isNull(), "untimed")
        .when(event_time < F.col("cutoff_time"), "late")
        .otherwise("on_time")
    )
    return lookup(timestamped_df, cutoffs_df, ["file_day"]).withColumn(
        "arrival", arrival_type
    )


def _merge_arrival_counts(classified_df: DataFrame, counts_table: Table) -> DataFrame:
    indicator_exprs = [
        f"bigint(arrival = '{kind}') AS {kind}_rows" for kind in _ARRIVAL_TYPES
    ]
    sum_exprs = [F.sum(f"{kind}_rows").alias(f"{kind}_rows") for kind in _ARRIVAL_TYPES]
    return (
        _union_stored_counts(
            classified_df.selectExpr(
                "file_day", "cutoff_time", *indicator_exprs, "written AS newest_update"
            ),
            counts_table,
        )
        .groupBy("file_day")
        .agg(
            F.max("cutoff_time").alias("cutoff_time"),
            *sum_exprs,
            F.max("newest_update").alias("newest_update"),
        )
    )


def route_late_rows(
    warehouse: Warehouse, raw_df: DataFrame, grace_hours: int = 24
) -> DataStreamWriter:
    """Route trip versions to the on-time or late table and maintain per-file arrival counts.

    A version is late if its update time is more than `grace_hours` before the latest update time in all
    earlier files. Versions without a valid timestamp also go to the late table. Spark's watermark advances
    per batch and drops late rows; this cutoff advances per file, so results do not depend on batch
    boundaries, provided that files arrive in `file_day` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        counts_table = warehouse.table(ARRIVAL_COUNTS)
        if batch.is_in(counts_table):
            return
        classified_df = _classify_arrivals(batch.rows, counts_table, grace_hours)
        outputs = {
            ON_TIME_VERSIONS: classified_df.where("arrival = 'on_time'").select(
                *raw_df.columns
            ),
            LATE_VERSIONS: classified_df.where("arrival != 'on_time'").select(
                *raw_df.columns, "arrival"
            ),
        }
        append_jobs = [
            partial(batch.append_once, warehouse.table(spec), df)
            for spec, df in outputs.items()
        ]
        run_concurrently(warehouse.spark, append_jobs)
        # Commit the counts last: they hold the cutoff state, so a replayed batch is routed the same way.
        counts_table.overwrite(
            _merge_arrival_counts(classified_df, counts_table), batch.note
        )

    return for_each_batch(warehouse, ARRIVAL_COUNTS.name, raw_df, process_batch)
