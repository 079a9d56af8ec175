"""Named entry points for the medallion layer jobs.

Load and merge jobs are sandboxed: each reads an extract and writes to its own scratch
warehouse. Trip history jobs can also read from an existing warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe
from farehouse.plans import (
    bronze,
    erasure,
    evolution,
    gold,
    maintenance,
    medallion,
    people_history,
    release,
    silver,
    star,
    trip_history,
)
from farehouse.plans.cleaning import get_current_people
from farehouse.plans.inputs import ExtractInputs, open_inputs
from farehouse.plans.tables import CLEAN_PEOPLE, CLEAN_TRIPS, RAW_TRIPS, REJECTED_LINES
from farehouse.schemas import DRIVER, RIDER, ROLES, TRIP_COLUMNS
from farehouse.session import run_concurrently
from farehouse.sources.extract import (
    LOAD_DATE,
    NEXT_LOAD_DATE,
    read_export,
    read_next_export,
    read_next_day_lines,
)
from farehouse.sources.warehouse import TableSpec, Warehouse


def _prepare_clean_trips(spark: SparkSession, data_dir: str) -> Warehouse:
    extract = ExtractInputs(spark, data_dir)
    silver.upsert_trips(extract.warehouse.table(CLEAN_TRIPS), extract.raw_trips())
    return extract.warehouse


def _prepare_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    extract = ExtractInputs(spark, data_dir)
    jobs = [
        partial(
            silver.upsert_trips,
            extract.warehouse.table(CLEAN_TRIPS),
            extract.raw_trips(),
        )
    ]
    jobs += [
        partial(silver.store_people, extract.warehouse, role, extract.raw_people(role))
        for role in ROLES
    ]
    run_concurrently(spark, jobs)
    return extract.warehouse


def _prepare_bronze_and_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze.import_extract(warehouse, data_dir, LOAD_DATE)
    silver.run_silver(warehouse)
    return warehouse


def _get_next_file_day(warehouse: Warehouse, trips: TableSpec) -> int:
    return max(map(int, warehouse.table(trips).partitions), default=0) + 1


def _load_next_lines(
    warehouse: Warehouse, data_dir: str, widen: bool = False
) -> DataFrame:
    """Load the next day's lines into the next `file_day` partition and return the raw trips."""
    next_day = max(
        _get_next_file_day(warehouse, spec) for spec in (RAW_TRIPS, CLEAN_TRIPS)
    )
    bronze.load_trip_lines(
        warehouse,
        read_next_day_lines(warehouse.spark, data_dir),
        NEXT_LOAD_DATE,
        next_day,
        widen,
    )
    return warehouse.read(RAW_TRIPS)


def clean_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested trip version with types cast and values standardised."""
    return open_inputs(spark, data_dir).versions()


def csv_trips_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next day's lines and return the accepted and quarantined rows, with rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    accepted_lines = _load_next_lines(warehouse, data_dir)
    all_lines = accepted_lines.unionByName(
        warehouse.read(REJECTED_LINES), allowMissingColumns=True
    )
    return all_lines.select("file_name", "line_no", *TRIP_COLUMNS, "problem")


def silver_riders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of current riders."""
    extract = ExtractInputs(spark, data_dir)
    return silver.store_people(extract.warehouse, RIDER, extract.raw_people(RIDER))


def silver_drivers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of current drivers."""
    extract = ExtractInputs(spark, data_dir)
    return silver.store_people(extract.warehouse, DRIVER, extract.raw_people(DRIVER))


def silver_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into a new table twice and return the current trips."""
    trips_table = _prepare_clean_trips(spark, data_dir).table(CLEAN_TRIPS)
    silver.upsert_trips(trips_table, ExtractInputs(spark, data_dir).raw_trips())
    return trips_table.read().drop("file_day")


def gold_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trips enriched with rider and driver attributes."""
    return gold.store_enriched_trips(_prepare_silver(spark, data_dir))


def gold_layer_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold reports and return their manifest."""
    return gold.run_gold(_prepare_silver(spark, data_dir))


def gold_touched_dates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily payment trend after loading the next day's lines, flagging the refreshed dates."""
    warehouse = _prepare_clean_trips(spark, data_dir)
    initial_version = warehouse.table(CLEAN_TRIPS).version
    run_concurrently(
        spark,
        [
            partial(gold.refresh_payment_trend, warehouse),
            partial(_load_next_lines, warehouse, data_dir),
        ],
    )
    silver.refresh_trips(warehouse)
    trend = gold.refresh_payment_trend(warehouse)
    return trend.withColumn("refreshed", F.col("trips_version") > initial_version).drop(
        "trips_version"
    )


def medallion_next_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the next day's exports and trip lines, and return the enriched trips."""
    warehouse = _prepare_bronze_and_silver(spark, data_dir)
    lines = read_next_day_lines(spark, data_dir)
    exports = {role: read_next_export(spark, data_dir, role) for role in ROLES}
    return medallion.run_next_day(
        warehouse,
        exports,
        lines,
        NEXT_LOAD_DATE,
        _get_next_file_day(warehouse, RAW_TRIPS),
    )


def trips_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next day's files with schema evolution and return the new silver trip columns, unpivoted."""
    extract = ExtractInputs(spark, data_dir)
    extract.warehouse.table(RAW_TRIPS).append(extract.raw_trips())
    silver.refresh_trips(extract.warehouse)
    _load_next_lines(extract.warehouse, data_dir, widen=True)
    silver.refresh_trips(extract.warehouse)
    unpivoted_df = evolution.unpivot_extra_columns(extract.warehouse.read(CLEAN_TRIPS))
    return unpivoted_df.select(
        "trip_id",
        "column_name",
        "column_value",
        "trip_status",
        "fare_amount",
        "file_name",
    )


def gold_star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rider and driver dimension members with trip metrics after the initial and next-day loads."""
    warehouse = _prepare_bronze_and_silver(spark, data_dir)

    def run_star_load(load_number: int) -> None:
        people = {role: warehouse.read(CLEAN_PEOPLE[role]) for role in ROLES}
        star.load_star(warehouse, warehouse.read(CLEAN_TRIPS), people, load_number)

    run_star_load(1)
    exports = {role: read_next_export(spark, data_dir, role) for role in ROLES}
    load_jobs = [
        partial(bronze.store_export, warehouse, role, df, NEXT_LOAD_DATE)
        for role, df in exports.items()
    ]
    run_concurrently(
        spark, [*load_jobs, partial(_load_next_lines, warehouse, data_dir)]
    )
    silver.run_silver(warehouse)
    run_star_load(2)
    return star.compute_member_metrics(warehouse)


def rider_erasure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase riders missing from the next export across all three layers and return the audit report."""
    warehouse = _prepare_bronze_and_silver(spark, data_dir)
    gold.run_gold(warehouse)
    removed_ids = erasure.find_removed_riders(
        read_export(spark, data_dir, RIDER), read_next_export(spark, data_dir, RIDER)
    )
    return erasure.erase_riders(warehouse, removed_ids)


def trips_deidentified_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return de-identified completed trips for external use, with at least five riders per group."""
    inputs = open_inputs(spark, data_dir)
    return release.release_trips(inputs.warehouse, inputs.trips())


def trips_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed file by file, deferring the last file to a second run, and return the merge log."""
    warehouse = Warehouse.scratch(spark)
    raw_df = ExtractInputs(spark, data_dir).raw_trips()
    file_days = list(maintenance.count_rows_by_day(raw_df))
    maintenance.merge_day_by_day(warehouse, raw_df, file_days[:-1])
    return maintenance.merge_day_by_day(warehouse, raw_df, file_days)


def trips_replace_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next day's lines unconditionally and return each trip with its merge action."""
    warehouse = _prepare_clean_trips(spark, data_dir)
    merge_log = maintenance.override_trips(
        warehouse, _load_next_lines(warehouse, data_dir)
    )
    trips = warehouse.read(CLEAN_TRIPS).select(*TRIP_COLUMNS)
    return join_null_safe(trips, merge_log, ["trip_id"], "left").fillna(
        {"merge_action": "kept", "went_back": False}
    )


def trips_withdraw_file(
    spark: SparkSession, data_dir: str, file_day: int = 3
) -> DataFrame:
    """Roll back one daily file from the loaded feed and return the resulting changes to the current trips."""
    warehouse = Warehouse.scratch(spark)
    raw_df = ExtractInputs(spark, data_dir).raw_trips()
    append_raw = partial(warehouse.table(RAW_TRIPS).append, raw_df)
    run_concurrently(
        spark,
        [
            append_raw,
            partial(silver.upsert_trips, warehouse.table(CLEAN_TRIPS), raw_df),
        ],
    )
    return maintenance.withdraw_day(warehouse, file_day)


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that each daily file applies to the current trips."""
    return trip_history.build_change_feed(open_inputs(spark, data_dir).versions())


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every trip, with validity intervals."""
    inputs = open_inputs(spark, data_dir)
    return trip_history.store_version_history(inputs.warehouse, inputs.versions())


def trip_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, average duration and fare change for each status transition."""
    return trip_history.compute_status_transitions(
        open_inputs(spark, data_dir).versions()
    )


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each trip date's revenue between consecutive daily files."""
    return trip_history.compute_revenue_restatement(
        open_inputs(spark, data_dir).versions()
    )


def driver_payout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits and debits to each driver's earnings per daily file."""
    return trip_history.build_payout_ledger(open_inputs(spark, data_dir).versions())


def rider_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riders added, removed or changed in the next export."""
    next_riders = get_current_people(read_next_export(spark, data_dir, RIDER), RIDER)
    return people_history.diff_exports(
        ExtractInputs(spark, data_dir).people(RIDER), next_riders, RIDER
    )


def driver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both driver exports into the SCD Type 2 table and return the history."""
    extract = ExtractInputs(spark, data_dir)
    people_history.merge_into_history(
        extract.warehouse, DRIVER, extract.people(DRIVER), LOAD_DATE
    )
    next_drivers = get_current_people(read_next_export(spark, data_dir, DRIVER), DRIVER)
    return people_history.merge_into_history(
        extract.warehouse, DRIVER, next_drivers, NEXT_LOAD_DATE
    )


def trips_rider_as_of_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its rider's attributes as of the trip start time."""
    inputs = open_inputs(spark, data_dir)
    return people_history.rider_as_of_start(inputs.trips(), inputs.export(RIDER))
