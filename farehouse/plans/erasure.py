"""Erase riders from all layers, as if their ids had never appeared in any delivery.

The ids are registered first, so every later load excludes them. Each table records which version of that list
it has applied in the same commit as its rewritten rows, so an interrupted erasure can resume.

Every table with rider ids is rewritten once, however few riders are erased, so batch erasure requests.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.parsing import read_time
from farehouse.operators.joins import join_null_safe, lookup
from farehouse.operators.sizes import fits_broadcast
from farehouse.plans import gold, silver, star
from farehouse.plans.erased import (
    ERASED_RIDERS,
    filter_by_erased_riders,
    apply_erasures,
)
from farehouse.plans.tables import (
    CLEAN_PEOPLE,
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    RAW_PEOPLE,
    RAW_TRIPS,
)
from farehouse.reports import definitions
from farehouse.reports.catalog import REPORTS, report_table
from farehouse.reports.publish import list_superseded_releases
from farehouse.schemas import DRIVER, RIDER
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import Table, TableSpec, Warehouse
from farehouse.streaming import live

ERASURE_AUDIT = TableSpec("gold", "erasure_audit")

_AUDITED_TABLES = (
    RAW_PEOPLE[RIDER],
    RAW_TRIPS,
    CLEAN_PEOPLE[RIDER],
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    report_table(definitions.rider_payment_preference),
    report_table(definitions.repeat_payment_behavior),
)
# Tables downstream of the clean trips. Some retract replaced rows, so refresh all before those rows are deleted.
_REFRESH_FUNCTIONS = {
    ENRICHED_TRIPS: gold.run_gold,
    gold.PAYMENT_TREND_BY_DATE: gold.refresh_payment_trend,
    live.DAILY_METRICS: live.refresh_daily_figures,
    live.STUCK_TRIPS: live.refresh_stuck_trips,
}
_SPECIAL_CASE_TABLES = {
    spec.name
    for spec in (
        ERASED_RIDERS,
        RAW_TRIPS,
        CLEAN_TRIPS,
        ENRICHED_TRIPS,
        *(report.table for report in REPORTS),
    )
}
_ERASED_VERSION_KEY = "erased_version"

_log = logging.getLogger(__name__)


def find_removed_riders(export: DataFrame, next_export: DataFrame) -> DataFrame:
    """Return the distinct non-null `rider_id` values that are in `export` but not in `next_export`."""
    return (
        export.select("rider_id")
        .dropna()
        .distinct()
        .join(next_export.select("rider_id").distinct(), "rider_id", "left_anti")
    )


def _register_erased_riders(warehouse: Warehouse, riders: DataFrame) -> Table:
    erased = warehouse.table(ERASED_RIDERS)
    ids = riders.select(F.col("rider_id").cast("long"))
    erased.create_if_absent(ids.schema)
    if not (new_ids := materialize(find_removed_riders(ids, erased.read()))).isEmpty():
        erased.append(new_ids)
    return erased


def _compute_audit_counts(
    warehouse: Warehouse, erased: DataFrame, phase: str
) -> DataFrame:
    """Count total rows, rows referencing an erased rider and rows with a null `rider_id` per audited table."""
    # Seed a zero-count row per table so that empty and missing tables still appear in the result.
    table_names = F.explode(F.lit([spec.name for spec in _AUDITED_TABLES]))
    ids = warehouse.spark.range(1, numPartitions=1).select(
        table_names, F.lit(None), F.lit(0)
    )
    for table in map(warehouse.table, _AUDITED_TABLES):
        if table.exists:
            ids = ids.union(
                table.read().select(F.lit(table.spec.name), "rider_id", F.lit(1))
            )
    ids = ids.toDF("table_name", "rider_id", "n")
    if not fits_broadcast(erased):
        ids = ids.groupBy("table_name", "rider_id").agg(F.sum("n").alias("n"))
    erased_flags = erased.withColumn("erased", F.lit(True))
    return (
        ids.join(
            F.broadcast(erased_flags) if fits_broadcast(erased) else erased_flags,
            "rider_id",
            "left",
        )
        .groupBy("table_name")
        .agg(
            F.expr(f"sum(n) AS rows_{phase}"),
            F.expr(f"sum(if(erased, n, 0)) AS named_{phase}"),
            F.expr("sum(if(rider_id IS NULL, n, 0)) AS null_rider_rows"),
        )
    )


def _find_tied_versions(raw_trips: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Return the raw versions that match the given clean trips on `trip_id`, `file_day` and `last_updated`."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("trip_id", "file_day").alias("_delivered")
    latest = materialize(
        clean_trips.select(join_key, F.struct("last_updated").alias("_winner"))
    )
    # Materialize first, or Spark would turn the timestamp into a join key and parse it for every raw row.
    same_day = materialize(
        lookup(raw_trips.select("*", join_key), latest, ["_delivered"]).where(
            F.isnotnull("_winner")
        )
    )
    is_tied = read_time(F.col("last_updated")).eqNullSafe(F.col("_winner.last_updated"))
    return same_day.where(is_tied).drop("_delivered", "_winner")


def _erase_from_table(
    warehouse: Warehouse, table: Table, erased: Table, **notes: int
) -> None:
    if (
        table.exists
        and table.notes.get(_ERASED_VERSION_KEY) != erased.version
        and "rider_id" in table.read([]).columns
    ):
        table.overwrite(
            apply_erasures(warehouse, table.read()),
            {_ERASED_VERSION_KEY: erased.version, **notes},
        )


def _erase_from_clean_trips(warehouse: Warehouse, erased: Table) -> bool:
    """Erase riders from the clean trips and return whether every trip is known to have kept its version.

    `rider_id` is a deduplication tie-breaker, so nulling it may change which version is selected.
    """
    raw_table = warehouse.table(RAW_TRIPS)
    clean_table = warehouse.table(CLEAN_TRIPS)
    if (
        not raw_table.exists
        or clean_table.notes.get(_ERASED_VERSION_KEY) == erased.version
    ):
        _erase_from_table(warehouse, clean_table, erased)
        return False
    affected = materialize(filter_by_erased_riders(clean_table.read(), erased.read()))
    tied_versions = apply_erasures(
        warehouse, _find_tied_versions(raw_table.read(), affected)
    )
    updates = materialize(
        clean_table.aligned(silver.prepare_trip_updates(tied_versions)).subtract(
            apply_erasures(warehouse, affected)
        )
    )
    trips = apply_erasures(warehouse, clean_table.read())
    same_versions = updates.isEmpty()
    if not same_versions:
        trips = join_null_safe(
            trips, updates.select("trip_id"), ["trip_id"], "left_anti"
        ).union(updates)
    clean_table.overwrite(
        trips, {_ERASED_VERSION_KEY: erased.version, "raw_version": raw_table.version}
    )
    return same_versions


def _erase_from_gold(warehouse: Warehouse) -> None:
    """Redact the gold layer, skipping the joins and the reports without `rider_id`.

    Equivalent to `run_gold` when the erasure is the only change.
    """
    enriched_table = warehouse.table(ENRICHED_TRIPS)
    enriched = enriched_table.overwrite(
        apply_erasures(warehouse, enriched_table.read())
    )
    unaffected_reports = [
        report
        for report in REPORTS
        if "rider_id" not in warehouse.read(report.table).columns
    ]
    gold.rebuild_and_publish_reports(
        warehouse, enriched, gold.get_source_versions(warehouse), unaffected_reports
    )


def _erase_from_all_tables(warehouse: Warehouse, erased: Table) -> None:
    silver.refresh_trips(warehouse)
    gold_was_current = gold.is_current(warehouse)
    drivers_version = warehouse.table(CLEAN_PEOPLE[DRIVER]).version
    other_tables = [
        table
        for table in warehouse.stored_tables()
        if table.spec.name not in _SPECIAL_CASE_TABLES
    ]
    jobs = [
        partial(_erase_from_clean_trips, warehouse, erased),
        partial(star.erase_members, warehouse, RIDER, erased.read()),
        *(
            partial(_erase_from_table, warehouse, table, erased)
            for table in other_tables
        ),
    ]
    same_versions, *_ = run_concurrently(warehouse.spark, jobs)

    raw_table = warehouse.table(RAW_TRIPS)
    refresh_fns = dict(_REFRESH_FUNCTIONS)
    if (
        gold_was_current
        and same_versions
        and warehouse.table(CLEAN_PEOPLE[DRIVER]).version == drivers_version
    ):
        refresh_fns[ENRICHED_TRIPS] = _erase_from_gold
    jobs = [
        partial(refresh, warehouse)
        for spec, refresh in refresh_fns.items()
        if warehouse.table(spec).exists
    ]
    jobs.append(
        partial(
            _erase_from_table,
            warehouse,
            raw_table,
            erased,
            rewritten_at=raw_table.version + 1,
        )
    )
    run_concurrently(warehouse.spark, jobs)


def list_stale_folders(warehouse: Warehouse) -> list[str]:
    """List the folders left by superseded or interrupted writes and releases. They may contain erased riders."""
    unused_paths = [
        path for table in warehouse.stored_tables() for path in table.unused_paths()
    ]
    return unused_paths + list_superseded_releases(warehouse)


def erase_riders(warehouse: Warehouse, riders: DataFrame) -> DataFrame:
    """Erase every `rider_id` in `riders`, redact their trips, republish the reports and return the audit.

    Null and duplicate ids are ignored. Erasing the same riders again is a no-op and returns the same audit.
    Requires exclusive access to the warehouse.

    Folders from `list_stale_folders` are deleted if they were written through this `warehouse` instance. Those from
    other runs are left to the storage retention policy, and the erasure is only complete once they have expired.
    """
    with scratch_scope(warehouse.spark):
        erased = _register_erased_riders(warehouse, riders)
        audit = warehouse.table(ERASURE_AUDIT)
        if audit.notes.get("begun") != erased.version:
            counts_before = _compute_audit_counts(warehouse, erased.read(), "before")
            audit.overwrite(
                counts_before.drop("null_rider_rows"), {"begun": erased.version}
            )
        if audit.notes.get(_ERASED_VERSION_KEY) != erased.version:
            _erase_from_all_tables(warehouse, erased)
            audit_counts = audit.read().join(
                _compute_audit_counts(warehouse, erased.read(), "after"), "table_name"
            )
            count_columns = (
                "rows_before",
                "rows_after",
                "named_before",
                "named_after",
                "null_rider_rows",
            )
            audit.overwrite(
                audit_counts.select("table_name", *count_columns),
                {_ERASED_VERSION_KEY: erased.version},
            )

    if remaining_folders := warehouse.root.remove_own_among(
        list_stale_folders(warehouse)
    ):
        _log.warning(
            "%d folders of earlier runs may name erased riders until they are expired",
            len(remaining_folders),
        )
    return audit.read()
