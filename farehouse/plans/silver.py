"""Silver layer: typed, deduplicated tables with one row per rider, driver and trip."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.merge import upsert
from farehouse.plans.cleaning import (
    VERSION_ORDER,
    get_current_people,
    get_current_trips,
)
from farehouse.plans.tables import CLEAN_PEOPLE, CLEAN_TRIPS, RAW_PEOPLE, RAW_TRIPS
from farehouse.schemas import ROLES, Role
from farehouse.session import run_concurrently
from farehouse.sources.warehouse import Table, TableSpec, Warehouse


def prepare_trip_updates(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each trip in `raw_df`, conformed to the silver schema."""
    return get_current_trips(raw_df).drop("line_no")


def store_people(warehouse: Warehouse, role: Role, raw_df: DataFrame) -> DataFrame:
    """Overwrite the silver rider or driver table with the latest record per key from a raw export."""
    return warehouse.table(CLEAN_PEOPLE[role]).overwrite(
        get_current_people(raw_df, role)
    )


def upsert_trips(trips: Table, raw_df: DataFrame, notes: Mapping | None = None) -> None:
    """Upsert the latest version of each trip in `raw_df`, replacing existing rows unconditionally."""
    upsert(trips, prepare_trip_updates(raw_df), "trip_id", notes)


def merge_trip_versions(
    trips: Table, raw_df: DataFrame, notes: Mapping | None = None
) -> None:
    """Upsert `raw_df` by version order, so a late-arriving older version never overwrites a newer one.

    The result is independent of batching, arrival order and duplicates.
    """
    upsert(trips, prepare_trip_updates(raw_df), "trip_id", notes, VERSION_ORDER)


def refresh_trips(warehouse: Warehouse, whole_history: bool = False) -> None:
    """Incrementally merge the raw trips ingested since the last refresh.

    New bronze columns are added to the silver schema. Set `whole_history` to reprocess
    all trips instead, e.g. after changing the cleaning rules.
    """
    raw_table = warehouse.table(RAW_TRIPS)
    clean_table = warehouse.table(CLEAN_TRIPS)
    last_merged_version = clean_table.notes.get("raw_version", 0)
    # An erasure rewrites raw rows that were already merged, so they must not be treated as new data.
    if raw_table.notes.get("rewritten_at") == last_merged_version + 1:
        last_merged_version += 1
    notes = {"raw_version": raw_table.version}
    if raw_table.exists:
        clean_table.add_columns(raw_table.read([]).drop("line_no").schema)
    if whole_history:
        upsert_trips(clean_table, raw_table.read(), notes)
    elif last_merged_version < raw_table.version:
        new_rows, _ = raw_table.changes_since(last_merged_version)
        merge_trip_versions(clean_table, new_rows, notes)


def run_silver(warehouse: Warehouse, whole_history: bool = False) -> None:
    """Refresh the three silver tables from bronze. Idempotent and safe to rerun after a failure."""
    jobs = [
        partial(store_people, warehouse, role, warehouse.read(RAW_PEOPLE[role]))
        for role in ROLES
    ]
    run_concurrently(
        warehouse.spark, [*jobs, partial(refresh_trips, warehouse, whole_history)]
    )


def summarise_silver(warehouse: Warehouse) -> DataFrame:
    """Count the input rows, output rows and rows with a zero rating or fare for each silver table."""

    def summarise_table(
        raw_spec: TableSpec, clean_spec: TableSpec, value_column: str
    ) -> DataFrame:
        input_rows = warehouse.read(raw_spec).select(F.lit(None).alias(value_column))
        # Cleaned ratings and fares are never null, so null identifies the raw rows in the union.
        return input_rows.union(warehouse.read(clean_spec).select(value_column)).agg(
            F.lit(clean_spec.name).alias("table_name"),
            F.count_if(F.col(value_column).isNull()).alias("rows_in"),
            F.count(value_column).alias("rows_out"),
            F.count_if(F.col(value_column) == 0).alias("zero_value_rows"),
        )

    people_summaries = [
        summarise_table(RAW_PEOPLE[role], CLEAN_PEOPLE[role], role.rating)
        for role in ROLES
    ]
    return reduce(
        DataFrame.union,
        [*people_summaries, summarise_table(RAW_TRIPS, CLEAN_TRIPS, "fare_amount")],
    )
