"""Bronze layer: raw deliveries stored as received, with load date and source file, excluding erased riders."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.plans.erased import apply_erasures
from farehouse.plans.evolution import get_extra_columns
from farehouse.plans.ledger import (
    filter_new_file_names,
    record_withdrawal,
    filter_new_file_rows,
)
from farehouse.plans.tables import (
    RAW_PEOPLE,
    RAW_TRIPS,
    REJECTED_LINES,
    REJECTED_PEOPLE,
)
from farehouse.schemas import (
    ROLES,
    TRIP_COLUMNS,
    TRIP_FEED_SCHEMA,
    TRIP_FILE_SCHEMA,
    Role,
)
from farehouse.session import run_concurrently
from farehouse.sources.deliveries import (
    ERROR_COLUMN,
    read_delivery,
    list_trip_deliveries,
    trip_file_name,
)
from farehouse.sources.extract import read_export, read_feed
from farehouse.sources.files import FileSystemFolder
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.trip_lines import parse_headers, parse_trip_lines
from farehouse.sources.warehouse import Table, TableSpec, Warehouse

_AUDIT_COLUMNS = ("load_date", "file_name", "file_day", "line_no")
_REJECTED_COLUMNS = (*TRIP_COLUMNS, *_AUDIT_COLUMNS, "problem", "line_text")

_log = logging.getLogger(__name__)


def add_export_audit_columns(
    export: DataFrame, role: Role, load_date: dt.date
) -> DataFrame:
    return export.withColumns(
        {"load_date": F.lit(load_date), "file_name": F.lit(role.export_file)}
    )


def add_feed_audit_columns(feed: DataFrame, load_date: dt.date | Column) -> DataFrame:
    """Add the raw table's audit columns to trips with a `file_day`. `line_no` is null; only validated lines have one."""
    audit_columns = {
        "load_date": F.lit(load_date),
        "file_name": trip_file_name(F.col("file_day")),
        "file_day": F.col("file_day"),
        "line_no": F.lit(None).cast("bigint"),
    }
    return feed.withColumns(audit_columns).select(
        *(c for c in feed.columns if c not in audit_columns), *audit_columns
    )


def _write_with_quarantine(
    table: Table,
    rows: DataFrame,
    partitions_to_drop: Iterable,
    quarantine: Callable[[DataFrame], object],
) -> None:
    """Commit a delivery's valid rows after passing any malformed rows, with their error and raw text, to `quarantine`.

    The delivery is staged optimistically, with a null file name marking each malformed row. File statistics
    then show whether there are any, and only in that case is the data read and written again.
    """
    marked_rows = rows.withColumn(
        "file_name", F.when(F.isnull(ERROR_COLUMN), F.col("file_name"))
    ).drop(ERROR_COLUMN)
    staged = table.stage(marked_rows)
    if (
        staged
        and not table.read_staged(staged, marked_rows.schema)
        .where("file_name IS NULL")
        .isEmpty()
    ):
        _log.warning("faulty rows for %s go to the quarantine", table.spec.name)
        quarantine(
            rows.where(F.isnotnull(ERROR_COLUMN))
            .select("*", f"{ERROR_COLUMN}.*")
            .drop(ERROR_COLUMN)
        )
        staged_valid = table.stage(
            table.read_staged(staged, marked_rows.schema).where("file_name IS NOT NULL")
        )
        table.discard_staged(staged)
        staged = staged_valid
    table.commit(marked_rows.schema, staged, partitions_to_drop, {})


def store_export(
    warehouse: Warehouse, role: Role, export: DataFrame, load_date: dt.date
) -> DataFrame:
    """Overwrite the role's raw and quarantine tables, since each export is a full snapshot."""
    table = warehouse.table(RAW_PEOPLE[role])
    quarantine_table = warehouse.table(REJECTED_PEOPLE[role])
    rows = apply_erasures(warehouse, add_export_audit_columns(export, role, load_date))
    for partition in quarantine_table.partitions:
        quarantine_table.drop_partition(partition)
    if ERROR_COLUMN not in export.columns:
        return table.overwrite(rows)

    def quarantine(malformed_rows: DataFrame) -> None:
        with scratch_scope(warehouse.spark):
            quarantine_table.overwrite(apply_erasures(warehouse, malformed_rows))

    _write_with_quarantine(table, rows, table.partitions, quarantine)
    return table.read()


def load_export(
    warehouse: Warehouse,
    role: Role,
    inbox: str,
    load_date: dt.date,
    multiline: bool = True,
) -> DataFrame:
    export = read_delivery(
        warehouse.spark, f"{inbox}/{role.export_file}", role.schema, multiline
    )
    return store_export(warehouse, role, export, load_date)


def load_trip_files(
    warehouse: Warehouse, inbox: str, load_date: dt.date, multiline: bool = True
) -> list[str]:
    """Atomically append each daily file whose name has not already been loaded or withdrawn.

    Rows with the wrong number of fields or a non-integer id are quarantined with their raw text. The
    first load determines the table's extra columns; a later file that adds another is rejected.
    Returns the names of the files that were read.
    """
    spark = warehouse.spark
    table = warehouse.table(RAW_TRIPS)
    quarantine_table = warehouse.table(REJECTED_LINES)
    day_by_file = list_trip_deliveries(FileSystemFolder(spark, inbox))
    pending_files = filter_new_file_names(warehouse, RAW_TRIPS, list(day_by_file))
    not_quarantined = filter_new_file_names(warehouse, REJECTED_LINES, pending_files)

    def read_file(name: str) -> DataFrame:
        rows = read_delivery(spark, f"{inbox}/{name}", TRIP_FILE_SCHEMA, multiline)
        return add_feed_audit_columns(
            rows.withColumn("file_day", F.lit(day_by_file[name])), load_date
        )

    def quarantine(name: str, malformed_rows: DataFrame) -> None:
        if name in not_quarantined:
            with scratch_scope(spark):
                quarantine_table.append(
                    apply_erasures(warehouse, malformed_rows.select(*_REJECTED_COLUMNS))
                )

    def append_file(name: str, rows: DataFrame) -> None:
        redacted_rows = apply_erasures(
            warehouse, table.aligned(rows, also=[ERROR_COLUMN])
        )
        _write_with_quarantine(table, redacted_rows, [], partial(quarantine, name))

    file_dfs = run_concurrently(
        spark, [partial(read_file, name) for name in pending_files]
    )
    if not table.exists:
        empty_df = add_feed_audit_columns(
            spark.createDataFrame([], TRIP_FEED_SCHEMA), load_date
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), file_dfs, empty_df
        )
        table.create_if_absent(union_df.drop(ERROR_COLUMN).schema)
    run_concurrently(
        spark,
        [
            partial(append_file, name, rows)
            for name, rows in zip(pending_files, file_dfs)
        ],
    )
    return pending_files


def run_bronze(
    warehouse: Warehouse, inbox: str, load_date: dt.date, multiline: bool = True
) -> None:
    """Load both exports and all new trip files from a folder. Idempotent, even after an interrupted run."""
    warehouse.create_namespaces()
    jobs = [
        partial(load_export, warehouse, role, inbox, load_date, multiline)
        for role in ROLES
    ]
    jobs.append(partial(load_trip_files, warehouse, inbox, load_date, multiline))
    run_concurrently(warehouse.spark, jobs)


def _append_new_files(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    warehouse.table(spec).append(
        apply_erasures(warehouse, filter_new_file_rows(warehouse, spec, rows))
    )


def import_extract(warehouse: Warehouse, data_dir: str, load_date: dt.date) -> None:
    """Backfill the bronze layer from a Parquet extract of earlier deliveries instead of their CSV files."""
    spark = warehouse.spark
    feed = add_feed_audit_columns(read_feed(spark, data_dir), load_date)
    jobs = [
        partial(
            store_export, warehouse, role, read_export(spark, data_dir, role), load_date
        )
        for role in ROLES
    ]
    run_concurrently(
        spark, [*jobs, partial(_append_new_files, warehouse, RAW_TRIPS, feed)]
    )


def load_trip_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    load_date: dt.date,
    file_day: int,
    widen: bool = False,
) -> None:
    """Append valid lines to the raw trips table and quarantine the rest, loading each file only once.

    All files are assigned to `file_day`. Undeclared columns are dropped unless `widen` is set, which
    adds them to the raw table's schema as strings.
    """
    with scratch_scope(warehouse.spark):
        lines = filter_new_file_rows(warehouse, RAW_TRIPS, lines)
        extra_columns = get_extra_columns(parse_headers(lines)) if widen else {}
        rejected_text = F.when(F.isnotnull("problem"), F.col("line_text"))
        parsed = materialize(
            parse_trip_lines(lines, extra_columns).withColumn(
                "line_text", rejected_text
            )
        )
        rows = parsed.withColumns(
            {"load_date": F.lit(load_date), "file_day": F.lit(file_day)}
        )
        valid_rows = rows.where("problem IS NULL").select(
            *TRIP_COLUMNS, *_AUDIT_COLUMNS, *extra_columns.values()
        )
        warehouse.table(RAW_TRIPS).add_columns(valid_rows.schema)
        # Write to the quarantine first: once a file's trips are stored, it is not parsed again.
        _append_new_files(
            warehouse,
            REJECTED_LINES,
            rows.where("problem IS NOT NULL").select(*_REJECTED_COLUMNS),
        )
        warehouse.table(RAW_TRIPS).append(apply_erasures(warehouse, valid_rows))


def remove_day(warehouse: Warehouse, file_day: int) -> None:
    """Remove a daily delivery from the bronze layer. Loads skip its files until `ledger.readmit_day` is called."""
    for spec in (REJECTED_LINES, RAW_TRIPS):
        if (table := warehouse.table(spec)).holds(file_day):
            record_withdrawal(warehouse, spec, file_day)
            table.drop_partition(file_day)


def summarise_bronze(warehouse: Warehouse) -> DataFrame:
    """Count total rows and rows with a null id per raw table and source file."""
    ids = warehouse.read(RAW_TRIPS).select(
        F.lit(RAW_TRIPS.name), "file_name", "trip_id"
    )
    for role, spec in RAW_PEOPLE.items():
        ids = ids.union(
            warehouse.read(spec).select(F.lit(spec.name), "file_name", role.key)
        )
    return (
        ids.toDF("table_name", "file_name", "id")
        .groupBy("table_name", "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        )
    )
