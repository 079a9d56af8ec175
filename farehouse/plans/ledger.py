"""Track which trip files are in the bronze layer, and which were withdrawn and must not be reloaded automatically."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup
from farehouse.sources.warehouse import TableSpec, Warehouse

WITHDRAWN_FILES = TableSpec("bronze", "withdrawn_files", partition_by="file_day")

_log = logging.getLogger(__name__)


def _read_file_ledger(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    table = warehouse.table(spec)
    return (
        table.read()
        if table.exists
        else warehouse.spark.sql("SELECT '' AS file_name, 0 AS file_day LIMIT 0")
    )


def get_loaded_files(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the `file_name` and `file_day` of each file that has rows in a raw table.

    The list is kept in a small ledger table, which is first refreshed from the changed partitions. This keeps it
    correct however the rows were written, even after an interrupted load, without rescanning unchanged partitions.
    """
    raw_table = warehouse.table(spec)
    ledger = warehouse.table(replace(spec, name=f"{spec.name}_files"))
    if changed_days := raw_table.partitions_changed_since(
        ledger.notes.get("raw_version", 0)
    ):
        files = raw_table.read(changed_days).select("file_name", "file_day").distinct()
        ledger.replace_partitions(
            changed_days, files, notes={"raw_version": raw_table.version}
        )
    return _read_file_ledger(warehouse, ledger.spec)


def _get_loaded_or_withdrawn_files(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    loaded = get_loaded_files(warehouse, spec).selectExpr(
        "file_name", "false AS _withdrawn"
    )
    return loaded.union(
        _read_file_ledger(warehouse, WITHDRAWN_FILES).selectExpr("file_name", "true")
    )


def filter_new_file_names(
    warehouse: Warehouse, spec: TableSpec, names: list[str]
) -> list[str]:
    """Return the file names that have been neither loaded into the raw table nor withdrawn."""
    withdrawn_flags = dict(
        _get_loaded_or_withdrawn_files(warehouse, spec)
        .where(F.col("file_name").isin(names))
        .collect()
    )
    for name in filter(withdrawn_flags.get, names):
        _log.warning(
            "%s was withdrawn, and is passed over until its day is readmitted", name
        )
    return [name for name in names if name not in withdrawn_flags]


def filter_new_file_rows(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Return the rows whose `file_name` has been neither loaded into the raw table nor withdrawn."""
    return (
        lookup(df, _get_loaded_or_withdrawn_files(warehouse, spec), ["file_name"])
        .where("_withdrawn IS NULL")
        .drop("_withdrawn")
    )


def record_withdrawal(warehouse: Warehouse, spec: TableSpec, file_day: int) -> None:
    """Mark the raw table's files for `file_day` as withdrawn so that later loads skip them."""
    warehouse.table(WITHDRAWN_FILES).append(
        get_loaded_files(warehouse, spec).where(F.col("file_day") == file_day)
    )


def readmit_day(warehouse: Warehouse, file_day: int) -> None:
    """Allow a withdrawn day's files to be reloaded. Call this once they have been corrected."""
    warehouse.table(WITHDRAWN_FILES).drop_partition(file_day)
