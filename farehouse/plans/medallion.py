"""End-to-end bronze, silver and gold pipelines. Each layer reads only the previous layer's tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from farehouse.plans.bronze import load_trip_lines, run_bronze, store_export
from farehouse.plans.gold import run_gold, store_enriched_trips
from farehouse.plans.silver import run_silver
from farehouse.plans.tables import (
    CLEAN_PEOPLE,
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    RAW_PEOPLE,
    RAW_TRIPS,
)
from farehouse.reports.catalog import REPORTS
from farehouse.schemas import Role
from farehouse.session import run_concurrently
from farehouse.sources.warehouse import Warehouse

ALL_TABLES = (
    *RAW_PEOPLE.values(),
    RAW_TRIPS,
    *CLEAN_PEOPLE.values(),
    CLEAN_TRIPS,
    ENRICHED_TRIPS,
    *(report.table for report in REPORTS),
)


def run_all(
    warehouse: Warehouse, landing_dir: str, load_date: dt.date, multiline: bool = True
) -> DataFrame:
    """Run the pipeline from CSV ingestion to report publishing and return each table's row count.

    Idempotent: rerunning, or restarting after a failure at any point, produces the same tables.
    """
    run_bronze(warehouse, landing_dir, load_date, multiline)
    run_silver(warehouse)
    run_gold(warehouse)
    return warehouse.row_counts(ALL_TABLES)


def run_next_day(
    warehouse: Warehouse,
    exports: Mapping[Role, DataFrame],
    trip_lines: DataFrame,
    load_date: dt.date,
    file_day: int,
    widen: bool = False,
) -> DataFrame:
    """Ingest new exports and the unvalidated trip files for `file_day`, and return the enriched trips.

    The load is incremental: only new lines are cleaned and merged. Rerunning the same day is idempotent.
    """
    load_jobs = [
        partial(store_export, warehouse, role, export_df, load_date)
        for role, export_df in exports.items()
    ]
    load_jobs.append(
        partial(load_trip_lines, warehouse, trip_lines, load_date, file_day, widen)
    )
    run_concurrently(warehouse.spark, load_jobs)
    run_silver(warehouse)
    return store_enriched_trips(warehouse)
