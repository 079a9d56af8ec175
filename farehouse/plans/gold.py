"""Gold layer: the enriched trips table and the reports built from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_rounded_double
from farehouse.plans.enrichment import enrich_trips
from farehouse.plans.tables import CLEAN_PEOPLE, CLEAN_TRIPS, ENRICHED_TRIPS
from farehouse.reports.catalog import REPORTS, SUMMARY_MEASURES, Report
from farehouse.reports.measures import compute_net_change, roll_up, with_measures
from farehouse.reports.publish import publish_reports
from farehouse.schemas import DRIVER, RIDER
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import TableSpec, Warehouse

PAYMENT_TREND_BY_DATE = TableSpec(
    "gold", "daily_payment_trend_by_date", partition_by="trip_date"
)

_CLEAN_TABLES = (CLEAN_TRIPS, CLEAN_PEOPLE[RIDER], CLEAN_PEOPLE[DRIVER])
_SOURCE_VERSIONS_KEY = "clean_versions"


def get_source_versions(warehouse: Warehouse) -> list[int]:
    """Return the current versions of the clean tables that feed the enriched trips table."""
    return [warehouse.table(spec).version for spec in _CLEAN_TABLES]


def is_current(warehouse: Warehouse) -> bool:
    """Return whether the enriched trips and all reports are known to be up to date with the clean tables."""
    versions = get_source_versions(warehouse)
    return all(
        warehouse.table(report.table).notes.get(_SOURCE_VERSIONS_KEY) == versions
        for report in REPORTS
    )


def store_enriched_trips(warehouse: Warehouse) -> DataFrame:
    """Join the clean tables and overwrite the enriched trips table with the result."""
    clean_dfs = map(warehouse.read, _CLEAN_TABLES)
    return warehouse.table(ENRICHED_TRIPS).overwrite(
        enrich_trips(*clean_dfs).drop("file_day")
    )


def store_reports(
    warehouse: Warehouse,
    enriched: DataFrame,
    reports: Sequence[Report] = REPORTS,
    source_versions: list[int] | None = None,
) -> None:
    """Overwrite the report tables. Reports of the same grain share one pass over the trips.

    `source_versions` holds the versions of the clean tables that `enriched` was built from, if known.
    """
    measures = with_measures(enriched)

    def aggregate_to_grain(grain: tuple[str, ...] | None) -> DataFrame:
        if grain is None:
            return measures
        return materialize(
            roll_up(measures.select(*grain, *SUMMARY_MEASURES[grain]), *grain)
        )

    def write_report(report: Report, summary: DataFrame) -> None:
        warehouse.table(report.table).overwrite(
            report.build(summary), {_SOURCE_VERSIONS_KEY: source_versions}
        )

    spark = warehouse.spark
    grains = list(dict.fromkeys(report.grain for report in reports))
    with scratch_scope(spark):
        summaries = dict(
            zip(
                grains,
                run_concurrently(
                    spark, [partial(aggregate_to_grain, grain) for grain in grains]
                ),
            )
        )
        run_concurrently(
            spark,
            [
                partial(write_report, report, summaries[report.grain])
                for report in reports
            ],
        )


def rebuild_and_publish_reports(
    warehouse: Warehouse,
    enriched: DataFrame,
    source_versions: list[int] | None = None,
    unaffected: Sequence[Report] = (),
) -> DataFrame:
    """Rebuild the reports from the stored enriched trips, publish them as one release and return its manifest.

    Reports that the caller knows to be `unaffected` by changes since their last build are published as is.
    """
    store_reports(
        warehouse,
        enriched,
        [report for report in REPORTS if report not in unaffected],
        source_versions,
    )
    for report in unaffected:
        warehouse.table(report.table).set_notes({_SOURCE_VERSIONS_KEY: source_versions})
    return publish_reports(warehouse)


def run_gold(warehouse: Warehouse) -> DataFrame:
    """Build the gold layer from the clean tables, publish the reports and return the release manifest."""
    versions = get_source_versions(warehouse)
    return rebuild_and_publish_reports(
        warehouse, store_enriched_trips(warehouse), versions
    )


def refresh_payment_trend(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the date-partitioned copy of the daily payment trend from the clean trips.

    The table stores unrounded measures, so a refresh reads only the trips rewritten since the last one.
    It overwrites every partition in which a trip was inserted, updated or deleted, including any left empty.
    `trips_version` records the version of the trips table that each row was built from.
    """
    trips = warehouse.table(CLEAN_TRIPS)
    trend = warehouse.table(PAYMENT_TREND_BY_DATE)
    added, removed = trips.changes_since(trend.notes.get("trips_version", 0))
    # Group by file_day too, so a trip replaced with identical measures still marks its date as affected.
    changes = materialize(
        compute_net_change(
            added, removed, "trip_date", "payment_method", "file_day"
        ).drop("file_day")
    )
    affected_partitions = trend.partitions_of(changes)
    if trend.exists:
        changes = changes.union(trend.read(affected_partitions).select(changes.columns))

    output_columns = {
        "trip_count": F.col("trips"),
        "daily_revenue": to_rounded_double(F.col("fare")),
        "trips_version": F.lit(trips.version),
    }
    totals = roll_up(
        changes.repartition("trip_date"), "trip_date", "payment_method"
    ).where("rows > 0")
    trend.replace_partitions(
        affected_partitions,
        totals.withColumns(output_columns),
        notes={"trips_version": trips.version},
    )
    return trend.read().select("trip_date", "payment_method", *output_columns)
