"""Named audit queries that run against a warehouse or an extract. Next-day audits require an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.inputs import open_inputs
from farehouse.quality import backfill, bias, deliveries, drift, spellings, trips
from farehouse.schemas import DRIVER, RIDER, ROLES
from farehouse.sources.extract import read_export, read_next_export, read_next_day_lines


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each next-day file and flag mismatches across files."""
    return deliveries.detect_schema_drift(read_next_day_lines(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per daily file and column."""
    return deliveries.profile_columns(open_inputs(spark, data_dir).feed())


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily file's rows as current, duplicate or superseded, and total its fares."""
    return deliveries.reconciliation(open_inputs(spark, data_dir).versions())


def feed_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive daily files."""
    return drift.compute_distribution_drift(open_inputs(spark, data_dir).versions())


def trip_value_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips where a newer version dropped a value, with that value backfilled."""
    return backfill.backfill_values(open_inputs(spark, data_dir).feed())


def version_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose latest version is ambiguous."""
    return deliveries.find_tie_conflicts(open_inputs(spark, data_dir).versions())


def trip_rule_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trips that violate a validation rule and return the stored rows."""
    inputs = open_inputs(spark, data_dir)
    quarantined = trips.quarantine_trips(inputs.warehouse, inputs.stored_trips())
    return quarantined.select("trip_id", "trip_status", "fare_amount", "broken_rules")


def trip_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose rider or driver is missing from the exports."""
    exports = [
        read(spark, data_dir, role)
        for read in (read_export, read_next_export)
        for role in ROLES
    ]
    return trips.find_orphan_keys(open_inputs(spark, data_dir).trips(), *exports)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed trips whose fare is an outlier for their city and distance."""
    return trips.fare_outliers(open_inputs(spark, data_dir).trips())


def driver_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed trips that overlap another trip by the same driver."""
    return trips.find_overlapping_trips(open_inputs(spark, data_dir).trips())


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that were booked twice under different trip ids."""
    return trips.duplicate_bookings(open_inputs(spark, data_dir).trips())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many days trips take to receive their last update, per city."""
    return bias.late_arrival_profile(open_inputs(spark, data_dir).trips())


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filled fares and distances lower the daily averages."""
    return bias.zero_fill_bias(open_inputs(spark, data_dir).trips())


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every city spelling and flag those that need an alias."""
    inputs = open_inputs(spark, data_dir)
    return spellings.audit_spellings(
        inputs.feed(), inputs.export(RIDER), inputs.export(DRIVER)
    )


def city_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city alias list from the feed."""
    return spellings.discover_aliases(open_inputs(spark, data_dir).feed())
