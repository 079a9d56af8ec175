"""Enrich trips with rider and driver attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.trips import trip_date
from farehouse.operators.joins import lookup_many
from farehouse.schemas import DRIVER, RIDER, Role


def _prefix_columns(people: DataFrame, role: Role) -> DataFrame:
    attributes = people.drop("load_date", "file_name")
    return attributes.toDF(*map(role.prefixed, attributes.columns))


def enrich_trips(trips: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Left join the prefixed rider and driver columns onto trips and add `trip_date`, keeping one row per trip."""
    dimensions_by_key = {
        RIDER.key: _prefix_columns(riders, RIDER),
        DRIVER.key: _prefix_columns(drivers, DRIVER),
    }
    return lookup_many(trips, dimensions_by_key).withColumn("trip_date", trip_date())


def with_name(totals: DataFrame, people: DataFrame, role: Role) -> DataFrame:
    """Add the full name to rows already aggregated per person. The name is null for a null or unmatched id."""
    return totals.join(people.select(role.key, role.full_name), role.key, "left")
