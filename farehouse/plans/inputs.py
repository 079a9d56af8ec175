"""Raw and clean query inputs, read from either a warehouse or an extract."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.plans.bronze import add_export_audit_columns, add_feed_audit_columns
from farehouse.plans.cleaning import (
    clean_versions,
    get_current_people,
    get_current_trips,
)
from farehouse.plans.tables import CLEAN_PEOPLE, CLEAN_TRIPS, RAW_PEOPLE, RAW_TRIPS
from farehouse.schemas import TRIP_FEED_SCHEMA, Role
from farehouse.sources.extract import LOAD_DATE, read_export, read_feed
from farehouse.sources.files import FileSystemFolder
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse


class Inputs(ABC):
    """Trip, rider and driver data with the same columns regardless of source. Results are written to `warehouse`."""

    warehouse: Warehouse

    @abstractmethod
    def feed(self) -> DataFrame:
        """Return every raw version of every trip, with its `file_day`."""

    @abstractmethod
    def trips(self) -> DataFrame:
        """Return the latest cleaned version of each trip, with its `file_day`."""

    @abstractmethod
    def export(self, role: Role) -> DataFrame:
        """Return all raw rows of the rider or driver export."""

    @abstractmethod
    def people(self, role: Role) -> DataFrame:
        """Return the latest cleaned row for each rider or driver."""

    @abstractmethod
    def newest_day(self) -> int | None:
        """Return the maximum `file_day` in the feed, or None if the feed is empty."""

    @abstractmethod
    def load_date(self) -> dt.date:
        """Return the load date of the latest trips."""

    def versions(self) -> DataFrame:
        """Return all trip versions, cleaned but not deduplicated."""
        return clean_versions(self.feed())

    def stored_trips(self) -> DataFrame:
        """Return the current trips, materialized for callers that read them more than once."""
        return self.trips()


class WarehouseInputs(Inputs):
    """Inputs read from warehouse tables. Cleaning has already run, so a query scans only the columns it needs."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def feed(self) -> DataFrame:
        return self.warehouse.read(RAW_TRIPS).select(TRIP_FEED_SCHEMA.names)

    def trips(self) -> DataFrame:
        return self.warehouse.read(CLEAN_TRIPS).select(TRIP_FEED_SCHEMA.names)

    def export(self, role: Role) -> DataFrame:
        return self.warehouse.read(RAW_PEOPLE[role]).select(*role.columns)

    def people(self, role: Role) -> DataFrame:
        return self.warehouse.read(CLEAN_PEOPLE[role]).select(*role.columns)

    def newest_day(self) -> int | None:
        return max(map(int, self.warehouse.table(RAW_TRIPS).partitions), default=None)

    def load_date(self) -> dt.date:
        latest_partition = self.warehouse.table(RAW_TRIPS).read([self.newest_day()])
        return latest_partition.agg(
            F.coalesce(F.max("load_date"), F.current_date())
        ).first()[0]


class ExtractInputs(Inputs):
    """Inputs read from an extract and cleaned on the fly.

    Results are written to a scratch warehouse, so the extract folder is never modified.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.scratch(self._spark)

    def feed(self) -> DataFrame:
        return read_feed(self._spark, self._data_dir)

    def trips(self) -> DataFrame:
        return get_current_trips(self.feed())

    def stored_trips(self) -> DataFrame:
        return materialize(self.trips())

    def export(self, role: Role) -> DataFrame:
        return read_export(self._spark, self._data_dir, role)

    def people(self, role: Role) -> DataFrame:
        return get_current_people(self.export(role), role)

    def newest_day(self) -> int | None:
        return self.feed().agg(F.max("file_day")).first()[0]

    def load_date(self) -> dt.date:
        return LOAD_DATE

    def raw_trips(self) -> DataFrame:
        """Return the feed with audit columns, as the bronze layer would store it."""
        return add_feed_audit_columns(self.feed(), LOAD_DATE)

    def raw_people(self, role: Role) -> DataFrame:
        """Return an export with audit columns, as the bronze layer would store it."""
        return add_export_audit_columns(self.export(role), role, LOAD_DATE)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open `data_dir` as a warehouse if it contains a silver layer, and as an extract otherwise."""
    if FileSystemFolder(spark, data_dir).contains(CLEAN_TRIPS.layer):
        return WarehouseInputs(Warehouse(spark, data_dir, namespace_prefix=None))
    return ExtractInputs(spark, data_dir)
