"""Readers for an extract: a directory of Parquet tables containing raw, uncleaned deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.schemas import FILE_LINES_SCHEMA, TRIP_FEED_SCHEMA, Role
from farehouse.session import use_utc

# Extracts do not record a delivery date, so ad hoc runs use these load dates.
LOAD_DATE = dt.date(2024, 3, 4)
NEXT_LOAD_DATE = LOAD_DATE + dt.timedelta(days=1)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered trip versions, with the source file's day number in `file_day`."""
    return _read_table(spark, data_dir, "trip_feed", TRIP_FEED_SCHEMA)


def read_export(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    """Read the full rider or driver export delivered with the feed."""
    return _read_table(spark, data_dir, f"{role.name}_export", role.schema)


def read_next_export(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    """Read the full rider or driver export for the day after the feed."""
    return _read_table(spark, data_dir, f"{role.name}_export_next", role.schema)


def read_next_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip files for the day after the feed as unparsed, numbered lines."""
    return _read_table(spark, data_dir, "trip_csv_lines", FILE_LINES_SCHEMA)
