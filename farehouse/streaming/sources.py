"""Streaming sources for raw trips, with the same columns as the raw table.

For a stream that runs for days, pass `current_date()` as the load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.plans.bronze import add_feed_audit_columns
from farehouse.schemas import TRIP_FEED_SCHEMA, TRIP_FILE_SCHEMA
from farehouse.sources.deliveries import READ_OPTIONS, TRIP_FILE_GLOB, TRIP_FILE_PATTERN


def read_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    load_date: dt.date | Column,
    **options: object,
) -> DataFrame:
    """Stream the daily CSV files moved into `landing_dir`. `options` are passed to Spark's file source.

    A stream's schema is fixed, so the files must have exactly the declared columns, in order. A malformed
    row, such as one with a non-integer id, fails the stream before its micro-batch is written.
    In files with CRLF line endings, CRLF inside quoted values is also normalized to LF.
    """
    reader = spark.readStream.schema(TRIP_FILE_SCHEMA).options(
        **{**READ_OPTIONS, **options}
    )
    file_day = F.regexp_extract(
        "_metadata.file_path", f".*/{TRIP_FILE_PATTERN}", 1
    ).try_cast("int")
    feed_df = reader.csv(f"{landing_dir}/{TRIP_FILE_GLOB}").withColumn(
        "file_day", file_day
    )
    return add_feed_audit_columns(feed_df.where("file_day IS NOT NULL"), load_date)


def read_feed_stream(
    spark: SparkSession, path: str, load_date: dt.date | Column, **options: object
) -> DataFrame:
    """Stream trip rows with a `file_day` column from Parquet files moved into `path`, which may be a glob."""
    return add_feed_audit_columns(
        spark.readStream.schema(TRIP_FEED_SCHEMA).options(**options).parquet(path),
        load_date,
    )
