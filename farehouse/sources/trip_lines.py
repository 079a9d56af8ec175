"""Line-by-line parsing and validation of trip files with inconsistent headers and data quality.

The functions operate on DataFrames with file_name, line_no (1-based; line 1 is the header) and line_text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions.csv_text import header_key, split_line
from farehouse.functions.parsing import empty_to_null, read_id
from farehouse.operators.joins import lookup
from farehouse.schemas import ID_COLUMNS, TRIP_COLUMNS
from farehouse.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files matching a path and number the lines within each file.

    Large files are read as parallel blocks. Each task numbers its own lines, and per-block line
    counts give the offset to add to those numbers, which avoids sorting the text itself.
    """
    block_keys = ["file_name", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            *(f"_metadata.{column}" for column in block_keys),
            F.monotonically_increasing_id().alias("read_no"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets_df = materialize(
        lines_df.groupBy(block_keys)
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(*block_keys, (last_line_no - F.col("last_read_no")).alias("shift"))
    )
    return lookup(lines_df, offsets_df, block_keys).selectExpr(
        "file_name", "read_no + shift AS line_no", "line_text"
    )


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return file_name, header_text and the `names` array for each file with a valid header.

    The result is materialized for accurate size statistics, so joining it to the lines rarely needs a shuffle.
    """
    return materialize(
        lines_df.where((F.col("line_no") == 1) & (F.col("line_text") != ""))
        .select("file_name", F.col("line_text").alias("header_text"))
        .withColumn("names", split_line(F.col("header_text")))
        .where(F.col("names").isNotNull())
    )


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines_df.where((F.col("line_no") != 1) & (F.col("line_text") != ""))


def _first_parse_error() -> Column:
    error_code = (
        F.when(F.col("width").isNull(), "header")
        .when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    for column in ID_COLUMNS:
        error_code = error_code.when(
            F.col(column).isNotNull() & F.col(f"read_{column}").isNull(), "bad_id"
        )
    return error_code


def parse_trip_lines(
    lines_df: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each data line into trip columns by header name, reporting its first error in `problem`.

    The error codes are `header` (missing, empty or incorrectly quoted), `quoting`, `field_count` and
    `bad_id` (not an integer, as in a repeated header). Valid lines have a null `problem`. Missing columns
    are null, and unknown columns are dropped unless `extra_columns` maps their header name to an output
    column. Values are unquoted but not cleaned.
    """
    extra_columns = extra_columns or {}
    expected_headers = F.lit([*TRIP_COLUMNS, *extra_columns])
    header_keys = F.transform("names", header_key)
    positions = F.transform(
        expected_headers,
        lambda name: (F.array_position(header_keys, name) - 1).cast("int"),
    )
    layouts_df = parse_headers(lines_df).select(
        "file_name", F.size("names").alias("width"), positions.alias("positions")
    )
    fields_df = (
        lookup(filter_data_lines(lines_df), layouts_df, ["file_name"])
        .withColumn("fields", split_line(F.col("line_text")))
        .withColumn(
            "values",
            F.transform(
                "positions", lambda position: empty_to_null(F.get("fields", position))
            ),
        )
        .withColumns(
            {
                column: F.get("values", index)
                for index, column in enumerate(TRIP_COLUMNS)
            }
        )
        .withColumns(
            {f"read_{column}": read_id(F.col(column)) for column in ID_COLUMNS}
        )
    )
    output_columns = [
        F.col(f"read_{column}" if column in ID_COLUMNS else column).alias(column)
        for column in TRIP_COLUMNS
    ]
    output_columns += [
        F.get("values", index).alias(column)
        for index, column in enumerate(extra_columns.values(), len(output_columns))
    ]
    # `inline` blocks predicate pushdown, which would otherwise split the line again for every reference.
    parsed = F.inline(
        F.array(F.struct(*output_columns, _first_parse_error().alias("problem")))
    )
    return fields_df.select("file_name", "line_no", parsed, "line_text")
