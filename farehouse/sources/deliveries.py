"""Read and write CSV deliveries: the two full exports and one trip file per day.

A delivery is either a single file or a directory of the same name containing part files, each with
a header. Quoted values may span lines, so files are not splittable and large deliveries should arrive
as multiple parts. If that is not possible and no value contains a line break, use `multiline=False`.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farehouse.functions.parsing import empty_to_null, read_id
from farehouse.sources.files import FileSystemFolder

TRIP_FILE_GLOB = "trips_day_*.csv"
TRIP_FILE_PATTERN = r"trips_day_(-?\d+)\.csv"
# Column in which `read_delivery` reports row-level parse errors.
ERROR_COLUMN = "_fault"
_CORRUPT_RECORD_COLUMN = "_unparsed"

# Preserve values verbatim: escape quotes by doubling, not with backslashes, and keep surrounding whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # The default is NUL, which would drop NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Fail if the header does not match the schema, instead of loading values into the wrong columns.
    "enforceSchema": False,
    # Fail on malformed rows instead of silently losing values.
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Each part file is read by a single task, so cap its size regardless of the output partition size.
    "maxRecordsPerFile": 100_000,
}


def trip_file_name(file_day: Column) -> Column:
    return F.concat(F.lit("trips_day_"), file_day.cast("string"), F.lit(".csv"))


def list_trip_deliveries(landing_dir: FileSystemFolder) -> dict[str, int]:
    """Map the name of each daily trip delivery in a directory to its day number."""
    matches = (
        re.fullmatch(TRIP_FILE_PATTERN, name)
        for name in landing_dir.names(TRIP_FILE_GLOB)
    )
    return {match[0]: int(match[1]) for match in matches if match}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read CSV files with an explicit schema, preserving values except that empty strings become null."""
    return spark.read.schema(schema).options(**{**READ_OPTIONS, **options}).csv(path)


def _strip_trailing_cr(last_field: Column) -> Column:
    """Strip the CR left by a CRLF ending from a line's last field. Values that required quoting already lack it."""
    return empty_to_null(F.regexp_replace(last_field, r'^([^",\r\n]*+)\r\z', "$1"))


def _read_text(
    spark: SparkSession,
    path: str,
    raw_names: list[str],
    columns: list[str],
    line_ending: str | None,
) -> DataFrame:
    """Read fields as strings, capturing wrong-width rows as corrupt records. No `line_ending` means one row per line."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in [*raw_names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "multiLine": bool(line_ending),
    }
    # With CRLF as the line separator, Spark would also normalize CRLF to LF inside quoted values.
    df = read_csv(
        spark, path, schema, **options, **({"lineSep": "\n"} if line_ending else {})
    ).toDF(*columns, _CORRUPT_RECORD_COLUMN)
    if line_ending != "\r\n":
        return df
    is_blank = F.col(columns[0]).eqNullSafe("\r") & F.coalesce(*columns[1:]).isNull()
    return df.where(~is_blank).withColumn(
        columns[-1], _strip_trailing_cr(F.col(columns[-1]))
    )


def read_delivery(
    spark: SparkSession, path: str, expected_schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a delivery's expected columns by header name, followed by extra columns as strings and `ERROR_COLUMN`.

    Types are never inferred. A missing expected column raises ValueError. `ERROR_COLUMN` is null for
    valid rows; otherwise it contains the `problem` (`field_count` or `bad_id`) and the row's `line_text`.
    """
    [header] = spark.read.text(path, lineSep="\n").first() or [""]
    raw_names = next(csv.reader([header]))
    columns = [
        re.sub(r"\W", "_", name.strip().lower()) or f"_c{index}"
        for index, name in enumerate(raw_names)
    ]
    if missing := [name for name in expected_schema.names if name not in columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    line_ending = ("\r\n" if header.endswith("\r") else "\n") if multiline else None
    if line_ending == "\r\n" and not header.endswith('"\r'):
        raw_names[-1] += "\r"

    parsed_ids = {
        field.name: read_id(F.col(field.name))
        for field in expected_schema
        if field.dataType == LongType()
    }
    error_code = F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "field_count")
    for name, parsed_id in parsed_ids.items():
        error_code = error_code.when(F.isnotnull(name) & parsed_id.isNull(), "bad_id")
    line_text = F.coalesce(
        _CORRUPT_RECORD_COLUMN, F.to_csv(F.struct(*columns), _DIALECT)
    )
    error = F.when(
        error_code.isNotNull(),
        F.struct(error_code.alias("problem"), line_text.alias("line_text")),
    )
    extra_columns = [name for name in columns if name not in expected_schema.names]
    raw_df = _read_text(spark, path, raw_names, columns, line_ending)
    return raw_df.withColumns({**parsed_ids, ERROR_COLUMN: error}).select(
        *expected_schema.names, *extra_columns, ERROR_COLUMN
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new directory. Reading them in file name order preserves row order."""
    df.write.options(**WRITE_OPTIONS).csv(path)
