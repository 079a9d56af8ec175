"""Helpers to compare results regardless of row order and to run the reference SQL queries in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farehouse.sources.scratch import application_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def open_extract(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return open_extract(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def watching_writes(on_write: Callable[[str], None]) -> Iterator[None]:
    """Call `on_write` with the query plan of each Parquet write, since a materialized result's plan is only a scan."""
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        on_write(get_query_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        yield


def list_scratch_files(spark: SparkSession) -> set[Path]:
    return set(Path(application_path(spark).removeprefix("file:")).rglob("*.parquet"))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows, comparing doubles last so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        doubles = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            doubles,
        )

    return sorted(rows, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    actual_rows = _sort_rows(collect_rows(actual))
    expected_rows = _sort_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that column names, types and rows match the DuckDB query result, and return the expected rows."""
    result = open_extract(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    expected = result.fetchall()
    assert_rows(actual, expected)
    return expected
