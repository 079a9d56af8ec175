"""The suppression list of erased riders and the redaction that every load applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.parsing import read_id
from farehouse.operators.joins import lookup
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import TableSpec, Warehouse

ERASED_RIDERS = TableSpec("bronze", "erased_riders")

_ERASED_FLAG = "_erased"


def _flag_erased(df: DataFrame, erased_keys: DataFrame) -> DataFrame:
    return lookup(
        df, erased_keys.withColumn(_ERASED_FLAG, F.lit(True)), erased_keys.columns
    )


def _nullify_erased(
    df: DataFrame, erased_keys: DataFrame, columns: list[str]
) -> DataFrame:
    redacted_columns = {
        column: F.when(F.isnull(_ERASED_FLAG), F.col(column)) for column in columns
    }
    return (
        _flag_erased(df, erased_keys).withColumns(redacted_columns).drop(_ERASED_FLAG)
    )


def _drop_erased(df: DataFrame, erased_keys: DataFrame) -> DataFrame:
    return (
        _flag_erased(df, erased_keys).where(F.isnull(_ERASED_FLAG)).drop(_ERASED_FLAG)
    )


def filter_by_erased_riders(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Return the rows whose `rider_id` is in `erased_ids`."""
    return _flag_erased(df, erased_ids).where(_ERASED_FLAG).drop(_ERASED_FLAG)


def _find_lines_with_erased_ids(lines: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Return lines with an erased id in any field, since a malformed line's fields cannot be mapped to columns."""
    fields = lines.select(
        "line_text", F.explode(F.split("line_text", r'[,"\s]+')).alias("field")
    )
    candidate_ids = fields.select(
        "line_text", read_id(F.col("field")).alias("rider_id")
    ).dropna()
    return materialize(
        filter_by_erased_riders(candidate_ids, erased_ids)
        .select("line_text")
        .distinct()
    )


def apply_erasures(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Redact rows before writing: drop erased riders' own records and null the rider columns of their trips.

    Also nulls the raw text of quarantined trips that may be theirs. No-op if there is no `rider_id` column.
    """
    if (
        "rider_id" not in df.columns
        or not (erased_table := warehouse.table(ERASED_RIDERS)).exists
    ):
        return df
    erased_ids = erased_table.read()
    is_trip_data = "trip_id" in df.columns
    if "line_text" in df.columns:
        matched_lines = _find_lines_with_erased_ids(df, erased_ids)
        df = (
            _nullify_erased(df, matched_lines, ["line_text"])
            if is_trip_data
            else _drop_erased(df, matched_lines)
        )
    if is_trip_data:
        return _nullify_erased(
            df,
            erased_ids,
            [column for column in df.columns if column.startswith("rider_")],
        )
    return _drop_erased(df, erased_ids)
