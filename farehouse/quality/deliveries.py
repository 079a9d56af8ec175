"""Audit the source files for issues that cleaning and deduplication would mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_amount, to_rounded_double, rounded_sum, total
from farehouse.functions.csv_text import header_key, split_line
from farehouse.functions.parsing import empty_to_null, read_id, read_number, read_time
from farehouse.functions.trips import all_not_null
from farehouse.operators.joins import lookup
from farehouse.plans.cleaning import VERSION_ORDER
from farehouse.schemas import NUMBER_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from farehouse.sources.scratch import materialize
from farehouse.sources.trip_lines import filter_data_lines, parse_headers


def profile_columns(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable and distinct raw values per daily file and column."""
    name, value = F.col("column_name"), F.col("value")
    raw_strings = feed.select(
        "file_day",
        *(empty_to_null(F.col(c).cast("string")).alias(c) for c in TRIP_COLUMNS),
    )
    # Pre-aggregating by value gives an exact distinct count and parses each value only once.
    value_counts = (
        raw_strings.unpivot("file_day", None, "column_name", "value")
        .groupBy("file_day", name, value)
        .count()
    )
    is_unparseable = value.isNotNull() & (
        F.when(name.isin(*TIME_COLUMNS), read_time(value).isNull())
        .when(name.isin(*NUMBER_COLUMNS), read_number(value).isNull())
        .otherwise(False)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("file_day", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("missing_count"),
        count_rows_where(is_unparseable).alias("unreadable_count"),
        F.count(value).alias("distinct_count"),
    )


def _version_hash(seed: int = 0) -> Column:
    """Hash a version's twelve columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(F.lit(seed), *TRIP_COLUMNS, *map(F.isnull, TRIP_COLUMNS))


def reconciliation(versions: DataFrame) -> DataFrame:
    """Reconcile each file's rows as in-file duplicates, superseded or current, and total its fares.

    Both counts share one scan and one shuffle. Each version is exploded into two rows: one keyed by a 128-bit
    hash to group duplicates within its file, and one carrying the sort key to select the trip's current version.
    Unused columns are pruned from both before the sort, which dominates task memory.
    """
    is_ranking_row = F.col("rival")
    dedup_key = F.struct(
        "file_day",
        _version_hash(1).alias("high"),
        _version_hash(2).alias("low"),
        "fare_amount",
    )
    # Versions that tie on this truncated sort key share the same file and fare, so either can be selected.
    sort_key = F.struct(*VERSION_ORDER[: VERSION_ORDER.index("fare_amount") + 1])
    groups = (
        versions.withColumn("rival", F.explode(F.lit([False, True])))
        .select(
            "trip_id",
            F.when(~is_ranking_row, dedup_key).alias("copy_of"),
            F.when(is_ranking_row, sort_key).alias("rank"),
        )
        .groupBy("trip_id", "copy_of")
        .agg(
            F.count_if(F.isnull("rank")).alias("copies"),
            total(to_amount(F.col("copy_of.fare_amount"))).alias("fares"),
            F.max("rank").alias("winner"),
        )
    )
    return groups.groupBy(
        F.coalesce("copy_of.file_day", "winner.file_day").alias("file_day")
    ).agg(
        F.sum("copies").alias("feed_rows"),
        (F.sum("copies") - F.count("copy_of")).alias("repeat_rows"),
        (F.count("copy_of") - F.count("winner")).alias("superseded_rows"),
        F.count("winner").alias("current_rows"),
        to_rounded_double(total(F.col("fares"))).alias("feed_fare"),
        rounded_sum(F.col("winner.fare_amount")).alias("current_fare"),
    )


def contested_times(versions: DataFrame) -> DataFrame:
    """Return `trip_id` and `newest` update time for trips whose latest versions conflict. Shuffles hashes, not full rows."""
    max_hash, inverted_min_hash = (
        F.max(F.struct("last_updated", value.alias("hash")))
        for value in (_version_hash(), -1 - _version_hash())
    )
    hash_bounds = (
        versions.where(all_not_null("trip_id"))
        .groupBy("trip_id")
        .agg(max_hash.alias("highest"), inverted_min_hash.alias("lowest"))
    )
    conflicts = hash_bounds.where("highest.hash != -1 - lowest.hash")
    return conflicts.select("trip_id", F.struct("highest.last_updated").alias("newest"))


def find_tie_conflicts(versions: DataFrame) -> DataFrame:
    """Find trips that needed a tie-breaker because conflicting versions share the latest update time."""
    return (
        lookup(versions, materialize(contested_times(versions)), ["trip_id"])
        .where(F.struct("last_updated") == F.col("newest"))
        .select(*TRIP_COLUMNS)
        .distinct()
        .groupBy("trip_id", "last_updated")
        .agg(
            F.count("*").alias("variant_count"),
            F.count_distinct(F.struct("trip_status")).alias("status_count"),
            F.min("fare_amount").alias("min_fare"),
            F.max("fare_amount").alias("max_fare"),
        )
    )


def _build_type_checks(value: Column) -> dict[str, Column]:
    """Return predicates that test whether the value parses as each type, narrowest type first."""
    return {
        "bigint": read_id(value).isNotNull(),
        "double": read_number(value).isNotNull(),
        "timestamp": read_time(value).isNotNull(),
        "boolean": F.lower(value).isin("true", "false"),
    }


def _infer_column_types(lines: DataFrame) -> DataFrame:
    type_checks = _build_type_checks(F.col("value"))
    headers = parse_headers(lines)
    inferred_types = (
        lookup(
            filter_data_lines(lines),
            headers.withColumn("width", F.size("names")),
            ["file_name"],
        )
        .where(F.col("line_text") != F.col("header_text"))
        .select("file_name", "width", split_line(F.col("line_text")).alias("fields"))
        .select(
            "file_name",
            F.posexplode(F.expr("if(size(fields) = width, fields, NULL)")).alias(
                "index", "value"
            ),
        )
        .where(F.col("value") != "")
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("value_count"),
            F.coalesce(
                *(
                    F.when(F.bool_and(check), type_name)
                    for type_name, check in type_checks.items()
                ),
                F.lit("string"),
            ).alias("type"),
        )
    )
    columns = headers.select(
        "file_name", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(inferred_types, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.coalesce("type", F.lit("empty")).alias("inferred_type"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Infer each file's column types and flag columns whose type differs across files."""
    columns = materialize(_infer_column_types(lines)).withColumn(
        "name", F.when(F.col("value_count") > 0, header_key(F.col("column_name")))
    )
    drift_flags = columns.groupBy("name").agg(
        (F.min("inferred_type") != F.max("inferred_type")).alias("drifts")
    )
    return lookup(columns, drift_flags, ["name"]).fillna({"drifts": False}).drop("name")
