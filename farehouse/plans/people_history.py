"""Change tracking for riders and drivers, preserving history that a full overwrite would lose."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.labels import differing_fields
from farehouse.functions.trips import all_not_null
from farehouse.operators.ranking import greatest_per_key
from farehouse.operators.sequences import Sequences, preceding_max
from farehouse.plans.cleaning import clean_people
from farehouse.schemas import RIDER, ROLES, Role
from farehouse.sources.warehouse import NULL_PARTITION, TableSpec, Warehouse

# Open rows are stored in the null partition, so closed rows are never rewritten.
HISTORY = {
    role: TableSpec("silver", f"{role.name}_history", partition_by="valid_to")
    for role in ROLES
}


def _pack_columns(
    people: DataFrame, role: Role, columns: Sequence[str], struct_name: str
) -> DataFrame:
    return people.where(all_not_null(role.key)).select(
        role.key, F.struct(*columns).alias(struct_name)
    )


def diff_exports(old_people: DataFrame, new_people: DataFrame, role: Role) -> DataFrame:
    """Return the riders or drivers added, removed or changed between two deduplicated snapshots.

    A difference in `last_updated` alone does not count as a change.
    """
    compare_columns = [
        column for column in role.columns if column not in (role.key, "last_updated")
    ]
    old, new = F.col("old"), F.col("new")
    return (
        _pack_columns(old_people, role, compare_columns, "old")
        .join(_pack_columns(new_people, role, compare_columns, "new"), role.key, "full")
        .where(~old.eqNullSafe(new))
        .select(
            role.key,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(
                all_not_null("old", "new"), differing_fields(old, new, compare_columns)
            ).alias("changed_columns"),
            old["city"].alias("old_city"),
            new["city"].alias("new_city"),
            old[role.rating].alias("old_rating"),
            new[role.rating].alias("new_rating"),
        )
    )


def _validity_period(valid_from: Column, valid_to: Column, state_column: str) -> Column:
    return F.struct(
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col(state_column).alias("state"),
    )


def merge_into_history(
    warehouse: Warehouse, role: Role, people: DataFrame, as_of: dt.date
) -> DataFrame:
    """Merge a rider or driver snapshot into its SCD Type 2 table and return the full history.

    In a single commit, close the open rows of changed or removed keys and insert open rows for
    changed or new keys. `as_of` must not precede the last merged date; repeating a merge is idempotent.
    """
    history = warehouse.table(HISTORY[role])
    if history.notes.get("as_of", "") > as_of.isoformat():
        raise ValueError(
            f"the history already holds {history.notes['as_of']}, which is after {as_of}"
        )

    tracked_columns = (role.full_name, "city", role.rating, role.flag)
    effective_date = F.lit(as_of)
    null_date = F.lit(None).cast("date")
    history.create_if_absent(
        people.select(
            role.key,
            effective_date.alias("valid_from"),
            null_date.alias("valid_to"),
            *tracked_columns,
        ).schema
    )
    open_rows = history.read([NULL_PARTITION]).select(
        role.key, "valid_from", F.struct(*tracked_columns).alias("old")
    )

    has_changed = ~F.col("old").eqNullSafe(F.col("new"))
    # A corrected export for the same date replaces the row inserted by the original export.
    keep_old_row = ~has_changed | (F.col("valid_from") < effective_date)
    periods = F.array(
        F.when(
            keep_old_row,
            _validity_period(
                F.col("valid_from"), F.when(has_changed, effective_date), "old"
            ),
        ),
        F.when(
            has_changed & all_not_null("new"),
            _validity_period(effective_date, null_date, "new"),
        ),
    )
    merged_rows = (
        open_rows.join(
            _pack_columns(people, role, tracked_columns, "new"), role.key, "full"
        )
        .select(role.key, F.inline(periods))
        .where(all_not_null("state"))
        .select(role.key, "valid_from", "valid_to", "state.*")
    )
    history.replace_partitions(
        [NULL_PARTITION], merged_rows, notes={"as_of": as_of.isoformat()}
    )
    return history.read()


def rider_as_of_start(trips: DataFrame, rider_export: DataFrame) -> DataFrame:
    """As-of join each trip to the latest version of its rider at or before the trip start time.

    Trips and rider versions are unioned into one timeline per rider, which avoids join fan-out.
    """
    rider_versions = clean_people(rider_export, RIDER).where(
        all_not_null("rider_id", "version_time")
    )
    rider_events = greatest_per_key(
        rider_versions, ["rider_id", "version_time"], order=[]
    ).select(
        "rider_id",
        F.col("version_time").alias("moment"),
        F.lit(False).alias("is_trip"),
        F.struct("version_time", "city", "rating", "is_active").alias("rider"),
    )
    trip_events = trips.selectExpr(
        "rider_id", "trip_start_time AS moment", "true AS is_trip", "trip_id"
    )
    timelines = Sequences.of(
        rider_events.unionByName(trip_events, allowMissingColumns=True),
        keys=["rider_id"],
        order=["moment", "is_trip", "trip_id"],
    )
    return (
        timelines.measure(known=preceding_max(F.col("rider")))
        .rows()
        .where("is_trip")
        .select(
            "trip_id",
            "rider_id",
            F.col("moment").alias("trip_start_time"),
            *(
                F.col("known")[c].alias(RIDER.prefixed(c))
                for c in ("version_time", "city", "rating", "is_active")
            ),
        )
    )
