"""Star schema for reporting tools: trip facts that reference riders and drivers by stable surrogate keys.

Every person in an export or a trip becomes a dimension member, and members are only deleted by an erasure.
A member is `listed` while present in the latest export, `removed` once dropped from it, and a `placeholder`
(inferred member) while seen only in trips. Trips without a rider or driver reference the unknown member, `none`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import rounded_sum
from farehouse.functions.trips import all_not_null, is_completed
from farehouse.operators.joins import lookup, lookup_many
from farehouse.operators.sequences import Sequences, row_position
from farehouse.schemas import ROLES, Role
from farehouse.session import run_concurrently
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import TableSpec, Warehouse

DIMENSIONS = {role: TableSpec("gold", f"dim_{role.name}") for role in ROLES}
TRIP_FACTS = TableSpec("gold", "fact_trips")

_UNKNOWN_MEMBER_KEY = 0
_UNKNOWN_MEMBER_SQL = f"""SELECT CAST(NULL AS BIGINT) AS member_id, {_UNKNOWN_MEMBER_KEY}L AS member_key, 1 AS first_load,
    'none' AS member_state, CAST(NULL AS STRING) AS member_name"""


def _key_column(role: Role) -> str:
    return f"{role.name}_key"


def _update_dimension(
    warehouse: Warehouse, role: Role, people: DataFrame, trips: DataFrame, load: int
) -> DataFrame:
    dimension = warehouse.table(DIMENSIONS[role])
    existing = (
        dimension.read()
        if dimension.exists
        else dimension.overwrite(warehouse.spark.sql(_UNKNOWN_MEMBER_SQL))
    )
    exported = people.select(
        F.col(role.key).alias("member_id"), F.struct(role.full_name).alias("export")
    )
    incoming = (
        exported.unionByName(
            trips.select(F.col(role.key).alias("member_id")), allowMissingColumns=True
        )
        .where(all_not_null("member_id"))
        .groupBy("member_id")
        .agg(F.max("export").alias("export"))
    )
    new_state = F.when(all_not_null("export"), "listed").when(
        F.col("member_state") == "listed", "removed"
    )
    members = materialize(
        existing.join(incoming, "member_id", "full").withColumns(
            {
                "first_load": F.coalesce("first_load", F.lit(load)),
                "member_state": F.coalesce(
                    new_state, "member_state", F.lit("placeholder")
                ),
                "member_name": F.when(
                    all_not_null("export"), F.col("export")[role.full_name]
                ).otherwise(F.col("member_name")),
            }
        )
    )
    # All new members fall into one group. If it is large, `Sequences` splits it into slices to number the rows.
    new_members = Sequences.of(
        members.where(~all_not_null("member_key")), ["first_load"], ["member_id"]
    )
    next_key = existing.agg(F.max("member_key")).scalar() + F.col("number")
    inserts = (
        new_members.measure(number=row_position())
        .rows()
        .withColumn("member_key", next_key)
        .drop("number")
    )
    return dimension.overwrite(
        members.where(all_not_null("member_key"))
        .unionByName(inserts)
        .select(existing.columns)
    )


def check_references(facts: DataFrame, role: Role, members: DataFrame) -> None:
    """Check referential integrity: raise ValueError unless every fact matches exactly one dimension member."""
    fact_keys = facts.selectExpr(f"{_key_column(role)} AS member_key", "0 AS found")
    match_counts = (
        fact_keys.union(members.selectExpr("member_key", "1"))
        .groupBy("member_key")
        .agg(F.sum("found").alias("found"))
    )
    if violation := match_counts.where("found != 1").first():
        raise ValueError(
            f"{violation.found} {role.name}s have the key {violation.member_key}"
        )


def load_star(
    warehouse: Warehouse, trips: DataFrame, people: Mapping[Role, DataFrame], load: int
) -> None:
    """Upsert the dimensions, then rebuild the fact table, from the stored current trips and people.

    `load` is the 1-based load number. Loads are idempotent, so an interrupted one can safely be rerun.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        updates = [
            partial(_update_dimension, warehouse, role, people[role], trips, load)
            for role in ROLES
        ]
        members = dict(zip(ROLES, run_concurrently(spark, updates)))
    key_lookups, foreign_keys = {}, {}
    for role in ROLES:
        key_lookups[role.key] = (
            members[role]
            .select("member_id", "member_key")
            .toDF(role.key, _key_column(role))
        )
        foreign_keys[_key_column(role)] = F.when(
            all_not_null(role.key), F.col(_key_column(role))
        ).otherwise(_UNKNOWN_MEMBER_KEY)
    facts = warehouse.table(TRIP_FACTS).overwrite(
        lookup_many(trips, key_lookups).withColumns(foreign_keys).drop(*key_lookups)
    )
    run_concurrently(
        spark, [partial(check_references, facts, role, members[role]) for role in ROLES]
    )


def erase_members(warehouse: Warehouse, role: Role, ids: DataFrame) -> None:
    """Reassign the given members' facts to the unknown member, then delete the members. Missing tables are skipped."""
    dimension = warehouse.table(DIMENSIONS[role])
    facts = warehouse.table(TRIP_FACTS)
    key = _key_column(role)
    ids = ids.toDF("member_id")
    if facts.exists:
        members_to_erase = dimension.read().join(ids, "member_id", "left_semi")
        key_mapping = materialize(
            members_to_erase.selectExpr(
                f"member_key AS {key}", f"{_UNKNOWN_MEMBER_KEY}L AS _heir"
            )
        )
        facts.overwrite(
            lookup(facts.read(), key_mapping, [key])
            .withColumn(key, F.coalesce("_heir", key))
            .drop("_heir")
        )
    if dimension.exists:
        dimension.overwrite(dimension.read().join(ids, "member_id", "left_anti"))


def compute_member_metrics(warehouse: Warehouse) -> DataFrame:
    """Return every member of both dimensions with its trip count and revenue from completed trips."""

    def compute_role_metrics(role: Role) -> DataFrame:
        members = warehouse.read(DIMENSIONS[role])
        totals = (
            warehouse.read(TRIP_FACTS)
            .groupBy(F.col(_key_column(role)).alias("member_key"))
            .agg(
                F.count("*").alias("trip_count"),
                rounded_sum(F.when(is_completed(), F.col("fare_amount"))).alias(
                    "revenue"
                ),
            )
        )
        metrics = members.join(totals, "member_key", "left").fillna(
            0, ["trip_count", "revenue"]
        )
        return metrics.select(
            F.lit(role.name).alias("dimension"),
            *members.columns,
            "trip_count",
            "revenue",
        )

    return reduce(DataFrame.union, map(compute_role_metrics, ROLES))
