"""Atomically merge source rows into a target table by key, using null-safe key equality.

A first pass reads only the key and the leading order columns to find the target rows superseded by a
source row. The affected partitions are then read in one scan and rewritten without those rows.
Other partitions are untouched, so stale or duplicate rows trigger no rewrite, and the query plan is
independent of the number of partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe
from farehouse.operators.ranking import greatest_per_key
from farehouse.sources.scratch import materialize, scratch_scope
from farehouse.sources.warehouse import Table

_LEADING_COLUMNS = 2


@dataclass(frozen=True)
class MergePlan:
    """A pending merge that, when applied, replaces `partitions` with `rows`.

    `offered` holds the source rows. `replaced` counts updates and `refused` counts skipped rows; the rest are inserts.
    """

    table: Table
    offered: DataFrame
    partitions: set[str]
    rows: DataFrame
    replaced: int = 0
    refused: int = 0

    def apply(self, metadata: Mapping | None = None) -> None:
        self.table.replace_partitions(self.partitions, self.rows, metadata)


def _compare_matched_rows(
    table: Table, stored: DataFrame, source: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return each matched key, its partition (`stored_in`) and whether the source row `wins` (null for a tie)."""
    target = stored.select(
        key, table.partition_value().alias("stored_in"), F.struct(*order).alias("old")
    )
    matched = join_null_safe(
        target, source.select(key, F.struct(*order).alias("new")), [key]
    )
    return matched.select(
        key,
        "stored_in",
        F.expr("if(new = old, NULL, new > old)" if order else "true").alias("wins"),
    )


def _count_outcomes(outcomes: DataFrame) -> dict[bool | None, Counter]:
    """Count keys per partition for each value of `wins`."""
    counts = {outcome: Counter() for outcome in (True, False, None)}
    for outcome, partition, count in (
        outcomes.groupBy("wins", "stored_in").count().collect()
    ):
        counts[outcome][partition] = count
    return counts


def plan_merge(
    table: Table,
    source: DataFrame,
    key: str,
    order: Sequence[str] = (),
    stored: bool = False,
) -> MergePlan:
    """Plan a merge of rows that are unique by key. Call within a `scratch_scope` that stays open until it is applied.

    A source row replaces the target row if it is greater by `order` and then by the remaining columns,
    with nulls lowest. Without `order` it always does. Set `stored` if `source` is already materialized.
    """
    table.create_if_absent(source.schema)
    if not table.partitions:
        return MergePlan(table, source, set(), table.aligned(source))
    source = table.aligned(source) if stored else materialize(table.aligned(source))

    # When IDs increase over time, the range filter lets the scan skip old files using their min/max statistics.
    min_key, max_key = source.agg(F.min(key), F.max(key)).first()
    target = table.read().where(
        F.col(key).between(min_key, max_key) | F.col(key).isNull()
    )
    outcomes = materialize(
        _compare_matched_rows(table, target, source, key, order[:_LEADING_COLUMNS])
    )
    counts = _count_outcomes(outcomes)
    if counts[None]:
        tied_keys = outcomes.where("wins IS NULL").select(key)
        tied_dfs = (
            join_null_safe(df, tied_keys, [key], "left_semi")
            for df in (table.read(counts[None]), source)
        )
        full_order = [
            column
            for column in dict.fromkeys([*order, *source.columns])
            if column != key
        ]
        resolved_ties = materialize(
            _compare_matched_rows(table, *tied_dfs, key, full_order).fillna(
                {"wins": False}
            )
        )
        outcomes = outcomes.where("wins IS NOT NULL").union(resolved_ties)
        counts = _count_outcomes(outcomes)

    unchanged = join_null_safe(
        table.read(counts[True]), outcomes.where("wins").select(key), [key], "left_anti"
    )
    skipped_keys = outcomes.where("NOT wins").select(key)
    upserts = (
        join_null_safe(source, skipped_keys, [key], "left_anti")
        if counts[False]
        else source
    )
    return MergePlan(
        table,
        source,
        set(counts[True]),
        unchanged.union(upserts),
        counts[True].total(),
        counts[False].total(),
    )


def upsert(
    table: Table,
    source: DataFrame,
    key: str,
    metadata: Mapping | None = None,
    order: Sequence[str] = (),
) -> None:
    """Replace matched rows in full, insert new rows and keep the rest. See `plan_merge` for the rules."""
    with scratch_scope(source.sparkSession):
        plan_merge(table, source, key, order).apply(metadata)


def merge_greatest(
    table: Table,
    source: DataFrame,
    key: str,
    order: Sequence[str],
    metadata: Mapping | None = None,
) -> None:
    """Deduplicate and upsert `source`, keeping each key's greatest row by `order` across source and target."""
    upsert(table, greatest_per_key(source, [key], order), key, metadata, order)
