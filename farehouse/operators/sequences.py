"""Skew-tolerant window functions over ordered groups of any size.

A window partitioned by rider sends all of a rider's rows to one task. Here that applies only to
non-skewed groups. Hot groups are range-partitioned into contiguous slices of similar size and each
slice is windowed independently. Cross-slice state (sums, first and last rows) is derived from one
summary row per slice. The results are identical to those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over `value` that can be evaluated per slice and then combined.

    `look` evaluates it over a window of either rows or slice summaries. `summarise` aggregates a
    slice, given its values and sort key. `combine` merges the within-slice result with the
    cross-slice result, and `finish` converts that into the final value.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: str) -> WindowMeasure:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda row, window: F.lag(row).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda row, window: F.lead(row).over(window),
        F.min_by,
        F.coalesce,
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return the maximum non-null value over the preceding rows, excluding the current row."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.max(values).over(_preceding_frame(window)),
        summarise=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return the cumulative sum, including the current row. `value` must not be null."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_frame(window)), F.lit(0)
        ),
        summarise=lambda values, _: F.sum(values),
        combine=lambda local_sum, offset: local_sum + offset,
        finish=lambda preceding_sum: preceding_sum + value,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return the sum over the entire group."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.sum(values).over(_unbounded_frame(window)),
        summarise=lambda values, _: F.sum(values),
        combine=lambda _, group_total: group_total,
    )


def row_position() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        by_share_alone: bool = False,
    ) -> Sequences:
        """Build from `df`, which is materialized, so keep it narrow. `order` must be unique within each group."""
        df = materialize(df)
        hot_keys = find_hot_keys(df, keys, by_share_alone)
        if not hot_keys:
            return cls(keys, order, df)
        # Range boundaries come from a random sample. Materialize the slices to keep them stable across reads.
        hot_df = df.where(hot_keys.match()).repartitionByRange(
            hot_keys.tasks, *keys, *order
        )
        sliced = materialize(hot_df.withColumn(_SLICE, F.spark_partition_id()))
        return cls(keys, order, df.where(~hot_keys.match()), sliced, hot_keys.tasks)

    def measure(self, **measures: WindowMeasure) -> Sequences:
        """Add one column per measure. Chained calls can reference these columns."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {
                name: measure.finish(measure.look(measure.value, window))
                for name, measure in measures.items()
            }
        )
        sliced = None if self.sliced is None else self._measure_slices(measures)
        return replace(self, ordinary=ordinary, sliced=sliced)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(_SLICE))
        )

    def _measure_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(
                m.summarise(m.value, F.struct(*self.order)).alias(name)
                for name, m in measures.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice_state = F.struct(
            *(
                m.look(F.col(name), summary_window).alias(name)
                for name, m in measures.items()
            )
        )
        # Safe to broadcast: one row per hot key plus one per slice boundary, at most three per shuffle partition.
        state_df = F.broadcast(
            summaries.select(*slice_keys, cross_slice_state.alias("_others"))
        )

        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        results = {
            name: m.finish(
                m.combine(m.look(m.value, slice_window), F.col("_others")[name])
            )
            for name, m in measures.items()
        }
        # Assign one slice per task; hash partitioning would send several slices to the same task.
        repartitioned = self.sliced.repartitionById(self.slices, _SLICE)
        return (
            join_null_safe(repartitioned, state_df, slice_keys)
            .withColumns(results)
            .drop("_others")
        )
