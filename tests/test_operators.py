"""Tests that the operators match their standard equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farehouse.operators.joins import join_null_safe, lookup
from farehouse.operators.quantiles import compute_medians
from farehouse.operators.ranking import greatest_per_key, top_per_group
from farehouse.operators.sequences import (
    Sequences,
    preceding_max,
    next_row,
    group_sum,
    row_position,
    previous_row,
    running_sum,
)
from farehouse.operators.sizes import fits_broadcast
from farehouse.operators.skew import find_hot_keys
from farehouse.sources.scratch import materialize
from tests.compare import assert_rows, get_query_plan, collect_rows
from tests.made_up import make_df


def make_skewed_df(session, hot_key: str = "7"):
    """Build a DataFrame of 4,000 rows, 75% of which share one key."""
    key_expr = f"bigint(if(id % 4 = 0, 10 + id % 1000, {hot_key})) AS key"
    return session.range(4000, numPartitions=16).selectExpr("id", key_expr)


def largest_task_share(df) -> float:
    partition_ids = [
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_greatest_per_key_returns_full_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 2, None),
        (1, 1, "old"),
        (1, None, "undated"),
        (2, 5, "a"),
        (2, 5, "b"),
        (None, 1, "x"),
        (None, 2, "y"),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        result_df = greatest_per_key(
            make_df(spark, "key int, time int, text string", input_rows),
            ["key"],
            ["time"],
        )
        assert_rows(result_df, [(1, 2, None), (2, 5, "b"), (None, 2, "y")])


def test_ranking_reduces_rows_before_the_shuffle(spark):
    greatest_plan = get_query_plan(
        greatest_per_key(make_skewed_df(spark), ["key"], ["id"])
    )
    assert greatest_plan.index("Exchange") < greatest_plan.index("partial_max")
    top_n_plan = get_query_plan(
        top_per_group(make_skewed_df(spark), ["key"], ["id"], 10, "rank")
    )
    assert top_n_plan.index("Exchange") < top_n_plan.index("Partial")


def test_null_keys_match_only_in_the_null_safe_join(spark):
    left_df = make_df(spark, "key int", [(1,), (None,)])
    right_df = make_df(spark, "key int, text string", [(None, "x")])
    assert_rows(
        join_null_safe(left_df, right_df, ["key"], "left"), [(1, None), (None, "x")]
    )
    assert_rows(lookup(left_df, right_df, ["key"]), [(1, None), (None, None)])


def test_find_hot_keys_detects_only_skewed_keys(spark, large_scale):
    df = make_skewed_df(large_scale)
    assert_rows(
        df.where(find_hot_keys(df, ["key"]).match()).select("key").distinct(), [(7,)]
    )
    assert not find_hot_keys(df, ["id"])
    assert not find_hot_keys(make_skewed_df(spark), ["key"])


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["listed", "unlisted", "null"]
)
def test_lookup_distributes_hot_key_across_partitions(large_scale, hot_key):
    facts_df = make_skewed_df(large_scale, hot_key)
    lookup_df = large_scale.range(500).selectExpr("id AS key", "-id AS detail")
    result_df = lookup(facts_df, lookup_df, ["key"])
    assert_rows(
        result_df, facts_df.join(lookup_df, "key", "left").select(result_df.columns)
    )
    assert largest_task_share(result_df) < 0.5


def test_fits_broadcast_respects_session_config(spark, large_scale):
    default_df, large_scale_df = (
        materialize(session.range(100, numPartitions=4))
        for session in (spark, large_scale)
    )
    assert fits_broadcast(default_df)
    assert not fits_broadcast(large_scale_df)
    oversized_df = spark.range(10**12)
    assert not fits_broadcast(oversized_df)


def test_sequences_match_native_window_functions(either_scale):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, None, rng.randrange(50)]), step, rng.randrange(-9, 99))
        for step in range(600)
    ]
    df = make_df(either_scale, "key int, step int, value int", rows)
    value = F.col("value")
    sparse_value = F.when(F.col("value") > 95, F.col("value"))
    result_df = (
        Sequences.of(df, ["key"], ["step"])
        .measure(
            number=row_position(),
            before=previous_row("value"),
            after=next_row("value"),
            record=preceding_max(sparse_value),
        )
        .measure(whole=group_sum(value), weighted=running_sum(value * F.col("number")))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = df.withColumns(
        {
            "number": F.row_number().over(window),
            "before": F.lag(F.struct("value")).over(window),
            "after": F.lead(F.struct("value")).over(window),
            "record": F.max(sparse_value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "whole": F.sum(value).over(Window.partitionBy("key")),
        }
    ).withColumn("weighted", F.sum(value * F.col("number")).over(window))
    assert_rows(result_df, expected_df)


def test_sequences_split_skewed_group_into_slices(large_scale):
    sequences = Sequences.of(make_skewed_df(large_scale), ["key"], ["id"])
    slice_sizes = [
        size for _, size in collect_rows(sequences.sliced.groupBy("_slice").count())
    ]
    assert sum(slice_sizes) == 3000 and max(slice_sizes) < 1000
    assert largest_task_share(sequences.measure(number=row_position()).rows()) < 0.3


def test_results_can_be_recomputed_after_all_shuffle_output_is_lost(large_scale):
    numbered_df = (
        Sequences.of(make_skewed_df(large_scale), ["key"], ["id"])
        .measure(number=row_position())
        .rows()
    )
    result_df = lookup(
        numbered_df,
        large_scale.range(500).selectExpr("id AS key", "-id AS detail"),
        ["key"],
    )
    expected = sorted(result_df.collect())
    spark_env = large_scale._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_medians_are_exact(either_scale):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(200) for _ in range(size)]
        for key, size in [(1, 1), (2, 2), (3, 301), (None, 400)]
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(4, None)]
    result_df = compute_medians(
        make_df(either_scale, "key int, value int", rows), ["key"], "value"
    )
    assert_rows(
        result_df,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )
