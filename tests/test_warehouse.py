"""Tests that table commits are atomic and merges rewrite only the affected partitions."""

from __future__ import annotations

from contextlib import ExitStack
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from farehouse.operators.merge import merge_greatest, upsert
from farehouse.session import write_settings
from farehouse.sources.files import FileSystemFolder
from farehouse.sources.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_path,
    scratch_scope,
)
from farehouse.sources.warehouse import TableSpec, Warehouse
from tests.compare import assert_rows, list_scratch_files, watching_writes
from tests.faults import stopped_at
from tests.made_up import make_df

SPEC = TableSpec("silver", "scores", partition_by="day")


def scores(spark, *rows):
    return make_df(spark, "id int, day int, score int", rows)


def test_interrupted_write_leaves_rows_and_notes_unchanged(spark, warehouse):
    warehouse.table(SPEC).overwrite(scores(spark, (1, 1, 10)), notes={"step": 1})
    with stopped_at(SPEC):
        warehouse.table(SPEC).overwrite(scores(spark, (2, 1, 20)), notes={"step": 2})
    table = warehouse.table(SPEC)
    assert_rows(table.read(), [(1, 1, 10)])
    assert table.notes == {"step": 1} and len(table.unused_paths()) == 1


def test_reader_snapshot_is_isolated_from_overwrite(spark, warehouse):
    snapshot_df = warehouse.table(SPEC).overwrite(scores(spark, (1, 1, 10)))
    table = warehouse.table(SPEC)
    assert_rows(
        table.overwrite(snapshot_df.selectExpr("id", "day", "score + 1 AS score")),
        [(1, 1, 11)],
    )
    assert_rows(snapshot_df, [(1, 1, 10)])


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(SPEC)
    second_writer = warehouse.table(SPEC)
    first_writer.append(scores(spark, (1, 1, 10)))
    with pytest.raises(FileExistsError):
        second_writer.append(scores(spark, (2, 1, 20)))
    assert_rows(warehouse.read(SPEC), [(1, 1, 10)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(scores(spark, (1, 1, 10)))
    with pytest.raises(ValueError, match="cannot take rows"):
        table.append(make_df(spark, "id int, day int, score string", [(2, 1, "high")]))


def test_reading_missing_table_raises_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="silver/scores"):
        warehouse.read(SPEC)


def test_changes_since_returns_written_and_dropped_rows(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(scores(spark, (1, 1, 10), (2, None, 20)))
    table.replace_partitions(["null"], scores(spark, (3, -3, 30)))
    written_df, dropped_df = table.changes_since(1)
    assert_rows(written_df, [(3, -3, 30)])
    assert_rows(dropped_df, [(2, None, 20)])
    assert table.partitions == {"1", "-3"}


@pytest.mark.parametrize("versions", [0, 1, 2, 3, 511, 512, 1000])
def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path, versions):
    for version in range(1, versions + 1):
        (tmp_path / f"{version}.json").touch()
    with patch.object(
        FileSystemFolder,
        "contains",
        autospec=True,
        side_effect=FileSystemFolder.contains,
    ) as mock_contains:
        assert FileSystemFolder(spark, str(tmp_path)).last_number("{}.json") == versions
    assert mock_contains.call_count <= 21


def test_sql_view_reflects_current_rows_and_schema(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "with space"), namespace_prefix="views_"
    )
    table = warehouse.table(SPEC)
    table.create_if_absent(scores(spark).schema)
    assert_rows(spark.table("views_silver.scores"), [])
    table.append(scores(spark, (1, 1, 10), (2, 2, 20)))
    table.replace_partitions([2], scores(spark, (3, 2, 30)))
    assert_rows(spark.table("views_silver.scores"), [(1, 1, 10), (3, 2, 30)])

    new_column_df = make_df(spark, "id int, note string", [(4, "new")])
    table.add_columns(new_column_df.schema)
    table.append(new_column_df)
    assert_rows(
        spark.table("views_silver.scores"),
        [(1, 1, 10, None), (3, 2, 30, None), (4, None, None, "new")],
    )


def test_upsert_updates_inserts_and_preserves_unmatched_rows(either_scale):
    table = Warehouse.scratch(either_scale).table(SPEC)
    upsert(table, scores(either_scale, (1, 1, 10), (2, 1, 20), (None, 1, 30)), "id")
    for _ in range(2):
        upsert(
            table, scores(either_scale, (2, 2, None), (None, 2, 5), (3, 2, 40)), "id"
        )
        assert_rows(table.read(), [(1, 1, 10), (2, 2, None), (None, 2, 5), (3, 2, 40)])


def test_merge_keeps_greatest_row_per_key(either_scale):
    table = Warehouse.scratch(either_scale).table(SPEC)
    merge_greatest(
        table,
        scores(either_scale, (1, 1, 10), (2, 1, 20), (None, 1, 30), (4, 1, 0)),
        "id",
        ["score"],
    )
    for _ in range(2):
        merge_greatest(
            table,
            scores(either_scale, (1, 2, 5), (2, 2, 21), (2, 2, 22), (None, 2, 31)),
            "id",
            ["score"],
        )
        assert_rows(table.read(), [(1, 1, 10), (2, 2, 22), (None, 2, 31), (4, 1, 0)])


def test_upsert_supports_large_unpartitioned_table(large_scale):
    table = Warehouse.scratch(large_scale).table(TableSpec("silver", "scores"))
    table.append(scores(large_scale, (1, 1, 10), (2, 1, 20)))
    upsert(table, scores(large_scale, (2, 2, 0)), "id")
    assert_rows(table.read(), [(1, 1, 10), (2, 2, 0)])


def test_merge_does_not_rewrite_unmatched_partitions(large_scale):
    table = Warehouse.scratch(large_scale).table(SPEC)
    table.append(scores(large_scale, (1, 1, 10), (2, 2, 20)))
    files_before = table.read([1]).inputFiles()
    merge_greatest(table, scores(large_scale, (2, 3, 21)), "id", ["score"])
    upsert(table, scores(large_scale, (2, 4, 0)), "id")
    assert table.read([1]).inputFiles() == files_before and table.partitions == {
        "1",
        "4",
    }


def test_merge_skips_rewrite_for_stale_and_duplicate_rows(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(scores(spark, (1, 1, 10), (2, 2, 20)))
    merge_greatest(table, scores(spark, (1, 3, 9), (2, 2, 20)), "id", ["score"])
    assert table.partitions_changed_since(1) == set()


def test_merge_breaks_ties_by_comparing_all_columns(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(scores(spark, (1, 2, 10), (2, 4, 10), (None, 4, None)))
    merge_greatest(
        table,
        scores(spark, (1, 3, 10), (2, 3, 10), (None, None, None)),
        "id",
        ["score"],
    )
    assert_rows(table.read(), [(1, 3, 10), (2, 4, 10), (None, 4, None)])
    assert table.partitions_changed_since(1) == {"2", "3"}


def test_merge_plan_size_is_independent_of_affected_partition_count(spark):
    def count_joins_and_scans(num_days: int) -> list[tuple[int, int]]:
        table = Warehouse.scratch(spark).table(SPEC)
        plans = []
        table.append(
            scores(
                spark, *((key, key % num_days, 0) for key in range(2 * num_days))
            ).repartition(4, "day")
        )
        with watching_writes(plans.append):
            merge_greatest(
                table,
                scores(spark, *((key, num_days, 1) for key in range(num_days))),
                "id",
                ["score"],
            )
        assert_rows(
            table.read().groupBy("score").count(), [(0, num_days), (1, num_days)]
        )
        return [(plan.count("Join "), plan.count("FileScan")) for plan in plans]

    assert count_joins_and_scans(8) == count_joins_and_scans(180)


def test_scratch_scope_cleans_up_even_on_failure(spark, warehouse):
    outer_scope_df = materialize(spark.range(3))
    files_before = list_scratch_files(spark)
    with pytest.raises(KeyError), scratch_scope(spark):
        materialize(outer_scope_df)
        raise KeyError
    for score in (1, 2):
        upsert(warehouse.table(SPEC), scores(spark, (1, 1, score)), "id")
    assert list_scratch_files(spark) == files_before and outer_scope_df.count() == 3


def test_iteration_retains_only_latest_checkpoint(spark):
    files_before = list_scratch_files(spark)
    checkpoint = IterationCheckpoint()
    df = spark.range(1, numPartitions=1)
    for _ in range(3):
        with scratch_scope(spark):
            df = checkpoint.store(materialize(df.selectExpr("id + 1 AS id")))
    assert_rows(df, [(3,)])
    assert len(list_scratch_files(spark) - files_before) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session)


def read_column_metadata(table) -> list:
    """Return Parquet column metadata for the first row group of one of the table's non-empty files."""
    footers = (
        pq.read_metadata(file.removeprefix("file://"))
        for file in table.read().inputFiles()
    )
    row_group = next(footer for footer in footers if footer.num_rows).row_group(0)
    return [row_group.column(i) for i in range(row_group.num_columns)]


@pytest.mark.parametrize("chosen, stored", [(None, "INT64"), ("INT96", "INT96")])
def test_timestamps_are_stored_as_int64_unless_overridden(spark, chosen, stored):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    table = Warehouse.scratch(session).table(TableSpec("gold", "times"))
    table.append(session.range(3).selectExpr("timestamp_micros(id) AS time"))
    assert [column.physical_type for column in read_column_metadata(table)] == [stored]
    assert_rows(table.read().selectExpr("unix_micros(time)"), [(0,), (1,), (2,)])
    assert session.conf.get(conf_key, None) == chosen


def test_huge_method_limit_stays_set_until_last_overlapping_write_ends(spark):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    with ExitStack() as first_write, ExitStack() as second_write:
        first_write.enter_context(write_settings(session))
        second_write.enter_context(write_settings(session))
        first_write.close()
        assert session.conf.get(conf_key) == "8000"
    assert session.conf.get(conf_key, None) is None


def test_ancient_and_far_future_timestamps_round_trip(spark, warehouse):
    timestamp_strings = [
        "0001-01-01 00:00:00",
        "1500-03-01 08:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ]
    timestamps_df = make_df(
        spark, "text string", [(text,) for text in timestamp_strings]
    ).selectExpr("timestamp(text) AS time")
    stored_df = warehouse.table(TableSpec("gold", "times")).overwrite(timestamps_df)
    assert_rows(
        stored_df.selectExpr("string(time)"), [(text,) for text in timestamp_strings]
    )


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_dictionary_encodes_strings_but_not_ids_or_timestamps(
    spark, warehouse, partition_by
):
    table = warehouse.table(TableSpec("gold", "rides", partition_by))
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id % 4 AS id", "timestamp_micros(0) AS time", "'Goa' AS city"
    )
    table.append(df)
    assert [column.has_dictionary_page for column in read_column_metadata(table)] == [
        False,
        False,
        True,
    ]
    assert_rows(table.read(), df)
