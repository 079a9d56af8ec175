"""Test that shards are balanced, contiguous and clustered by metadata, even with skewed or null values."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows, get_query_plan, watching_writes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.made_up import make_df


def assert_contiguous_slots(sharded_pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    # `year` has a wider spread than `day`, and each day-1 row is three times the size of any other row.
    records = [
        (year, day, "x" * (284 if day == 1 else 84))
        for year in (2000, 2020)
        for day in (1, 2, 3, 4)
    ]
    rows = [
        (doc_id, f"{doc_id}{text[1:]}", year, dt.date(2024, 1, day))
        for doc_id, (year, day, text) in enumerate(records)
    ]
    documents_df = make_df(spark, "doc_id long, text string, year int, day date", rows)
    write_shards(
        documents_df, str(tmp_path / "shards"), ["year", "day"], target_bytes=300
    )
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        sharded_df.drop("slot", "size"),
        [(*row, shard) for row, shard in zip(rows, [0, 1, 1, 1, 2, 3, 3, 3])],
    )
    assert len(sharded_df.inputFiles()) == 4


def test_splits_hot_keys_and_colocates_small_duplicate_groups(large_scale):
    documents_df = large_scale.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "CASE id % 3 WHEN 0 THEN 'one row' WHEN 1 THEN 'one text' ELSE 'twins ' || (id DIV 6) END AS text",
        "if(id % 2 = 0, 'hot', 'source ' || id % 7) AS source",
    )
    sharded_pdf = assign_shards(documents_df, ["source"], shards=7).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(sharded_pdf) == 9000
        and list(sizes.index) == list(range(7))
        and sizes.max() < 1.01 * sizes.min()
    )
    assert set(
        sharded_pdf.groupby("text")
        .shard.nunique()
        .loc[lambda num_shards: num_shards > 1]
        .index
    ) == {"one row", "one text"}
    assert_contiguous_slots(sharded_pdf)


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, generate_text(100_000, 1)),
        *[(1, "twice")] * 2,
    ]
    metadata = {
        "missing": F.lit(None).cast("string"),
        "ratio": F.expr("if(doc_id = 3, double('NaN'), doc_id)"),
    }
    documents_df = make_documents_df(spark, rows).withColumns(
        {**metadata, "shard": F.lit("stale")}
    )
    sharded_df = assign_shards(documents_df, [*metadata], shards=4)
    assert sharded_df.columns == [*documents_df.columns, "size", "slot"]
    assert_rows(
        sharded_df.select("doc_id", "text", "size"),
        [(*row, len((row[1] or "").encode()) + 16) for row in rows],
    )
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())
    assert_rows(assign_shards(documents_df.limit(0), [*metadata], target_bytes=10), [])


@pytest.mark.parametrize(
    "amounts", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_requires_either_target_size_or_positive_shard_count(spark, amounts):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), ["doc_id"], **amounts)


def test_shard_layout_query_builds_forty_balanced_shards_without_python_udfs(
    spark, medium_extract
):
    plans = []
    with watching_writes(plans.append):
        layout_df = queries.shard_layout(spark, medium_extract)
    assert not any(
        keyword in plan
        for plan in [*plans, get_query_plan(layout_df)]
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )

    sharded_pdf = layout_df.toPandas()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(
            medium_extract, "documents", "doc_id", "text"
        )
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(
        zip(sharded_pdf.doc_id, sharded_pdf["size"], sharded_pdf.text_crc32)
    ) == sorted(expected)
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(40))
        and (sizes - sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    )
    languages = sharded_pdf.doc_id.map(
        dict(read_parquet_rows(medium_extract, "documents", "doc_id", "lang"))
    )
    assert languages.groupby(sharded_pdf.shard).nunique().mean() < 2
    assert_contiguous_slots(sharded_pdf)
