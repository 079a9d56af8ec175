"""Test word vectors against reference sums and evaluate the quality classifier on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries, random_indexing
from farehouse.llm.network import fit_temperature, fit_network
from farehouse.llm.quality import drop_low_quality, score_quality, train_quality_model
from farehouse.llm.random_indexing import WordSpace, WordVectors, learn_word_vectors
from tests.compare import assert_rows, collect_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.made_up import make_df

SMALL_SPACE = WordSpace(hash_bits=6, dimensions=8)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", list(rows))


def test_context_vector_is_sum_of_neighbour_index_vectors():
    texts = [generate_text(40, 1), None, "one", "Stop!! Go, go", generate_text(30, 2)]
    index_vectors, expected = np.zeros((2, *SMALL_SPACE.shape))
    for dimensions, signs in SMALL_SPACE.index_vectors():
        index_vectors[np.arange(64), dimensions] = signs
    for text in texts:
        _, word_ids = SMALL_SPACE.words(pa.array([text], pa.string()))
        for pos, word_id in enumerate(word_ids):
            expected[word_id] += index_vectors[
                [*word_ids[max(pos - 2, 0) : pos], *word_ids[pos + 1 : pos + 3]]
            ].sum(axis=0)

    [batch] = SMALL_SPACE.sum_contexts([pa.record_batch({"text": texts})])
    [partial_sums] = batch.to_pylist()
    assert (
        partial_sums["cells"] == np.flatnonzero(expected).tolist()
        and partial_sums["sums"] == expected[expected != 0].tolist()
    )


def test_word_vectors_do_not_depend_on_partitioning(spark):
    documents_df = make_documents_df(
        spark, [(seed, generate_text(50, seed)) for seed in range(20)]
    )
    multi_partition, single_partition = (
        learn_word_vectors(df, SMALL_SPACE).table
        for df in (documents_df, documents_df.coalesce(1))
    )
    assert np.array_equal(multi_partition, single_partition)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    vectors = WordVectors(
        SMALL_SPACE, np.random.default_rng(0).uniform(-0.3, 0.3, SMALL_SPACE.shape)
    )
    texts = pa.array([generate_text(100, 1), "", generate_text(15, 2)])
    unchunked = vectors.pool(texts)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    assert (
        vectors.pool(texts) == pytest.approx(unchunked, abs=1e-6)
        and not unchunked[1].any()
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = points.prod(axis=1) > 0
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.logistic(size=20_000) < logits
    ) == pytest.approx(3, rel=0.08)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    high_quality_rows = [(seed, generate_text(60, seed)) for seed in range(60)]
    low_quality_rows = [
        (seed, generate_text(60, seed).replace(" ", "$$$ ")) for seed in range(60, 90)
    ]
    edge_case_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (0, generate_text(100_000, 1)),
        high_quality_rows[1],
    ]
    labels = [
        *((doc_id, int(doc_id < 60)) for doc_id in range(0, 90, 2)),
        (0, 1),
        (2, 0),
        (4, None),
        (None, 1),
        (999, 0),
        (6, 7),
    ]
    documents_df = make_documents_df(
        spark, [*high_quality_rows, *low_quality_rows, *edge_case_rows]
    )
    model = train_quality_model(
        documents_df, make_labels_df(spark, labels), max_examples=40
    )

    scored_df = score_quality(documents_df.withColumn("score", F.lit("stale")), model)
    scores = collect_rows(scored_df.select("text", "score"))
    assert scored_df.columns == [*documents_df.columns, "score"] and len(
        scores
    ) == 90 + len(edge_case_rows)
    assert all(0 < score < 1 for _, score in scores) and len(set(scores)) == len(
        dict(scores)
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert_rows(
        drop_low_quality(
            make_documents_df(spark, high_quality_rows + low_quality_rows), model
        ),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in high_quality_rows],
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert_rows(
        score_quality(make_documents_df(spark, [(1, "any text")]), model).select(
            "score"
        ),
        [(0.5,)],
    )
    assert_rows(score_quality(make_documents_df(spark, []), model), [])


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_extract, tmp_path
):
    scored_rows = collect_rows(queries.quality_scores(spark, medium_extract))
    labels = dict(read_parquet_rows(medium_extract, "labels", "doc_id", "quality"))
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and predicted == (
            score >= 0.5
        )
    errors = np.array(
        [
            score - labels[doc_id]
            for doc_id, held_out, score, _ in scored_rows
            if held_out and doc_id in labels
        ]
    )
    assert (
        len(errors) > 100
        and np.mean(np.abs(errors) < 0.5) >= 0.97
        and np.mean(errors**2) < 0.02
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = queries.read_table(spark, medium_extract, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_extract}/documents.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scored_rows)
