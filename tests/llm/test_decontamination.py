"""Test that sketch-based decontamination finds every match that a brute-force comparison finds."""

from __future__ import annotations

import random

import pytest
import regex
from pyspark.sql import functions as F

from farehouse.llm import decontamination, queries, sql
from farehouse.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.made_up import make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", list(items))


def shingles(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_overlaps(
    rows: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    shingle_sets = {text: shingles(text) for _, text in [*rows, *items]}
    counts = [
        (
            doc_id,
            item_id,
            len(shingle_sets[text] & shingle_sets[item]),
            len(shingle_sets[item]),
        )
        for doc_id, text in set(rows)
        for item_id, item in set(items)
    ]
    return [
        (*pair, overlap, size, overlap / size)
        for *pair, overlap, size in counts
        if overlap / (size or 1) >= threshold
    ]


@pytest.mark.parametrize(
    ("session", "threshold"), [("large_scale", 0.8), ("spark", 0.5)]
)
def test_matches_brute_force_across_item_lengths_and_perturbations(
    request, monkeypatch, session, threshold
):
    monkeypatch.setattr(decontamination, "_ITEM_BYTES_AT_ONCE", 2000)
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    texts = [
        generate_text(length, length)
        for length in (4, 5, 6, 9, 14, 19, 20, 21, 36, 37, 70, 300)
    ]
    texts += [
        f"which of the following is true {generate_text(12, seed)}"
        for seed in range(900, 905)
    ]
    items = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, texts[4]),
        (4, texts[4]),
        (4, texts[5]),
    ]

    corpus_texts = [
        " ".join(texts).upper(),
        *["which of the following is true"] * 30,
        *[texts[6]] * 30,
    ]
    for index, words in enumerate(map(str.split, texts * 8)):
        perturbed = [
            word if rng.random() < 0.97 else "changed"
            for word in words[rng.randrange(len(words) // 4 + 1) :]
        ]
        corpus_texts.append(
            f"{generate_text(rng.randrange(200), -index)} {', '.join(perturbed)}"
        )
    words = texts[-6].split()
    corpus_texts.append(
        " ".join([*words[150:], generate_text(100_000, 1), *words[:150]])
    )
    rows = [
        *enumerate([*corpus_texts, *EDGE_CASE_TEXTS]),
        (None, texts[7]),
        (None, texts[7]),
        (0, texts[8]),
    ]

    expected = brute_force_overlaps(rows, items, threshold)
    assert sum(containment < 1 for *_, containment in expected) > 30
    assert_rows(
        find_contamination(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, items),
            threshold=threshold,
        ),
        expected,
    )


def test_threshold_is_inclusive_and_clean_rows_are_unchanged(spark):
    words = generate_text(19, 1).split()
    at_threshold, below_threshold = " ".join(words[:16]), " ".join(
        words[:15]
    )  # 12 and 11 of 15 shingles
    clean_rows = [(1, below_threshold), (1, below_threshold), (None, None), (2, "")]
    documents_df = make_documents_df(
        spark, [*clean_rows, (1, at_threshold), (None, at_threshold)]
    )
    assert_rows(
        drop_contaminated(
            documents_df, make_benchmark_df(spark, [(1, " ".join(words))])
        ),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows],
    )


@pytest.mark.parametrize(("quoted", "spread"), [(1000, True), (9, False)])
def test_join_salts_only_hot_keys_and_preserves_all_matches(
    large_scale, quoted, spread
):
    probes_df = large_scale.range(3000).selectExpr(
        "id AS key", f"if(id < {quoted}, 0, id) AS hash"
    )
    sketches_df = make_df(
        large_scale, "hash long, item long", [(0, 1), (0, 2), (2999, 2)]
    )
    matches = (
        decontamination._salted_join_on_hash(probes_df, sketches_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [*((key, item) for key in range(quoted) for item in (1, 2)), (2999, 2)]
    assert sorted((row.key, row.item) for row in matches) == expected
    assert (len({row.task for row in matches if row.hash == 0}) > 1) == spread


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(9, 1))]), ([(1, generate_text(9, 1))], [])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    assert_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ),
        [],
    )


def test_benchmark_leaks_query_matches_reference_sql(spark, medium_extract):
    assert assert_matches_sql(
        queries.benchmark_leaks(spark, medium_extract),
        medium_extract,
        sql.BENCHMARK_LEAKS,
    )
