"""Tests that the transducer's token counts match SentencePiece exactly."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from farehouse.llm import queries, token_counts
from farehouse.llm.int_map import MISSING, IntMap
from farehouse.llm.token_counts import TokenCounter, count_tokens, prefix_scan
from tests.compare import assert_rows, get_query_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path) -> TokenCounter:
    return TokenCounter(model_path, chunk_length=7)


def assert_token_counts(
    counter: TokenCounter, reference_tokenizer, texts: list
) -> None:
    expected = [len(reference_tokenizer.encode(text or "")) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ae -=.\n*", max_size=300)))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert_token_counts(counter, library, texts)


def test_counts_match_sentencepiece_for_concatenated_pieces(counter, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, 32_000)]
    assert_token_counts(
        counter,
        library,
        ["".join(rng.choices(pieces, k=12)).replace("▁", "", 8) for _ in range(500)],
    )


def test_adds_entry_states_missed_by_lookback(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "_LOOK_BACK", 1)
    assert_token_counts(
        counter, library, ["internationalization" * 9, "a" * 201, " " * 150]
    )


def test_transducer_resets_at_max_transitions(model_path, library):
    counter = TokenCounter(model_path, max_transitions=10)
    for seed in range(3):
        assert_token_counts(counter, library, [generate_text(50, seed)])


def test_prefix_scan_matches_sequential_evaluation():
    exit_states, counts = np.random.default_rng(0).integers(5, size=(2, 37, 5))
    state, total, expected = 0, 0, []
    for chunk_exit_states, chunk_counts in zip(exit_states, counts):
        state, total = chunk_exit_states[state], total + chunk_counts[state]
        expected.append(total)
    assert prefix_scan(exit_states, counts).tolist() == expected


def test_int_map_preserves_entries_on_resize():
    keys = np.random.default_rng(0).permutation(50_000) << 20
    int_map = IntMap()
    for batch in np.array_split(keys[:40_000], 30):
        int_map.add(batch, batch + 1)
    assert int_map.get(keys).tolist() == [*(keys[:40_000] + 1), *[MISSING] * 10_000]


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "unigram.model").write_bytes(ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="only BPE"):
        TokenCounter(str(tmp_path / "unigram.model"))


def test_count_tokens_preserves_edge_case_rows(spark, model_path, library):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(100_000, 1)]] + [
        (1, "twice")
    ] * 2
    input_df = make_documents_df(spark, rows).withColumn("n_tokens", F.lit("stale"))
    result_df = count_tokens(input_df, TokenCounter(model_path))
    assert result_df.columns == input_df.columns
    expected = [(*row, len(library.encode(row[1] or ""))) for row in rows]
    assert_rows(result_df.select("doc_id", "text", "n_tokens"), expected)
    assert_rows(
        count_tokens(make_documents_df(spark, []), TokenCounter(model_path)), []
    )


def test_query_counts_all_documents_without_shuffle(spark, medium_extract, library):
    rows = [
        (*row, len(library.encode(row[1])))
        for row in read_parquet_rows(medium_extract, "documents", "doc_id", "text")
    ]
    result_df = queries.token_counts(spark, medium_extract)
    assert "Exchange" not in get_query_plan(result_df)
    assert_rows(
        result_df,
        [
            (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
            for doc_id, text, n_tokens in rows
        ],
    )
