"""End-to-end tests that every pipeline stage is applied and clean documents are retained. The test credential is fake."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from farehouse.llm.secret_scan import REDACTED
from tests.compare import assert_rows
from tests.llm.made_up import generate_text, get_tokenizer_path
from tests.made_up import write_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string, key string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(**tables: list[tuple]):
        for name, ddl in SCHEMAS.items():
            schema = StructType.fromDDL(ddl)
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            write_parquet(tmp_path / f"{name}.parquet", rows, schema)
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_pipeline_deduplicates_filters_redacts_and_tokenizes(run):
    benchmark_text = generate_text(30, 500)
    secret_template = generate_text(50, 501) + ' token = "{}"'
    clean_rows = [(seed, generate_text(80, seed)) for seed in range(60)]
    clean_rows += [
        (60, generate_text(50_000, 60)),
        (61, None),
        (None, generate_text(80, 62)),
    ]
    low_quality_rows = [
        (seed, generate_text(80, seed).upper().replace(" ", "!! "))
        for seed in range(100, 130)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, f"{clean_rows[60][1]} and more"),
        *((doc_id, "") for doc_id in range(202, 210)),
    ]
    leak_rows = [
        (300, f"{generate_text(90, 300)} {benchmark_text}"),
        (301, secret_template.format("9f1c7be2054ad83e6b70c1f5d2a94e38b6071cd4")),
    ]

    def make_document_row(doc_id: int | None, text: str | None) -> tuple:
        return (
            doc_id,
            text,
            None,
            None,
            text and len(text) or None,
            "own score",
            "own key",
        )

    result_df = run(
        documents=[
            make_document_row(*row)
            for row in [*clean_rows, *low_quality_rows, *duplicate_rows, *leak_rows]
        ],
        labels=[(doc_id, 1) for doc_id, _ in clean_rows[10:] + duplicate_rows]
        + [(doc_id, 0) for doc_id, _ in low_quality_rows[5:]],
        benchmark=[(1, benchmark_text)],
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in [*clean_rows, (301, secret_template.format(REDACTED))]:
        ids = tokenizer.encode(text or "").ids
        expected.append((doc_id, *make_document_row(doc_id, text)[2:], ids, len(ids)))
    assert_rows(result_df, expected)


def test_empty_input_returns_expected_columns_and_no_rows(run):
    result_df = run()
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "score",
        "key",
        "token_ids",
        "n_tokens",
    ]
    assert_rows(result_df, [])
