"""Test documents and helpers. All text here, including the corrupted samples, is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

_SYLLABLES = "an ber co da el fi gor hu in ja ke lo mi nor op qua ri sel tu ve".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key id document fingerprint component first count label hash found weight values position node a.b".split()
# Matches the fake credentials in the sample documents.
PLANTED_SECRET_PATTERN = re.compile(
    r'AKIA[A-Z0-9]{16}|(?i:(?<=token = ")[0-9a-f]{40}|(?<=password=)\S*[^\s.,])'
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "word",
    "Two WORDS",
    "  It's   padded,\r\nisn't it?  ",
    "ÉCOLE Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u0301 ǅ",
    "no\xa0break\u2028line\x85next\x1cfile\u3000wide\u200bzero",
    "漢字かな交じり文 नगर 🚕👩\u200d👩\u200d👧 \U00020000 \U0010ffff",
    "nul\x00byte \ufeff \ufffd ▁marker ▁▁",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "12345 3.14 ½ x_y-z",
    "a" * 3001,
    " " * 700 + "indented" + "-" * 1025 + "ab" * 900,
]


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id and text, with extra columns to expose name collisions."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_df(spark, "doc_id long, text string", list(rows))
        .repartition(3)
        .select("*", *extra_columns)
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
