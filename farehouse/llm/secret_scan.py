"""Detect and redact credentials. Broad regexes find candidates, and a random forest filters out false positives.

The scan is a column expression: it reads each text once and requires no shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.forest import RandomForest
from farehouse.llm.secret_candidates import (
    ANY_PATTERN,
    COMMON_WORDS,
    CONTEXT_CHARACTERS,
    Candidate,
    Featurizer,
    Span,
    find_candidates,
)
from farehouse.llm.workers import as_strings, batch_udf

REDACTED = "[REDACTED]"

_FINDING_FIELDS = dict(
    start=pa.int32(),
    end=pa.int32(),
    kind=pa.string(),
    probability=pa.float64(),
    is_secret=pa.bool_(),
)
_SCAN_SCHEMA = """
    findings array<struct<start int, end int, kind string, probability double, is_secret boolean>>, redacted string
"""


def _redact_text(text: str, secrets: list[Span]) -> str:
    starts = [0, *(span.end for span in secrets)]
    ends = [*(span.start for span in secrets), len(text)]
    return REDACTED.join(text[start:end] for start, end in zip(starts, ends))


@dataclass(frozen=True)
class SecretFilter:
    featurizer: Featurizer
    forest: RandomForest

    def probabilities(self, candidates: Iterable[Candidate]) -> np.ndarray:
        return self.forest.probabilities(
            np.array([np.float32(self.featurizer.features(c)) for c in candidates])
        )

    def scan(
        self, min_probability: float, texts: pa.Array, paths: pa.Array
    ) -> pa.Array:
        """Return the findings and redacted text for each row. The redacted text is null if no secret is found."""
        matched_rows = pc.indices_nonzero(pc.match_substring_regex(texts, ANY_PATTERN))
        matched_texts = dict(
            zip(matched_rows.to_pylist(), as_strings(texts.take(matched_rows)))
        )
        spans, paths = {
            row: find_candidates(text) for row, text in matched_texts.items()
        }, as_strings(paths)
        candidates = (
            Candidate.at(matched_texts[row], *span[:2], paths[row])
            for row in spans
            for span in spans[row]
        )
        probabilities = iter(self.probabilities(candidates).tolist())

        findings = [[] for _ in paths]
        redacted = [None] * len(paths)
        for row, text in matched_texts.items():
            scored_spans = list(zip(spans[row], probabilities))
            findings[row] = [
                (*span, probability, probability >= min_probability)
                for span, probability in scored_spans
            ]
            if secrets := [
                span
                for span, probability in scored_spans
                if probability >= min_probability
            ]:
                redacted[row] = _redact_text(text, secrets)
        columns = [
            pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS))),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["findings", "redacted"])


def train_secret_filter(
    findings: DataFrame,
    max_findings: int = 50_000,
    dictionary: Iterable[str] = COMMON_WORDS,
) -> SecretFilter:
    """Train a filter on labelled findings with columns `text`, `path`, `start`, `end` and `is_secret`.

    Samples at most `max_findings` distinct findings by hash. Rows with a null label or a null or empty
    span are ignored. Raises ValueError unless the sample contains both classes.
    """
    start, end = F.col("start"), F.col("end")
    context_start = F.greatest(start - CONTEXT_CHARACTERS, F.lit(0))
    excerpts = findings.where("is_secret IS NOT NULL AND start >= 0").select(
        F.substr("text", start + 1, end - start).alias("value"),
        F.substr("text", context_start + 1, start - context_start).alias("before"),
        F.substr("text", end + 1, F.lit(CONTEXT_CHARACTERS)).alias("after"),
        F.coalesce("path", F.lit("")).alias("path"),
        "is_secret",
    )
    valid_excerpts = excerpts.where("value != ''").distinct()
    sample = (
        valid_excerpts.orderBy(F.xxhash64(*valid_excerpts.columns))
        .limit(max_findings)
        .collect()
    )
    candidates = [Candidate(*row[:-1]) for row in sample]
    labels = [row.is_secret for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("the findings must include both secrets and false alarms")
    featurizer = Featurizer.fit(candidates, labels, dictionary)
    features = np.array(list(map(featurizer.features, candidates)))
    return SecretFilter(
        featurizer, RandomForest.fit(findings.sparkSession, features, np.array(labels))
    )


def _scan(
    documents: DataFrame,
    model: SecretFilter,
    min_probability: float,
    text: str,
    path: str | None,
) -> Column:
    scan_udf = batch_udf(
        documents.sparkSession,
        functools.partial(model.scan, min_probability),
        _SCAN_SCHEMA,
    )
    return scan_udf(text, F.col(path).cast("string") if path else F.lit(""))


def scan_secrets(
    documents: DataFrame,
    model: SecretFilter,
    min_probability: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Add `findings`: each candidate's `start`, `end`, `kind`, `probability` and `is_secret`, but not its value.

    Offsets are zero-based character positions. All rows are kept, including duplicates. Null or empty texts
    have no findings, and a null path is treated as empty. An existing `findings` column is overwritten.
    """
    return documents.withColumn(
        "findings", _scan(documents, model, min_probability, text, path)["findings"]
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretFilter,
    min_probability: float = 0.5,
    text: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Replace each secret found by `scan_secrets` with REDACTED. All other data, including null texts, is unchanged."""
    redacted = _scan(documents, model, min_probability, text, path)["redacted"]
    return documents.withColumn(text, F.coalesce(redacted, text))
