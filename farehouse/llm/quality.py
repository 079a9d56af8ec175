"""Score document quality using pooled random-indexing word vectors and a calibrated two-layer network.

The word vectors are trained on the full corpus and the network on a bounded sample of labelled
documents. Scoring runs as a UDF, and document text is never shuffled.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.network import Network, fit_network
from farehouse.llm.random_indexing import WordSpace, WordVectors, learn_word_vectors
from farehouse.llm.workers import batch_udf
from farehouse.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """Document quality classifier. Model size depends on the word space (8 MB by default), not the corpus."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        # Round so that floating-point error in the matrix product does not make scores depend on batching.
        return pa.array(self.network.probabilities(self.vectors.pool(texts)).round(10))


def _extract_packed_features(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in vectors.pool(texts).astype("<f4")], pa.binary()
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    space: WordSpace = WordSpace(),
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a binary classifier that predicts a document's quality label from its text alone.

    The network is trained on at most `max_examples` labelled documents, sampled by id hash. A label is
    ignored if it is not 0 or 1, has a null or unmatched id, or conflicts with another label for the same id.
    With no valid labels, every score is 0.5, so no documents are dropped at the default threshold.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    vectors = learn_word_vectors(texts, space)
    valid_labels = (
        labels.select(
            F.col(id).alias("id"), F.col(label).try_cast("double").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    features_udf = batch_udf(
        documents.sparkSession,
        functools.partial(_extract_packed_features, vectors),
        "binary",
    )
    with scratch_scope(documents.sparkSession):
        sampled_labels = F.broadcast(
            materialize(valid_labels.orderBy(F.xxhash64("id")).limit(max_examples))
        )
        featurized = texts.join(sampled_labels, "id").select(
            "id", "label", features_udf("text").alias("features")
        )
        # Deduplicate and reapply the limit, since many documents may share a sampled id.
        examples = (
            featurized.distinct()
            .orderBy(F.xxhash64("id", "features"))
            .limit(max_examples)
            .toArrow()
        )
    feature_matrix = np.frombuffer(
        b"".join(examples["features"].to_pylist()), "<f4"
    ).reshape(-1, vectors.pooled_width)
    return QualityModel(
        vectors, fit_network(feature_matrix, examples["label"].to_numpy() == 1)
    )


def _score(documents: DataFrame, model: QualityModel, text: str) -> Column:
    return batch_udf(documents.sparkSession, model.scores, "double")(text)


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` column with the predicted probability that the full text has label 1.

    All rows are kept, and identical texts get identical scores. Null text is scored as the empty string,
    which gets a regular score. An existing `score` column is overwritten.
    """
    return documents.withColumn("score", _score(documents, model, text))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Drop rows that score below `min_score`, leaving the columns unchanged."""
    return documents.where(_score(documents, model, text) >= min_score)
