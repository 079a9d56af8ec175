"""Train word vectors with random indexing in a single pass over a corpus, and pool them per document.

Each word has a fixed sparse random *index vector*. Its *context vector* is the sum of the index vectors
of all co-occurring words, so words with similar contexts get similar vectors. Words are hashed into a
fixed number of rows, so the table size is independent of the corpus and no word is out of vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.words import PUNCTUATION_PATTERN, WORD, HashedWords
from farehouse.llm.workers import as_strings, map_batches, get_shuffle_partitions

_CELLS_PER_BLOCK = 4096
_WORDS_AT_ONCE = 8192
_LAGS = (1, 2)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


@dataclass(frozen=True)
class WordSpace:
    """A 2^`hash_bits` by `dimensions` embedding space. Case-sensitive; a run of punctuation counts as a word."""

    hash_bits: int = 16
    dimensions: int = 32
    nonzeros: int = 2
    window: int = 2
    seed: int = 0

    @property
    def shape(self) -> tuple[int, int]:
        return 1 << self.hash_bits, self.dimensions

    def words(self, texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
        """Tokenize a batch and return the hashed words and their row indices in the embedding table."""
        words = HashedWords.of(as_strings(texts), (WORD, PUNCTUATION_PATTERN))
        return words, (words.hashes >> (64 - self.hash_bits)).view(np.int64)

    def index_vectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-row (dimension, sign) arrays for each non-zero entry. Entries use disjoint dimensions."""
        rng, (num_rows, dimensions) = np.random.default_rng(self.seed), self.shape
        sections = np.array_split(np.arange(dimensions, dtype=np.int16), self.nonzeros)
        return [
            (rng.choice(section, num_rows), rng.choice(np.int8([-1, 1]), num_rows))
            for section in sections
        ]

    def sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one partition's partial context vector sums, as the non-zero cells of each table block."""
        sums = np.zeros(np.prod(self.shape), np.int64)
        index_vectors = self.index_vectors()
        for batch in batches:
            words, rows = self.words(batch.column(0))
            row_starts = rows * self.dimensions
            for dimensions, signs in index_vectors:
                dimensions = dimensions.take(rows)
                signs = signs.take(rows).astype(np.int64)
                for lag in range(1, self.window + 1):
                    same_text = words.owners[lag:] == words.owners[:-lag]
                    np.add.at(
                        sums,
                        row_starts[:-lag] + dimensions[lag:],
                        signs[lag:] * same_text,
                    )
                    np.add.at(
                        sums,
                        row_starts[lag:] + dimensions[:-lag],
                        signs[:-lag] * same_text,
                    )
        if len(cells := np.flatnonzero(sums)):
            blocks, starts = np.unique(cells // _CELLS_PER_BLOCK, return_index=True)
            offsets = np.append(starts, len(cells)).astype(np.int32)
            cell_indices = pa.ListArray.from_arrays(
                offsets, (cells % _CELLS_PER_BLOCK).astype(np.int16)
            )
            values = pa.ListArray.from_arrays(offsets, sums[cells])
            yield pa.record_batch(
                {"block": blocks, "cells": cell_indices, "sums": values}
            )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums incrementally, keeping one running total per block in memory."""
    totals = defaultdict(lambda: np.zeros(_CELLS_PER_BLOCK, np.int64))
    for batch in batches:
        for block, cells, sums in zip(*batch.columns):
            totals[block.as_py()][cells.values.to_numpy()] += sums.values.to_numpy()
    for block, total in totals.items():
        yield pa.record_batch(
            {"block": [block], "total": [total.astype("<f4").tobytes()]}
        )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per row of a `WordSpace`."""

    space: WordSpace
    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return self.space.dimensions + 2 + 2 * len(_LAGS)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text into one feature vector, without truncation. Texts with no words get zeros.

        The features are the mean word vector, the means of nearby words' cosine similarity and of its
        eighth power (which isolates near repeats), the norm of the mean vector, and the log word count.
        """
        words, rows = self.space.words(texts)
        bounds = words.bounds(len(texts)).tolist()
        sums = np.zeros((len(texts), self.space.dimensions))
        cosines = np.zeros((len(_LAGS), len(rows)), np.float32)
        for text_index, (text_start, text_end) in enumerate(zip(bounds, bounds[1:])):
            for start in range(text_start, text_end, _WORDS_AT_ONCE):
                vectors = self.table.take(
                    rows[start : min(start + _WORDS_AT_ONCE + max(_LAGS), text_end)],
                    axis=0,
                )
                sums[text_index] += np.einsum("ij->j", vectors[:_WORDS_AT_ONCE])
                for lag_cosines, lag in zip(cosines, _LAGS):
                    lag_cosines[start + lag : start + len(vectors)] = np.einsum(
                        "ij,ij->i", vectors[lag:], vectors[:-lag]
                    )

        counts = np.diff(bounds)[:, None]
        repeat_scores = np.square(np.square(np.square(np.maximum(cosines, 0.01))))
        similarity_sums = [
            np.bincount(words.owners, values, len(texts))
            for values in (*cosines, *repeat_scores)
        ]
        means = np.column_stack(
            [sums, *similarity_sums, np.linalg.norm(sums, axis=1)]
        ) / np.maximum(counts, 1)
        return np.hstack([means, np.log1p(counts)], dtype=np.float32)


def learn_word_vectors(
    documents: DataFrame, space: WordSpace = WordSpace(), text: str = "text"
) -> WordVectors:
    """Train word vectors on the full corpus. Integer sums make the result independent of partitioning."""
    # Each task emits a full table, so coalesce to make shuffle size scale with parallelism, not input splits.
    num_partitions = max(
        get_shuffle_partitions(documents),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    texts = documents.select(text).coalesce(num_partitions)
    partial_sums = map_batches(
        texts, space.sum_contexts, "block long, cells array<short>, sums array<long>"
    )
    totals = map_batches(
        partial_sums.repartition("block"), _sum_blocks, "block long, total binary"
    )
    contexts = np.zeros(space.shape, np.float32)
    for block, total in totals.collect():
        cells = contexts.reshape(-1)[block * _CELLS_PER_BLOCK :][:_CELLS_PER_BLOCK]
        cells[:] = np.frombuffer(total, "<f4", len(cells))

    # Frequent words co-occur with everything. Project out their direction to keep the discriminative component.
    common_direction = _l2_normalize(contexts.sum(axis=0))
    table = _l2_normalize(
        contexts - np.outer(contexts @ common_direction, common_direction)
    )
    # Add each word's index vector so words with the same contexts stay distinct and unseen words get a vector.
    for dimensions, signs in space.index_vectors():
        table[np.arange(len(table)), dimensions] += signs / np.sqrt(space.nonzeros)
    return WordVectors(space, _l2_normalize(table))
