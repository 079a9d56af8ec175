"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 4
_BITS_PER_KEY = 64
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for uniformly distributed 64-bit hashes, with no false negatives."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str, max_bytes: int = 32 << 20) -> BloomFilter:
        """Build a filter from `hash_col`. Size is capped at `max_bytes`, at the cost of more false positives."""
        num_bits = 1 << min(
            (df.count() * _BITS_PER_KEY + 64).bit_length(),
            (8 * max_bytes).bit_length() - 1,
        )
        low = F.col(hash_col).bitwiseAND(_LOW_32_BITS_MASK)
        high = F.shiftrightunsigned(hash_col, 32)
        probes = F.array(
            *(
                (low + probe * high).bitwiseAND(num_bits - 1)
                for probe in range(_NUM_PROBES)
            )
        )
        nonzero_words = (
            df.select(F.explode(probes).alias("bit"))
            .groupBy(F.expr("bit DIV 64 AS place"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, "<i8")
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            bits = (
                ((hashes & _LOW_32_BITS_MASK) + probe * (hashes >> 32))
                & (8 * len(self.bitmap) - 1)
            ).view(np.int64)
            hits = np.flatnonzero(
                self.bitmap.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices
