"""Vectorized tokenization and word hashing for batches of text, with no per-word Python loop."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
PUNCTUATION_PATTERN = regex.compile(r"[^\s\p{L}\p{M}\p{N}]+")

# SplitMix64 constants. The hash base is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MODULUS = 1 << 64
_BLOCK_LENGTH = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@functools.cache
def _build_character_class_table(patterns: tuple[regex.Pattern, ...]) -> np.ndarray:
    """Map each code point to the 1-based index of its matching pattern, or to 0 for a separator."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    class_table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in pattern.finditer(all_chars):
            class_table[match.start() : match.end()] = class_id
    return class_table


@functools.cache
def _powers(exponent: int) -> np.ndarray:
    """Return `_HASH_BASE ** (i * exponent)` modulo 2^64 for each position i in a block."""
    return np.cumprod(
        np.array([1] + [pow(_HASH_BASE, exponent, _MODULUS)] * _BLOCK_LENGTH, np.uint64)
    )


def _hash_words(
    text: str, class_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and end offsets for each block of `text`, which must end in a separator.

    The polynomial hash of a run of same-class characters is the difference of two prefix sums, rescaled to be
    position-independent. The last run of a block, which may be empty, is carried over to the next block.
    """
    carry_hash = carry_length = 0
    for offset in range(0, len(text), _BLOCK_LENGTH):
        codes = code_points(text[offset : offset + _BLOCK_LENGTH + 1])
        char_classes = class_table.take(codes)
        length = len(codes) - 1
        boundaries = np.concatenate(
            [[0], np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1, [length]]
        )
        prefix_sums = np.zeros(length + 1, np.uint64)
        np.cumsum(codes[:length] * _powers(1)[:length], out=prefix_sums[1:])
        hashes = np.diff(prefix_sums[boundaries]) * _powers(-1)[boundaries[:-1]]

        hashes[0] = (
            carry_hash + int(hashes[0]) * pow(_HASH_BASE, carry_length, _MODULUS)
        ) % _MODULUS
        carry_hash = int(hashes[-1])
        carry_length = length - (int(boundaries[-2]) or -carry_length)
        word_indices = np.flatnonzero(char_classes[boundaries[:-2]])
        yield mix64(hashes[word_indices]), offset + boundaries[word_indices + 1]


@dataclass(frozen=True)
class HashedWords:
    """A batch's 64-bit word `hashes` in input order, with the index of each word's source text in `owners`."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], patterns: tuple[regex.Pattern, ...] = (WORD,)
    ) -> HashedWords:
        """Tokenize and hash `texts`.

        A word is a maximal match of one of `patterns`, each of which must be a repeated character class.
        """
        blocks = _hash_words(
            " ".join([*texts, " "]), _build_character_class_table(patterns)
        )
        hashes, word_ends = map(np.concatenate, zip(*blocks))
        word_counts = np.diff(
            np.searchsorted(word_ends, np.cumsum([len(text) + 1 for text in texts])),
            prepend=0,
        )
        return cls(hashes, np.repeat(np.arange(len(texts)), word_counts))

    def shingles(self, width: int) -> HashedWords:
        """Hash every shingle of `width` consecutive words, excluding those that span multiple texts."""
        num_shingles = max(len(self.hashes) - width + 1, 0)
        shingle_hashes = self.hashes[:num_shingles].copy()
        for offset in range(1, width):
            shingle_hashes *= np.uint64(_HASH_BASE)
            shingle_hashes += self.hashes[offset : offset + num_shingles]
        same_text_mask = self.owners[:num_shingles] == self.owners[width - 1 :]
        return HashedWords(mix64(shingle_hashes), self.owners[:num_shingles]).where(
            same_text_mask
        )

    def where(self, mask: np.ndarray) -> HashedWords:
        return HashedWords(self.hashes[mask], self.owners[mask])

    def bounds(self, text_count: int) -> np.ndarray:
        """Return offsets such that the words of text i span `bounds[i]` to `bounds[i + 1]` (exclusive)."""
        return np.searchsorted(self.owners, np.arange(text_count + 1)).astype(np.int32)
