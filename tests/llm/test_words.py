"""Tests that word hashes are position-independent and the Bloom filter has no false negatives."""

from __future__ import annotations

import numpy as np
import pytest

from farehouse.llm.bloom import BloomFilter
from farehouse.llm.words import WORD, HashedWords, mix64
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.made_up import make_df

MULTI_BLOCK_TEXTS = [
    "x" * 200_000,
    "y" + "x" * 199_999,
    "x" * 199_999 + "y",
    "x" * 200_000,
]


@pytest.mark.parametrize("padding", [0, 65_530, 65_531, 65_532, 65_535, 65_536])
def test_hashes_match_iff_words_are_equal(padding):
    texts = [
        " " * padding + "word word",
        *EDGE_CASE_TEXTS[1:],
        generate_text(30_000, 1),
        *MULTI_BLOCK_TEXTS,
        "",
    ]
    text_indices, words = zip(
        *((i, word) for i, text in enumerate(texts) for word in WORD.findall(text))
    )
    hashed_words = HashedWords.of(texts)
    assert tuple(hashed_words.owners) == text_indices
    assert (
        len(set(zip(words, hashed_words.hashes)))
        == len(set(words))
        == len(set(hashed_words.hashes))
    )


def test_shingles_do_not_cross_text_boundaries():
    shingles = HashedWords.of(["a b c", "d", "", "b, c a"]).shingles(2)
    assert (
        shingles.owners.tolist() == [0, 0, 3, 3]
        and shingles.hashes[1] == shingles.hashes[2]
    )
    assert (
        len(set(shingles.hashes)) == 3
        and len(HashedWords.of([]).shingles(5).hashes) == 0
    )


@pytest.mark.parametrize(
    ("max_bytes", "strangers"), [(1 << 20, range(3)), (1024, range(100, 1000))]
)
def test_undersized_bloom_filter_adds_false_positives_but_no_false_negatives(
    spark, max_bytes, strangers
):
    hashes = mix64(np.arange(10_000, dtype=np.uint64))
    members_df = make_df(
        spark,
        "hash long",
        [(value,) for value in hashes[:1000].view(np.int64).tolist()],
    )
    positive_indices = BloomFilter.of(members_df, "hash", max_bytes).passing(hashes)
    assert (
        positive_indices[:1000].tolist() == list(range(1000))
        and len(positive_indices) - 1000 in strangers
    )
