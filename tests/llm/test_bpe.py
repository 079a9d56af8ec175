"""Test that speculative BPE encoding and decoding exactly match the `tokenizers` library."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm import bpe, queries
from farehouse.llm.merges import MergeTable
from tests.compare import assert_rows, get_query_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    get_tokenizer_path,
)
from tests.made_up import make_df


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.word_vocabulary()


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary) -> bpe.Encoder:
    return bpe.Encoder(vocabulary, memory_bytes=500)


@pytest.fixture(scope="module")
def lossless_library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def lossless_vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def lossless_encoder(lossless_vocabulary) -> bpe.Encoder:
    return bpe.Encoder(lossless_vocabulary, memory_bytes=500)


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        word = [*word[:index], merges[rank][2], *word[index + 2 :]]
    return word


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aeHlost '!.1", max_size=200)))
def test_encoding_matches_reference_for_arbitrary_text(
    forgetful_encoder, library, texts
):
    expected = [round_trip(library, text)[0] for text in texts]
    assert (
        forgetful_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aJsTéÉßÿŸ×µª\u030c  '.,;:!?\n", max_size=60)
        | st.text(st.characters(max_codepoint=0x17F))
    )
)
def test_vectorized_pre_tokenization_matches_reference(
    vocabulary, forgetful_encoder, library, texts
):
    assert vocabulary.folds_plain_words
    expected = [round_trip(library, text)[0] for text in texts]
    assert (
        forgetful_encoder.encode(pa.array(texts, pa.large_string())).to_pylist()
        == expected
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(forgetful_encoder, library):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"Caf\xe9, au\xff lait."]).view(pa.string())
    assert forgetful_encoder.encode(invalid_utf8).to_pylist() == [
        round_trip(library, "Caf\ufffd, au\ufffd lait.")[0]
    ]


@pytest.mark.parametrize(
    "steps",
    [
        [],
        [
            {"type": "Lowercase"},
            {"type": "Replace", "pattern": {"String": "colour"}, "content": "color"},
        ],
    ],
)
def test_custom_normalizers_apply_to_every_word(tmp_path, steps):
    config = json.loads(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    config_path = tmp_path / "changed.json"
    text = "Colour, or COLOUR? The colour."
    config_path.write_text(
        json.dumps({**config, "normalizer": {"type": "Sequence", "normalizers": steps}})
    )
    actual = bpe.Encoder(bpe.Vocabulary(str(config_path))).encode(pa.array([text]))
    assert actual.to_pylist() == [
        round_trip(Tokenizer.from_file(str(config_path)), text)[0]
    ]


@pytest.mark.parametrize("seed", range(12))
def test_merge_table_handles_out_of_order_and_ambiguous_merges(seed):
    rng, vocab, merges = random.Random(seed), ["a", "b"], {}
    for _ in range(14):
        left, right = rng.choices([token for token in vocab if len(token) < 4], k=2)
        vocab += {left + right} - set(vocab)
        merges[left, right] = tuple(map(vocab.index, (left, right, left + right)))
    merges = (
        rng.sample(list(merges.values()), len(merges))
        if seed % 2
        else list(merges.values())
    )

    words = [
        list(word)
        for length in range(1, 8)
        for word in itertools.product([0, 1], repeat=length)
    ]
    words.append(rng.choices([0, 1], k=120))
    offsets = np.cumsum([0, *map(len, words)])
    tokens, offsets = MergeTable(np.array(merges), len(vocab)).encode(
        np.concatenate(words), offsets
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_compatibility_check_rejects_only_incorrect_proposals():
    a, b, c, bc, ab = range(5)
    table = MergeTable(np.array([(b, c, bc), (a, b, ab)]), 5)
    tokens, _ = table.propose(np.array([a, b, c, a, b, a]), np.array([0, 3, 6]))
    assert tokens.tolist() == [ab, c, ab, a]
    assert table.compatible(tokens[::2], tokens[1::2]).tolist() == [False, True]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("as'.1à  \n\t\x1c\x85\xa0\u2003\u3000", max_size=60))
)
def test_lossless_encoder_preserves_whitespace(
    lossless_encoder, lossless_library, texts
):
    expected = [round_trip(lossless_library, text)[0] for text in texts]
    assert lossless_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_lossless_round_trip_returns_original_text(
    spark, small_extract, lossless_vocabulary, lossless_library
):
    rows = [
        *read_parquet_rows(small_extract, "documents", "doc_id", "text"),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    result_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), lossless_vocabulary),
        lossless_vocabulary,
    )
    expected = [
        (doc_id, round_trip(lossless_library, text)[0], text or "")
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)


def test_decode_handles_truncated_multibyte_characters(
    spark, lossless_vocabulary, lossless_library
):
    ids = round_trip(lossless_library, "a 🚕 漢字")[0]
    id_slices = [
        ids[start:end] for start, end in itertools.combinations(range(len(ids) + 1), 2)
    ]
    ids_df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), *(([*id_slice, None, -1],) for id_slice in id_slices)],
    )
    expected = [
        ("",),
        *((lossless_library.decode(id_slice),) for id_slice in id_slices),
    ]
    assert_rows(bpe.decode(ids_df, lossless_vocabulary).select("decoded"), expected)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        lambda config: config["pre_tokenizer"].update(use_regex=False),
        lambda config: config["added_tokens"][0].update(content="end of text"),
        lambda config: config.update(decoder=None),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.Vocabulary(str(tmp_path / "changed.json"))


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, library):
    long_texts = [generate_text(100_000, 1), generate_text(5_000, 2).replace(" ", "")]
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, *long_texts]] + [
        (1, "twice")
    ] * 2
    documents_df = make_documents_df(spark, rows).withColumns(
        {"token_ids": F.lit("stale"), "decoded": F.lit(0)}
    )
    result_df = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary)
    assert result_df.columns == documents_df.columns
    expected = [(*row, *round_trip(library, row[1])) for row in rows]
    assert_rows(result_df.select("doc_id", "text", "token_ids", "decoded"), expected)
    assert_rows(
        bpe.decode(bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary), []
    )

    round_trip_df = bpe.round_trip(documents_df, vocabulary).select("round_trip.*")
    assert_rows(
        round_trip_df,
        [(np.array(ids, "<u4").tobytes(), decoded) for *_, ids, decoded in expected],
    )


def test_null_and_unknown_ids_are_skipped(spark, vocabulary, library):
    ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([-1, 320, None, 99_999, 49_407],)]
    )
    assert_rows(
        bpe.decode(ids_df, vocabulary).select("decoded"),
        [("",), ("a</w> <|endoftext|>",)],
    )


def test_round_trip_query_hashes_every_document_without_shuffle(
    spark, small_extract, library
):
    expected = []
    for doc_id, text in read_parquet_rows(small_extract, "documents", "doc_id", "text"):
        ids, decoded = round_trip(library, text)
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (np.array(ids, "<u4"), decoded.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, small_extract)
    assert "Exchange" not in get_query_plan(result_df)
    assert_rows(result_df, expected)
