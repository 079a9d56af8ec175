"""Encode text to BPE token IDs and decode it back, using column functions that require no shuffle.

The tokenizer file supplies the vocabulary, merges, and normalization and pre-tokenization rules.
Words are encoded by `merges.MergeTable` and cached per worker. If the rules only lowercase plain words
(runs of Latin-1 letters), a vectorized fast path splits out those words and bypasses the rules.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farehouse.llm.merges import MergeTable
from farehouse.llm.words import code_points
from farehouse.llm.workers import as_bytes, as_strings, batch_udf

_ASCII_WHITESPACE = " \t\n\v\f\r"
# The last UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]
# In token strings, printable bytes map to themselves. The rest map to code points starting at U+0100.
_BYTE_TO_UNICODE = dict(
    zip(
        sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet()))),
        itertools.count(256),
    )
)

_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
# Normalizers that are context-independent for text made up of the characters above.
_CHAR_LEVEL_NORMALIZERS = ("NFC", "NFKC", "Lowercase")


def _lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _concat_list_ranges(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate `lists[offsets[i]:offsets[i + 1]]` into output list i."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _encode_pieces(
    pieces: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs for each list of text pieces. `encode_fn` receives deduplicated pieces."""
    dict_array = pieces.values.dictionary_encode()
    return _concat_list_ranges(
        encode_fn(dict_array.dictionary).take(dict_array.indices),
        pieces.offsets.to_numpy(),
    )


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(texts.fill_null(""))


def _split_before_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts losslessly wherever ASCII whitespace follows a character known not to be whitespace."""
    contents = as_bytes(texts)
    data = np.frombuffer(b"".join(contents), np.uint8)
    offsets = _lengths_to_offsets(list(map(len, contents)))
    is_boundary = np.isin(data[1:], list(_ASCII_WHITESPACE.encode())) & ~np.isin(
        data[:-1], _WHITESPACE_LAST_BYTES
    )
    splits = np.union1d(np.flatnonzero(is_boundary) + 1, offsets)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, [None, *map(pa.py_buffer, (splits, data))]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(splits, offsets).astype(np.int32), segments
    )


def _normalize_plain_words(segments: pa.Array) -> pa.ListArray:
    """Normalize "Word," to "word" and ",", so that all variants of a word share one encoding and cache entry."""
    is_plain = pc.match_substring_regex(
        segments, f"^[{_PLAIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]?$"
    )
    plain = pc.if_else(is_plain, segments, None)
    words = pc.ascii_rtrim(plain, _TRAILING_PUNCTUATION)
    punctuation = pc.utf8_ltrim(plain, _PLAIN_LETTERS)
    normalized = pc.binary_join_element_wise(
        pc.utf8_lower(words), punctuation, pa.scalar(" ", segments.type)
    )
    return _split_on_whitespace(pc.coalesce(normalized, segments))


def _to_byte_level(word: str) -> str:
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def _lowercases_plain_words(config: dict, split: Callable[[str], list[str]]) -> bool:
    """Return whether any run of plain letters becomes one lowercase word, split from its trailing punctuation."""
    normalizer = config["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    word = "".join(map("".join, itertools.product(_PLAIN_LETTERS, repeat=2)))
    return (
        all(
            step["type"] in _CHAR_LEVEL_NORMALIZERS
            or step.get("pattern") == {"Regex": r"\s+"}
            for step in steps
        )
        and all(
            token["content"].strip(_PLAIN_LETTERS + _TRAILING_PUNCTUATION)
            for token in config["added_tokens"]
        )
        and all(
            split(word + punct) == [_to_byte_level(word.lower()), punct]
            for punct in _TRAILING_PUNCTUATION
        )
    )


def _is_lossless(config: dict) -> bool:
    """Return whether a tokenizer uses standard byte-level pre-tokenization and decoding without modifying the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    standard = pre_tokenizer.get("type") == decoder.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    transforms = (
        pre_tokenizer.get("add_prefix_space"),
        config["normalizer"],
        config["model"]["end_of_word_suffix"],
    )
    return standard and not any(transforms)


def _build_token_bytes_map(ids: dict[str, int]) -> dict[int, bytes]:
    """Map each token ID to its raw bytes."""
    unicode_to_byte = {
        code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()
    }
    return {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in ids.items()
    }


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a tokenizer file on the driver.

    The tokenizer must either be lossless (decode to the original text), or drop whitespace and have no decoder.
    `stretches` splits texts into segments that can be encoded independently.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched exactly as written")
        if any(
            space in token["content"]
            for token in added_tokens
            for space in _ASCII_WHITESPACE
        ):
            raise ValueError("added tokens must not hold white space")
        self._word_rules = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )
        split = self.word_splitter()
        lossless = _is_lossless(config)
        drops_whitespace = all(
            split(f"a{space}b") == ["a", "b"] for space in _ASCII_WHITESPACE
        )
        if not lossless and (config["decoder"] or not drops_whitespace):
            raise ValueError(
                "a tokenizer must either keep every byte, or drop white space and have no decoder"
            )
        self.stretches = _split_before_whitespace if lossless else _split_on_whitespace
        self.folds_plain_words = not lossless and _lowercases_plain_words(config, split)

        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        if lossless:
            tokens = _build_token_bytes_map(
                {
                    token: id_
                    for token, id_ in ids.items()
                    if token not in self.special_ids
                }
            )
            tokens |= {id_: token.encode() for token, id_ in self.special_ids.items()}
        else:
            tokens = {id_: token for token, id_ in {**ids, **self.special_ids}.items()}
        self.names = pa.array(
            map(tokens.get, range(max(tokens) + 1)),
            pa.binary() if lossless else pa.string(),
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)

        # Word-internal and word-final token IDs for each byte, indexed by its byte-level code point.
        alphabet = ByteLevel.alphabet()
        self.inner_ids, self.final_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self.inner_ids[ord(char)] = ids[char]
            self.final_ids[ord(char)] = ids[char + word_suffix]

    def word_splitter(self):
        """Return a function that normalizes and pre-tokenizes text into words, with one character per byte."""
        tokenizer = Tokenizer.from_str(self._word_rules)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


class Encoder:
    """A batch text encoder that caches token IDs for up to `memory_bytes` of text segments."""

    def __init__(self, vocabulary: Vocabulary, memory_bytes: int = 2 << 20):
        self._vocabulary = vocabulary
        self._memory_bytes = memory_bytes
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._forget()

    @functools.cached_property
    def merge_table(self) -> MergeTable:
        return MergeTable(self._vocabulary.merges, len(self._vocabulary.names))

    @functools.cached_property
    def _split_words(self):
        return self._vocabulary.word_splitter()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._remembered_bytes > self._memory_bytes:
            self._forget()
        segments = self._vocabulary.stretches(texts)
        return _encode_pieces(
            segments,
            self._recall_folded if self._vocabulary.folds_plain_words else self._recall,
        )

    def _recall_folded(self, segments: pa.Array) -> pa.ListArray:
        return _encode_pieces(_normalize_plain_words(segments), self._recall)

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct segments, encoding only the cache misses."""
        keys = as_bytes(segments)
        cache_indices = np.fromiter(
            map(self._places.get, keys, itertools.repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            segments.take(misses), f"^[{_PLAIN_LETTERS}]+$"
        )
        is_word = (
            is_plain.to_numpy(zero_copy_only=False) & self._vocabulary.folds_plain_words
        )
        for batch, encode in (
            (misses[is_word], self._encode_plain_words),
            (misses[~is_word], self._encode_stretches),
        ):
            if len(batch):
                cache_indices[batch] = len(self._places) + np.arange(len(batch))
                self._remember(
                    [keys[index] for index in batch.tolist()],
                    encode(as_strings(segments.take(batch))),
                )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._remembered_bytes = 0

    def _remember(self, segments: list[bytes], ids: pa.ListArray) -> None:
        self._ids = pa.concat_arrays([self._ids, ids])
        self._places.update(zip(segments, itertools.count(len(self._places))))
        self._remembered_bytes += sum(map(len, segments))

    def _encode_plain_words(self, words: list[str]) -> pa.ListArray:
        return self._encode_words(list(map(_to_byte_level, words)))

    def _encode_stretches(self, segments: list[str]) -> pa.ListArray:
        parts = list(map(self._parts, segments))
        flat_parts = list(itertools.chain.from_iterable(parts))
        words = [part for part in dict.fromkeys(flat_parts) if isinstance(part, str)]
        special_ids = list(self._vocabulary.special_ids.values())
        encoded = pa.concat_arrays(
            [
                self._encode_words(words),
                pa.array([[id] for id in special_ids], self._ids.type),
            ]
        )
        part_to_index = dict(zip([*words, *special_ids], itertools.count()))
        ids = encoded.take(
            np.array([part_to_index[part] for part in flat_parts], np.int64)
        )
        return _concat_list_ranges(ids, _lengths_to_offsets(list(map(len, parts))))

    def _parts(self, segment: str) -> list[str | int]:
        """Split a segment into words and special token IDs, in order of appearance."""
        parts: list[str | int] = []
        for index, part in enumerate(self._special.split(segment)):
            parts += (
                [self._vocabulary.special_ids[part]]
                if index % 2
                else self._split_words(part)
            )
        return parts

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        codes = code_points("".join(words))
        offsets = _lengths_to_offsets(list(map(len, words)))
        symbols = self._vocabulary.inner_ids[codes]
        symbols[offsets[1:] - 1] = self._vocabulary.final_ids[codes[offsets[1:] - 1]]
        tokens, token_offsets = self.merge_table.encode(symbols, offsets)
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), tokens.astype(np.int32)
        )


def _join_tokens(names: pa.Array, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = names.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(names)))
    )
    offsets = _lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    if tokens.null_count:
        offsets = _lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
    if pa.types.is_binary(names.type):
        return pa.array(as_strings(pc.binary_join(token_lists, b"")), pa.string())
    return pc.binary_join(token_lists, " ")


def _encode_decode_batch(
    encoder: Encoder, names: pa.Array, texts: pa.Array
) -> pa.Array:
    ids = encoder.encode(texts)
    packed_ids = pa.array(
        [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
    )
    return pa.StructArray.from_arrays(
        [packed_ids, _join_tokens(names, ids)], ["packed_ids", "decoded"]
    )


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add `token_ids` for the full text. Special tokens are never inserted, but those in the text map to their IDs.

    All rows are preserved, including duplicates. Null, empty or blank text produces no IDs, and an existing
    `token_ids` column is replaced.
    """
    encode_udf = batch_udf(df.sparkSession, Encoder(vocabulary).encode, "array<int>")
    return df.withColumn("token_ids", encode_udf(text_col))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add a `decoded` column with the decoded text, or space-separated tokens if the tokenizer has no decoder.

    Special tokens are preserved, and incomplete UTF-8 sequences become U+FFFD. Null and unknown IDs are
    skipped, a null array decodes to an empty string, and an existing `decoded` column is replaced.
    """
    decode_batch = functools.partial(_join_tokens, vocabulary.names)
    return df.withColumn(
        "decoded", batch_udf(df.sparkSession, decode_batch, "string")(ids)
    )


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, using one Python worker per task instead of the two that chaining requires.

    Adds or replaces `round_trip`, a struct of the `decoded` text and `packed_ids`. The IDs are packed as
    little-endian unsigned 32-bit integers, matching the training file format.
    """
    round_trip_batch = functools.partial(
        _encode_decode_batch, Encoder(vocabulary), vocabulary.names
    )
    round_trip_udf = batch_udf(
        df.sparkSession, round_trip_batch, "packed_ids binary, decoded string"
    )
    return df.withColumn("round_trip", round_trip_udf(text_col))
