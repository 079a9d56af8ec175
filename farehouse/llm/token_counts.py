"""Count SentencePiece BPE tokens with a finite-state transducer, without producing the tokens.

Each task splits its texts into short chunks and runs the transducer vectorized across them, so one
very long text is counted as fast as many short ones. A chunk's entry state is not known in advance,
so each chunk gets a map from every candidate entry state to its exit state and token count, and a
parallel prefix scan composes these maps. No shuffle is required.
"""

from __future__ import annotations

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from farehouse.llm.transducer import END_SYMBOL, START_STATE, CountingTransducer
from farehouse.llm.words import code_points
from farehouse.llm.workers import as_strings, batch_udf

_LOOK_BACK = 48
# An entry key packs a (chunk index, entry state) pair into one integer that sorts by chunk.
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def _load_piece_scores(model: bytes) -> dict[str, float]:
    proto = ModelProto.FromString(model)
    piece_types = ModelProto.SentencePiece
    if (
        proto.trainer_spec.model_type != TrainerSpec.BPE
        or not proto.trainer_spec.byte_fallback
    ):
        raise ValueError("only BPE models with byte fallback can be compiled")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("models with user-defined or unused pieces cannot be compiled")
    return {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == piece_types.NORMAL
    }


def _predict_entry_states(
    transducer: CountingTransducer, symbols: np.ndarray
) -> np.ndarray:
    """Return the candidate entry keys of each chunk, predicted from the tail of the previous chunk.

    The tail almost always contains a guaranteed token boundary, which leaves a single candidate state.
    Inside a long run such as "-----", a token may start anywhere, so every offset is tried.
    """
    tails = symbols[-_LOOK_BACK:, :-1]
    unresolved = np.arange(tails.shape[1])
    resolved_by_offset = []
    for offset in range(len(tails) - 1, 0, -1):
        is_boundary = transducer.always_breaks(
            tails[offset - 1, unresolved], tails[offset, unresolved]
        )
        resolved_by_offset.append(unresolved[is_boundary])
        unresolved = unresolved[~is_boundary]

    chunks = states = np.empty(0, np.int64)
    for row, resolved in zip(tails, [unresolved[:0], *reversed(resolved_by_offset)]):
        chunks = np.concatenate([chunks, resolved, unresolved])
        states = np.concatenate(
            [states, np.full(len(chunks) - len(states), START_STATE)]
        )
        states, _ = transducer.step(states, row[chunks])
    return np.union1d([START_STATE], (chunks + 1) << _STATE_BITS | states)


def _run_transducer(
    transducer: CountingTransducer, symbols: np.ndarray, entry_keys: np.ndarray
) -> np.ndarray:
    """Run the transducer and return three rows: entry keys, the next chunks' entry keys, and token counts."""
    chunks = entry_keys >> _STATE_BITS
    states = entry_keys & _STATE_MASK
    token_counts = np.zeros(len(entry_keys), np.int64)
    for row in symbols:
        states, emitted = transducer.step(states, row.take(chunks))
        token_counts += emitted
    return np.stack(
        [
            entry_keys,
            (chunks + 1) % symbols.shape[1] << _STATE_BITS | states,
            token_counts,
        ]
    )


def build_chunk_state_maps(
    transducer: CountingTransducer, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the state map of each chunk. `symbols` has one chunk per column, and the last must end a text.

    From its i-th entry state, chunk c emits `token_counts[c, i]` tokens, and `exits[c, i]` is the index of
    the next chunk's entry state. States missed by the prediction are added, so the maps always compose.
    """
    runs = _run_transducer(
        transducer, symbols, _predict_entry_states(transducer, symbols)
    )
    while len(missing_keys := np.setdiff1d(runs[1], runs[0])):
        runs = np.hstack([runs, _run_transducer(transducer, symbols, missing_keys)])
    entry_keys, next_entry_keys, emitted = runs[:, np.argsort(runs[0])]

    chunks = entry_keys >> _STATE_BITS
    state_indices = np.arange(len(entry_keys)) - np.searchsorted(chunks, chunks)
    exits, token_counts = np.zeros(
        (2, symbols.shape[1], state_indices.max() + 1), np.int64
    )
    exits[chunks, state_indices] = state_indices[
        np.searchsorted(entry_keys, next_entry_keys)
    ]
    token_counts[chunks, state_indices] = emitted
    return exits, token_counts


def prefix_scan(exits: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk. Each step doubles the span of a map."""
    exits = exits.copy()
    token_counts = token_counts.copy()
    span = 1
    while span < len(exits):
        token_counts[span:] = token_counts[:-span] + np.take_along_axis(
            token_counts[span:], exits[:-span], axis=1
        )
        exits[span:] = np.take_along_axis(exits[span:], exits[:-span], axis=1)
        span *= 2
    return token_counts[:, 0]


class TokenCounter:
    """Token counter for a SentencePiece model. The model file only needs to exist on the driver.

    A worker resets its transducer once it has cached more than `max_transitions` transitions (about 150 bytes each).
    """

    def __init__(
        self, model_path: str, chunk_length: int = 128, max_transitions: int = 750_000
    ):
        self._model = Path(model_path).read_bytes()
        self._scores = _load_piece_scores(self._model)
        self._chunk_length = chunk_length
        self._max_transitions = max_transitions

    @functools.cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self._scores)

    @functools.cached_property
    def _normalize(self):
        return sentencepiece.SentencePieceProcessor(model_proto=self._model).normalize

    def count(self, texts: pa.Array) -> pa.Array:
        if self._transducer.transition_count > self._max_transitions:
            self._transducer.forget()
        normalized = [self._normalize(text) for text in as_strings(texts)]
        # Pad each text to whole chunks with at least one END_SYMBOL. An empty first chunk starts the prefix sums at 0.
        chunk_offsets = np.cumsum(
            [1, *(len(text) // self._chunk_length + 1 for text in normalized)]
        )
        symbols = np.full(
            chunk_offsets[-1] * self._chunk_length,
            END_SYMBOL,
            self._transducer.symbol_of.dtype,
        )
        for text, start in zip(normalized, chunk_offsets * self._chunk_length):
            symbols[start : start + len(text)] = self._transducer.symbol_of.take(
                code_points(text)
            )
        by_chunk = np.ascontiguousarray(symbols.reshape(-1, self._chunk_length).T)
        return pa.array(
            np.diff(
                prefix_scan(*build_chunk_state_maps(self._transducer, by_chunk))[
                    chunk_offsets - 1
                ]
            )
        )


def count_tokens(
    documents: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, excluding BOS and EOS tokens.

    All rows are preserved, including duplicates, and empty input gives empty output. Null or empty text has
    0 tokens, strings such as "<s>" are treated as plain text, and an existing `n_tokens` column is replaced.
    """
    return documents.withColumn(
        "n_tokens", batch_udf(documents.sparkSession, counter.count, "long")(text)
    )
