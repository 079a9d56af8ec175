"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces. The encoding of a text is therefore the encoding of a shorter
prefix plus one piece, and that piece depends only on the last piece of the prefix.

A state lists the candidate partial pieces. Each has the prefix matched so far, the previous piece, and
the number of pending (not yet emitted) tokens before it. A transition emits the token count common to
all candidates. The state space is finite but far too large to enumerate, so transitions are compiled
on first use, as in a lazy DFA regex engine.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Mapping

import numpy as np

from farehouse.llm.int_map import MISSING, IntMap

START_STATE = 0
# Symbol 0 marks the end of a text. Symbols 1 to 4 are out-of-vocabulary characters, at one token per UTF-8 byte.
END_SYMBOL = 0
_FIRST_CHARACTER_SYMBOL = 5
_UTF8_LENGTH_STEPS = (0, 0x80, 0x800, 0x10000)

_COUNT_BITS = 16
_PAIR_CACHE_SIZE = 1 << 17


class CountingTransducer:
    """Lazily compiled token-counting transducer. `scores` gives each normal piece's merge priority, highest first."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        # Intern the prefixes so that states share these strings instead of holding copies.
        self._prefixes = {
            piece[:end]: piece[:end]
            for piece in scores
            for end in range(1, len(piece) + 1)
        }
        self._unfinished = {prefix[:-1] for prefix in self._prefixes}
        self._characters = [""] * _FIRST_CHARACTER_SYMBOL + [
            piece for piece in scores if len(piece) == 1
        ]
        self._may_follow = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        self.symbol_of = np.zeros(
            sys.maxunicode + 1, np.min_scalar_type(len(self._characters))
        )
        for first_code_point in _UTF8_LENGTH_STEPS:
            self.symbol_of[first_code_point:] += 1
        symbols = {
            character: symbol
            for symbol, character in enumerate(self._characters)
            if character
        }
        self.symbol_of[list(map(ord, symbols))] = list(symbols.values())
        inner_pairs = {
            self._key(symbols[a], symbols[b])
            for piece in scores
            for a, b in zip(piece, piece[1:])
        }
        self._inner_pairs = IntMap(list(inner_pairs), np.zeros(len(inner_pairs)))
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state ids."""
        self._states = [("", "", 0)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._transitions = IntMap()

    @property
    def transition_count(self) -> int:
        return len(self._transitions)

    def always_breaks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each symbol pair occurs in no piece, making it a token boundary where counting can restart."""
        return self._inner_pairs.get(self._key(left.astype(np.int64), right)) == MISSING

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each (state, symbol) pair."""
        keys = self._key(states, symbols)
        arcs = self._transitions.get(keys)
        if len(cache_misses := np.flatnonzero(arcs == MISSING)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_arcs = np.array(
                [
                    self._compile(*divmod(key, len(self._characters)))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, new_arcs)
            arcs[cache_misses] = new_arcs[inverse]
        return arcs >> _COUNT_BITS, arcs & ((1 << _COUNT_BITS) - 1)

    def _key(self, first, symbol):
        return first * len(self._characters) + symbol

    def _compile(self, state_id: int, symbol: int) -> int:
        """Compile one transition, packing the next state id and the emitted token count into an integer.

        A state is a flat tuple of (prefix, previous piece, pending tokens) triples; the last has an empty prefix.
        """
        state = self._states[state_id]
        if symbol < _FIRST_CHARACTER_SYMBOL:
            return START_STATE << _COUNT_BITS | (state[-1] + symbol)

        character, candidates = self._characters[symbol], []
        if state[:-3] and not any(
            prefix + character in self._prefixes for prefix in state[:-3:3]
        ):
            # No piece spans this position, so earlier input cannot affect later tokens.
            state = ("", "", state[-1])
        for prefix, previous, pending in zip(state[::3], state[1::3], state[2::3]):
            if extended := self._prefixes.get(prefix + character):
                if extended in self._unfinished:
                    candidates += extended, previous, pending
                if extended in self._scores and self._may_follow(previous, extended):
                    completed = ("", extended, pending + 1)
        candidates += completed if candidates else ("", "", completed[2])

        emitted = min(candidates[2::3])
        candidates[2::3] = [pending - emitted for pending in candidates[2::3]]
        next_state = tuple(candidates)
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
        return next_state_id << _COUNT_BITS | emitted

    def _stay_apart(self, previous: str, piece: str) -> bool:
        """Return whether the BPE encoding of `previous + piece` ends in `piece`, with no merge across the boundary."""
        parts = list(previous + piece)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[-1] == piece
