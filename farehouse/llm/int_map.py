"""Integer hash table with vectorized lookups, used for tokenizer tables."""

from __future__ import annotations

import numpy as np

MISSING = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_KEY = 2.5


class IntMap:
    """Linear-probing hash map from non-negative 64-bit keys to non-negative 64-bit values."""

    def __init__(self, keys=(), values=()):
        self._clear(bits=10)
        self.add(np.asarray(keys, np.int64), np.asarray(values, np.int64))

    def __len__(self) -> int:
        return self._count

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or MISSING if the key is absent."""
        slots = self._home(keys)
        entries = self._entries.take(slots, axis=0)
        values = entries[:, 1].copy()
        pending = np.flatnonzero(entries[:, 0] != keys)
        while len(pending := pending[values[pending] != MISSING]):
            slots[pending] += 1
            entries = self._entries.take(slots[pending], axis=0, mode="wrap")
            values[pending] = entries[:, 1]
            pending = pending[entries[:, 0] != keys[pending]]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that are not in the table yet."""
        min_capacity = int((self._count + len(keys)) * _SLOTS_PER_KEY)
        if min_capacity > len(self._entries):
            old_entries = self._entries[self._entries[:, 0] != MISSING]
            self._clear(min_capacity.bit_length())
            self.add(old_entries[:, 0], old_entries[:, 1])
        self._count += len(keys)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._entries[slots, 0] == MISSING
            self._entries[slots[is_empty], 0] = keys[is_empty]
            inserted = self._entries[slots, 0] == keys
            self._entries[slots[inserted], 1] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._entries)

    def _clear(self, bits: int) -> None:
        self._entries = np.full((1 << bits, 2), MISSING, np.int64)
        self._shift = np.uint64(64 - bits)
        self._count = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _GOLDEN_RATIO) >> self._shift).view(np.int64)
