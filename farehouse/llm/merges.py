"""Vectorized byte pair encoding (BPE) using speculative tokenization and verification.

Greedy longest-match tokenization is fast and usually agrees with BPE. It is correct if and only if no
merge would cross the boundary between two adjacent tokens, which can be checked from their merge
histories. Only words that fail this check fall back to iterative merging.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from farehouse.llm.int_map import MISSING, IntMap

_NO_MERGE_RANK = np.iinfo(np.int64).max
_UNMERGED = -1
# Vectorized merging scans a word once per merge, so it is only worthwhile for words up to this length.
_SHORT_WORD_THRESHOLD = 48


class MergeTable:
    """BPE merge rules. `merges` holds (left, right, merged) token ids in priority order.

    A batch of words is a flat array of token ids plus `offsets`: word i spans `offsets[i]` to
    `offsets[i + 1]`. Words must be non-empty.
    """

    def __init__(self, merges: np.ndarray, token_count: int):
        self._token_count = token_count
        left_ids, right_ids, merged_ids = merges.astype(np.int64).T
        self._merged = merged_ids
        self._rank_of = dict(
            zip(self._key(left_ids, right_ids).tolist(), itertools.count())
        )
        self._ranks = IntMap(list(self._rank_of), list(self._rank_of.values()))

        # Record the rank and the left and right inputs of the first merge that produces each token.
        self._born, self._left, self._right = np.full((3, token_count), _UNMERGED)
        tokens, first_idx = np.unique(merged_ids, return_index=True)
        self._left[tokens], self._right[tokens] = (
            left_ids[first_idx],
            right_ids[first_idx],
        )
        self._born[tokens] = self._ranks.get(
            self._key(left_ids[first_idx], right_ids[first_idx])
        )
        self._trie = self._build_trie(tokens[np.argsort(self._born[tokens])])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as unmerged symbols, returning the token ids and their word offsets."""
        tokens, word_ids = self.propose(symbols, offsets)
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        lengths = np.diff(offsets)
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True

        symbol_words = np.repeat(np.arange(len(lengths)), lengths)
        short_failed = failed & (lengths <= _SHORT_WORD_THRESHOLD)
        parts = [(tokens[~failed[word_ids]], word_ids[~failed[word_ids]])]
        parts += self._merge_side_by_side(
            symbols[short_failed[symbol_words]],
            symbol_words[short_failed[symbol_words]],
        )
        for word_id in np.flatnonzero(failed & ~short_failed):
            merged = self.merge_exactly(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        order = np.argsort(word_ids, kind="stable")
        return tokens[order], np.searchsorted(word_ids[order], np.arange(len(offsets)))

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the token ids and each token's word index."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_ends = offsets[1:][word_ids]

        # Traverse the trie from all positions at once, recording the longest token starting at each.
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        longest_match = symbols.copy()
        match_ends = starts + 1
        while len(starts):
            has_more = starts + depth < word_ends[starts]
            starts = starts[has_more]
            nodes = self._trie.get(self._key(nodes[has_more], symbols[starts + depth]))
            starts = starts[nodes != MISSING]
            nodes = nodes[nodes != MISSING]
            depth = depth + 1
            is_token = nodes < self._token_count
            longest_match[starts[is_token]], match_ends[starts[is_token]] = (
                nodes[is_token],
                starts[is_token] + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return longest_match[is_token_start], word_ids[is_token_start]

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge with rank below `rank_limit`.

        Undoes the merges that produced both tokens in reverse order. At each step, the two subtokens at
        the boundary must not have a merge rule that takes priority over the merge just undone.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pair_idx = np.arange(len(left_ids))
        while len(pair_idx):
            ranks = self._ranks.get(self._key(left_ids, right_ids))
            crosses_boundary = (ranks != MISSING) & (ranks < rank_limit)
            is_compatible[pair_idx[crosses_boundary]] = False
            pending = ~crosses_boundary & (
                np.maximum(self._born[left_ids], self._born[right_ids]) != _UNMERGED
            )
            pair_idx = pair_idx[pending]
            left_ids = left_ids[pending]
            right_ids = right_ids[pending]

            # On equal ranks, the leftmost merge is applied first.
            undo_left = self._born[left_ids] > self._born[right_ids]
            rank_limit = np.where(
                undo_left, self._born[left_ids], self._born[right_ids] + 1
            )
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)
            right_ids = np.where(undo_left, right_ids, self._left[right_ids])
        return is_compatible

    def merge_exactly(self, symbols: Sequence[int]) -> list[int]:
        """Apply merges to a single word in O(n log n), lowest rank first, breaking ties by leftmost position."""
        get_rank = self._rank_of.get
        vocab_size = self._token_count
        end = len(symbols)
        tokens: list[int | None] = list(symbols)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        ranks = [
            get_rank(left * vocab_size + right)
            for left, right in zip(symbols, symbols[1:])
        ] + [None]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], next_pos[pos], prev_pos[next_pos[right]] = (
                self._merged.item(rank),
                next_pos[right],
                pos,
            )
            tokens[right] = ranks[right] = ranks[pos] = None
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = get_rank(
                        tokens[left] * vocab_size + tokens[next_pos[left]]
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _merge_side_by_side(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vectorized `merge_exactly`: apply one merge per word per pass, yielding finished tokens and word ids."""
        while count := len(tokens):
            is_word_end = np.append(word_ids[1:] != word_ids[:-1], True)
            ranks = self._ranks.get(self._key(tokens, np.roll(tokens, -1)))
            priorities = np.where(
                is_word_end | (ranks == MISSING),
                _NO_MERGE_RANK,
                ranks * count + np.arange(count),
            )
            starts = np.flatnonzero(np.roll(is_word_end, 1))
            best_priorities = np.minimum.reduceat(priorities, starts)
            active = np.repeat(
                best_priorities != _NO_MERGE_RANK, np.diff(starts, append=count)
            )
            yield tokens[~active], word_ids[~active]
            positions = best_priorities[best_priorities != _NO_MERGE_RANK] % count
            tokens[positions], active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            tokens = tokens[active]
            word_ids = word_ids[active]

    def _key(self, first, second):
        return first * self._token_count + second

    def _build_trie(self, tokens: np.ndarray) -> IntMap:
        """Build a trie of (node, symbol) -> node edges for tokens whose symbols encode back to the same token.

        Terminal nodes use their token's id. Other nodes get ids above the token id range.
        """
        tokens = tokens[
            self.compatible(self._left[tokens], self._right[tokens], self._born[tokens])
        ]
        token_symbols = {
            symbol: (symbol,)
            for symbol in np.flatnonzero(self._born == _UNMERGED).tolist()
        }
        for token, left, right in zip(
            tokens.tolist(), self._left[tokens].tolist(), self._right[tokens].tolist()
        ):
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]

        nodes = {symbols: token for token, symbols in token_symbols.items()}
        for symbols in token_symbols.values():
            for length in range(2, len(symbols)):
                nodes.setdefault(symbols[:length], self._token_count + len(nodes))
        edges = {
            self._key(nodes[path[:-1]], path[-1]): node
            for path, node in nodes.items()
            if len(path) > 1
        }
        return IntMap(list(edges), list(edges.values()))
