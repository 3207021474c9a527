"""Vectorized byte-pair encoding using speculation and verification.

Greedy longest-match tokenization is cheap and often agrees with BPE. The two agree if and only if
all adjacent tokens are compatible, meaning that running BPE on their concatenation returns the same
two tokens (Berglund and van der Merwe, 2023). Only words that fail this check fall back to merging.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd

from changeflow.llm.ragged import offsets_from_lengths

# Words are batch-merged as rows of a matrix, which takes time quadratic in word length.
_MAX_MATRIX_WORD_LENGTH = 128

# Parallel arrays of word indices and token ids. Each word's tokens are in order.
Pieces = tuple[np.ndarray, np.ndarray]


class MergeTable:
    """BPE merge rules over token ids. Words are passed as flat unmerged tokens plus offsets.

    A word's last symbol must never be the left side of a merge, so merges cannot span words.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int):
        """``merges`` lists ``(left, right, merged)`` in priority order."""
        # Reserve an extra id as a separator that is never merged.
        n_tokens += 1
        self._n_tokens = n_tokens
        self._no_merge = len(merges)
        self._left, self._right, self._merged = np.array(merges, np.int64).T
        self._pairs = pd.Index(self._left * n_tokens + self._right)
        self._made_by = np.full(n_tokens, -1)
        self._made_by[self._merged] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._edges, self._token_at = self._trie(merges)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words, returning a flat token array and per-word offsets."""
        words, tokens = self.speculate(symbols, offsets)
        pair_idx = np.flatnonzero(words[1:] == words[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            words[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        verified = ~failed[words]
        merged = self.merge(symbols, offsets, np.flatnonzero(failed))
        words, tokens = _sort_by_word([(words[verified], tokens[verified]), merged])
        return tokens, offsets_from_lengths(np.bincount(words, minlength=len(failed)))

    def speculate(self, symbols: np.ndarray, offsets: np.ndarray) -> Pieces:
        """Tokenize each word by greedy longest match, traversing the trie from every position."""
        longest = symbols.copy()
        length = np.ones(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            next_symbols = symbols.take(starts + depth, mode="clip")
            nodes = self._edges.get_indexer(nodes * self._n_tokens + next_symbols) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            depth = depth + 1
            is_token = self._token_at[nodes] >= 0
            longest[starts[is_token]], length[starts[is_token]] = (
                self._token_at[nodes[is_token]],
                depth,
            )

        pieces = []
        words = np.arange(len(offsets) - 1)
        pos = offsets[:-1]
        while (active := pos < offsets[words + 1]).any():
            words, pos = words[active], pos[active]
            pieces.append((words, longest[pos]))
            pos = pos + length[pos]
        return _sort_by_word(pieces)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether running BPE on each concatenated token pair returns the same two tokens.

        The merges that built the tokens are undone in reverse order. A pair is incompatible if, at
        any step, a merge across the boundary takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        limit = np.full(len(left), self._no_merge)
        while len(pairs):
            crosses_boundary = self._rank(left, right) < limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._right[left_rank], left)[active]
            right = np.where(undo_left, right, self._left[right_rank])[active]
            # Equal ranks apply left to right, so a boundary merge precedes one in the right token.
            pairs = pairs[active]
            limit = np.where(undo_left, left_rank, right_rank + 1)[active]
        return is_compatible

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray, words: np.ndarray
    ) -> Pieces:
        """Apply the merge rules to the selected ``words``, lowest rank first."""
        lengths = np.diff(offsets)[words]
        pieces = []
        for word in words[lengths > _MAX_MATRIX_WORD_LENGTH]:
            tokens = self._merge_long(symbols[offsets[word] : offsets[word + 1]])
            pieces.append((np.full(len(tokens), word), tokens))

        # Each merge shortens the rows by one; words of the new width are then added to the matrix.
        max_width = min(lengths.max(initial=0), _MAX_MATRIX_WORD_LENGTH)
        rows = words[:0]
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_words = words[lengths == width]
            rows = np.concatenate([rows, new_words])
            matrix = np.vstack(
                [matrix, symbols[offsets[new_words, None] + np.arange(width)]]
            )
            ranks = self._rank(matrix, np.roll(matrix, -1, axis=1))
            pos = ranks.argmin(axis=1)
            min_rank = ranks.min(axis=1)
            done = min_rank == self._no_merge
            pieces.append((np.repeat(rows[done], width), matrix[done].ravel()))
            rows = rows[~done]
            matrix = matrix[~done]
            pos = pos[~done]
            matrix = np.where(
                np.arange(width - 1) < pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(rows)), pos] = self._merged[min_rank[~done]]
        return _sort_by_word(pieces)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left * self._n_tokens + right).ravel())
        return np.where(ranks < 0, self._no_merge, ranks).reshape(left.shape)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word of any length, using a linked list and a heap of candidate merges."""
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))

        def find_merge(pos: int) -> list[tuple[int, int]]:
            left = tokens[pos]
            right = tokens[next_pos[pos]] if pos >= 0 else -1
            pair_key = left * self._n_tokens + right
            can_merge = min(left, right) >= 0 and pair_key in self._pairs
            return [(self._pairs.get_loc(pair_key), pos)] if can_merge else []

        heap = list(chain.from_iterable(map(find_merge, range(len(symbols)))))
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if (tokens[pos], tokens[next_pos[pos]]) == (
                self._left[rank],
                self._right[rank],
            ):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for entry in find_merge(prev_pos[pos]) + find_merge(pos):
                    heappush(heap, entry)
        return np.array([token for token in tokens if token >= 0])

    def _trie(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build the token trie, returning its ``(node, symbol)`` edges and each node's token.

        Edge ``i`` leads to node ``i + 1``. Unreachable tokens, which BPE does not produce even from
        their own symbols, are excluded.
        """
        sequences = [(token,) for token in range(self._n_tokens)]
        for left, right, merged in merges:
            sequences[merged] = sequences[left] + sequences[right]
        separator = self._n_tokens - 1
        symbols = np.fromiter(
            chain.from_iterable((*s, separator) for s in sequences), np.int64
        )
        offsets = offsets_from_lengths([len(sequence) + 1 for sequence in sequences])
        token_counts = np.bincount(
            self.merge(symbols, offsets, np.arange(self._n_tokens))[0]
        )

        edges: dict[int, int] = {}
        node_to_token = {}
        for token in np.flatnonzero(token_counts == 2).tolist():
            node = 0
            for symbol in sequences[token]:
                node = edges.setdefault(node * self._n_tokens + symbol, len(edges) + 1)
            node_to_token[node] = token
        return pd.Index(list(edges)), np.array(
            [node_to_token.get(n, -1) for n in range(len(edges) + 1)]
        )


def _sort_by_word(pieces: Sequence[Pieces]) -> Pieces:
    empty = np.empty(0, np.int64)
    words, tokens = map(np.concatenate, zip((empty, empty), *pieces))
    order = np.argsort(words, kind="stable")
    return words[order], tokens[order]
