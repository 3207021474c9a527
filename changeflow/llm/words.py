"""Tokenization on ASCII whitespace, and rolling hashes of word n-grams."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

from changeflow.llm.ragged import offsets_from_lengths

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Computes a 64-bit polynomial hash of any slice of an integer sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
        self._undo = np.cumprod(np.full(len(symbols), _INVERSE_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the slices ``start:start + length``."""
        polynomial = (self._sums[starts + lengths] - self._sums[starts]) * self._undo[
            starts
        ]
        return splitmix64(polynomial).view(np.int64)


def build_word_hashes(texts: Iterable[bytes]) -> tuple[RollingHash, np.ndarray]:
    """Return a rolling hash over the words of all ``texts``, and each text's word offsets."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return RollingHash(np.concatenate(hashes)), offsets_from_lengths(
        [len(words) for words in hashes]
    )
