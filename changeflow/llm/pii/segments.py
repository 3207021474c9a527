"""Candidate segment generation and segment-level feature extraction.

Tokens are mapped to shape classes, such as "capitalised word" or "four digits", and only a few
keywords have dedicated classes. This keeps the model independent of the surrounding vocabulary.
"""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from changeflow.llm.pii.patterns import LUHN_DOUBLED_DIGITS
from changeflow.llm.ragged import offsets_from_lengths
from changeflow.llm.words import RollingHash, splitmix64

MAX_TOKENS = 16
N_FEATURES = 1 << 17

# Keywords that precede an entity and keywords that occur within one, grouped by token class.
CONTEXT_KEYWORDS = {
    "secret": "password passwd pwd passphrase secret token apikey key bearer".split(),
    "title": "mr mrs ms dr prof dear".split(),
    "name": ["name"],
    "birth": "born birth dob birthday".split(),
    "phone": "phone tel mobile fax call".split(),
    "id": "ssn passport".split(),
}
ENTITY_KEYWORDS = {
    "at": ["at"],
    "dot": ["dot"],
    "is": ["is", "on"],
    "domain": "com org net edu gov io".split(),
    "street": "street avenue road lane boulevard drive ave rd".split(),
    "month": (
        "january february march april may june july august september october november december"
    ).split(),
    "key prefix": "ghp sk xoxb".split(),
    "version": "version v release commit isbn order".split(),
}
_KEYWORD_CLASSES = {
    word: name
    for name, words in (CONTEXT_KEYWORDS | ENTITY_KEYWORDS).items()
    for word in words
}

# An entity must contain a digit, "@" or "dot", or start within a few tokens after a context keyword.
_CONTEXT_WINDOW = 4
_CONTEXT_KEYWORD_PATTERN = "|".join(
    word for words in CONTEXT_KEYWORDS.values() for word in words
)
ENTITY_PREFILTER_PATTERN = (
    rf"[0-9@]|(?:\b|_)(?i:dot|{_CONTEXT_KEYWORD_PATTERN})(?:\b|_)"
)

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_ACCESS_KEY_ID = re.compile("A[KS]IA[A-Z0-9]{16}")
_LENGTH_BUCKETS = (1, 2, 3, 4, 5, 6, 9, 12, 20, 32)


def _classify_token(token: str) -> tuple[str, str]:
    """Return a token's fine-grained class and a coarse class that ignores its length."""
    if token.lower() in _KEYWORD_CLASSES or not token.isalnum():
        return (
            _KEYWORD_CLASSES.get(token.lower(), token if token.isascii() else "symbol"),
        ) * 2
    if _ACCESS_KEY_ID.fullmatch(token):
        return ("access key id",) * 2
    if token.isalpha():
        return (
            "WORD" if token.isupper() else "Word" if token[0].isupper() else "word",
        ) * 2
    coarse = "number" if token.isdigit() else "CODE" if token.isupper() else "code"
    return f"{coarse} {bisect(_LENGTH_BUCKETS, len(token))}", coarse


def _hash_features(names: Sequence[str]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(name.encode()) for name in names], np.uint64)


class Tokens:
    """A batch of lines as one token sequence, padded with two newlines before and after each line.

    ``starts`` and ``ends`` are character offsets relative to each token's ``line``.
    """

    def __init__(self, lines: Sequence[str]):
        joined = "\n\n".join(["", *lines, ""])
        vocab: dict[str, int] = {}
        token_records = (
            (*match.span(), vocab.setdefault(match[0], len(vocab)))
            for match in _TOKEN.finditer(joined)
        )
        starts, ends, token_ids = np.fromiter(token_records, (np.int64, 3)).T
        line_starts = offsets_from_lengths([len(line) + 2 for line in lines]) + 2
        self.line = np.searchsorted(line_starts, starts, "right") - 1
        self.starts, self.ends = (
            starts - line_starts[self.line],
            ends - line_starts[self.line],
        )

        self._fine, self._coarse = (
            _hash_features(c)[token_ids] for c in zip(*map(_classify_token, vocab))
        )
        self._spaced = np.append(False, starts[1:] > ends[:-1]).astype(np.uint64)
        self._fine_runs = RollingHash(self._fine + self._spaced)
        self._coarse_runs = RollingHash(self._coarse + self._spaced)

        digits = np.frombuffer(joined.encode("ascii", "replace"), np.uint8) - np.uint8(
            ord("0")
        )
        self._digits_before = np.searchsorted(np.flatnonzero(digits < 10), starts)
        digits = digits[digits < 10]
        doubled = np.array(LUHN_DOUBLED_DIGITS)[digits]
        parity = np.arange(len(digits)) % 2
        self._luhn = np.array(
            [
                offsets_from_lengths(np.where(parity == p, doubled, digits))
                for p in (0, 1)
            ]
        )

        over_255 = [
            token.isdigit() and (len(token), token) > (3, "255") for token in vocab
        ]
        is_trigger = self._is("@", "dot") | (
            np.diff(self._digits_before, append=len(digits)) > 0
        )
        self._triggers, self._breaks = offsets_from_lengths(
            is_trigger
        ), offsets_from_lengths(self._is("\n"))
        self._spaces = offsets_from_lengths(self._spaced)
        self._large = offsets_from_lengths(np.array(over_255)[token_ids])
        self._contents = [
            offsets_from_lengths(self._is(name))
            for name in ("word", "Word", "@", "dot", "street", ",")
        ]
        keyword_or_newline_idx = np.where(
            self._is(*CONTEXT_KEYWORDS, "\n"), np.arange(len(token_ids)), 0
        )
        self._last_cue = np.append(
            0, np.maximum.accumulate(keyword_or_newline_idx)[:-1]
        )
        in_context_window = (
            np.arange(len(token_ids)) - self._last_cue <= _CONTEXT_WINDOW
        )
        self._cued = self._is(*CONTEXT_KEYWORDS)[self._last_cue] & in_context_window
        is_alnum = np.array([token.isalnum() for token in vocab])[token_ids]
        self._may_start = is_alnum | self._is("+", "(")
        self._may_end = is_alnum

    def __len__(self) -> int:
        return len(self.line)

    def _is(self, *classes: str) -> np.ndarray:
        return np.isin(self._fine, _hash_features(classes))

    def candidates(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(start indices, length)`` of the candidates at each length up to ``MAX_TOKENS``."""
        starts = np.flatnonzero(self._may_start)
        for length in range(1, MAX_TOKENS + 1):
            starts = starts[self._breaks[starts + length] == self._breaks[starts]]
            has_trigger = self._triggers[starts + length] > self._triggers[starts]
            is_candidate = self._may_end[starts + length - 1] & (
                has_trigger | self._cued[starts]
            )
            yield starts[is_candidate], length

    def features(self, start: np.ndarray, length: int) -> np.ndarray:
        """Return one row of hashed features for each segment ``start:start + length``."""
        end, last = start + length, start + length - 1

        def count_in_segment(prefix_sums: np.ndarray) -> np.ndarray:
            return prefix_sums[end] - prefix_sums[start]

        fine_shape = self._fine[start], self._fine_runs.of(start + 1, length - 1)
        coarse_shape = self._coarse[start], self._coarse_runs.of(start + 1, length - 1)
        left_context = self._coarse[start - 1], self._spaced[start]
        right_context = self._coarse[end], self._spaced[end]
        # Check whether the segment is part of a longer run of non-whitespace characters.
        continues_left = ~self._may_end[start - 1] & self._may_end[start - 2]
        continues_right = ~self._may_end[end] & self._may_end[end + 1]
        continuation_flags = (
            continues_left & (self._spaced[start] + self._spaced[start - 1] == 0),
            continues_right & (self._spaced[end] + self._spaced[end + 1] == 0),
        )
        keyword_idx = self._last_cue[start]
        keyword_class = self._fine[keyword_idx] * self._cued[start]
        gap_shape = (
            self._coarse_runs.of(keyword_idx + 1, start - keyword_idx - 1)
            * self._cued[start]
        )
        digit_start = self._digits_before[start]
        digit_end = self._digits_before[end]
        n_digits = np.minimum(digit_end - digit_start, 24)
        checksum = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        )
        class_flags = [
            count_in_segment(prefix_sums) > 0 for prefix_sums in self._contents
        ]
        length_bucket = np.searchsorted(
            _LENGTH_BUCKETS, self.ends[last] - self.starts[start], "right"
        )
        n_spaces = count_in_segment(self._spaces) - self._spaced[start].astype(np.int64)
        templates = [
            (),
            fine_shape,
            coarse_shape,
            (*coarse_shape, keyword_class),
            (*coarse_shape, count_in_segment(self._large) > 0),
            (length, n_spaces),
            (length_bucket, keyword_class),
            (n_digits, *class_flags[:2]),
            (checksum % 10 == 0, n_digits >= 12),
            class_flags,
            continuation_flags,
            (keyword_class, gap_shape),
            (self._fine[start],),
            (self._fine[last],),
            (self._coarse_runs.of(last - 1, 2),),
            left_context,
            right_context,
            (*left_context, self._coarse[start], continuation_flags[0]),
            (*right_context, self._coarse[last], continuation_flags[1]),
        ]
        features = np.empty((len(start), len(templates)), np.int32)
        for template_idx, parts in enumerate(templates):
            feature_hash = np.full(len(start), template_idx, np.uint64)
            for part in parts:
                feature_hash = splitmix64(feature_hash + 1) + np.asarray(part).astype(
                    np.uint64
                )
            features[:, template_idx] = splitmix64(feature_hash) % N_FEATURES
        return features
